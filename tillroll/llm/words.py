"""Vectorised word splitting and word and n-gram hashing for batches of texts, using NumPy.

An alphabet is a lookup table indexed by code point. Word separators map to 0, and equivalent characters map
to the same non-zero value.
"""

import sys
import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# Small enough for the arrays built from one slice of text to fit in the CPU cache.
SLICE_BYTES = 128 << 10

# SplitMix64 constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """The words in a batch of texts. ``letters`` holds the concatenated texts with a separator around each."""

    letters: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    """Word offsets: text ``i`` contains the words in the slice ``bounds[i]:bounds[i + 1]``."""


@cache
def spaced_alphabet() -> np.ndarray:
    """Return an alphabet that splits on ASCII whitespace and lowercases ASCII letters."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] = alphabet[ord("a") : ord("z") + 1]
    alphabet[list(b" \t\n\v\f\r")] = 0
    return alphabet


@cache
def folded_alphabet(categories: str) -> np.ndarray:
    """Return a case-insensitive alphabet whose words are runs of the given Unicode major categories, e.g. ``LN``."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else 0
        for c in characters
    )
    return np.fromiter(folded, np.uint32)


def split_words(texts: Sequence[str], alphabet: np.ndarray) -> Words:
    """Split texts into words, hashing each word as the sum of its (position, character) hashes."""
    letters = alphabet.take(
        np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    )
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    is_word_char = letters != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]

    lengths = ends - starts
    char_keys = (concat_ranges(0, lengths) << 32 | letters.compress(is_word_char)).view(
        np.uint64
    )
    hashes = np.add.reduceat(mix64(char_keys), np.cumsum(lengths) - lengths)
    return Words(
        letters,
        text_starts[:-1],
        starts,
        ends,
        hashes,
        np.searchsorted(starts, text_starts),
    )


def window_hashes(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Return one hash per complete sliding window, combining the values at the ascending ``offsets``."""
    offsets = list(offsets)
    n_windows = max(len(hashes) - offsets[-1], 0)
    combined = np.full(n_windows, sum(1 << offset for offset in offsets), np.uint64)
    for offset in offsets:
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a 64-bit bijection in which each input bit affects the whole output."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
