"""Word shingling, MinHash sketches and exact set intersection sizes."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from tillroll.llm.words import mix64, spaced_alphabet, split_words, window_hashes

SKETCH_TOKENS = 64
TOKEN_TYPE = np.dtype("<u4")

_PERMUTATIONS = (mix64(np.arange(SKETCH_TOKENS, dtype=np.uint64)) | np.uint64(1))[
    :, None
]
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ShingleSimilarity:
    """Links two texts if the Jaccard similarity of their shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if not (1 <= self.shingle_words <= 64 and 0 < self.threshold <= 1):
            raise ValueError(
                "shingles take 1 to 64 words, and the threshold lies above 0 and up to 1"
            )

    def shingle_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Non-blank texts with fewer than ``shingle_words`` words are padded to form one shingle.
        """
        words = split_words(texts, spaced_alphabet())
        word_counts = np.diff(words.bounds)
        padding = np.where(
            word_counts > 0, np.maximum(self.shingle_words - word_counts, 0), 0
        )
        padded_hashes = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
        shingles = window_hashes(padded_hashes, range(self.shingle_words))
        word_counts += padding
        starts = np.cumsum(word_counts) - word_counts
        stops = starts + np.maximum(word_counts - self.shingle_words + 1, 0)
        return [
            _deduplicate_sorted(shingles[start:stop])
            for start, stop in zip(starts, stops, strict=True)
        ]

    def is_linked(self, n_shared, size, other_size):
        """Check whether two sets with ``n_shared`` common shingles meet the threshold. Accepts arrays or columns."""
        return (
            n_shared * self._fraction.denominator
            >= (size + other_size - n_shared) * self._fraction.numerator
        )

    @cached_property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def minwise_tokens(shingles: np.ndarray) -> bytes:
    """Compute the MinHash sketch of a shingle set, with one token per permutation.

    The probability that two sets agree on a token equals their Jaccard similarity.
    """
    min_hashes = np.full(SKETCH_TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        min_hashes = np.minimum(
            min_hashes,
            (_PERMUTATIONS * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
        )
    return min_hashes.astype(TOKEN_TYPE).tobytes()


def token_signs(tokens: bytes) -> int:
    """Pack the lowest bit of each of the 64 tokens into a signed 64-bit integer (1-bit MinHash)."""
    return int.from_bytes(
        np.packbits(np.frombuffer(tokens, TOKEN_TYPE) & 1).tobytes(), "big", signed=True
    )


def intersection_sizes(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes.

    Computed by multiplying binary incidence matrices, restricted to shingles that occur in at least two sets.
    """
    sizes = [len(shingles) for shingles in shingle_sets]
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.append(is_duplicate[1:], False)
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    shared_counts = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
        block_slice = slice(
            *np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE])
        )
        block = np.zeros(
            (len(shingle_sets), min(_SHINGLE_BATCH_SIZE, n_columns - start)), np.float32
        )
        block[rows[block_slice], columns[block_slice] - start] = 1
        shared_counts += (block @ block.T).astype(np.int64)
    np.fill_diagonal(shared_counts, sizes)
    return shared_counts


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])
