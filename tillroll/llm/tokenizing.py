"""Batch text encoding with a ``tokenizers`` vocabulary, using a cache to avoid re-encoding repeated words."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED_BYTES = 64 << 20
_PIECE_BATCH_SIZE = 256
_ID_LIST_TYPE = pa.list_(pa.uint32())
# UTF-8 lead bytes of characters that may be whitespace.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, 0xEF]
)


class Encoder:
    """Caching encoder whose ids exactly match ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE pre-tokenises text with a fixed regex and encodes each piece independently. For such
    tokenizers, texts are split at points where the regex is guaranteed to split, and only uncached pieces are
    sent to the tokenizer. Other tokenizers encode each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._token_bytes = (
            _bytes_per_token(config["model"]) if _is_plain_byte_bpe(config) else None
        )
        self._known_pieces = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        # Added tokens such as <|endoftext|> are matched before pre-tokenisation and may span split points.
        has_special = np.zeros(len(texts), bool)
        for token in self._added_tokens:
            has_special |= pc.match_substring_regex(texts, re.escape(token)).to_numpy(
                zero_copy_only=False
            )
        if not has_special.any():
            return self._encode_by_piece(texts)
        parts = [
            self._encode_by_piece(texts.filter(~has_special)),
            self._encode_whole(texts.filter(has_special)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(has_special, kind="stable"))
        )

    def _encode_whole(self, texts: pa.StringArray) -> pa.ListArray:
        def encode_text(text: str) -> np.ndarray:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            return np.array(encoding.ids, np.uint32)

        return pa.array(list(map(encode_text, texts.to_pylist())), _ID_LIST_TYPE)

    def _encode_by_piece(self, texts: pa.StringArray) -> pa.ListArray:
        data, offsets = _concatenate_texts(texts)
        is_split_point = _find_safe_split_points(data)
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point).astype(np.int32)
        pieces = _split_at_offsets(data, split_points).dictionary_encode()
        ids = self._piece_ids(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(split_points.searchsorted(offsets)), ids.values
        )

    def _piece_ids(self, pieces: pa.StringArray) -> pa.ListArray:
        match_indices = pc.index_in(self._known_pieces, pieces)
        is_new = np.ones(len(pieces), bool)
        is_new[hit_indices := match_indices.drop_null().to_numpy()] = False
        new_pieces = pieces.filter(is_new)
        new_ids = self._encode_pieces(new_pieces)
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if self._known_pieces.nbytes + self._known_ids.nbytes < REMEMBERED_BYTES:
            self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(
            pc.inverse_permutation(np.append(hit_indices, np.flatnonzero(is_new)))
        )

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.ListArray:
        """Encode pieces in batches, concatenating them only where the regex will split them again.

        Tokens are mapped back to their pieces by cumulative byte length.
        """
        data, offsets = _concatenate_texts(pieces)
        is_batch_boundary = ~_find_safe_split_points(data)[offsets]
        is_batch_boundary[::_PIECE_BATCH_SIZE] = True
        ids = self._encode_whole(
            _split_at_offsets(data, offsets[is_batch_boundary])
        ).flatten()
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            token_ends.searchsorted(offsets, "right").astype(np.int32), ids
        )


def _concatenate_texts(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their start offsets, followed by the final end offset."""
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy())).astype(
        np.int32
    )
    return (
        np.frombuffer(pa.concat_arrays([texts]).buffers()[2], np.uint8, offsets[-1]),
        offsets,
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where the byte-level regex is guaranteed to split.

    It splits between a letter and an ASCII non-letter, and before a space that is not followed by whitespace.
    """
    is_letter_end = (data | 0x20) - ord("a") < 26
    # U+00C0 to U+02BF (lead bytes C3 to CA) are all letters except × and ÷.
    is_letter_end[1:] |= (
        (data[:-1] - 0xC3 < 8) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_letter_end[:-1] & ~is_letter_end[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_split_point[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
    return is_split_point


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether text is split only by the standard byte-level regex and every byte ends up in a token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model[key]
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _bytes_per_token(model: dict) -> np.ndarray:
    """Return byte lengths indexed by token id. A byte-level vocabulary stores each byte as one character."""
    sizes = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    sizes[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    return sizes
