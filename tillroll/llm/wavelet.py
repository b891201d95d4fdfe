"""The token shard format: a compressed wavelet matrix (Claude, Navarro and Ordóñez, 2015) in one file.

Tokens are mapped to symbols in descending frequency order, so the high bits of the symbols are mostly 0.
Plane 0 holds the most significant bit of every symbol. Each later plane holds the next bit, after a stable
sort of the symbols by the previous bit. Rank and select on the planes support random access, token counts
and position lookups.

    8 bytes   TOKWAVE1
    8 bytes   header length, little-endian
    header    a single-row Arrow IPC stream, see ``_HEADER_SCHEMA``
    blocks    the planes in order, each split into Zstandard frames of ``block_bits`` bits

The header stores each block's popcount, so a query reads and decompresses only the blocks it needs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"TOKWAVE1"
BLOCK_BITS = 1 << 17

_HEADER_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "tokens_by_symbol": pa.list_(pa.uint32()),
        "block_bits": pa.int64(),
        "block_sizes": pa.list_(pa.int64()),
        "block_ones": pa.list_(pa.int64()),
    }
)
_LENGTH_BYTES = 8


def encode_shard(
    doc_ids: list[int | None], doc_lengths: np.ndarray, tokens: np.ndarray
) -> bytes:
    """Serialise documents as a shard file. ``tokens`` holds their concatenated tokens and must not be empty."""
    counts = np.bincount(tokens)
    tokens_by_symbol = np.argsort(-counts, kind="stable")[
        : np.count_nonzero(counts)
    ].astype(np.uint32)
    symbols_by_token = np.zeros(len(counts), np.min_scalar_type(len(tokens_by_symbol)))
    symbols_by_token[tokens_by_symbol] = np.arange(len(tokens_by_symbol))
    symbols = symbols_by_token.take(tokens)

    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    blocks, popcounts = [], []
    for shift in reversed(range(_plane_count(len(tokens_by_symbol)))):
        low, high = [], []
        for start in range(0, len(symbols), BLOCK_BITS):
            block = symbols[start : start + BLOCK_BITS]
            bits = block & (1 << shift) != 0
            low.append(block.compress(~bits))
            high.append(block.compress(bits))
            blocks.append(compressor.compress(np.packbits(bits)))
        popcounts += map(len, high)
        symbols = np.concatenate(low + high)

    fields = [
        doc_ids,
        doc_lengths,
        tokens_by_symbol,
        BLOCK_BITS,
        list(map(len, blocks)),
        popcounts,
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, _HEADER_SCHEMA, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write(
            pa.record_batch([[field] for field in fields], schema=_HEADER_SCHEMA)
        )
    header = sink.getvalue()
    return b"".join(
        [MAGIC, len(header).to_bytes(_LENGTH_BYTES, "little"), header, *blocks]
    )


class BitPlane:
    """A file-backed, block-compressed bit vector that supports rank and select."""

    def __init__(
        self,
        source: pa.NativeFile,
        size: int,
        block_bits: int,
        offsets: np.ndarray,
        popcounts: np.ndarray,
    ):
        self._source = source
        self._size = size
        self._block_bits = block_bits
        self._offsets = offsets
        self._decompressor = zstandard.ZstdDecompressor()
        ones_before = np.cumsum(popcounts) - popcounts
        self._before = (
            np.arange(len(popcounts)) * block_bits - ones_before,
            ones_before,
        )
        self.zeros = size - int(popcounts.sum())

    def blocks(self) -> Iterator[np.ndarray]:
        return map(self._block, range(len(self._offsets) - 1))

    def get(self, positions: np.ndarray) -> np.ndarray:
        bits = np.empty(len(positions), bool)
        for block_id, indices in _group_by_block(positions // self._block_bits):
            bits[indices] = self._block(block_id)[positions[indices] % self._block_bits]
        return bits

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position. A position may equal the plane's size."""
        ranks = np.empty_like(positions)
        for block_id, indices in _group_by_block(
            np.minimum(positions, self._size - 1) // self._block_bits
        ):
            bit_offsets = positions[indices] - block_id * self._block_bits
            ranks[indices] = self._before[1][block_id] + np.flatnonzero(
                self._block(block_id)
            ).searchsorted(bit_offsets)
        return ranks

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        positions = np.empty_like(ranks)
        prefix_counts = self._before[bit]
        for block_id, indices in _group_by_block(
            prefix_counts.searchsorted(ranks, "right") - 1
        ):
            bit_offsets = np.flatnonzero(self._block(block_id) == bit)[
                ranks[indices] - prefix_counts[block_id]
            ]
            positions[indices] = block_id * self._block_bits + bit_offsets
        return positions

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map symbols with the given positions and bits to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)

    def _block(self, block_id: int) -> np.ndarray:
        start, stop = self._offsets[block_id : block_id + 2]
        packed = self._decompressor.decompress(
            self._source.read_at(stop - start, start)
        )
        n_bits = min(self._block_bits, self._size - block_id * self._block_bits)
        return np.unpackbits(np.frombuffer(packed, np.uint8), count=n_bits).view(bool)


class TokenShard:
    """Reader for an open shard file. Positions are token offsets from the start of the shard."""

    def __init__(self, source: pa.NativeFile):
        preamble = source.read_at(len(MAGIC) + _LENGTH_BYTES, 0)
        if not preamble.startswith(MAGIC):
            raise ValueError("not a token shard")
        header_size = int.from_bytes(preamble[len(MAGIC) :], "little")
        header = pa.ipc.open_stream(
            source.read_at(header_size, len(preamble))
        ).read_next_batch()
        doc_lengths, self._tokens_by_symbol, block_sizes, popcounts = (
            header[name].flatten().to_numpy()
            for name in ("doc_lengths", "tokens_by_symbol", "block_sizes", "block_ones")
        )
        self.doc_ids: pa.Array = header["doc_ids"].flatten()
        self.doc_bounds: np.ndarray = np.append(0, np.cumsum(doc_lengths))

        offsets = len(preamble) + header_size + np.append(0, np.cumsum(block_sizes))
        block_bits = header["block_bits"][0].as_py()
        stride = len(block_sizes) // _plane_count(len(self._tokens_by_symbol))
        self._planes = [
            BitPlane(
                source,
                len(self),
                block_bits,
                offsets[i : i + stride + 1],
                popcounts[i : i + stride],
            )
            for i in range(0, len(block_sizes), stride)
        ]

    def __len__(self) -> int:
        return int(self.doc_bounds[-1])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"the shard has {len(self)} tokens")
        symbols = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            bits = plane.get(positions)
            symbols = symbols << 1 | bits
            positions = plane.descend(positions, bits)
        return self._tokens_by_symbol[symbols]

    def count(self, token: int) -> int:
        return len(self._trace(token)[1])

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token in ascending order."""
        path, interval = self._trace(token)
        positions = np.arange(interval.start, interval.stop)
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens by inverting each plane's stable sort, from the last plane to the first."""
        symbols = np.zeros(len(self), np.min_scalar_type(len(self._tokens_by_symbol)))
        for shift, plane in enumerate(reversed(self._planes)):
            symbols[plane.zeros :] |= 1 << shift
            low = symbols[: plane.zeros]
            high = symbols[plane.zeros :]
            blocks = []
            for bits in plane.blocks():
                block = np.empty(len(bits), symbols.dtype)
                popcount = np.count_nonzero(bits)
                block[np.flatnonzero(~bits)], low = np.split(
                    low, [len(bits) - popcount]
                )
                block[np.flatnonzero(bits)], high = np.split(high, [popcount])
                blocks.append(block)
            symbols = np.concatenate(blocks)
        return self._tokens_by_symbol.take(symbols)

    def _trace(self, token: int) -> tuple[list[tuple[BitPlane, int]], range]:
        """Return the token's bit in each plane and the range its occurrences occupy after the final sort."""
        (matches,) = np.nonzero(self._tokens_by_symbol == token)
        if not len(matches):
            return [], range(0)
        path = list(
            zip(
                self._planes,
                map(int, f"{matches[0]:0{len(self._planes)}b}"),
                strict=True,
            )
        )
        interval = np.array([0, len(self)])
        for plane, bit in path:
            interval = plane.descend(interval, bit)
        return path, range(*interval)


def _plane_count(n_symbols: int) -> int:
    return max((n_symbols - 1).bit_length(), 1)


def _group_by_block(block_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct block id with the indices at which it occurs in ``block_ids``."""
    order = np.argsort(block_ids, kind="stable")
    for indices in np.split(order, np.flatnonzero(np.diff(block_ids[order])) + 1):
        if len(indices):
            yield int(block_ids[indices[0]]), indices
