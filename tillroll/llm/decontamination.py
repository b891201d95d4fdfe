"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

A document overlaps a benchmark item if ``window`` consecutive words align with the item's, up to a few
substitutions. A seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The
masks are chosen so that at least one seed avoids every substitution, wherever they fall (Kucherov, Noé and
Roytberg, 2005), so no overlap is missed. Candidates are found by joining on the seed hash, then verified by
comparing the surrounding words.

The corpus is scanned once and no text is shuffled: a Bloom filter of the benchmark's seeds drops nearly all
non-matching seeds map-side, and the remaining seeds carry only a few words of context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    least,
    length,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    when,
)

from tillroll.llm.expressions import evaluate_once, sanitize_text
from tillroll.llm.joins import broadcast_if_small
from tillroll.llm.tasks import Batches, map_batches, rebatch_by_text_size
from tillroll.llm.words import (
    SLICE_BYTES,
    Words,
    folded_alphabet,
    split_words,
    window_hashes,
)
from tillroll.operators.frames import null_safe_join
from tillroll.session import checkpoint_to_shared_dir

# The Bloom filter has one 64-bit cell per seed, clamped to these powers of two (64 MiB at most). A larger
# benchmark only raises the false positive rate, so more seeds reach the join.
FILTER_CELL_BITS = (16, 23)

_BLOOM_BIT_SHIFTS = (0, 6, 12)
_SEEDS_SCHEMA = "id long, n_words int, seed long, words array<int>, starts array<int>, ends array<int>"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks guaranteed to detect every such overlap."""

    masks: tuple[str, ...] = ("11110011", "11010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        if any(
            len(mask) != self.span or mask[0] + mask[-1] != "11" for mask in self.masks
        ):
            raise ValueError("masks must be equally long, and start and end with 1")
        if self.span + 2 * self.margin > 62:
            raise ValueError("the window is too long for these masks")
        for substituted in map(
            set, combinations(range(self.window), self.substitutions)
        ):
            placements = (
                {pos + k for k in offsets}
                for offsets in self.offsets
                for pos in range(self.margin + 1)
            )
            if not any(map(substituted.isdisjoint, placements)):
                raise ValueError(
                    f"the masks would miss substitutions at {sorted(substituted)}"
                )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """Maximum number of words by which a window can extend past a seed it contains."""
        return self.window - self.span

    @property
    def offsets(self) -> list[list[int]]:
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]


def find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the spans where ``docs(doc_id, text)`` overlap ``benchmark(item_id, text)``.

    Each row is ``(doc_id, item_id, start, end)``, with zero-based character offsets and an exclusive ``end``.
    Words are case-insensitive runs of letters and digits, so whitespace and punctuation do not affect
    matching. An item too short to allow substitutions must match in full, and one shorter than a mask never
    matches, as a hit would be indistinguishable from chance. Null texts never match, and long texts are not
    truncated. Rows with the same id, including null, are reported together. Other columns are ignored, and
    the result is empty if either input is empty.
    """
    item_seeds = _extract_seeds(
        benchmark.select("item_id", sanitize_text().alias("text")), seeds
    )
    # Replace the 0 padding beyond an item's bounds with null so that it cannot match a document's padding.
    words = transform("words", lambda word: when(word != 0, word)).alias("item_words")
    min_matches = least("n_words", lit(seeds.window - seeds.substitutions)).alias(
        "needed"
    )
    items = checkpoint_to_shared_dir(
        item_seeds.select(
            "seed", col("id").alias("item_id"), words, min_matches
        ).distinct()
    )

    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    doc_seeds = _extract_seeds(
        docs.select("doc_id", sanitize_text().alias("text")), seeds, bloom_filter
    )
    items = broadcast_if_small(
        items, row_bytes=64 + 4 * (seeds.span + 2 * seeds.margin)
    )
    hits = doc_seeds.withColumnRenamed("id", "doc_id").join(items, "seed")
    return _merge_spans(_verify_hits(hits, seeds))


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, first_item_id, longest_span)`` for each row of ``docs``.

    See ``find_contaminated_spans`` for the matching rules.
    """
    spans_by_doc = find_contaminated_spans(docs, benchmark, seeds).groupBy("doc_id")
    span_stats = spans_by_doc.agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.min("item_id").alias("first_item_id"),
        F.max(col("end") - col("start")).cast("long").alias("longest_span"),
    )
    report = null_safe_join(docs.select("doc_id"), span_stats, ["doc_id"], "left")
    contaminated = isnotnull("n_items").alias("contaminated")
    return report.select("doc_id", contaminated, *span_stats.columns[1:]).fillna(
        0, ["n_items", "longest_span"]
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the rows of ``docs`` whose id has no contaminated spans, preserving all columns."""
    contaminated_ids = checkpoint_to_shared_dir(
        find_contaminated_spans(docs, benchmark, seeds).select("doc_id").distinct()
    )
    contaminated_ids = broadcast_if_small(contaminated_ids, row_bytes=32)
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def _extract_seeds(
    texts: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Return the seeds of ``texts(id, text)`` that pass the optional Bloom filter, with their context words."""

    def generate_seeds(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            words = split_words(batch["text"].to_pylist(), folded_alphabet("LMN"))
            for offsets in seeds.offsets:
                hashes = window_hashes(words.hashes, offsets)
                positions = (
                    np.arange(len(hashes))
                    if bloom_filter is None
                    else _probe_bloom_filter(hashes, bloom_filter.value)
                )
                rows = words.bounds.searchsorted(positions, "right") - 1
                within_text = positions + seeds.span <= words.bounds[rows + 1]
                positions = positions[within_text]
                rows = rows[within_text]
                if len(positions):
                    context_positions = positions[:, None] + np.arange(
                        -seeds.margin, seeds.span + seeds.margin
                    )
                    seed_columns = [
                        batch[0].take(rows),
                        np.diff(words.bounds)[rows],
                        hashes[positions].view(np.int64),
                    ]
                    yield [
                        *seed_columns,
                        *_extract_context(words, rows[:, None], context_positions),
                    ]

    return map_batches(texts, generate_seeds, _SEEDS_SCHEMA)


def _extract_context(
    words: Words, rows: np.ndarray, positions: np.ndarray
) -> list[pa.Array]:
    """Return the hashes, start offsets and end offsets of the words at ``positions``.

    Hash 0 is reserved for positions outside the row's text.
    """
    clipped = np.clip(positions, words.bounds[rows], words.bounds[rows + 1] - 1)
    hashes = np.where(clipped == positions, words.hashes[clipped] | np.uint64(1), 0)
    text_starts = words.text_starts[rows]
    columns = (
        hashes,
        words.starts[clipped] - text_starts,
        words.ends[clipped] - text_starts,
    )
    list_offsets = np.arange(0, positions.size + 1, positions.shape[1], dtype=np.int32)
    return [
        pa.ListArray.from_arrays(list_offsets, column.astype(np.int32).ravel())
        for column in columns
    ]


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the benchmark's seeds.

    A seed's high bits select a cell, and each of its three lowest 6-bit groups sets one bit in that cell.
    """
    cell_bits = int(np.clip(item_seeds.count().bit_length(), *FILTER_CELL_BITS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, seed >> {shift} & 63)" for shift in _BLOOM_BIT_SHIFTS
        )
    )
    nonzero_cells = (
        item_seeds.groupBy(shiftrightunsigned("seed", 64 - cell_bits))
        .agg(bit_or(bitmask))
        .toArrow()
    )
    cells = np.zeros(1 << cell_bits, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter may contain."""
    probed_cells = cells.take((hashes >> (65 - len(cells).bit_length())).view(np.int64))
    bitmasks = reduce(or_, [1 << (hashes >> shift & 63) for shift in _BLOOM_BIT_SHIFTS])
    return np.flatnonzero(probed_cells & bitmasks == bitmasks)


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep hits in a window with enough matching words, and return the span from first to last match."""
    positions = range(seeds.span + 2 * seeds.margin)
    bit_exprs = [
        f"shiftleft(bigint(get(words, {pos}) <=> get(item_words, {pos})), {pos})"
        for pos in positions
    ]
    equal_bits = expr(" | ".join(bit_exprs))
    equal = col("equal")
    windows = [
        equal.bitwiseAND(((1 << seeds.window) - 1) << pos)
        for pos in range(seeds.margin + 1)
    ]
    matching_windows = [
        when(bit_count(window) >= col("needed"), window).otherwise(0)
        for window in windows
    ]
    matched = col("matched")
    first = bit_count(matched.bitwiseXOR(matched - 1)) - 1
    last = length(F.bin(matched)) - 1
    return (
        hits.select("*", evaluate_once(equal=equal_bits))
        .withColumn(
            "matched", reduce(lambda acc, x: acc.bitwiseOR(x), matching_windows)
        )
        .filter(matched != 0)
        .select(
            "doc_id",
            "item_id",
            col("starts")[first].alias("start"),
            col("ends")[last].alias("end"),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("doc_id", "item_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("is_new", col("start") > prev_max_end)
        .withColumn("run", count_if("is_new").over(span_window))
        .groupBy("doc_id", "item_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )
