"""Exact verification of near-duplicate candidates on their full shingle sets, in tasks of bounded size.

Returns only enough links to preserve the connected components, rather than all pairs in a group.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.components import local_components
from tillroll.llm.scratch import ScratchStore
from tillroll.llm.shingles import ShingleSimilarity, intersection_sizes
from tillroll.llm.tasks import Batches, map_batches, map_rows, rebatch_by_text_size
from tillroll.llm.words import SLICE_BYTES

# Approximate limits on the shingles and texts per block. A task compares two blocks at a time.
MAX_BLOCK_SHINGLES = 1 << 18
MAX_BLOCK_TEXTS = 512


def verify_candidate_links(
    small_groups: DataFrame,
    large_groups: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    scratch: ScratchStore,
) -> DataFrame:
    """Return ``(doc_id, other_id)`` edges with the same connected components as all links within the groups.

    Groups are ``(anchor, doc_id)`` rows, and ``texts(doc_id, n_shingles, text)`` contains their members.

    Large groups are first pruned in linear time. Members linked to the anchor are marked ``settled`` and
    need not be compared with each other, and members that share too few shingles with the rest of the group
    cannot be linked at all. Only the remaining members need a full pairwise comparison.
    """
    members = scratch.store(
        _compare_to_anchors(large_groups, texts, similarity, scratch)
    )
    candidates = _filter_candidates(members, similarity, scratch)
    small_group_members = small_groups.join(texts.drop("text"), "doc_id").withColumn(
        "settled", lit(False)
    )
    tiles = _assign_tiles(
        scratch.store(small_group_members.unionByName(candidates)), scratch
    )
    anchor_links = members.filter("settled").select(
        "doc_id", col("anchor").alias("other_id")
    )
    return anchor_links.unionByName(
        _find_links_in_tiles(tiles.join(texts, "doc_id"), similarity)
    )


def _compare_to_anchors(
    groups: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    scratch: ScratchStore,
) -> DataFrame:
    """Flag the members linked to their anchor, and count the shingles each may share with another member.

    Shingles found in the anchor are known to be shared, so only the few absent from it are aggregated.
    """

    def compute_shingles(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_text_size(batches, SLICE_BYTES):
            shingle_sets = similarity.shingle_sets(batch["text"].to_pylist())
            yield [
                batch["doc_id"],
                list(map(len, shingle_sets)),
                [shingles.view(np.int64) for shingles in shingle_sets],
            ]

    schema = "doc_id long, n_shingles long, shingles array<long>"
    doc_shingles = scratch.store(
        map_batches(texts.join(groups, "doc_id", "semi"), compute_shingles, schema)
    )
    anchor_shingles = doc_shingles.select(
        col("doc_id").alias("anchor"), col("shingles").alias("model")
    )
    size = col("n_shingles")
    member_keys = ["anchor", "doc_id"]
    compared = scratch.store(
        groups.join(doc_shingles, "doc_id")
        .join(
            scratch.store(
                anchor_shingles.join(groups.select("anchor").distinct(), "anchor")
            ),
            "anchor",
        )
        .withColumn("own", array_except("shingles", "model"))
        .withColumn(
            "settled", similarity.is_linked(size - F.size("own"), size, F.size("model"))
        )
        .drop("shingles", "model")
    )
    unshared_counts = (
        compared.select(*member_keys, explode("own").alias("shingle"))
        .groupBy("anchor", "shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy(*member_keys)
        .agg(count("*").alias("n_private"))
    )
    n_shared = (size - zeroifnull("n_private")).alias("n_shared")
    return compared.join(unshared_counts, member_keys, "left").select(
        *member_keys, size, "settled", n_shared
    )


def _filter_candidates(
    members: DataFrame, similarity: ShingleSimilarity, scratch: ScratchStore
) -> DataFrame:
    """Keep members whose upper-bound overlap with some member of their group meets the similarity threshold."""
    by_size = members.groupBy(
        col("anchor").alias("crowd"), col("n_shingles").alias("other_size")
    )
    max_shared_by_size = scratch.store(
        by_size.agg(F.max("n_shared").alias("other_shared"))
    )
    max_overlap = least("n_shared", "other_shared")
    could_link = similarity.is_linked(max_overlap, col("n_shingles"), col("other_size"))
    same_group = col("anchor") == col("crowd")
    return members.join(max_shared_by_size, same_group & could_link, "semi").drop(
        "n_shared"
    )


def _assign_tiles(members: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return ``(tile, doc_id)``, pairing each block of unsettled members with every block in its group."""

    def count_blocks(condition: Column) -> Column:
        load = greatest(
            col("n_shingles") / MAX_BLOCK_SHINGLES, lit(1 / MAX_BLOCK_TEXTS)
        )
        return ceil(F.sum(when(condition, least(load, lit(1))).otherwise(0)))

    settled = col("settled")
    block = col("block")
    other_block = col("other")
    block_counts = members.groupBy("anchor").agg(
        count_blocks(~settled).alias("n_open"), count_blocks(settled).alias("n_settled")
    )
    n_open = col("n_open")
    n_settled = col("n_settled")
    doc_hash = xxhash64("doc_id")
    block_id = when(settled, n_open + pmod(doc_hash, n_settled)).otherwise(
        pmod(doc_hash, n_open)
    )
    n_paired_blocks = when(settled, n_open).otherwise(n_open + n_settled)
    return (
        members.join(scratch.store(block_counts.filter(n_open > 0)), "anchor")
        .withColumn("block", block_id)
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        # All texts in a tile are compared, so a block is paired with itself only in a single-block group.
        .filter((other_block != block) | (n_open + n_settled == 1))
        .select(
            xxhash64(
                "anchor", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            "doc_id",
        )
    )


def _find_links_in_tiles(tiles: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    def find_links(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, tile_rows in groupby(rows, itemgetter(0)):
            _, doc_ids, texts = zip(*tile_rows, strict=True)
            shingle_sets = similarity.shingle_sets(texts)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            labels = local_components(
                similarity.is_linked(
                    intersection_sizes(shingle_sets), sizes, sizes[:, None]
                )
            )
            yield from (
                (doc_ids[i], doc_ids[label])
                for i, label in enumerate(labels)
                if i != label
            )

    by_tile = tiles.select("tile", "doc_id", "text").repartition("tile")
    return map_rows(
        by_tile.sortWithinPartitions("tile", "doc_id"),
        find_links,
        "doc_id long, other_id long",
    )
