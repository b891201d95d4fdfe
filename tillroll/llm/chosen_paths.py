"""Candidate generation for set similarity joins using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each tree node picks a few MinHash sketch positions and routes each of its sets to one child per position,
keyed by the set's token there. Two sets share a child with probability equal to their similarity, so similar
sets stay together while dissimilar ones separate quickly. Splitting stops in two cases. A *small* node is
compared pairwise. A *dense* node has such high mean similarity that its children combined would be no
smaller, so further splitting would only duplicate its sets. In all other nodes, a set's expected number of
neighbours at least halves, so the depth is logarithmic in the number of sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from math import ceil, comb, log
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_get,
    col,
    concat,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    size,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillroll.llm.components import local_components
from tillroll.llm.expressions import let
from tillroll.llm.scratch import ScratchStore
from tillroll.llm.shingles import SKETCH_TOKENS, TOKEN_TYPE
from tillroll.llm.tasks import map_rows
from tillroll.operators.frames import union_by_name

# Maximum node size for pairwise sketch comparison within a task. The limit is much lower for dense nodes,
# since most of their pairs would go on to the exact comparison; above it they form dense groups.
MAX_SMALL_NODE_SIZE = 1024
MAX_SMALL_DENSE_NODE_SIZE = 128
# Expected children per node shared by a pair at the threshold. Above 1, recall does not decay to 0 with depth.
_EXPECTED_SHARED_CHILDREN = 1.5


@dataclass(frozen=True)
class Forest:
    trees: int
    branches: int
    min_agreement: int
    """Minimum number of matching sketch tokens for a pair to qualify for exact comparison."""

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> "Forest":
        """Size a forest to find a pair at the similarity threshold with probability ``recall``.

        More similar pairs are found with higher probability. The false-negative budget is split evenly
        between the trees and the sketch comparison.
        """
        if not 0 < recall < 1:
            raise ValueError("recall must lie strictly between 0 and 1")
        miss_budget = (1 - recall) / 2
        branches = ceil(_EXPECTED_SHARED_CHILDREN / threshold)
        tree_miss_prob = 0.0
        for _ in range(SKETCH_TOKENS):
            tree_miss_prob = (1 - threshold + threshold * tree_miss_prob) ** branches
        trees = ceil(log(miss_budget) / log(max(tree_miss_prob, miss_budget)))
        agreement_pmf = (
            comb(SKETCH_TOKENS, k)
            * threshold**k
            * (1 - threshold) ** (SKETCH_TOKENS - k)
            for k in range(SKETCH_TOKENS)
        )
        return cls(
            trees,
            branches,
            sum(
                cumulative_prob <= miss_budget
                for cumulative_prob in accumulate(agreement_pmf)
            ),
        )


def find_candidate_groups(
    sketches_df: DataFrame, forest: Forest, scratch: ScratchStore
) -> tuple[DataFrame, DataFrame]:
    """Return the small and dense groups in ``sketches_df(doc_id, tokens, signs)``, each as ``(anchor, doc_id)``.

    A group is identified by one of its members, the anchor. Different trees mostly find the same groups, so
    groups with the same anchor are merged to reduce how often a document is fetched and compared.
    """
    is_dense = (col("similarity") * forest.branches >= 1) & (
        col("size") > MAX_SMALL_DENSE_NODE_SIZE
    )
    is_small = ~is_dense & (col("size") <= MAX_SMALL_NODE_SIZE)
    should_split = ~is_dense & ~is_small
    root_cols = {name: lit(0).cast("long") for name in ("node", "used_places")}
    root_positions = lit(
        list(range(min(forest.trees * forest.branches, SKETCH_TOKENS)))
    )
    # Most sets land in singleton nodes after the first split, so drop the sketches before the shuffle.
    assignments_df = _expand_child_nodes(
        sketches_df.withColumns(root_cols), root_positions
    ).drop("tokens", "signs")
    shared_nodes_df = scratch.store(
        assignments_df.groupBy("node").count().filter("count > 1").select("node")
    )
    members_df = scratch.store(
        assignments_df.join(shared_nodes_df, "node").join(sketches_df, "doc_id")
    )

    level_dfs = []
    while True:
        nodes_df = scratch.store(_summarize_nodes(members_df).filter("size > 1"))
        level_dfs.append(scratch.store(members_df.join(nodes_df, "node")))
        if not nodes_df.filter(should_split).count():
            break
        members_df = _expand_child_nodes(
            level_dfs[-1].filter(should_split), _choose_split_positions(forest.branches)
        )

    all_members_df = union_by_name(level_dfs)
    small_groups_df = scratch.store(
        _build_small_groups(all_members_df.filter(is_small), forest.min_agreement)
    )
    return small_groups_df, scratch.store(
        _build_dense_groups(all_members_df.filter(is_dense), scratch)
    )


def _summarize_nodes(members_df: DataFrame) -> DataFrame:
    """Compute each node's ``size``, mean pairwise ``similarity`` and ``consensus`` (majority sign bits).

    At each position, the squared mean sign estimates the probability that two sets agree (Alon, Matias and
    Szegedy, 1996). This only needs sums, which Spark partially aggregates before the shuffle at any node size.
    """
    bit_counts = expr(
        f"array({', '.join(f'sum(getbit(signs, {position}))' for position in range(SKETCH_TOKENS))})"
    )
    mean_signs = transform("ones", lambda count: 2 * count / col("size") - 1)
    sum_of_squares = aggregate(
        mean_signs, lit(0.0), lambda acc, mean: acc + mean * mean
    )
    return (
        members_df.groupBy("node")
        .agg(F.count("*").alias("size"), bit_counts.alias("ones"))
        .select(
            "node",
            "size",
            (sum_of_squares / SKETCH_TOKENS).alias("similarity"),
            expr(
                "aggregate(reverse(ones), 0L, (bits, n) -> bits << 1 | int(2 * n > size)) AS consensus"
            ),
        )
    )


def _choose_split_positions(branches: int) -> Column:
    """Select sketch positions by node hash, excluding used positions, on which the node's sets already agree."""
    unused_positions = F.filter(
        lit(list(range(SKETCH_TOKENS))),
        lambda position: bit_get("used_places", position) == 0,
    )

    def select_positions(positions: Column) -> Column:
        return F.slice(
            concat(positions, positions),
            pmod("node", size(positions)).cast("int") + 1,
            branches,
        )

    return let(unused_positions, select_positions)


def _expand_child_nodes(frontier_df: DataFrame, positions: Column) -> DataFrame:
    token = substring(
        "tokens", col("place") * TOKEN_TYPE.itemsize + 1, TOKEN_TYPE.itemsize
    )
    return frontier_df.withColumn("place", explode(positions)).select(
        "doc_id",
        xxhash64("node", "place", token).alias("node"),
        expr("used_places | shiftleft(1L, place)").alias("used_places"),
        "tokens",
        "signs",
    )


def _build_small_groups(members_df: DataFrame, min_agreement: int) -> DataFrame:
    """Compare sketches pairwise within each node, and group candidate matches into connected components."""

    def compare_sketches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, node_rows in groupby(rows, itemgetter(0)):
            _, doc_ids, sketches = zip(*node_rows, strict=True)
            tokens = np.frombuffer(b"".join(sketches), TOKEN_TYPE).reshape(
                len(doc_ids), SKETCH_TOKENS
            )
            match_counts = (tokens[:, None] == tokens).sum(axis=2, dtype=np.uint8)
            labels = local_components(match_counts >= min_agreement)
            for member_idx in np.flatnonzero(np.bincount(labels)[labels] > 1):
                yield doc_ids[labels[member_idx]], doc_ids[member_idx]

    partitioned_df = members_df.select("node", "doc_id", "tokens").repartition("node")
    groups_df = map_rows(
        partitioned_df.sortWithinPartitions("node", "doc_id"),
        compare_sketches,
        "anchor long, doc_id long",
    )
    return groups_df.distinct()


def _build_dense_groups(members_df: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Merge dense nodes that share a consensus, using the member closest to that consensus as the anchor."""
    hamming_distance = bit_count(col("signs").bitwiseXOR(col("consensus")))
    closest_doc_id = min_by("doc_id", struct(hamming_distance, "doc_id")).alias(
        "anchor"
    )
    anchors_df = scratch.store(members_df.groupBy("consensus").agg(closest_doc_id))
    return (
        members_df.join(anchors_df, "consensus").select("anchor", "doc_id").distinct()
    )
