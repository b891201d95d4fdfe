"""Connected components: distributed for graphs of any size, and in-memory for small graphs within a task."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from tillroll.llm.scratch import ScratchStore


def connected_components(links_df: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return ``(doc_id, component_id)`` for each node of ``links_df(doc_id, other_id)`` connected to a smaller ID.

    In each iteration, a node takes its smallest neighbour as its parent, shortcuts to its grandparent, and
    moves its other edges to its parent (Liu and Tarjan, 2019). The edge count never grows, and path lengths
    halve.
    """
    edges_df = scratch.store(
        links_df.select(*_orient_edge(col("doc_id"), col("other_id"))).distinct()
    )
    while True:
        edges_df = edges_df.filter(col("node") != col("target"))
        parents_df = scratch.store(
            edges_df.groupBy("node").agg(F.min("target").alias("parent"))
        )
        is_parent_edge = col("target") == col("parent")
        source = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges_df = scratch.store(
            edges_df.join(parents_df, "node")
            .join(parents_df.toDF("target", "beyond"), "target", "left")
            .select(
                *_orient_edge(source, coalesce("beyond", "target")),
                (~is_parent_edge | isnotnull("beyond")).alias("moved"),
            )
        )
        if not edges_df.filter("moved").count():
            return parents_df.toDF("doc_id", "component_id")


def local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component.

    ``adjacency`` must be a symmetric boolean matrix with a true diagonal.
    """
    labels = adjacency.argmax(axis=1)
    while labels.any():
        min_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(min_labels, labels):
            break
        labels = min_labels[min_labels]
    return labels


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [greatest(src, dst).alias("node"), least(src, dst).alias("target")]
