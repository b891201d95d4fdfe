"""Distributed prefix sums that scale to arbitrarily large tables and groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from tillroll.llm.scratch import ScratchStore
from tillroll.operators.frames import null_safe_join


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Sequence[str],
    scratch: ScratchStore,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``value_col``, ordered by ``order_by`` within each ``by`` group.

    Range partitioning spreads large groups across partitions. Each partition is summed independently, and
    only the partition totals are combined in one task. ``df`` is scanned twice, so materialize it first.
    """
    # Range boundaries are sampled, so materialize the result to give both consumers the same partitioning.
    partitioned = scratch.store(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*by).orderBy("_range").rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*by, "_range").orderBy(*order_by).rowsBetween(*frame_bounds)
    )
    offsets = (
        partitioned.groupBy(*by, "_range")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *by,
            "_range",
            zeroifnull(F.sum("_total").over(preceding_partitions)).alias("_offset")
        )
    )
    local_sums = partitioned.withColumn(
        output_col, zeroifnull(F.sum(value_col).over(preceding_rows))
    )
    return (
        null_safe_join(local_sums, offsets, [*by, "_range"])
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop("_range", "_offset")
    )
