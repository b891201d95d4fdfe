"""Exact ranks, quantiles and medians, computed without moving a whole table or group into one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    left,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    struct,
    when,
)

from tillroll.functions import ColumnOrName
from tillroll.operators.frames import null_safe_join
from tillroll.session import checkpoint_to_shared_dir, create_literal_df

# Each numeric bucket is about 1% wide, so it holds few distinct values when the unit is cents or days.
_BUCKETS_PER_LOG_UNIT = 100
# Tie-break strings are bucketed by a prefix of this length, which gives 10,000 buckets for numeric ids.
_BUCKET_PREFIX_LENGTH = 4


class TieBreaker(NamedTuple):
    """Break ties on ``measure`` using the unique column ``by``, compared as a string."""

    measure: str
    by: str
    shared_characters: int = 0
    """Length of the common prefix of the ``by`` values. Only used to speed up finding the quantile edges."""


def ordinal_rank(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "rank",
    count_name: str | None = None,
    is_ballast: Column | None = None,
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must define a total order with no ties.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the row counts of
    the preceding partitions. If set, ``count_name`` adds a column with the total row count. Rows matching
    ``is_ballast`` only influence the range boundaries and are dropped before numbering.
    """
    # Range boundaries are sampled, so checkpoint to give every downstream read the same partitioning.
    sorted_df = checkpoint_to_shared_dir(
        df.orderBy(*order_by)
        .withColumn("_range", spark_partition_id())
        .filter(lit(True) if is_ballast is None else ~is_ballast)
        .withColumn("_serial", monotonically_increasing_id())
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    offsets, total_rows = [], 0
    for partition_id, row_count, min_row_id in sorted(partition_stats):
        offsets.append((partition_id, total_rows + 1 - min_row_id))
        total_rows += row_count
    offsets_df = create_literal_df(df.sparkSession, offsets, "_range int, _shift long")
    return sorted_df.join(broadcast(offsets_df), "_range").select(
        *df.columns,
        (col("_serial") + col("_shift")).alias(output_col),
        *([lit(total_rows).cast("long").alias(count_name)] if count_name else []),
    )


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    positions: Mapping[str, Callable[[Column], Column]],
    weight: str | None = None,
    band: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return the values at the given positions in each group's sorted, non-null values.

    ``positions`` maps each output column to a function from the group size to a zero-based index. Each row
    counts ``weight`` times. A coarse histogram identifies the buckets containing those indices, and only the
    distinct values in those buckets are sorted. Non-numeric values need a custom bucketing function,
    ``band``, which must preserve their sort order.
    """
    value_counts = (
        df.filter(isnotnull(value))
        .groupBy(*group_cols, col(value).alias("value"))
        .agg((F.sum(weight) if weight else count("*")).alias("rows"))
        .withColumn("band", (band or _numeric_bucket)(col("value")))
    )

    window = Window.partitionBy(*group_cols)
    indices = {name: index_fn(col("size")) for name, index_fn in positions.items()}
    contains_index = reduce(
        or_, [(col("start") <= i) & (i < col("end")) for i in indices.values()]
    )
    target_buckets = (
        value_counts.groupBy(*group_cols, "band")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                "end": F.sum("rows").over(window.orderBy("band")),
                "size": F.sum("rows").over(window),
            }
        )
        .withColumn("start", col("end") - col("rows"))
        .filter(contains_index)
        .select(*group_cols, "band", "start", "size")
    )

    bucket_window = Window.partitionBy(*group_cols, "band").orderBy("value")
    return (
        null_safe_join(value_counts, target_buckets, [*group_cols, "band"])
        .withColumn("end", col("start") + F.sum("rows").over(bucket_window))
        .groupBy(*group_cols)
        .agg(
            *[
                F.min(when(i < col("end"), col("value"))).alias(name)
                for name, i in indices.items()
            ]
        )
    )


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return the exact median per group, averaging the two middle values. All-null groups are omitted."""
    positions = {
        "low": lambda size: floor((size - 1) / 2),
        "high": lambda size: floor(size / 2),
    }
    middle_df = order_statistics(df, group_cols, value, positions, weight)
    return middle_df.select(
        *group_cols, ((col("low") + col("high")).cast("double") / 2).alias(output_col)
    )


def quantile_scores(
    df: DataFrame,
    score_cols: Mapping[str, str],
    bins: int = 4,
    strict: bool = False,
    ties: TieBreaker | None = None,
) -> DataFrame:
    """Add quantile bin numbers from 1 to ``bins``. ``score_cols`` maps output columns to input columns.

    A value's bin is 1 plus the number of linearly interpolated quantile edges strictly below it, so equal
    values share a bin and nulls stay null. Duplicate edges leave some bins empty, or raise an error if
    ``strict`` is set. The measure named by ``ties`` is binned by its unique rank, without computing row ranks.
    ``df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    measures = list(dict.fromkeys(score_cols.values()))
    tied_measures = [name for name in measures if not ties or name != ties.measure]
    if strict and tied_measures:
        _require_distinct_edges(
            df.unpivot([], tied_measures, "measure", "amount"), bins
        )

    def sort_key(measure: str) -> Column:
        label = lit("") if measure in tied_measures else col(ties.by).cast("string")
        return when(
            isnotnull(measure),
            struct(col(measure).alias("amount"), label.alias("label")),
        )

    def bucket_key(key: Column) -> Column:
        prefix = left(
            key["label"],
            lit(ties.shared_characters + _BUCKET_PREFIX_LENGTH if ties else 0),
        )
        exact = when(~col("measure").isin(tied_measures), key["amount"])
        return struct(
            _numeric_bucket(key["amount"]).alias("near"),
            exact.alias("exact"),
            prefix.alias("start"),
        )

    # Use the nearest value at or below each edge as the cutoff. It splits the rows exactly as the
    # interpolated edge would, and avoids arithmetic on the values.
    positions = {
        f"below_{k}": lambda size, k=k: floor((size - 1) * k / bins)
        for k in range(1, bins)
    }
    keys_df = df.unpivot(
        [], [sort_key(name).alias(name) for name in measures], "measure", "key"
    )
    cutoffs_df = order_statistics(
        keys_df, ["measure"], "key", positions, band=bucket_key
    )
    cutoffs = {measure: values for measure, *values in cutoffs_df.collect()}

    def score(measure: str) -> Column:
        amount = sort_key(measure)["amount"]
        label = sort_key(measure)["label"]
        above = [
            (amount > cut) | ((amount == cut) & (label > tie_key))
            for cut, tie_key in cutoffs.get(measure, [])
        ]
        return sum(
            (is_above.cast("int") for is_above in above), when(isnotnull(measure), 1)
        )

    return df.withColumns(
        {name: score(measure) for name, measure in score_cols.items()}
    )


def _numeric_bucket(value: Column) -> Column:
    number = value.cast("double")
    return coalesce(
        floor(signum(number) * log1p(F.abs(number)) * _BUCKETS_PER_LOG_UNIT), lit(0)
    )


def _require_distinct_edges(measures_df: DataFrame, bins: int) -> None:
    """Raise ``ValueError`` if any measure has duplicate quantile edges.

    Adjacent edges are equal when one value spans from the floor of the first edge's index to the ceiling of
    the second's.
    """
    positions = {}
    for k in range(bins):
        positions[f"from_{k}"] = lambda size, k=k: floor((size - 1) * k / bins)
        positions[f"to_{k}"] = lambda size, k=k: ceil((size - 1) * (k + 1) / bins)
    has_duplicate_edges = reduce(
        or_, [col(f"from_{k}") == col(f"to_{k}") for k in range(bins)]
    )
    invalid_row = (
        order_statistics(measures_df, ["measure"], "amount", positions)
        .filter(has_duplicate_edges)
        .first()
    )
    if invalid_row:
        raise ValueError(f"quantile edges of {invalid_row.measure} coincide")
