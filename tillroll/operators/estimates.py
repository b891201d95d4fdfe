"""Approximate aggregations with known error bounds, built on fixed-size, mergeable sketches."""

from collections.abc import Sequence
from itertools import accumulate
from math import exp, factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile,
    percentile_approx,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tillroll.functions.money import safe_divide
from tillroll.functions.tags import traffic_source
from tillroll.operators.cohorts import COHORT_CELL_KEY
from tillroll.operators.customers import add_cohort_index
from tillroll.operators.frames import null_safe_join
from tillroll.session import checkpoint_to_shared_dir

# 2^14 HyperLogLog registers give a standard error of 0.8% and are nearly exact at low cardinality.
HLL_PRECISION = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# At most one in this many infrequent values shares a frequent bucket and becomes a false candidate.
BUCKETS_PER_HEAVY_HITTER = 100


def approx_cohort_activity(delivered_orders: DataFrame) -> DataFrame:
    """Approximate ``cohort_activity`` with HLL sketches to avoid shuffling each cell's customer IDs."""
    active_customers = hll_sketch_estimate(hll_sketch_agg("customer_id", HLL_PRECISION))
    cells = add_cohort_index(
        delivered_orders.dropna(subset=["signup_date", "order_date"])
    ).groupBy(*COHORT_CELL_KEY)
    return cells.agg(
        F.count("*").alias("order_rows"), active_customers.alias("active_customers")
    )


def approx_quartile_edges(
    metrics: DataFrame, metric_cols: Sequence[str] = ("Recency", "Monetary")
) -> DataFrame:
    """Approximate the three quartile boundaries of each metric in a single pass, without sorting."""

    def summarise_metric(name: str) -> Column:
        edges = percentile_approx(
            col(name).cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY
        )
        return struct(
            lit(name).alias("metric"),
            F.count(name).alias("customers"),
            edges.alias("edges"),
        )

    return (
        metrics.agg(array(*map(summarise_metric, metric_cols)).alias("summaries"))
        .select(inline("summaries"))
        .withColumn("quartile", explode(lit([1, 2, 3])))
        .select(
            "metric",
            "quartile",
            "customers",
            element_at("edges", col("quartile")).alias("edge"),
        )
    )


def approx_source_reach(sessions: DataFrame, window_days: int = 30) -> DataFrame:
    """Count sessions and approximate distinct customers per source over a trailing window.

    Returns one row per source and day with sessions. The input is scanned once to build daily HLL sketches,
    which are then merged over the window.
    """
    daily_sketches = (
        sessions.dropna(subset=["customer_id", "session_date"])
        .groupBy(traffic_source(), "session_date")
        .agg(
            F.count("*").alias("sessions"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("sketch"),
        )
    )
    source_window = Window.partitionBy("utm_source").orderBy(unix_date("session_date"))
    trailing_window = source_window.rangeBetween(1 - window_days, 0)
    return daily_sketches.select(
        "utm_source",
        "session_date",
        F.sum("sessions").over(trailing_window).alias(f"sessions_{window_days}d"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            f"customers_{window_days}d"
        ),
    )


def heavy_hitters(
    sessions: DataFrame,
    dimensions: Sequence[str] = ("customer_id", "utm_campaign"),
    inverse_support: int = 100,
) -> DataFrame:
    """Return the dimension values that occur in at least ``1 / inverse_support`` of all sessions.

    The first pass counts rows per hash bucket. A heavy hitter can only be in a bucket that also meets the
    threshold, and at most ``inverse_support`` buckets do. The second pass counts only the values in those
    buckets, so the counts are exact and the long tail is never shuffled.
    """

    def hash_bucket(name: str) -> Column:
        return when(
            isnotnull(name),
            pmod(xxhash64(name), BUCKETS_PER_HEAVY_HITTER * inverse_support),
        )

    heavy_buckets = _filter_heavy_hitters(
        sessions.select(*[hash_bucket(name).alias(name) for name in dimensions]),
        inverse_support,
    ).collect()
    candidate_cols = [
        when(
            hash_bucket(name).isin(
                [row.value for row in heavy_buckets if row.dimension == name]
            ),
            col(name),
        )
        .cast("string")
        .alias(name)
        for name in dimensions
    ]
    return _filter_heavy_hitters(sessions.select(*candidate_cols), inverse_support)


def bootstrap_mean_intervals(
    df: DataFrame,
    by: str,
    amount_col: str,
    unit_col: str,
    confidence: float = 0.95,
    min_rows: int = 30,
    num_replicates: int = 1_000,
    num_buckets: int = 1_024,
) -> DataFrame:
    """Compute each group's exact mean and a percentile bootstrap confidence interval.

    The interval is null for groups with fewer than ``min_rows`` rows.

    Rows are hashed into buckets by ``unit_col``, and whole buckets are resampled with Poisson weights. Random
    bucketing preserves the sampling variance, so the interval is equivalent to a row-level bootstrap while
    the resampling cost is independent of the input size. The weights are also derived from hashes, which
    makes the result deterministic.
    """
    bucket_totals = checkpoint_to_shared_dir(
        df.groupBy(
            by,
            pmod(xxhash64(col(unit_col).cast("string")), num_buckets).alias("bucket"),
        ).agg(
            F.count("*").alias("rows"),
            F.round(F.sum(amount_col) * 100).cast("long").alias("cents"),
        )
    )

    def weighted_mean(weight: Column) -> Column:
        return safe_divide(
            F.sum(weight * col("cents")), F.sum(weight * col("rows")) * 100
        )

    tail_prob = (1 - confidence) / 2
    intervals = (
        bucket_totals.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "bucket"
        )
        .withColumn("replicate", explode(sequence(lit(1), lit(num_replicates))))
        .withColumn(
            "draw",
            shiftrightunsigned(xxhash64("bucket", "replicate"), 11) / float(2**53),
        )
        .withColumn("weight", _poisson_inverse_cdf(col("draw")))
        .groupBy(by, "replicate")
        .agg(weighted_mean(col("weight")).alias("mean"))
        .groupBy(by)
        .agg(
            percentile("mean", tail_prob).alias("ci_low"),
            percentile("mean", 1 - tail_prob).alias("ci_high"),
        )
    )
    means = bucket_totals.groupBy(by).agg(
        F.sum("rows").alias("rows"), weighted_mean(lit(1)).alias("mean_value")
    )
    has_min_rows = col("rows") >= min_rows
    return null_safe_join(means, intervals, [by]).withColumns(
        {bound: when(has_min_rows, col(bound)) for bound in ("ci_low", "ci_high")}
    )


def _filter_heavy_hitters(df: DataFrame, inverse_support: int) -> DataFrame:
    """Return each column's non-null values that occur in at least ``1 / inverse_support`` of the rows."""
    by_value = df.unpivot([], df.columns, "dimension", "value").groupBy(
        "dimension", "value"
    )
    value_counts = checkpoint_to_shared_dir(
        by_value.agg(F.count("*").alias("sessions"))
    )
    unpivoted_row_count = value_counts.agg(F.sum("sessions")).scalar()
    is_heavy_hitter = (
        col("sessions") * inverse_support * len(df.columns) >= unpivoted_row_count
    )
    return value_counts.filter(isnotnull("value") & is_heavy_hitter)


def _poisson_inverse_cdf(quantile: Column) -> Column:
    """Evaluate the Poisson(1) inverse CDF, capped at 12. Larger counts have a probability below 1e-10."""
    cdf_values = accumulate(exp(-1) / factorial(count) for count in range(12))
    return coalesce(
        *[when(quantile < cdf, count) for count, cdf in enumerate(cdf_values)], lit(12)
    )
