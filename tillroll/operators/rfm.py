"""Recency, frequency and monetary (RFM) segmentation of buyers.

``delivered`` is the output of ``delivered_order_values``.
"""

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    isnotnull,
    lit,
    when,
)

from tillroll.functions.calendar import days_between
from tillroll.functions.money import safe_divide
from tillroll.operators.customers import select_purchase_columns
from tillroll.operators.frames import null_safe_join, max_date_literal
from tillroll.operators.ranking import (
    TieBreaker,
    exact_median,
    ordinal_rank,
    quantile_scores,
)
from tillroll.rules import CLICK, FOUR_SEGMENT_RULES, OPEN, SegmentRule
from tillroll.session import checkpoint_to_shared_dir, run_concurrently

METRIC_COLUMNS = ("Recency", "Frequency", "Monetary")
SCORE_COLUMNS = ("R_Score", "F_Score", "M_Score")
SEGMENT_COLUMN = "Customer_Segment"
NON_BUYER_SEGMENT = "Not yet a buyer"

# Number of ids sampled to detect a common prefix, as in "customer-000123".
_ID_SAMPLE_SIZE = 100


def purchase_history(delivered: DataFrame) -> DataFrame:
    """Aggregate orders per buyer. Duplicate order rows count toward ``Monetary`` but not ``Frequency``."""
    return delivered.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count_distinct("order_id").alias("Frequency"),
        F.sum("total_ht_eur").alias("Monetary"),
    )


def rfm_metrics(
    delivered: DataFrame, columns: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """Compute each buyer's days since last order, distinct order count and net spend.

    Recency is relative to the snapshot date, the day after the latest order overall, so it is at least 1. It
    is null if all of a buyer's order dates are null. ``columns`` may also include ``purchase_history`` columns.
    """
    history = checkpoint_to_shared_dir(
        purchase_history(delivered).drop(*{"Frequency", "Monetary"} - set(columns))
    )
    recency = (
        days_between("last_order_date", max_date_literal(history, "last_order_date"))
        + 1
    )
    return history.withColumn("Recency", recency).select("customer_id", *columns)


def add_frequency_rank(buyers: DataFrame) -> DataFrame:
    """Add a unique rank by ascending ``Frequency``, breaking ties by id as a string ('10' before '9')."""
    return ordinal_rank(
        buyers, ["Frequency", col("customer_id").cast("string")], "frequency_rank"
    )


def rfm_scores(metrics: DataFrame, bins: int = 4, strict: bool = False) -> DataFrame:
    """Add an exact quantile score from 1 (worst) to ``bins`` (best) for each of the metrics present.

    Most buyers have one or two orders, so frequency is scored on the rank that ``add_frequency_rank`` would
    assign. This fills the bins evenly but can split equal frequencies across bins. ``strict`` raises an error
    if recency or monetary value has duplicate quantile edges.
    """
    sample_ids = [
        str(row.customer_id)
        for row in metrics.select("customer_id").take(_ID_SAMPLE_SIZE)
    ]
    tie_breaker = TieBreaker("Frequency", "customer_id", len(commonprefix(sample_ids)))
    scores = {
        score: name
        for score, name in zip(SCORE_COLUMNS, METRIC_COLUMNS, strict=True)
        if name in metrics.columns
    }
    scored_df = quantile_scores(metrics, scores, bins, strict, tie_breaker)
    return scored_df.withColumn("R_Score", bins + 1 - col("R_Score"))


def rfm_segments(
    scores: DataFrame, rules: Sequence[SegmentRule] = FOUR_SEGMENT_RULES
) -> DataFrame:
    """Assign each buyer a segment from their recency and frequency scores, or null if recency is null."""

    def matches_rule(rule: SegmentRule) -> Column:
        return (col("R_Score") >= rule.min_recency_score) & (
            col("F_Score") >= rule.min_frequency_score
        )

    return scores.withColumn(
        SEGMENT_COLUMN,
        coalesce(*[when(matches_rule(rule), rule.name) for rule in rules]),
    )


def segment_buyers(
    delivered: DataFrame, rules: Sequence[SegmentRule] = FOUR_SEGMENT_RULES
) -> DataFrame:
    """Compute RFM metrics, scores and segments in one call."""
    return rfm_segments(rfm_scores(rfm_metrics(delivered)), rules)


def buyer_segments(delivered: DataFrame) -> DataFrame:
    """Return only each buyer's id and segment. Spend does not affect the segment, so amounts are not read."""
    scores = rfm_scores(rfm_metrics(delivered, ["Recency", "Frequency"]))
    return rfm_segments(scores).select("customer_id", SEGMENT_COLUMN)


def segment_shares(segments: DataFrame) -> DataFrame:
    """Return the count and share of segmented buyers in each segment, largest first."""
    return (
        segments.filter(isnotnull(SEGMENT_COLUMN))
        .groupBy(SEGMENT_COLUMN)
        .agg(count("*").alias("customers"))
        .withColumn(
            "share",
            safe_divide("customers", F.sum("customers").over(Window.partitionBy())),
        )
        .orderBy(desc("customers"), SEGMENT_COLUMN)
    )


def segment_profile(
    delivered: DataFrame,
    customers: DataFrame,
    emails: DataFrame,
    engaged_days: int = 90,
) -> DataFrame:
    """Summarize buyer count, RFM metrics and recent email engagement (open or click) by segment and country."""
    segments = rfm_segments(
        rfm_scores(rfm_metrics(delivered, [*METRIC_COLUMNS, "last_order_date"]))
    )
    countries = customers.select("customer_id", "country")
    buyers = checkpoint_to_shared_dir(
        segments.filter(isnotnull(SEGMENT_COLUMN)).join(countries, "customer_id")
    )
    max_order_date = max_date_literal(buyers, "last_order_date")
    is_recent = col("email_date").between(
        date_sub(max_order_date, engaged_days - 1), max_order_date
    )
    engaged_customers = (
        emails.filter(col("email_event").isin(OPEN, CLICK) & is_recent)
        .select("customer_id", lit(True).alias("engaged"))
        .distinct()
    )
    group_cols = [SEGMENT_COLUMN, "country"]
    profile = (
        buyers.join(engaged_customers, "customer_id", "left")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("customers"),
            avg("Recency").alias("mean_recency"),
            avg("Frequency").alias("mean_frequency"),
            F.sum("Monetary").alias("total_monetary"),
            count("engaged").alias("email_engaged"),
        )
    )
    medians = exact_median(buyers, group_cols, "Monetary", "median_monetary")
    leading_cols = profile.drop("email_engaged").columns
    return null_safe_join(profile, medians, group_cols).select(
        *leading_cols, "median_monetary", "email_engaged"
    )


def segment_migration(delivered: DataFrame, days: int = 90) -> DataFrame:
    """Count transitions from each buyer's segment ``days`` before the latest order to their current one."""
    purchases = checkpoint_to_shared_dir(select_purchase_columns(delivered))
    prior_df = purchases.filter(
        col("order_date") <= date_sub(max_date_literal(purchases, "order_date"), days)
    )
    before_df, after_df = run_concurrently(
        purchases.sparkSession, buyer_segments, [prior_df, purchases]
    )
    from_segment_window = Window.partitionBy("from_segment")
    return (
        after_df.select("customer_id", col(SEGMENT_COLUMN).alias("to_segment"))
        .join(before_df.select("customer_id", SEGMENT_COLUMN), "customer_id", "left")
        .groupBy(
            coalesce(SEGMENT_COLUMN, lit(NON_BUYER_SEGMENT)).alias("from_segment"),
            "to_segment",
        )
        .agg(count("*").alias("customers"))
        .withColumn(
            "share",
            safe_divide("customers", F.sum("customers").over(from_segment_window)),
        )
    )
