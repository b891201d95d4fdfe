"""Advertising cost and return metrics per channel.

Sources are aggregated before the join to ``channel_map``, so a high-volume source does not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillroll.functions.calendar import month_start
from tillroll.functions.money import zero_if_null, safe_divide, total
from tillroll.operators.cohorts import (
    cohort_revenue_and_margin,
    cohort_signups,
    cohort_running_total,
)
from tillroll.operators.frames import union_by_name


def daily_channel_revenue(
    source_revenue: DataFrame, channel_map: DataFrame
) -> DataFrame:
    """Aggregate ``daily_source_revenue`` by day and ad channel. An unmapped source becomes its own channel."""
    return (
        source_revenue.join(channel_map, "utm_source", "left")
        .groupBy("order_date", coalesce("channel", "utm_source").alias("channel"))
        .agg(F.sum("revenue_ht").alias("revenue_ht"))
    )


def channel_roas(channel_revenue: DataFrame, marketing: DataFrame) -> DataFrame:
    """Compute return on ad spend for every channel with revenue or spend. ROAS is null without spend."""
    return (
        union_by_name([channel_revenue, marketing])
        .groupBy("channel")
        .agg(
            total("revenue_ht").alias("revenue_ht"),
            F.sum("ad_spend_eur").alias("ad_spend_eur"),
        )
        .withColumn("roas", safe_divide("revenue_ht", "ad_spend_eur"))
    )


def ad_channel_efficiency(
    marketing: DataFrame, sessions: DataFrame, channel_map: DataFrame
) -> DataFrame:
    """Compute monthly click-through rate, cost per click and tracked sessions per reported click, by channel."""
    join_keys = ["report_month", "channel"]
    ad_totals = (
        marketing.dropna(subset=["date", "channel"])
        .groupBy(month_start("date").alias("report_month"), "channel")
        .agg(
            *[
                total(name).alias(name)
                for name in ("ad_spend_eur", "impressions", "clicks")
            ]
        )
    )
    session_counts = (
        sessions.groupBy(
            month_start("session_date").alias("report_month"), "utm_source"
        )
        .count()
        .join(channel_map, "utm_source")
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("sessions"))
    )
    metrics = {
        "tracked_sessions": zero_if_null("sessions"),
        "click_through_rate": safe_divide("clicks", "impressions"),
        "cost_per_click": safe_divide("ad_spend_eur", "clicks"),
        "tracked_share": safe_divide(zero_if_null("sessions"), "clicks"),
    }
    return (
        ad_totals.join(session_counts, join_keys, "left")
        .withColumns(metrics)
        .drop("sessions")
    )


def acquisition_cost_payback(
    customers: DataFrame,
    orders: DataFrame,
    order_totals: DataFrame,
    marketing: DataFrame,
) -> DataFrame:
    """Compare each paid channel's monthly spend with the margin of the cohort it acquired that month.

    ``payback_month`` is the first month index at which cumulative margin covers the spend.
    """
    cohort_keys = ["cohort_month", "channel"]
    channel_customers = customers.withColumnRenamed("acquisition_channel", "channel")
    monthly_spend = (
        marketing.groupBy(month_start("date").alias("cohort_month"), "channel")
        .agg(F.sum("ad_spend_eur").alias("ad_spend_eur"))
        .filter(col("ad_spend_eur") > 0)
    )
    return (
        cohort_signups(channel_customers, ["channel"])
        .withColumnRenamed("signups", "customers")
        .join(monthly_spend, cohort_keys)
        .join(
            cohort_revenue_and_margin(
                channel_customers, orders, order_totals, ["channel"]
            ),
            cohort_keys,
            "left",
        )
        .withColumn(
            "paid_back",
            cohort_running_total("margin", cohort_keys) >= col("ad_spend_eur"),
        )
        .groupBy(*cohort_keys, "customers", "ad_spend_eur")
        .agg(
            safe_divide("ad_spend_eur", "customers").alias("cost_per_customer"),
            total("margin").alias("lifetime_margin"),
            F.min(when(col("paid_back"), col("month_index"))).alias("payback_month"),
        )
    )
