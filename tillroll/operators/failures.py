"""Order cancellation and return rates by country, used to detect delivery problems.

These operators read staged orders because the finance mart excludes fully cancelled orders.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    lit,
    sequence,
)

from tillroll.functions.calendar import month_start
from tillroll.functions.money import safe_divide
from tillroll.functions.statistics import two_proportion_z
from tillroll.rules import FAILED_STATUSES

COUNT_COLUMNS = ("orders", "failed_orders")


def failure_rate_by_country(
    orders: DataFrame,
    customers: DataFrame,
    by: Sequence[str] = (),
    failed_statuses: Sequence[str] = FAILED_STATUSES,
) -> DataFrame:
    """Compute order counts and failure rates for known customers, by country and the order columns in ``by``."""
    customer_counts = orders.groupBy("customer_id", *by).agg(
        count("*").alias("orders"),
        count_if(col("order_status").isin(*failed_statuses)).alias("failed_orders"),
    )
    return (
        customer_counts.join(customers, "customer_id")
        .groupBy(*by, "country")
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
        .withColumn("failure_rate", safe_divide("failed_orders", "orders"))
    )


def failure_anomalies(
    orders: DataFrame, customers: DataFrame, min_z_score: float = 3.0
) -> DataFrame:
    """Test each country's monthly failure rate against that of all other countries in the same month."""
    dated_orders = orders.filter(isnotnull("order_date")).withColumn(
        "order_month", month_start("order_date")
    )
    month_window = Window.partitionBy("order_month")
    baseline_counts = {
        f"other_{name}": F.sum(name).over(month_window) - col(name)
        for name in COUNT_COLUMNS
    }
    z_score = two_proportion_z(
        col("failed_orders"),
        col("orders"),
        col("other_failed_orders"),
        col("other_orders"),
    )
    return (
        failure_rate_by_country(dated_orders, customers, ["order_month"])
        .withColumns(baseline_counts)
        .select(
            "order_month",
            "country",
            "orders",
            "failure_rate",
            safe_divide("other_failed_orders", "other_orders").alias("other_rate"),
            z_score.alias("z_score"),
        )
        .withColumn("is_anomaly", coalesce(col("z_score") >= min_z_score, lit(False)))
    )


def sliding_failure_counts(
    orders: DataFrame, customers: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count orders and failures per country in each non-empty sliding window of ``window_days`` days."""
    daily_counts = failure_rate_by_country(
        orders.filter(isnotnull("order_date")), customers, ["order_date"]
    )
    window_ends = sequence("order_date", date_add("order_date", window_days - 1))
    return (
        daily_counts.withColumn("window_end", explode(window_ends))
        .groupBy("country", "window_end")
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )


def flag_alerts(
    windows: DataFrame, min_orders: int = 20, min_percent: int = 10
) -> DataFrame:
    """Flag windows with at least ``min_orders`` orders and a failure rate of at least ``min_percent`` percent."""
    order_count = col("orders")
    is_alert = (order_count >= min_orders) & (
        col("failed_orders") * 100 >= order_count * min_percent
    )
    return windows.withColumns(
        {"failure_rate": safe_divide("failed_orders", "orders"), "alert": is_alert}
    )
