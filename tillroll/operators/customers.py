"""Customer purchase history: the customer mart and the base order dataset for statistical analyses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from tillroll.functions.calendar import (
    calendar_months_between,
    days_between,
    month_start,
)
from tillroll.functions.money import zero_if_null, total
from tillroll.operators.finance import (
    is_delivered,
    is_active_line,
    join_orders_with_customers,
)
from tillroll.operators.skew import skew_join

LIFETIME_TOTALS = (
    "lifetime_orders_count",
    "lifetime_value_ht_eur",
    "lifetime_margin_eur",
)
PURCHASE_COLUMNS = ("customer_id", "order_id", "order_date", "total_ht_eur")


def aggregate_buyer_totals(orders_with_totals: DataFrame) -> DataFrame:
    """Aggregate orders and their totals into one row per customer. Supports batch and streaming input."""
    return orders_with_totals.groupBy("customer_id").agg(
        count("*").alias("lifetime_orders_count"),
        total("order_revenue_ht_eur").alias("lifetime_value_ht_eur"),
        total("order_net_margin_eur").alias("lifetime_margin_eur"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def merge_buyer_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge per-batch ``aggregate_buyer_totals`` results into one row per customer, preserving column types."""
    return partial_totals.groupBy("customer_id").agg(
        *[
            F.sum(name).cast(partial_totals.schema[name].dataType).alias(name)
            for name in LIFETIME_TOTALS
        ],
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def customer_lifetime_value(
    customers: DataFrame, orders: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Compute each customer's lifetime value from delivered orders. Non-buyers get zeros and a null duration."""
    buyers = aggregate_buyer_totals(
        skew_join(
            orders.filter(is_delivered()), order_totals, "order_id", sample=orders
        )
    )
    return customers.join(buyers, "customer_id", "left").select(
        "customer_id",
        "signup_date",
        month_start("signup_date").alias("cohorte_mois"),
        "acquisition_channel",
        "country",
        *[zero_if_null(name).alias(name) for name in LIFETIME_TOTALS],
        days_between("first_order_date", "last_order_date").alias(
            "customer_active_duration_days"
        ),
    )


def delivered_order_values(
    orders: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    exclude_cancelled_items: bool = False,
) -> DataFrame:
    """Return delivered orders with at least one line and a known customer, adding net value and signup date.

    By default, order value includes cancelled lines, so it measures demand and can exceed the revenue
    in the marts. ``exclude_cancelled_items`` switches to the marts' definition.
    """
    included_lines = (
        lines.filter(is_active_line()) if exclude_cancelled_items else lines
    )
    order_values = included_lines.groupBy("order_id").agg(
        total("total_ht_eur").alias("total_ht_eur")
    )
    return join_orders_with_customers(
        orders.filter(is_delivered()), order_values, customers
    ).select(*orders.columns, "total_ht_eur", "signup_date")


def select_purchase_columns(delivered_orders: DataFrame) -> DataFrame:
    """Select the purchase history columns from ``delivered_order_values``, dropping orders without a date."""
    return delivered_orders.filter(isnotnull("order_date")).select(*PURCHASE_COLUMNS)


def daily_customer_spend(delivered_orders: DataFrame) -> DataFrame:
    """Sum order value as ``spent`` per customer and order date, so the date range bounds each customer's rows."""
    by_customer_date = select_purchase_columns(delivered_orders).groupBy(
        "customer_id", "order_date"
    )
    return by_customer_date.agg(total("total_ht_eur").alias("spent"))


def add_cohort_index(orders_with_signup: DataFrame) -> DataFrame:
    """Add the signup month, order month and months since signup (negative before the signup month)."""
    return orders_with_signup.withColumns(
        {
            "cohort_month": month_start("signup_date"),
            "order_month": month_start("order_date"),
            "month_index": calendar_months_between("signup_date", "order_date"),
        }
    )
