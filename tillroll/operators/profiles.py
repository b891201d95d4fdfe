"""Denormalised CRM profiles with one row per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tillroll.functions.money import zero_if_null, total
from tillroll.functions.tags import unicode_lower
from tillroll.operators.finance import is_delivered, is_active_line
from tillroll.operators.rfm import SEGMENT_COLUMN
from tillroll.operators.sessions import filter_valid_sessions
from tillroll.operators.skew import skew_join
from tillroll.rules import BOUNCE, CLICK, OPEN, UNSUBSCRIBE


def top_categories(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each buyer's top product category by lifetime value, breaking ties by code point order.

    Duplicate order rows are applied as a count multiplier to avoid join fan-out.
    """
    categories = products.select("product_id", "product_category").dropna()
    order_category_revenue = (
        skew_join(
            lines.filter(is_active_line()), categories, "product_id", sample=lines
        )
        .groupBy("order_id", "product_category")
        .agg(total("total_ht_eur").alias("revenue"))
    )
    order_row_counts = (
        orders.filter(is_delivered())
        .groupBy("order_id", "customer_id")
        .agg(count("*").alias("copies"))
    )
    sort_key = struct(-col("revenue"), "product_category")
    return (
        order_category_revenue.join(order_row_counts, "order_id")
        .groupBy("customer_id", "product_category")
        .agg(F.sum(col("revenue") * col("copies")).alias("revenue"))
        .groupBy("customer_id")
        .agg(min_by("product_category", sort_key).alias("top_category"))
    )


def customer_profiles(
    customer_mart: DataFrame,
    segments: DataFrame,
    categories: DataFrame,
    sessions: DataFrame,
    emails: DataFrame,
) -> DataFrame:
    """Combine each customer's segment, lifetime value, top category, visits and email status.

    Customers with any unsubscribe or bounce event are ``suppressed``. Events are matched case-insensitively
    here because emailing a customer who opted out costs more than missing an email.
    """
    visit_stats = (
        filter_valid_sessions(sessions)
        .groupBy("customer_id")
        .agg(count("*").alias("visits"), F.max("session_date").alias("last_visit_date"))
    )
    event = unicode_lower("email_event")
    email_status = emails.groupBy("customer_id").agg(
        F.max(when(event.isin(OPEN, CLICK), col("email_date"))).alias(
            "last_engaged_date"
        ),
        bool_or(event.isin(UNSUBSCRIBE, BOUNCE)).alias("suppressed"),
    )
    profiles = customer_mart
    for attributes_df in (segments, categories, visit_stats, email_status):
        profiles = profiles.join(attributes_df, "customer_id", "left")
    return profiles.select(
        "customer_id",
        SEGMENT_COLUMN,
        "lifetime_orders_count",
        "lifetime_value_ht_eur",
        "top_category",
        zero_if_null("visits").alias("visits"),
        "last_visit_date",
        "last_engaged_date",
        coalesce("suppressed", lit(False)).alias("suppressed"),
    )


def filter_mailable(profiles: DataFrame) -> DataFrame:
    return profiles.filter(isnotnull(SEGMENT_COLUMN) & ~col("suppressed"))
