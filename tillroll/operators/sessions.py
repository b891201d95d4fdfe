"""Web session validation, deduplication, and traffic and conversion metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
)

from tillroll.functions.money import safe_divide, total
from tillroll.functions.tags import TAGS, tag_or_default, traffic_source
from tillroll.operators.skew import mark_duplicates

# Deduplication keeps the first row per session id, ordered by these columns ascending with nulls last.
DEDUP_ORDER_COLUMNS = ("session_date", "customer_id", *TAGS, "device", "pages_viewed")
VISIT_KEY = ("session_id", "session_date", "utm_source")


def tracking_reject_reason() -> Column:
    """Return the reason a session fails row-level validation, or null if valid. A null page count is valid."""
    return (
        when(isnull("session_id"), "missing_id")
        .when(isnull("session_date"), "missing_date")
        .when(col("pages_viewed") < 1, "no_pages")
    )


def flag_sessions(sessions: DataFrame) -> DataFrame:
    """Add a ``reject_reason`` to every staged session row. It is null for one valid row per session id."""
    invalid_df = sessions.withColumn("reject_reason", tracking_reject_reason()).filter(
        isnotnull("reject_reason")
    )
    valid_df = _mark_duplicate_valid_sessions(sessions).withColumn(
        "reject_reason", when(col("is_repeat"), "repeated_id")
    )
    return valid_df.drop("is_repeat").unionByName(invalid_df)


def filter_valid_sessions(sessions: DataFrame) -> DataFrame:
    """Return valid, deduplicated sessions: the rows that ``flag_sessions`` does not reject."""
    return (
        _mark_duplicate_valid_sessions(sessions)
        .filter(~col("is_repeat"))
        .drop("is_repeat")
    )


def visits(sessions: DataFrame) -> DataFrame:
    """Return the maximum page count per valid session id, date and source. Can be reapplied to its output."""
    return (
        sessions.filter(tracking_reject_reason().isNull())
        .groupBy("session_id", "session_date", traffic_source())
        .agg(F.max("pages_viewed").alias("pages_viewed"))
    )


def daily_traffic(distinct_visits: DataFrame) -> DataFrame:
    return distinct_visits.groupBy("session_date", "utm_source").agg(
        count("*").alias("sessions"),
        total("pages_viewed").alias("pages"),
        count_if(col("pages_viewed") == 1).alias("single_page_sessions"),
    )


def campaign_conversion(
    sessions: DataFrame, orders: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Compute conversion rate and revenue of valid, deduplicated sessions by UTM tags and device."""
    session_revenue = (
        orders.filter(isnotnull("session_id"))
        .select("order_id", "session_id")
        .dropDuplicates(["order_id"])
        .join(order_totals, "order_id", "left")
        .groupBy("session_id")
        .agg(total("order_revenue_ht_eur").alias("revenue_ht"))
    )
    session_count = count("*")
    converted_count = count("revenue_ht")
    revenue = total("revenue_ht")
    return (
        filter_valid_sessions(sessions)
        .join(session_revenue, "session_id", "left")
        .groupBy(*[tag_or_default(tag) for tag in TAGS], "device")
        .agg(
            session_count.alias("sessions"),
            converted_count.alias("converted_sessions"),
            safe_divide(converted_count, session_count).alias("conversion_rate"),
            revenue.alias("revenue_ht"),
            safe_divide(revenue, session_count).alias("revenue_per_session"),
        )
    )


def _mark_duplicate_valid_sessions(sessions: DataFrame) -> DataFrame:
    order_by = [asc_nulls_last(name) for name in DEDUP_ORDER_COLUMNS]
    return mark_duplicates(
        sessions.filter(tracking_reject_reason().isNull()),
        ["session_id"],
        order_by,
        sample=sessions,
    )
