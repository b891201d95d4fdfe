"""Last-click and multi-touch attribution of orders to traffic sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    unix_date,
    when,
)

from tillroll.functions.calendar import month_start
from tillroll.functions.money import zero_if_null, safe_divide, total
from tillroll.functions.tags import TAGS, tag_or_default, traffic_source
from tillroll.operators.lookups import IdBloomFilter
from tillroll.operators.skew import (
    repartition_by_row_count,
    is_broadcastable,
    skew_join,
)

LOOKBACK_DAYS = 30
ATTRIBUTION_KEY = ("order_date", "utm_source")

# Longer periods replicate fewer sessions into the next period, but compare more dates outside the lookback.
_LOOKBACKS_PER_PERIOD = 4
_ORDER_DAY_KEY = ("customer_id", "period", "order_date")


def last_click_attribution(
    orders: DataFrame, sessions: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Attribute each order, regardless of status or customer, to the UTM tags of its session.

    Untracked orders count as direct traffic. Each duplicate session row credits its order again;
    pass the output of ``filter_valid_sessions`` to avoid double counting.
    """
    order_cols = ("order_revenue_ht_eur", "order_net_margin_eur", "discount_code")
    # Select explicitly: salting a fan-out join reads every column, which prevents column pruning.
    orders_with_totals = skew_join(orders, order_totals, "order_id").select(
        "order_id", "order_date", "session_id", *order_cols
    )
    tags = sessions.select("session_id", *TAGS, "device")
    if not (orders.isStreaming or is_broadcastable(tags)):
        # Most sessions have no order, so filter them out before the shuffle.
        tags = IdBloomFilter(orders.select("session_id").dropna()).passing(
            tags, "session_id"
        )
    return skew_join(
        orders_with_totals,
        tags,
        "session_id",
        "left",
        sample=orders,
        right_repeats=True,
    ).select(
        "order_id",
        "order_date",
        *[tag_or_default(tag) for tag in TAGS],
        "device",
        *order_cols
    )


def orders_by_session(orders: DataFrame, order_totals: DataFrame) -> DataFrame:
    return (
        skew_join(orders, order_totals, "order_id")
        .groupBy("session_id", "order_date")
        .agg(
            count("*").alias("orders"),
            total("order_revenue_ht_eur").alias("revenue_ht"),
        )
    )


def sources_by_session(sessions: DataFrame) -> DataFrame:
    sessions_with_id = sessions.filter(isnotnull("session_id"))
    return sessions_with_id.groupBy("session_id", traffic_source()).agg(
        count("*").alias("session_rows")
    )


def attribute_session_orders(
    session_orders: DataFrame, session_sources: DataFrame
) -> DataFrame:
    """Join ``orders_by_session`` to ``sources_by_session`` and sum orders and revenue per day and source."""
    session_row_count = coalesce("session_rows", lit(1))
    return (
        session_orders.join(session_sources, "session_id", "left")
        .groupBy("order_date", traffic_source())
        .agg(
            F.sum(col("orders") * session_row_count).alias("credited_orders"),
            F.sum(col("revenue_ht") * session_row_count).alias("revenue_ht"),
        )
    )


def daily_source_revenue(
    orders: DataFrame, sessions: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Compute ``last_click_attribution`` totals per day and source.

    Duplicate sessions are applied as a multiplier to avoid join fan-out.
    """
    return attribute_session_orders(
        orders_by_session(orders, order_totals), sources_by_session(sessions)
    )


def daily_source_revenue_from_mart(attribution_mart: DataFrame) -> DataFrame:
    """Compute ``daily_source_revenue`` from the stored output of ``last_click_attribution``."""
    return attribution_mart.groupBy(*ATTRIBUTION_KEY).agg(
        count("*").alias("credited_orders"),
        total("order_revenue_ht_eur").alias("revenue_ht"),
    )


def tracking_coverage(
    orders: DataFrame, sessions: DataFrame, order_totals: DataFrame
) -> DataFrame:
    """Aggregate distinct orders and their revenue by month and ``tracking`` status.

    Last-click attribution treats three statuses as direct traffic: ``no_session_id``, ``unknown_session`` and
    ``untagged_session``. Only the last is a true direct visit; the others are tracking gaps.
    """
    session_flags = sessions.groupBy("session_id").agg(
        bool_or(isnotnull("utm_source")).alias("tagged")
    )
    tracking_status = (
        when(isnull("session_id"), "no_session_id")
        .when(isnull("tagged"), "unknown_session")
        .when(col("tagged"), "tagged_session")
        .otherwise("untagged_session")
    )
    orders_with_revenue = _distinct_orders_with_revenue(orders, order_totals)
    month_window = Window.partitionBy("order_month")
    return (
        skew_join(
            orders_with_revenue, session_flags, "session_id", "left", sample=orders
        )
        .groupBy(
            month_start("order_date").alias("order_month"),
            tracking_status.alias("tracking"),
        )
        .agg(count("*").alias("orders"), F.sum("revenue_ht").alias("revenue_ht"))
        .withColumn(
            "revenue_share",
            safe_divide("revenue_ht", F.sum("revenue_ht").over(month_window)),
        )
    )


def multi_touch_attribution(
    orders: DataFrame,
    sessions: DataFrame,
    order_totals: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Split each order's credit equally across the customer's sessions in the lookback window.

    The window runs from ``lookback_days`` before the order through the order date. Returns one row per order
    and source. Orders with no session in the window count as direct traffic.
    """
    order_days = orders.select("customer_id", "order_date").dropna().distinct()
    weights = (
        _join_touchpoints(order_days, orders.count(), sessions, lookback_days, "inner")
        .groupBy(*_ORDER_DAY_KEY, "utm_source")
        .agg(F.sum("touches").alias("touches"))
        .select(
            "customer_id",
            "order_date",
            "utm_source",
            _normalise_daily_weight(col("touches")).alias("weight"),
        )
    )
    weight = coalesce("weight", lit(1.0))
    orders_with_revenue = _distinct_orders_with_revenue(orders, order_totals)
    return skew_join(
        orders_with_revenue,
        weights,
        ["customer_id", "order_date"],
        "left",
        sample=orders,
    ).select(
        "order_id",
        traffic_source(),
        weight.alias("weight"),
        (weight * col("revenue_ht")).alias("revenue_ht"),
    )


def attribution_model_comparison(
    orders: DataFrame,
    sessions: DataFrame,
    order_totals: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    half_life_days: float = 7.0,
) -> DataFrame:
    """Compute revenue per source under first-touch, last-touch, linear and time-decay attribution.

    Sessions have a date but no time, so first and last touch split the credit across that day's sessions.
    """
    order_days = (
        _distinct_orders_with_revenue(orders, order_totals)
        .groupBy("customer_id", "order_date")
        .agg(F.sum("revenue_ht").cast("double").alias("revenue_ht"))
    )
    touchpoints = _join_touchpoints(
        order_days, orders.count(), sessions, lookback_days, "left"
    ).withColumns(
        {
            "touches": coalesce("touches", lit(1)),
            "age": zero_if_null(datediff("order_date", "session_date")),
        }
    )
    touches = col("touches")
    age = col("age")
    order_day_window = Window.partitionBy(*_ORDER_DAY_KEY)
    model_weights = {
        "first_touch": when(age == F.max(age).over(order_day_window), touches),
        "last_touch": when(age == F.min(age).over(order_day_window), touches),
        "linear": touches,
        "time_decay": touches * F.pow(lit(0.5), age / half_life_days),
    }
    return (
        touchpoints.withColumns(model_weights)
        .withColumns(
            {
                model: _normalise_daily_weight(col(model)) * col("revenue_ht")
                for model in model_weights
            }
        )
        .groupBy(traffic_source())
        .agg(*[total(model).alias(model) for model in model_weights])
    )


def _distinct_orders_with_revenue(
    orders: DataFrame, order_totals: DataFrame
) -> DataFrame:
    revenue = order_totals.select(
        "order_id", zero_if_null("order_revenue_ht_eur").alias("revenue_ht")
    )
    return orders.dropDuplicates(["order_id"]).join(revenue, "order_id")


def _join_touchpoints(
    order_days: DataFrame,
    order_count: int,
    sessions: DataFrame,
    lookback_days: int,
    how: str,
) -> DataFrame:
    """Join each customer's order dates to their session counts per day and source in the lookback window.

    This is a bucketed range join: both sides are reduced to daily grain, then bucketed into periods. Sessions
    near the end of a period are replicated into the next one. This bounds the rows per join key, even for a
    hot key such as the guest account. The partition count scales with the row count because the downstream
    aggregations and windows run in the same tasks as the join.
    """

    def period_index(day: Column) -> Column:
        return floor(unix_date(day) / (_LOOKBACKS_PER_PERIOD * (lookback_days + 1)))

    session_date = col("session_date")
    covered_periods = sequence(
        period_index(session_date), period_index(date_add(session_date, lookback_days))
    )
    daily_sessions = (
        sessions.dropna(subset=["customer_id", "session_date"])
        .groupBy(
            col("customer_id").alias("visitor_id"), "session_date", traffic_source()
        )
        .agg(count("*").alias("touches"))
        .withColumn("period_served", explode(covered_periods))
    )
    join_conditions = [
        col("customer_id") == col("visitor_id"),
        col("period") == col("period_served"),
        datediff("order_date", session_date).between(0, lookback_days),
    ]
    row_count = order_count + sessions.count()
    bucketed_order_days = order_days.withColumn(
        "period", period_index(col("order_date"))
    )
    return repartition_by_row_count(
        bucketed_order_days, ["customer_id", "period"], row_count
    ).join(
        repartition_by_row_count(
            daily_sessions, ["visitor_id", "period_served"], row_count
        ),
        join_conditions,
        how,
    )


def _normalise_daily_weight(raw_weight: Column) -> Column:
    """Normalise weights to sum to 1 per customer and order date.

    The window key includes ``period`` so that it reuses the partitioning of the preceding join.
    """
    return safe_divide(
        raw_weight, F.sum(raw_weight).over(Window.partitionBy(*_ORDER_DAY_KEY))
    )
