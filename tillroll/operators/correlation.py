"""Same-day and lagged correlation between ad spend and revenue.

Orders are aggregated to daily grain first, so window and array sizes are bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_element_at,
    unix_date,
    var_pop,
    when,
)

from tillroll.functions.money import zero_if_null, safe_divide, total
from tillroll.functions.statistics import pearson, has_variation
from tillroll.session import checkpoint_to_shared_dir

HALO_LAGS = (0, 1, 2)
DECAY_PERCENTS = tuple(range(0, 100, 10))


def daily_revenue(delivered_orders: DataFrame) -> DataFrame:
    """Aggregate ``delivered_order_values`` into order count and net revenue for each day with orders."""
    by_date = delivered_orders.filter(isnotnull("order_date")).groupBy(
        col("order_date").alias("date")
    )
    return by_date.agg(
        count("*").alias("orders"), total("total_ht_eur").alias("revenue_ht")
    )


def daily_ad_spend(marketing: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum ad spend per reported day and any ``group_cols``. Credits reduce the total."""
    by_date = marketing.dropna(subset=["date", *group_cols]).groupBy(
        "date", *group_cols
    )
    return by_date.agg(total("ad_spend_eur").alias("ad_spend_eur"))


def spend_revenue_series(
    revenue: DataFrame, spend: DataFrame, max_lag: int = 2
) -> DataFrame:
    """Join daily revenue to spend and add the revenue of the next ``max_lag`` trading days.

    A trading day has both revenue and spend. ``revenue_lag_k`` looks k trading days ahead, so it skips
    calendar gaps. The last ``max_lag`` days are dropped because their lead values are incomplete.
    """
    date_window = Window.orderBy("date")
    lead_cols = {
        _revenue_lag_column_name(lag): lead("revenue_ht", lag).over(date_window)
        for lag in range(1, max_lag + 1)
    }
    return (
        revenue.select("date", "revenue_ht")
        .join(spend, "date")
        .withColumns(lead_cols)
        .dropna()
    )


def lagged_correlation(series: DataFrame, lags: Sequence[int] = (0, 1)) -> DataFrame:
    """Compute the Pearson correlation of spend and later revenue in ``spend_revenue_series``, one row per lag."""
    lag_stats = [
        struct(
            lit(lag).alias("lag"),
            count(_revenue_lag_column_name(lag)).alias("n_days"),
            pearson("ad_spend_eur", _revenue_lag_column_name(lag)).alias("pearson_r"),
        )
        for lag in lags
    ]
    return series.agg(array(*lag_stats).alias("results")).select(inline("results"))


def halo_correlation(
    revenue: DataFrame, spend: DataFrame, lags: Sequence[int] = HALO_LAGS
) -> DataFrame:
    """Compute ``lagged_correlation`` with calendar-day lags, using every available spend and revenue pair."""
    date_window = Window.orderBy(unix_date("date"))
    lead_cols = {
        _revenue_lag_column_name(lag): F.max("revenue_ht").over(
            date_window.rangeBetween(lag, lag)
        )
        for lag in lags
    }
    series = revenue.join(spend, "date", "full").withColumns(lead_cols)
    return lagged_correlation(series.filter(isnotnull("ad_spend_eur")), lags)


def cross_channel_halo(
    channel_revenue: DataFrame, marketing: DataFrame, lags: Sequence[int] = HALO_LAGS
) -> DataFrame:
    """Correlate each ad channel's spend with the later revenue of every channel, including unpaid channels.

    A channel's revenue is 0 on days without orders. Revenue is sparse for most referrers, so the formulas
    account for those zeros without materialising them as rows.
    """
    revenue = checkpoint_to_shared_dir(
        channel_revenue.filter(isnotnull("order_date")).select(
            "order_date",
            col("channel").alias("revenue_channel"),
            col("revenue_ht").cast("double"),
        )
    )
    min_date, max_date = revenue.agg(F.min("order_date"), F.max("order_date")).first()
    exploded_lags = explode(lit(list(lags))).alias("lag")
    series_keys = ["spend_channel", "lag"]
    spend_amount = col("ad_spend_eur").cast("double")
    spend = (
        daily_ad_spend(marketing, ["channel"])
        .select(
            col("channel").alias("spend_channel"),
            "date",
            spend_amount.alias("spent"),
            exploded_lags,
        )
        .withColumn("order_date", date_add("date", "lag"))
    )
    spend_in_range = spend.filter(
        col("order_date").between(min_date, max_date)
    ).withColumn(
        "deviation", col("spent") - avg("spent").over(Window.partitionBy(*series_keys))
    )
    spend_stats = spend_in_range.groupBy(*series_keys).agg(
        count("*").alias("n_days"),
        when(has_variation("spent"), stddev_pop("spent")).alias("spend_sd"),
    )
    nonzero_revenue_stats = (
        spend_in_range.join(revenue.filter(col("revenue_ht") != 0), "order_date")
        .groupBy(*series_keys, "revenue_channel")
        .agg(
            count("*").alias("days"),
            avg("revenue_ht").alias("mean"),
            when(has_variation("revenue_ht"), var_pop("revenue_ht"))
            .otherwise(0)
            .alias("variance"),
            F.sum(col("deviation") * col("revenue_ht")).alias("comoment"),
        )
    )
    nonzero_fraction = safe_divide("days", "n_days")
    revenue_sd = sqrt(
        nonzero_fraction * (col("variance") + (1 - nonzero_fraction) * F.pow("mean", 2))
    )
    pearson_r = safe_divide(
        safe_divide("comoment", "n_days"), col("spend_sd") * revenue_sd
    )

    revenue_channel_lags = (
        revenue.select("revenue_channel").distinct().select("*", exploded_lags)
    )
    return (
        spend.select(*series_keys)
        .distinct()
        .join(revenue_channel_lags, "lag")
        .join(spend_stats, series_keys, "left")
        .join(nonzero_revenue_stats, [*series_keys, "revenue_channel"], "left")
        .select(
            "spend_channel",
            "revenue_channel",
            "lag",
            zero_if_null("n_days").alias("n_days"),
            pearson_r.alias("pearson_r"),
        )
    )


def ad_stock(
    daily_spend: DataFrame, decay_percents: Sequence[int] = DECAY_PERCENTS
) -> DataFrame:
    """Compute geometric adstock for each input channel and date, at each decay rate.

    A day's ``stock`` is its ``ad_spend_eur`` plus ``decay_percent`` percent of the previous day's stock.
    Missing days are treated as zero spend.
    """
    spend_entry = struct("date", col("ad_spend_eur").cast("double").alias("stock"))
    carryover_rate = col("decay_percent") / 100

    def accumulate_stock(acc: Column, current: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        carryover = zero_if_null(
            previous["stock"]
            * F.pow(carryover_rate, datediff(current["date"], previous["date"]))
        )
        return concat(
            acc, array(current.withField("stock", current["stock"] + carryover))
        )

    empty_array = array().cast("array<struct<date: date, stock: double>>")
    return (
        daily_spend.groupBy("channel")
        .agg(sort_array(collect_list(spend_entry)).alias("days"))
        .withColumn("decay_percent", explode(lit(list(decay_percents))))
        .repartition(
            daily_spend.sparkSession.sparkContext.defaultParallelism,
            "channel",
            "decay_percent",
        )
        .select(
            "channel",
            "decay_percent",
            inline(aggregate("days", empty_array, accumulate_stock)),
        )
    )


def ad_carryover_correlation(
    revenue: DataFrame,
    marketing: DataFrame,
    decay_percents: Sequence[int] = DECAY_PERCENTS,
) -> DataFrame:
    """Correlate daily revenue with each channel's adstock. The best-fitting decay shows how long ad effects last."""
    next_report_date = lead("date").over(Window.partitionBy("channel").orderBy("date"))
    # Fill calendar gaps: explode each report to cover the unreported days before the channel's next report.
    date_spine = (
        daily_ad_spend(marketing, ["channel"])
        .withColumn("until", coalesce(date_sub(next_report_date, 1), "date"))
        .select(
            "channel",
            "ad_spend_eur",
            posexplode(sequence("date", "until")).alias("idle", "date"),
        )
    )
    revenue = checkpoint_to_shared_dir(revenue.select("date", "revenue_ht"))
    is_reported = col("idle") == 0
    daily_spend = (
        date_spine.join(revenue, "date", "left")
        .filter(is_reported | isnotnull("revenue_ht"))
        .withColumn("ad_spend_eur", when(is_reported, col("ad_spend_eur")).otherwise(0))
    )
    return (
        ad_stock(daily_spend, decay_percents)
        .join(revenue, "date", "left")
        .groupBy("channel", "decay_percent")
        .agg(
            count("revenue_ht").alias("n_days"),
            pearson("stock", "revenue_ht").alias("pearson_r"),
        )
    )


def _revenue_lag_column_name(lag: int) -> str:
    return f"revenue_lag_{lag}" if lag else "revenue_ht"
