"""Marketing mix model: estimates incremental revenue per ad channel and reallocates the existing budget.

Daily revenue is modelled as a slowly varying baseline with weekly seasonality, plus for each channel

    ceiling * stock / (stock + half_saturation)

where ``stock`` is the adstock: a geometrically decaying moving average of spend, optionally lagged by a day.
The baseline absorbs trend and seasonality, so channel effects are estimated from short-term variation. The
model needs no tracking data, so it also captures sales that last-click attribution misses. It is still
observational: spend that follows daily demand will look more effective than it is.
"""

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode,
    greatest,
    initcap,
    isnotnull,
    least,
    lit,
    map_from_entries,
    nullif,
    sequence,
    sort_array,
    struct,
    trim,
    try_element_at,
    unix_date,
    when,
)

from tillroll.functions.money import zero_if_null, safe_divide, total
from tillroll.models.response_curves import fit_response_curves
from tillroll.operators.correlation import ad_stock
from tillroll.operators.frames import null_safe_join
from tillroll.session import checkpoint_to_shared_dir, create_literal_df

# Gaps with no sale or ad report are filled for at most this many days, so an outlier date cannot add years.
MAX_IDLE_DAYS = 90
BUDGET_STEPS = 20

_FIT_SCHEMA = """channel string, decay_percent int, delay_days int, half_saturation_eur double,
    ceiling double, roas_low double, roas_high double, marginal_roas_low double, marginal_roas_high double,
    curve_is_identified boolean, r_squared double"""


def fit_marketing_mix(
    revenue: DataFrame, marketing: DataFrame, max_shift: float = 0.5
) -> DataFrame:
    """Return one row per channel with its fitted response curve, incremental revenue and proposed spend.

    Days without sales are included with revenue 0. All spend with a date is included, net of credits.
    Channel names are normalised for case and padding, and unnamed spend is grouped under a null channel.

    Average and marginal ROAS have 95% intervals. ``curve_is_identified`` is false if the curve lies on the
    boundary of the search grid, or its ROAS is smaller than the width of its interval. In that case
    ``incremental_revenue`` is an unreliable extrapolation to zero spend, and marginal ROAS is the better
    guide. With too few days to fit, or no net spend, the estimates are null.

    The proposal preserves the total budget. It adjusts only named channels whose marginal ROAS differs
    significantly from the average, each by at most ``max_shift``, since curves hold only near current spend.
    """
    spend = checkpoint_to_shared_dir(
        marketing.filter(isnotnull("date"))
        .groupBy("date", nullif(initcap(trim("channel")), lit("")).alias("channel"))
        .agg(total("ad_spend_eur").alias("ad_spend_eur"))
    )
    calendar = checkpoint_to_shared_dir(
        _build_daily_calendar(checkpoint_to_shared_dir(revenue), spend)
    )
    daily_spend = checkpoint_to_shared_dir(_daily_channel_spend(calendar, spend))
    normalised_adstock = greatest(
        col("stock") * (1 - col("decay_percent") / 100), lit(0.0)
    )
    adstocks = checkpoint_to_shared_dir(
        ad_stock(daily_spend).withColumn("stock", normalised_adstock)
    )
    channels = daily_spend.groupBy("channel").agg(
        count("*").alias("n_days"),
        F.sum("ad_spend_eur").cast("double").alias("ad_spend_eur"),
    )
    fitted = null_safe_join(
        channels,
        _fit_channel_responses(calendar, channels, adstocks),
        ["channel"],
        "left",
    )
    return _propose_budget(
        null_safe_join(fitted, adstocks, ["channel", "decay_percent"], "left"),
        max_shift,
    )


def _build_daily_calendar(revenue: DataFrame, spend: DataFrame) -> DataFrame:
    """Return ``(date, revenue_ht)`` for each active date, filling gaps for up to ``MAX_IDLE_DAYS``."""
    active_dates = revenue.select("date").union(spend.select("date")).distinct()
    fill_until = least(
        date_add("date", MAX_IDLE_DAYS), active_dates.agg(F.max("date")).scalar()
    )
    date_spine = active_dates.withColumn("until", fill_until).select(
        explode(sequence("date", "until")).alias("date")
    )
    calendar = date_spine.distinct().join(revenue, "date", "left")
    return calendar.select("date", zero_if_null("revenue_ht").alias("revenue_ht"))


def _daily_channel_spend(calendar: DataFrame, spend: DataFrame) -> DataFrame:
    """Return each channel's spend on every calendar date, filling missing dates with 0."""
    return (
        spend.groupBy("channel")
        .agg(
            map_from_entries(collect_list(struct("date", "ad_spend_eur"))).alias(
                "spend_on"
            )
        )
        .withColumn("calendar", calendar.agg(collect_list("date")).scalar())
        .withColumn("date", explode("calendar"))
        .select(
            "channel",
            "date",
            zero_if_null(try_element_at("spend_on", "date")).alias("ad_spend_eur"),
        )
    )


def _fit_channel_responses(
    calendar: DataFrame, channels: DataFrame, adstocks: DataFrame
) -> DataFrame:
    """Fit response curves on the driver. Collected data scales with days and channels, not sales volume."""
    revenue_rows = calendar.select(
        unix_date("date"), col("revenue_ht").cast("double")
    ).collect()
    spend_by_channel = dict(
        channels.filter("ad_spend_eur > 0").drop("n_days").orderBy("channel").collect()
    )
    ordered_adstock = sort_array(collect_list(struct("date", "stock")))["stock"]
    series = defaultdict(dict)
    for channel, decay, daily_adstock in (
        adstocks.groupBy("channel", "decay_percent").agg(ordered_adstock).collect()
    ):
        series[channel][decay] = np.array(daily_adstock)
    day_numbers, revenue = np.array(sorted(revenue_rows)).reshape(-1, 2).T
    responses = fit_response_curves(
        day_numbers,
        revenue,
        [series[name] for name in spend_by_channel],
        list(spend_by_channel.values()),
    )
    rows = [
        (name, *response)
        for name, response in zip(spend_by_channel, responses, strict=False)
    ]
    return create_literal_df(calendar.sparkSession, rows, _FIT_SCHEMA)


def _propose_budget(daily_fits: DataFrame, max_shift: float) -> DataFrame:
    """Start each adjustable channel at its minimum spend, then allocate budget steps by descending return.

    Each channel has diminishing returns, so this greedy allocation is optimal.
    """

    def revenue_at(scale: Column | float) -> Column:
        adstock = col("stock") * scale
        return F.sum(col("ceiling") * adstock / (adstock + col("half_saturation_eur")))

    channel_columns = daily_fits.drop("ceiling", "date", "stock").columns
    min_scale = 1 - max_shift
    step_size = 2 * max_shift / BUDGET_STEPS
    epsilon = 1e-6
    step_start = min_scale + col("step") * step_size
    spend = col("ad_spend_eur")
    estimates = {
        "incremental_revenue": revenue_at(1.0),
        "roas": safe_divide(revenue_at(1.0), spend),
        "marginal_roas": safe_divide(
            revenue_at(1 + epsilon) - revenue_at(1 - epsilon), 2 * spend * epsilon
        ),
    }
    steps = (
        daily_fits.withColumn("step", explode(sequence(lit(0), lit(BUDGET_STEPS - 1))))
        .groupBy(*channel_columns, "step")
        .agg(
            *[estimate.alias(name) for name, estimate in estimates.items()],
            revenue_at(min_scale).alias("revenue_at_lowest"),
            (revenue_at(step_start + step_size) - revenue_at(step_start)).alias("gain"),
        )
    )

    global_window = Window.partitionBy()
    funded_fraction = col("bought")
    is_adjustable = col("movable")
    avg_marginal_roas = safe_divide(
        F.sum(spend * col("marginal_roas")).over(global_window),
        F.sum(spend).over(global_window),
    )
    is_significant = ~avg_marginal_roas.between(
        col("marginal_roas_low"), col("marginal_roas_high")
    )
    priority_window = Window.orderBy(
        safe_divide("gain", "cost").desc(), "step", "channel"
    )
    # The steps are symmetric around current spend, so the budget covers half of their total cost.
    remaining_budget = (
        F.sum("cost").over(global_window) / 2
        - F.sum("cost").over(priority_window)
        + col("cost")
    )
    proposed_spend = when(
        is_adjustable, spend * min_scale + F.sum(funded_fraction * col("cost"))
    ).otherwise(spend)
    proposed_revenue = when(
        is_adjustable, F.max("revenue_at_lowest") + F.sum(funded_fraction * col("gain"))
    )
    return (
        steps.withColumn("movable", isnotnull("channel") & is_significant)
        .withColumn("cost", when(is_adjustable, spend * step_size).otherwise(0))
        .withColumn(
            "bought",
            greatest(least(safe_divide(remaining_budget, "cost"), lit(1.0)), lit(0.0)),
        )
        .groupBy(*channel_columns, "movable")
        .agg(
            *[F.max(name).alias(name) for name in estimates],
            proposed_spend.alias("proposed_spend_eur"),
            coalesce(proposed_revenue, F.max("incremental_revenue")).alias(
                "proposed_revenue"
            ),
        )
        .drop("movable")
        .fillna({"curve_is_identified": False})
    )
