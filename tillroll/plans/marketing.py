"""Jobs for the growth team: traffic, attribution, advertising and email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from tillroll.operators import (
    advertising,
    attribution,
    correlation,
    email,
    estimates,
    journeys,
    sessions,
)
from tillroll.operators.frames import union_by_name
from tillroll.plans.layers import ATTRIBUTION_MART
from tillroll.plans.shop import ShopTables, resolve_output_dir, cast_decimals_to_double
from tillroll.sources.tables import route_rows


def clean_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one valid row per session id to ``kept_sessions`` and the rest to ``quarantined_sessions``.

    Duplicate sessions inflate attributed revenue, and undated or empty ones distort conversion rates. Returns
    every row with its ``reject_reason``.
    """
    staged_df = ShopTables(spark, data_dir).sessions
    tables = route_rows(
        sessions.flag_sessions(staged_df),
        when(isnull("reject_reason"), "kept_sessions").otherwise(
            "quarantined_sessions"
        ),
        resolve_output_dir(spark, output_dir),
        {
            "kept_sessions": staged_df.columns,
            "quarantined_sessions": [*staged_df.columns, "reject_reason"],
        },
    )
    return union_by_name(table.read() for table in tables.values())


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion rate and revenue per visit by source, medium, campaign and device.

    Uses the same valid, deduplicated sessions as ``clean_sessions``, so no order is double-counted.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        sessions.campaign_conversion(shop.sessions, shop.orders, shop.order_totals)
    )


def approx_source_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's distinct customers over a rolling 30-day window.

    Returns one row per source and day with visits. Visit counts are exact; customer counts are typically
    accurate to within 1%.
    """
    return estimates.approx_source_reach(ShopTables(spark, data_dir).sessions)


def approx_heavy_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and campaigns with at least 1% of all visits, such as shared logins and bots.

    These heavy hitters distort attribution. Returns one row per heavy hitter, with its exact visit count.
    """
    return estimates.heavy_hitters(ShopTables(spark, data_dir).sessions)


def last_click_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize each order's revenue and margin with the UTM tags of the session it was placed in.

    Orders of every status are included, and untracked orders are attributed to direct traffic. The mart feeds
    the advertising dashboard.
    """
    return cast_decimals_to_double(
        ShopTables(spark, data_dir).store(ATTRIBUTION_MART, output_dir)
    )


def tracking_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much monthly revenue is untracked, as opposed to coming from true direct visits.

    Returns one row per month and tracking outcome. The higher the untracked share, the less reliable
    last-click attribution is.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        attribution.tracking_coverage(shop.orders, shop.sessions, shop.order_totals)
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each order's revenue equally across the customer's visits in a 30-day lookback window.

    Unlike last-click attribution, this credits sources early in the purchase journey. Returns one row per
    order and source; each order's weights sum to 1.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        attribution.multi_touch_attribution(
            shop.orders, shop.sessions, shop.order_totals
        )
    )


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's revenue under first-touch, last-touch, linear and time-decay attribution.

    All four models allocate the same total revenue, so their differences show which sources start purchase
    journeys and which convert them.
    """
    shop = ShopTables(spark, data_dir)
    return attribution.attribution_model_comparison(
        shop.orders, shop.sessions, shop.order_totals
    )


def shapley_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the first-purchase conversion rate to channels using Shapley values.

    Returns one row per channel that appears in any journey. Unpaid sources are grouped into the ``Other``
    channel.
    """
    shop = ShopTables(spark, data_dir)
    return journeys.shapley_attribution(
        shop.sessions, shop.orders, shop.table("channel_map")
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute first purchases to sources using Markov chain removal effects.

    Returns one row per source, where ``removal_effect`` is the share of first purchases that would be lost
    without it. Unlike Shapley attribution, this accounts for the order of visits.
    """
    shop = ShopTables(spark, data_dir)
    return journeys.markov_attribution(shop.sessions, shop.orders)


def channel_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on ad spend (ROAS) per channel from last-click revenue.

    Sources are mapped to channels by ``channel_map``. Each unpaid source gets its own row, with revenue but
    no ROAS.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        advertising.channel_roas(shop.channel_revenue, shop.marketing)
    )


def ad_channel_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click-through rate, cost per click and tracked share of clicks by ad channel and month.

    A low tracked share means that the ad network reports clicks which never reach the shop's tracker.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        advertising.ad_channel_efficiency(
            shop.marketing, shop.sessions, shop.table("channel_map")
        )
    )


def acquisition_cost_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer acquisition cost and margin payback period by paid channel and signup month.

    Returns one row per signup month and channel with both signups and spend. ``payback_month`` is null if the
    cost has not been recovered yet.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        advertising.acquisition_cost_payback(
            shop.customers, shop.orders, shop.order_totals, shop.marketing
        )
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net revenue from delivered orders.

    Orders are valued as in ``delivered_order_values``. Days without delivered orders are omitted.
    """
    return cast_decimals_to_double(
        correlation.daily_revenue(ShopTables(spark, data_dir).delivered).select(
            "date", "revenue_ht"
        )
    )


def daily_ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ad spend across all channels.

    Credits are subtracted from spend. Days without an ad report are omitted.
    """
    return cast_decimals_to_double(
        correlation.daily_ad_spend(ShopTables(spark, data_dir).marketing)
    )


def spend_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading day's ad spend with the revenue of that day and the next two.

    A trading day is a day with both revenue and an ad report. The last two trading days are excluded.
    """
    return cast_decimals_to_double(
        correlation.spend_revenue_series(*_load_revenue_and_spend(spark, data_dir))
    )


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate ad spend with revenue on the same trading day and the next.

    A higher correlation at lag 1 suggests that customers buy the day after they click. Overall growth
    inflates both correlations; ``spend_lag_regression`` controls for that trend.
    """
    series = correlation.spend_revenue_series(*_load_revenue_and_spend(spark, data_dir))
    return correlation.lagged_correlation(series)


def halo_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate ad spend with revenue at lags of zero, one and two calendar days.

    This captures the halo effect: sales that follow an ad without a tracked click. Returns one row per lag.
    """
    return correlation.halo_correlation(*_load_revenue_and_spend(spark, data_dir))


def cross_channel_halo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ad channel's spend with every channel's later revenue to measure cross-channel effects.

    Returns one row per spend channel, revenue channel and lag of 0 to 2 days. Revenue uses last-click
    attribution.
    """
    shop = ShopTables(spark, data_dir)
    return correlation.cross_channel_halo(shop.channel_revenue, shop.marketing)


def ad_carryover_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate revenue with each channel's adstock (carried-over spend) at ten decay rates.

    Returns one row per channel and decay rate. The rate with the highest correlation indicates how long the
    effect of the channel's ads lasts.
    """
    shop = ShopTables(spark, data_dir)
    return correlation.ad_carryover_correlation(
        correlation.daily_revenue(shop.delivered), shop.marketing
    )


def email_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email sends, opens, clicks, bounces and unsubscribes by month and email type.

    Counts distinct messages rather than events, so a message opened twice counts once.
    """
    return email.email_funnel(ShopTables(spark, data_dir).emails)


def email_driven_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders placed within a week of an email click, with the attributed email.

    Returns one row per order, attributed to the customer's latest click. Used to measure the revenue from
    automated emails.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        email.email_driven_orders(shop.orders, shop.order_totals, shop.emails)
    )


def _load_revenue_and_spend(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    shop = ShopTables(spark, data_dir)
    return correlation.daily_revenue(shop.delivered), correlation.daily_ad_spend(
        shop.marketing
    )
