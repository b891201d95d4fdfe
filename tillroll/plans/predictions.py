"""Model-fitting jobs. Most backtest on the last months of history and return predictions alongside actuals."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    buyers,
    clusters,
    marketing_mix,
    outcomes,
    spend_response,
    trials,
    uplift,
)
from tillroll.operators import staging
from tillroll.operators.correlation import daily_ad_spend, daily_revenue
from tillroll.operators.customers import delivered_order_values
from tillroll.operators.finance import line_financials
from tillroll.operators.rfm import rfm_metrics
from tillroll.plans.shop import ShopTables, cast_decimals_to_double


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five clusters by recency, frequency and spend.

    Unlike the quartile-based segments, the clusters are learned from the data. Returns one row per buyer with
    a dated order.
    """
    return cast_decimals_to_double(
        clusters.assign_buyer_clusters(
            rfm_metrics(ShopTables(spark, data_dir).delivered)
        )
    )


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which buyers churn, meaning they place no order in the last 90 days of history.

    Returns one row per customer who had purchased by the cutoff date. Serves as a backtest for
    ``buyer_forecast``.
    """
    return cast_decimals_to_double(
        buyers.predict_churn(ShopTables(spark, data_dir).delivered)
    )


def predicted_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's net revenue over the last 180 days of history.

    Returns one row per customer who had purchased by the cutoff date, with their prior spend and their actual
    spend in the holdout period.
    """
    return cast_decimals_to_double(
        buyers.predict_value(ShopTables(spark, data_dir).delivered)
    )


def buyer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each buyer's churn over the next 90 days and net revenue over the next 180 days."""
    return cast_decimals_to_double(
        buyers.forecast_buyers(ShopTables(spark, data_dir).delivered)
    )


def order_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which orders from the last 90 days are cancelled or returned.

    Uses only features available at checkout, when a risky order can still be reviewed. Returns one row per
    delivered or failed order.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        outcomes.predict_order_failure(shop.orders, shop.customers)
    )


def session_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which sessions from the last 90 days convert to an order.

    Scoring does not require a link to the order, so the model can estimate untracked conversions. Returns one
    row per valid session.
    """
    shop = ShopTables(spark, data_dir)
    return outcomes.predict_session_conversion(shop.sessions, shop.orders)


def spend_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the revenue associated with each euro of ad spend at lags of zero, one and two days.

    Returns one row per term of a least-squares regression. A trend term prevents overall growth from being
    mistaken for an advertising effect.
    """
    shop = ShopTables(spark, data_dir)
    return spend_response.spend_lag_regression(
        daily_revenue(shop.delivered), daily_ad_spend(shop.marketing)
    )


def marketing_mix_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ad channel's incremental revenue and propose a better budget allocation.

    Returns one row per channel, with its carry-over, saturation, average and marginal return, and proposed
    spend. The return estimates have 95% intervals, and ``curve_is_identified`` indicates whether the data was
    sufficient to identify the response curve.
    """
    shop = ShopTables(spark, data_dir)
    return marketing_mix.fit_marketing_mix(
        daily_revenue(shop.delivered), shop.marketing
    )


def email_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental repeat revenue caused by each email type.

    Returns one row per type, with the revenue per send above the recipients' expected baseline spend and a
    95% confidence interval.
    """
    shop = ShopTables(spark, data_dir)
    return uplift.email_uplift(shop.emails, shop.delivered, shop.customers)


def email_holdout_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the incremental revenue of each email type from a randomised holdout experiment.

    Returns one row per type, with the 14-day revenue of the treatment and holdout groups, their difference
    and its 95% confidence interval. Unlike ``email_uplift``, this is free of selection bias from email
    targeting.
    """
    shop = ShopTables(spark, data_dir)
    orders = staging.stage_orders(shop.table("trial_orders"))
    lines = line_financials(staging.stage_order_items(shop.table("trial_order_items")))
    holdout_df = staging.stage_email_holdout(shop.table("email_holdout"))
    matched_holdout_df = holdout_df.join(shop.customers, "customer_id", "semi")
    return trials.holdout_uplift(
        matched_holdout_df, delivered_order_values(orders, lines, shop.customers)
    )
