"""Jobs for the CRM team: customer lifetime value and retention."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cohorts, customers, estimates
from tillroll.plans.layers import CUSTOMER_MART
from tillroll.plans.shop import ShopTables, cast_decimals_to_double


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize each customer's cohort, delivered orders, lifetime revenue, margin and active period.

    Returns one row per customer, including non-buyers. Lifetime value is historical spend, not a forecast.
    """
    return cast_decimals_to_double(
        ShopTables(spark, data_dir).store(CUSTOMER_MART, output_dir)
    )


def lifetime_value_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lifetime value per acquisition channel, with a 95% bootstrap confidence interval.

    A few high-spending outliers can skew a mean, so the interval shows whether two channels really differ.
    No interval is computed for channels with fewer than 30 customers.
    """
    return estimates.bootstrap_mean_intervals(
        ShopTables(spark, data_dir).customer_mart,
        "acquisition_channel",
        "lifetime_value_ht_eur",
        "customer_id",
    ).withColumnRenamed("rows", "customers")


def delivered_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders with their net value, signup cohort and cohort index (months since signup).

    This is the input to the retention, correlation and segmentation jobs. Unlike in the marts, an order's
    value includes all of its lines, even cancelled ones.
    """
    return cast_decimals_to_double(
        customers.add_cohort_index(ShopTables(spark, data_dir).delivered)
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct buyer counts by signup cohort and months since signup.

    These counts feed the retention heatmap. Combinations without buyers are omitted.
    """
    return cohorts.cohort_activity(ShopTables(spark, data_dir).delivered)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signup cohort's monthly buyers as a share of its baseline buyers.

    The baseline is the cohort's buyer count at the lowest cohort index found in any cohort, so rates can
    exceed 1.
    """
    return cohorts.cohort_retention(cohort_activity(spark, data_dir))


def cohort_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cohort retention into a matrix with one row per signup cohort and 24 monthly columns.

    Cells hold the rates from ``cohort_retention`` and are null where there were no buyers.
    """
    return cohorts.pivot_cohort_matrix(
        cohort_retention(spark, data_dir), "retention_rate"
    )


def signup_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retention matrix relative to all signups, so orders dated before signup cannot skew it."""
    shop = ShopTables(spark, data_dir)
    activity = cohorts.cohort_activity(shop.delivered)
    signups = cohorts.cohort_signups(shop.customers)
    return cohorts.pivot_cohort_matrix(
        cohorts.cohort_retention(activity, signups), "retention_rate"
    )


def approx_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by cohort and months since signup, for a cheap refresh of the heatmap.

    Order row counts are exact; buyer counts are typically accurate to within 1%.
    """
    return estimates.approx_cohort_activity(ShopTables(spark, data_dir).delivered)


def cohort_cumulative_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative net revenue per signup over each cohort's first 24 months.

    Returns one row per signup cohort and elapsed month, without gaps. Useful for setting an acceptable
    customer acquisition cost.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        cohorts.cohort_cumulative_ltv(shop.customers, shop.orders, shop.order_totals)
    )


def cohort_ltv_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cumulative revenue per signup into one row per cohort and one column per month since signup.

    Months that a cohort has not reached yet are null.
    """
    return cohorts.pivot_cohort_matrix(
        cohort_cumulative_ltv(spark, data_dir), "ltv_per_customer"
    )


def signup_retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of signups who purchase, by cohort, acquisition channel and months since signup.

    Shows which channels acquire customers with the best retention. Months without buyers are omitted.
    """
    shop = ShopTables(spark, data_dir)
    return cohorts.signup_retention_by_channel(shop.delivered, shop.customers)


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-second-purchase curve for each acquisition channel.

    Returns one row per channel and number of elapsed days at which a repeat purchase occurred, with the
    cumulative probability of a repeat purchase by that day.
    """
    shop = ShopTables(spark, data_dir)
    return cohorts.repeat_purchase_curve(shop.delivered, shop.customers)


def monthly_buyer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly new, retained, reactivated and lapsed buyers, and new versus returning revenue.

    Separates growth from acquisition and growth from retention. Returns one row per month, without gaps.
    """
    return cast_decimals_to_double(
        cohorts.monthly_buyer_flows(ShopTables(spark, data_dir).delivered)
    )
