"""Jobs for the finance team."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import catalogue, failures, finance, ranking, vat
from tillroll.plans.layers import FINANCE_MART, LINES_MODEL, ORDER_TOTALS_MODEL
from tillroll.plans.shop import ShopTables, materialize, cast_decimals_to_double
from tillroll.session import checkpoint_to_shared_dir


def line_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize each order line's revenue with and without tax, cost and net margin.

    All lines are included, regardless of status. All other amounts are derived from this table.
    """
    return cast_decimals_to_double(
        ShopTables(spark, data_dir).store(LINES_MODEL, output_dir)
    )


def order_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize each order's totals, excluding cancelled lines.

    Lines with a null status are also excluded, and orders with no remaining lines are omitted.
    """
    return cast_decimals_to_double(
        ShopTables(spark, data_dir).store(ORDER_TOTALS_MODEL, output_dir)
    )


def finance_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize order financials enriched with the customer's country and demographics.

    One row per source order row, of any status, that has a known customer and an active line. This mart feeds
    the finance dashboard.
    """
    return cast_decimals_to_double(
        ShopTables(spark, data_dir).store(FINANCE_MART, output_dir)
    )


def finance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue, margin and margin rate by month and country.

    These are the finance dashboard's headline metrics, and their totals match the finance mart.
    """
    return cast_decimals_to_double(
        finance.finance_summary(ShopTables(spark, data_dir).finance_mart)
    )


def finance_dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize subtotals for every combination of the finance dashboard's filters.

    Medians and distinct order counts are non-additive, so a BI tool cannot roll them up. Every grouping set of
    month, country, status and payment method is therefore precomputed.
    """
    shop = ShopTables(spark, data_dir)
    cube_df = finance.finance_cube(
        shop.finance_mart, orders=None if shop.warehouse_dir else shop.orders
    )
    return cast_decimals_to_double(
        materialize(cube_df, output_dir, "finance_dashboard_cube")
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly net revenue between the marts and the analyses.

    One row per order month, with the four totals and the reconciling amounts: undelivered orders,
    unknown customers, duplicate sessions and cancelled lines.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        finance.revenue_reconciliation(
            shop.orders, shop.lines, shop.customers, shop.sessions
        )
    )


def quantile_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order its exact net revenue quartile; equal revenues share a quartile.

    One row per order with an active line, scored from 1 (lowest) to 4 (highest).
    """
    totals = ShopTables(spark, data_dir).order_totals.dropna(subset="order_id")
    revenues = checkpoint_to_shared_dir(
        totals.select("order_id", totals["order_revenue_ht_eur"].alias("revenue_ht"))
    )
    return cast_decimals_to_double(
        ranking.quantile_scores(revenues, {"score": "revenue_ht"})
    )


def country_vat_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute line financials using the VAT rate of the customer's country.

    The checkout sometimes charges another country's rate, which misstates the margin. One row per line; if
    the country has no known rate, the charged tax is kept.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        vat.country_vat_margin(shop.items, shop.orders, shop.customers)
    )


def vat_by_country_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the tax charged on delivered sales against the tax due, by country and quarter.

    A positive ``tax_gap_eur`` means tax was overcharged.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        vat.vat_audit(shop.items, shop.orders, shop.customers)
    )


def top_products_by_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net margin in each category.

    Ties for tenth place are all included. Each row has the product's share of the category's margin.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        catalogue.top_products_by_margin(shop.lines, shop.products)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products most often bought together with each product, for cross-selling.

    ``confidence`` is the share of the product's delivered baskets that also contain the paired product, and
    ``lift`` is the ratio of that share to the share expected by chance.
    """
    shop = ShopTables(spark, data_dir)
    return catalogue.products_bought_together(shop.orders, shop.items, shop.products)


def discount_code_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount amount, revenue and margin for each discount code.

    One row per code, without normalization, over delivered orders of known customers. The discount is measured
    against list prices.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        catalogue.discount_code_performance(
            shop.orders, shop.items, shop.customers, shop.products
        )
    )


def failure_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of orders that were cancelled or returned in each country.

    An unusually high rate suggests a carrier or customs problem.
    """
    shop = ShopTables(spark, data_dir)
    return failures.failure_rate_by_country(shop.orders, shop.customers)


def country_failure_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a country's order failure rate is significantly higher than other countries'.

    One row per month and country. Only z-scores of 3 or more are flagged, as these rarely occur by chance.
    """
    shop = ShopTables(spark, data_dir)
    return failures.failure_anomalies(shop.orders, shop.customers)
