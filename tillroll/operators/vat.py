"""VAT due at the rate of the customer's country, as opposed to the tax charged at checkout."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, trunc, when

from tillroll.functions.money import included_tax, zero_if_null, vat_rate
from tillroll.operators.finance import is_delivered, line_financials, is_active_line
from tillroll.operators.skew import skew_join
from tillroll.rules import VAT_RATES


def country_vat_margin(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    rates: Mapping[str, Decimal] = VAT_RATES,
) -> DataFrame:
    """Recompute line financials at each country's VAT rate, keeping the charged tax if the rate is unknown."""
    countries = _order_countries(orders, customers).select("order_id", "country")
    items_with_rate = skew_join(items, countries, "order_id", "left").withColumn(
        "vat_rate", vat_rate("country", rates)
    )
    expected_tax = included_tax("unit_price_paid_ttc_eur", "vat_rate")
    unit_tax = when(isnull("vat_rate"), col("unit_tax_amount_eur")).otherwise(
        expected_tax
    )
    recomputed_lines = line_financials(
        items_with_rate.withColumn("unit_tax_amount_eur", unit_tax)
    )
    return recomputed_lines.select(
        *line_financials(items).columns, "country", "vat_rate"
    )


def vat_audit(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    rates: Mapping[str, Decimal] = VAT_RATES,
) -> DataFrame:
    """Compare charged and expected tax on delivered sales by calendar quarter, for each country in ``rates``."""
    taxable_orders = _order_countries(
        orders.filter(is_delivered()), customers.filter(col("country").isin(*rates))
    )
    active_items = items.filter(is_active_line()).dropna(
        subset=["unit_price_paid_ttc_eur", "quantity"]
    )
    unit_taxes = {
        "charged": zero_if_null("unit_tax_amount_eur"),
        "expected": included_tax("unit_price_paid_ttc_eur", vat_rate("country", rates)),
    }
    charged = col("charged")
    expected = col("expected")
    quantity = col("quantity")
    return (
        skew_join(active_items, taxable_orders, "order_id")
        .withColumns(unit_taxes)
        .groupBy("country", trunc("order_date", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("line_count"),
            count_if(charged != expected).alias("mismatched_lines"),
            F.sum(charged * quantity).alias("charged_tax_eur"),
            F.sum(expected * quantity).alias("expected_tax_eur"),
        )
        .withColumn("tax_gap_eur", col("charged_tax_eur") - col("expected_tax_eur"))
    )


def _order_countries(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join orders to their customer's country, deduplicating by order id to avoid fan-out in joins to lines."""
    joined_df = skew_join(orders, customers, "customer_id")
    return joined_df.select("order_id", "order_date", "country").dropDuplicates(
        ["order_id"]
    )
