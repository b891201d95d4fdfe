"""Product margin rankings, market basket analysis and discount code performance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    rank,
    row_number,
)

from tillroll.functions.money import safe_divide, total
from tillroll.operators.finance import (
    is_delivered,
    line_financials,
    is_active_line,
    join_orders_with_customers,
)
from tillroll.operators.skew import skew_join
from tillroll.session import checkpoint_to_shared_dir


def top_products_by_margin(
    lines: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products in each category by net margin, including ties.

    Lines are aggregated first, so the join and the ranking process one row per catalogue product.
    """
    sales = (
        lines.filter(is_active_line())
        .groupBy("product_id")
        .agg(
            total("quantity").alias("units"),
            total("total_ht_eur").alias("revenue_ht"),
            total("net_margin_eur").alias("margin"),
        )
    )
    category_window = Window.partitionBy("product_category")
    return (
        products.select("product_id", "product_name", "product_category")
        .join(sales, "product_id")
        .withColumns(
            {
                "margin_rank": rank()
                .over(category_window.orderBy(desc("margin")))
                .cast("long"),
                "category_share": safe_divide(
                    "margin", F.sum("margin").over(category_window)
                ),
            }
        )
        .filter(col("margin_rank") <= top_n)
    )


def products_bought_together(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each product's ``top_n`` co-purchased products by shared basket count. The lower id breaks ties.

    A basket is the set of known products on a delivered order's active lines, so its size is bounded by the
    catalogue. Pairs are pre-aggregated within each partition, so only the counts are shuffled.
    """
    known_items = skew_join(
        items.filter(is_active_line()), products, "product_id", "semi", sample=items
    )
    baskets = checkpoint_to_shared_dir(
        known_items.groupBy("order_id")
        .agg(collect_set("product_id").alias("basket"))
        .join(
            orders.filter(is_delivered()).select("order_id").distinct(),
            "order_id",
            "semi",
        )
        .select("basket")
    )
    basket_items = baskets.withColumn("product_id", explode("basket"))
    basket_counts = basket_items.groupBy("product_id").agg(count("*").alias("baskets"))
    numeric_id_order = col("companion_id").try_cast("decimal(38, 0)").asc_nulls_last()
    sort_keys = [desc("shared_baskets"), numeric_id_order, "companion_id"]
    rank_window = Window.partitionBy("product_id").orderBy(*sort_keys)
    confidence = safe_divide("shared_baskets", "baskets")
    return (
        basket_items.withColumn("companion_id", explode("basket"))
        .filter(col("product_id") != col("companion_id"))
        .groupBy("product_id", "companion_id")
        .agg(count("*").alias("shared_baskets"))
        .withColumn("companion_rank", row_number().over(rank_window))
        .filter(col("companion_rank") <= top_n)
        .join(basket_counts, "product_id")
        .join(basket_counts.toDF("companion_id", "companion_baskets"), "companion_id")
        .select(
            "product_id",
            "companion_id",
            col("companion_rank").cast("long"),
            "shared_baskets",
            confidence.alias("confidence"),
            safe_divide(confidence * baskets.count(), "companion_baskets").alias(
                "lift"
            ),
        )
    )


def discount_code_performance(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate delivered orders by discount code: discount off list price, revenue and margin."""
    priced_items = skew_join(
        items.filter(is_active_line()), products, "product_id", "left"
    )
    discount = (col("retail_price_ttc_eur") - col("unit_price_paid_ttc_eur")) * col(
        "quantity"
    )
    amount_cols = {
        "revenue_ht": "total_ht_eur",
        "margin": "net_margin_eur",
        "discount_ttc_eur": "saved",
    }
    order_amounts = (
        line_financials(priced_items.withColumn("saved", discount))
        .groupBy("order_id")
        .agg(
            *[F.sum(source_col).alias(name) for name, source_col in amount_cols.items()]
        )
    )
    return (
        join_orders_with_customers(
            orders.filter(is_delivered()), order_amounts, customers
        )
        .groupBy("discount_code")
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            *[total(name).alias(name) for name in amount_cols],
        )
        .withColumn("margin_rate", safe_divide("margin", "revenue_ht"))
    )
