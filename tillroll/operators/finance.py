"""Revenue, tax, cost and margin calculations, from order lines to finance dashboard aggregates.

Shipping fees are passed through but excluded from revenue and margin. Input rows are not deduplicated;
``quality`` reports duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    isnotnull,
    lit,
    sequence,
    when,
)

from tillroll.functions.calendar import month_start
from tillroll.functions.money import safe_divide, total
from tillroll.operators.frames import null_safe_join
from tillroll.operators.ranking import exact_median
from tillroll.operators.skew import (
    repartition_by_row_count,
    is_broadcastable,
    skew_join,
)
from tillroll.rules import CANCELLED, DELIVERED
from tillroll.session import checkpoint_to_shared_dir

# Maps each order-level total to the line-level column it sums.
ORDER_AMOUNTS = {
    "order_revenue_ttc_eur": "total_ttc_eur",
    "order_revenue_ht_eur": "total_ht_eur",
    "order_tax_eur": "total_tax_eur",
    "order_total_cost_eur": "total_cost_eur",
    "order_net_margin_eur": "net_margin_eur",
}
UNIT_AMOUNTS = ("unit_price_paid_ttc_eur", "unit_tax_amount_eur", "unit_cost_eur")
DASHBOARD_FILTERS = ("order_month", "country", "order_status", "payment_method")


def is_active_line() -> Column:
    """Return a predicate for lines included in order totals. Cancelled and null statuses are excluded."""
    return col("item_status") != CANCELLED


def is_delivered() -> Column:
    return col("order_status") == DELIVERED


def line_financials(items: DataFrame) -> DataFrame:
    """Convert each staged line's unit amounts to line totals. A total is null if any of its operands is null."""
    price, tax, cost = (col(name) for name in UNIT_AMOUNTS)
    net_price = price - tax
    unit_amounts = {
        "total_ttc_eur": price,
        "total_tax_eur": tax,
        "total_ht_eur": net_price,
        "total_cost_eur": cost,
        "net_margin_eur": net_price - cost,
    }
    quantity = col("quantity")
    return items.withColumns(
        {name: amount * quantity for name, amount in unit_amounts.items()}
    ).drop(*UNIT_AMOUNTS)


def order_financials(lines: DataFrame) -> DataFrame:
    """Aggregate active lines to one row per order. ``total_items_ordered`` counts lines, not units."""
    return (
        lines.filter(is_active_line())
        .groupBy("order_id")
        .agg(
            count("item_id").alias("total_items_ordered"),
            *[
                F.sum(amount_col).alias(name)
                for name, amount_col in ORDER_AMOUNTS.items()
            ],
        )
    )


def prefilter_lines_by_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter ``lines`` to the given ``orders`` with a semi join, if the order IDs are small enough to broadcast.

    This avoids aggregating the full order history for a small incremental update. With many orders,
    aggregating before the join shuffles less data, so ``lines`` is returned unfiltered.
    """
    order_ids = orders.select("order_id")
    return (
        lines.join(broadcast(order_ids.distinct()), "order_id", "semi")
        if is_broadcastable(order_ids)
        else lines
    )


def join_orders_with_customers(
    orders: DataFrame, order_metrics: DataFrame, customers: DataFrame
) -> DataFrame:
    """Inner join orders to ``customers`` and ``order_metrics``, keeping the columns of all three.

    Customers are joined first so that the amounts in ``order_metrics`` are shuffled only once.
    """
    return skew_join(
        skew_join(orders, customers, "customer_id"),
        order_metrics,
        "order_id",
        sample=orders,
    )


def finance_mart(
    orders: DataFrame, order_totals: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich orders of any status with their totals and the customer's country and demographics."""
    return join_orders_with_customers(orders, order_totals, customers).select(
        "order_id",
        "order_date",
        "order_status",
        "country",
        "customer_age",
        "customer_gender",
        "payment_method",
        "discount_code",
        "shipping_fees_eur",
        "total_items_ordered",
        *ORDER_AMOUNTS,
    )


def finance_summary(
    mart: DataFrame, by: Sequence[str] = ("order_month", "country")
) -> DataFrame:
    """Aggregate order count, net revenue and margin from the finance mart. The margin rate is a ratio of sums."""
    return (
        mart.withColumn("order_month", month_start("order_date"))
        .groupBy(*by)
        .agg(
            count("*").alias("orders"),
            F.sum("order_revenue_ht_eur").alias("revenue_ht"),
            F.sum("order_net_margin_eur").alias("margin"),
        )
        .withColumn("margin_rate", safe_divide("margin", "revenue_ht"))
    )


def finance_cube(
    mart: DataFrame,
    dimensions: Sequence[str] = DASHBOARD_FILTERS,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Compute subtotals and exact medians of the finance mart for every subset of ``dimensions``.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up dimension, with the first dimension as the
    most significant bit. It distinguishes a subtotal from a group whose value is null. The mart is
    pre-aggregated to one row per cell and amount before being expanded across the grouping sets. Duplicates
    of an order collapse into the same row, so distinct order counts are additive.

    If the mart is not materialised, pass its source ``orders`` to size the partitions without evaluating it.
    """
    amount_col = "order_revenue_ht_eur"
    num_grouping_sets = 2 ** len(dimensions)
    orders = mart if orders is None else orders
    cells = checkpoint_to_shared_dir(
        repartition_by_row_count(mart, ["order_id"], orders.count(), sample=orders)
        .withColumn("order_month", month_start("order_date"))
        .groupBy(*dimensions, amount_col)
        .agg(
            count("*").alias("order_rows"),
            count_distinct("order_id").alias("distinct_orders"),
            F.sum("order_net_margin_eur").alias("margin"),
        )
    )
    subtotals = cells.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("order_rows").alias("order_rows"),
        F.sum("distinct_orders").alias("distinct_orders"),
        F.sum(col(amount_col) * col("order_rows")).alias("revenue_ht"),
        F.sum("margin").alias("margin"),
    )
    grouping_ids = explode(sequence(lit(0), lit(num_grouping_sets - 1)))
    masked_dimensions = {
        name: when(bit_get("rolled_up", lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    group_keys = ["rolled_up", *dimensions]
    # Partition by amount so that the exploded rows are combined map-side, before the next shuffle.
    cells_by_amount = repartition_by_row_count(
        cells, [amount_col], cells.count() * num_grouping_sets
    )
    expanded_cells = cells_by_amount.withColumn("rolled_up", grouping_ids).withColumns(
        masked_dimensions
    )
    medians = exact_median(
        expanded_cells, group_keys, amount_col, "median_order_ht", weight="order_rows"
    )
    return null_safe_join(subtotals, medians, group_keys, "left").select(
        *group_keys,
        "order_rows",
        "distinct_orders",
        "revenue_ht",
        "margin",
        "median_order_ht",
    )


def revenue_reconciliation(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Reconcile the four definitions of net revenue by month.

    The finance mart requires a known customer. The customer mart also requires the order to be delivered.
    The attribution mart includes unknown customers and counts an order again for each duplicate of its
    session. The statistical analyses use delivered orders, including their cancelled lines.
    """
    net_amount = col("total_ht_eur")
    order_totals = lines.groupBy("order_id").agg(
        F.sum(when(is_active_line(), net_amount)).alias("kept"),
        F.sum(when(is_active_line(), None).otherwise(net_amount)).alias("dropped"),
    )
    known_customers = customers.select("customer_id", lit(True).alias("has_account"))
    duplicate_sessions = (
        sessions.groupBy("session_id")
        .agg((count("*") - 1).alias("repeats"))
        .filter("repeats > 0")
    )
    enriched_orders = orders
    for join_key, lookup in (
        ("order_id", order_totals),
        ("customer_id", known_customers),
        ("session_id", duplicate_sessions),
    ):
        enriched_orders = skew_join(
            enriched_orders, lookup, join_key, "left", sample=orders
        )

    active_amount = col("kept")
    is_known_customer = isnotnull("has_account")
    finance_revenue = total(when(is_known_customer, active_amount))
    lifetime_revenue = total(when(is_known_customer & is_delivered(), active_amount))
    unknown_customer_revenue = total(when(~is_known_customer, active_amount))
    duplicate_session_revenue = total(active_amount * col("repeats"))
    dropped_line_revenue = total(
        when(is_known_customer & is_delivered(), col("dropped"))
    )
    return enriched_orders.groupBy(month_start("order_date").alias("order_month")).agg(
        finance_revenue.alias("finance_revenue"),
        lifetime_revenue.alias("lifetime_revenue"),
        (finance_revenue - lifetime_revenue).alias("undelivered_revenue"),
        unknown_customer_revenue.alias("unknown_customer_revenue"),
        duplicate_session_revenue.alias("repeated_session_revenue"),
        (finance_revenue + unknown_customer_revenue + duplicate_session_revenue).alias(
            "attribution_revenue"
        ),
        dropped_line_revenue.alias("dropped_line_revenue"),
        (lifetime_revenue + dropped_line_revenue).alias("analysis_revenue"),
    )
