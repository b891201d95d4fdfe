"""Streaming metrics over staged orders, order lines and order changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.functions.money import safe_divide
from tillroll.operators import changes, correlation, failures
from tillroll.operators.customers import (
    aggregate_buyer_totals,
    merge_buyer_totals,
    delivered_order_values,
)
from tillroll.operators.finance import is_delivered, line_financials, order_financials
from tillroll.operators.skew import skew_join
from tillroll.session import checkpoint_to_shared_dir
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.tables import Table
from tillroll.streaming.sinks import (
    StreamHandle,
    IncrementalAggregator,
    apply_summary_delta,
    create_empty_batch,
    start,
)

# Looks up the priced lines for a batch of orders without a full scan. The result may include lines of other
# orders. See ``Shop.lines_of``.
OrderLinesFn = Callable[[DataFrame], DataFrame]

# Spark cannot push column pruning through ``foreachBatch``, so the required columns are selected up front.
_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_status")


def start_order_totals_stream(
    items: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Run ``order_financials`` over a stream of order lines, and upsert the orders that each batch changes."""
    totals = order_financials(line_financials(items))
    table = KeyedTable(items.sparkSession, f"{folder}/order_totals", ["order_id"])
    table.create_if_missing(totals.schema)

    def process_batch(updated_totals: DataFrame, _: int) -> None:
        # Spark must consume a replayed batch to commit its state, so don't skip it. The upsert is idempotent.
        table.upsert(updated_totals)

    return StreamHandle(
        start(totals, process_batch, folder, interval, "update"), table.read
    )


def start_customer_value_stream(
    orders: DataFrame,
    get_order_lines: OrderLinesFn,
    customers: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamHandle:
    """Maintain each known customer's delivered order count, total value and first and last order dates.

    The semi join to customers runs after aggregation, once the guest account is reduced to a single row.
    """

    def compute_buyer_totals(batch_df: DataFrame) -> DataFrame:
        order_values = skew_join(
            batch_df, order_financials(get_order_lines(batch_df)), "order_id"
        )
        return aggregate_buyer_totals(order_values).join(
            customers, "customer_id", "semi"
        )

    table = KeyedTable(orders.sparkSession, f"{folder}/customer_value", ["customer_id"])
    table.create_if_missing(compute_buyer_totals(create_empty_batch(orders)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint_to_shared_dir(compute_buyer_totals(batch_df))
        existing_totals = table.lookup(batch_totals.select("customer_id"))
        table.upsert(
            merge_buyer_totals(existing_totals.unionByName(batch_totals)), batch_id
        )

    delivered = orders.filter(is_delivered()).select(*_ORDER_COLUMNS)
    return StreamHandle(start(delivered, process_batch, folder, interval), table.read)


def start_daily_revenue_stream(
    orders: DataFrame,
    get_order_lines: OrderLinesFn,
    customers: DataFrame,
    marketing: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamHandle:
    """Maintain daily delivered orders, net revenue, ad spend and return on ad spend (ROAS)."""
    ad_spend = correlation.daily_ad_spend(marketing)

    def compute_daily_revenue(batch_df: DataFrame) -> DataFrame:
        return correlation.daily_revenue(
            delivered_order_values(batch_df, get_order_lines(batch_df), customers)
        )

    def add_spend_and_roas(daily_df: DataFrame) -> DataFrame:
        return daily_df.join(ad_spend, "date", "left").withColumn(
            "roas", safe_divide("revenue_ht", "ad_spend_eur")
        )

    table = Table(orders.sparkSession, f"{folder}/daily_revenue")
    table.create_if_missing(
        add_spend_and_roas(compute_daily_revenue(create_empty_batch(orders))).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_summary_delta(
            table,
            compute_daily_revenue(batch_df),
            ["date"],
            batch_id,
            add_spend_and_roas,
        )

    delivered = orders.filter(is_delivered()).select(*_ORDER_COLUMNS)
    return StreamHandle(start(delivered, process_batch, folder, interval), table.read)


def start_failure_alerts_stream(
    orders: DataFrame, customers: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Maintain each country's failure rate over one-week sliding windows, with alerts in a separate table.

    Late-arriving orders can raise or clear an alert for a past window.
    """
    spark = orders.sparkSession
    windows = Table(spark, f"{folder}/failure_windows")
    alerts = Table(spark, f"{folder}/failure_alerts")
    schema = failures.flag_alerts(
        failures.sliding_failure_counts(orders, customers)
    ).schema
    windows.create_if_missing(schema)
    alerts.create_if_missing(schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = failures.sliding_failure_counts(batch_df, customers)
        apply_summary_delta(
            windows, counts, ["country", "window_end"], batch_id, failures.flag_alerts
        )
        alerts.replace(windows.read().filter("alert"), batch_id)

    return StreamHandle(
        start(orders.select(*_ORDER_COLUMNS), process_batch, folder, interval),
        windows.read,
    )


def start_status_counts_stream(
    order_changes: DataFrame,
    initial_orders: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamHandle:
    """Merge a CDC stream into a stored order table, and maintain order counts by month and status."""
    spark = order_changes.sparkSession
    orders = KeyedTable(spark, f"{folder}/current_orders", ["order_id"])
    counts = Table(spark, f"{folder}/status_counts")
    if not orders.exists():
        orders.fill(changes.orders_to_initial_changes(initial_orders))
    if not counts.exists():
        counts.replace(changes.status_counts(orders.read()))
    aggregator = IncrementalAggregator(
        detail=orders,
        scope=["order_id"],
        merge=changes.latest_versions,
        summary=counts,
        summary_keys=["order_month", "order_status"],
        summarize=changes.status_counts,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregator.take(changes.latest_versions(batch_df), batch_id)

    return StreamHandle(
        start(order_changes, process_batch, folder, interval), counts.read
    )
