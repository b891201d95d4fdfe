"""Streaming jobs. Each processes the files that arrived since its last run and returns its persisted result.

Schedule a job with a fixed ``output_dir`` to keep its tables up to date, or use ``tillroll.streaming`` with a
trigger interval for a long-running query.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import staging
from tillroll.plans.shop import ShopTables, resolve_output_dir, cast_decimals_to_double
from tillroll.sources.inputs import stream_table
from tillroll.streaming import imports, orders, traffic


def stream_csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import landed CSV lines exactly once and return a per-file summary.

    Valid, typed rows are appended to one table per feed and invalid lines to ``quarantined_lines``, using the
    same validation rules as the batch imports.
    """
    landing_df = stream_table(spark, data_dir, "landing_csv")
    return imports.start_import_stream(
        landing_df, _folder(spark, output_dir, "csv_import")
    ).wait()


def stream_order_financials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update order totals as order lines arrive, with no limit on lateness.

    Changed orders are upserted into ``order_totals``, which always matches ``order_financials`` over the
    lines processed so far.
    """
    items = staging.stage_order_items(stream_table(spark, data_dir, "raw_order_items"))
    return cast_decimals_to_double(
        orders.start_order_totals_stream(
            items, _folder(spark, output_dir, "order_financials")
        ).wait()
    )


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily net revenue and return on ad spend as orders arrive.

    Late-arriving orders are counted under their order date in the ``daily_revenue`` table.
    """
    shop = ShopTables(spark, data_dir)
    stream_dir = _folder(spark, output_dir, "daily_revenue")
    query = orders.start_daily_revenue_stream(
        _stream_orders(shop), shop.lines_of, shop.customers, shop.marketing, stream_dir
    )
    return cast_decimals_to_double(query.wait())


def stream_customer_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each buyer's order count, lifetime value and latest order date.

    Changed buyers are upserted into ``customer_value`` for the CRM.
    """
    shop = ShopTables(spark, data_dir)
    stream_dir = _folder(spark, output_dir, "customer_value")
    return cast_decimals_to_double(
        orders.start_customer_value_stream(
            _stream_orders(shop), shop.lines_of, shop.customers, stream_dir
        ).wait()
    )


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a country's order failure rate reaches 10% in a one-week sliding window.

    A window needs at least 20 orders to trigger an alert. Returns all windows for every country; those that
    trigger an alert are also written to ``failure_alerts``.
    """
    shop = ShopTables(spark, data_dir)
    stream_dir = _folder(spark, output_dir, "failure_alerts")
    return orders.start_failure_alerts_stream(
        _stream_orders(shop), shop.customers, stream_dir
    ).wait()


def stream_order_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain order counts by month and status from out-of-order change events.

    Changes are merged into ``current_orders``. A stale event never overwrites a newer change or a deletion.
    """
    shop = ShopTables(spark, data_dir)
    stream_dir = _folder(spark, output_dir, "order_changes")
    changes = staging.stage_order_changes(
        stream_table(spark, data_dir, "order_changes")
    )
    return orders.start_status_counts_stream(changes, shop.orders, stream_dir).wait()


def stream_session_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain visit counts per day and source, deduplicating redelivered sessions.

    The ``daily_traffic`` table also includes page views and single-page visits.
    """
    shop = ShopTables(spark, data_dir)
    stream_dir = _folder(spark, output_dir, "session_traffic")
    return traffic.start_session_traffic_stream(_sessions(shop), stream_dir).wait()


def stream_last_click_attribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain last-click revenue per source, whether an order or its session arrives first.

    In ``source_revenue``, an order is attributed to direct traffic until its session arrives.
    """
    shop = ShopTables(spark, data_dir)
    stream_dir = _folder(spark, output_dir, "last_click_attribution")
    query = traffic.start_last_click_revenue_stream(
        _stream_orders(shop), _sessions(shop), shop.lines_of, stream_dir
    )
    return cast_decimals_to_double(query.wait())


def _stream_orders(shop: ShopTables) -> DataFrame:
    return staging.stage_orders(stream_table(shop.spark, shop.data_dir, "raw_orders"))


def _sessions(shop: ShopTables) -> DataFrame:
    return staging.stage_web_sessions(
        stream_table(shop.spark, shop.data_dir, "raw_web_sessions")
    )


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/live_{name}"
