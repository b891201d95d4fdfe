"""Streaming metrics over staged web sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit

from tillroll.operators import attribution
from tillroll.operators.finance import order_financials
from tillroll.operators.frames import union_by_name
from tillroll.operators.sessions import VISIT_KEY, daily_traffic, visits
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.tables import Table
from tillroll.streaming.orders import OrderLinesFn
from tillroll.streaming.sinks import (
    StreamHandle,
    IncrementalAggregator,
    create_empty_batch,
    start,
    sum_by_keys,
)

# Each ledger row aggregates either a session's orders for one day, or its tracking rows for one source.
_LEDGER_KEY = ("session_id", "order_date", "utm_source")


def start_session_traffic_stream(
    sessions: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Maintain visits and page views per day and source, deduplicating visits by highest page count."""
    spark = sessions.sparkSession
    aggregator = IncrementalAggregator(
        detail=KeyedTable(spark, f"{folder}/visits", ["session_date"]),
        scope=VISIT_KEY,
        merge=visits,
        summary=Table(spark, f"{folder}/daily_traffic"),
        summary_keys=["session_date", "utm_source"],
        summarize=daily_traffic,
        is_log=True,
    )
    aggregator.create_if_missing(visits(sessions).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregator.take(visits(batch_df), batch_id)

    projected_sessions = sessions.select(*VISIT_KEY, "pages_viewed")
    return StreamHandle(
        start(projected_sessions, process_batch, folder, interval),
        aggregator.summary.read,
    )


def start_last_click_revenue_stream(
    orders: DataFrame,
    sessions: DataFrame,
    get_order_lines: OrderLinesFn,
    folder: str,
    interval: str | None = None,
) -> StreamHandle:
    """Maintain last-click orders and revenue per day and source, from two streams that arrive in any order.

    An order is attributed to direct traffic immediately, and reattributed to its source when its session
    arrives. A stream-stream outer join cannot retract a result, so both streams feed a per-session ledger.
    """
    spark = orders.sparkSession
    order_events = orders.select(
        "session_id", "order_id", "order_date", lit(True).alias("is_order")
    )
    events = union_by_name(
        [
            order_events,
            sessions.select("session_id", "utm_source", lit(False).alias("is_order")),
        ]
    )

    def build_ledger_rows(batch_df: DataFrame) -> DataFrame:
        new_orders = batch_df.filter("is_order")
        session_orders = attribution.orders_by_session(
            new_orders, order_financials(get_order_lines(new_orders))
        )
        return union_by_name(
            [
                session_orders,
                attribution.sources_by_session(batch_df.filter("not is_order")),
            ]
        )

    aggregator = IncrementalAggregator(
        detail=KeyedTable(spark, f"{folder}/session_ledger", ["session_id"]),
        scope=["session_id"],
        merge=lambda ledger: sum_by_keys(ledger, _LEDGER_KEY),
        summary=Table(spark, f"{folder}/source_revenue"),
        summary_keys=attribution.ATTRIBUTION_KEY,
        summarize=_attribute_orders,
        is_log=True,
    )
    aggregator.create_if_missing(build_ledger_rows(create_empty_batch(events)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregator.take(build_ledger_rows(batch_df), batch_id)

    return StreamHandle(
        start(events, process_batch, folder, interval), aggregator.summary.read
    )


def _attribute_orders(ledger: DataFrame) -> DataFrame:
    session_orders = ledger.filter(isnotnull("orders")).select(
        "session_id", "order_date", "orders", "revenue_ht"
    )
    session_sources = ledger.filter(isnull("orders")).select(
        "session_id", "utm_source", "session_rows"
    )
    return attribution.attribute_session_orders(session_orders, session_sources)
