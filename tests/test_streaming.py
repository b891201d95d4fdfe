"""Streaming output is independent of arrival order, batch size, restarts and replays."""

import os
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    fetch_reference_rows,
)
from tests.shops import (
    append_parquet_file,
    generate_messy_tables,
    worked_example,
    write_shop_tables,
)
from tillroll.operators import staging
from tillroll.plans import live
from tillroll.plans.catalog import JOBS
from tillroll.plans.shop import cast_decimals_to_double
from tillroll.sources.inputs import SchemaError, stream_table
from tillroll.sources.keyed_tables import IDS_PER_RANGE
from tillroll.sources.tables import Table
from tillroll.streaming.orders import start_order_totals_stream
from tillroll.streaming.sinks import STATE_STORE_CONFIG

STREAMED_TABLES = {
    "stream_csv_import": ["landing_csv"],
    "stream_order_financials": ["raw_order_items"],
    "stream_daily_revenue": ["raw_orders"],
    "stream_customer_value": ["raw_orders"],
    "stream_failure_alerts": ["raw_orders"],
    "stream_order_changes": ["order_changes"],
    "stream_session_traffic": ["raw_web_sessions"],
    "stream_last_click_attribution": ["raw_orders", "raw_web_sessions"],
}


def uncommit_last_batch(output_dir: str) -> None:
    """Simulate a crash after the sink writes a batch but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(output_dir).glob("*/_progress/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_file_with_missing_column_fails_stream_and_is_not_consumed(
    spark, worked_shop, tmp_path
):
    items = worked_example()["raw_order_items"]
    data_dir = tmp_path / "in"
    output_dir = f"{tmp_path}/out"
    # Spark infers a directory's schema from the first file by name.
    file = append_parquet_file(data_dir, "raw_order_items", items[:5]).rename(
        data_dir / "raw_order_items.parquet" / "zzz.parquet"
    )
    original_table = pq.read_table(file)
    pq.write_table(original_table.drop_columns("item_status"), file)
    with pytest.raises(SchemaError, match="item_status"):
        live.stream_order_financials(spark, str(data_dir), output_dir)
    append_parquet_file(data_dir, "raw_order_items", items[5:])
    with pytest.raises(StreamingQueryException, match="lacks the column item_status"):
        live.stream_order_financials(spark, str(data_dir), output_dir)
    pq.write_table(original_table, file)
    assert_matches_reference_sql(
        live.stream_order_financials(spark, str(data_dir), output_dir),
        worked_shop,
        "order_financials",
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_revenue",
        "stream_customer_value",
        "stream_last_click_attribution",
        "refresh_finance_mart",
    ],
)
def test_single_order_batch_skips_old_items_and_rewrites_few_files(
    spark, tmp_path, name
):
    def make_order(number: int) -> tuple:
        return (
            number * IDS_PER_RANGE,
            number * IDS_PER_RANGE,
            f"s{number}",
            date(2024, number, 1),
            "Delivered",
            None,
            0,
            None,
        )

    def make_item(number: int) -> tuple:
        return number, number * IDS_PER_RANGE, 1, 1, "Delivered", 12, 2, 4

    customers = [(number * IDS_PER_RANGE, *[None] * 5) for number in range(1, 13)]
    data_dir = write_shop_tables(
        tmp_path / "in",
        {"raw_customers": customers, "raw_orders": list(map(make_order, range(1, 12)))},
    )
    old_items_file = append_parquet_file(
        Path(data_dir), "raw_order_items", list(map(make_item, range(1, 12)))
    )
    JOBS[name](spark, data_dir, f"{tmp_path}/out")
    files_before = set(tmp_path.glob("out/**/*.parquet"))

    # Deliberately corrupt the old items file, preserving only the footer with its min/max ID statistics.
    content = old_items_file.read_bytes()
    footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
    old_items_file.write_bytes(content[:4] + footer.rjust(len(content) - 4, b"\xff"))
    append_parquet_file(Path(data_dir), "raw_order_items", [make_item(12)])
    append_parquet_file(Path(data_dir), "raw_orders", [make_order(12)])
    append_parquet_file(
        Path(data_dir),
        "order_changes",
        [(1, make_order(12)[0], datetime(2025, 1, 1), False, *make_order(12)[1:])],
    )
    assert JOBS[name](spark, data_dir, f"{tmp_path}/out").count() == 12
    assert len(set(tmp_path.glob("out/**/*.parquet")) - files_before) <= 3


def test_csv_import_stores_typed_rows(spark, messy_shop, tmp_path):
    live.stream_csv_import(spark, messy_shop, str(tmp_path))
    for feed in ("orders", "order_items"):
        stored_df = Table(spark, f"{tmp_path}/live_csv_import/imported_{feed}").read()
        valid_rows = [
            row[:-1]
            for row in fetch_reference_rows(messy_shop, f"import_{feed}_csv")
            if row[-1] is None
        ]
        assert_same_rows(
            cast_decimals_to_double(stored_df).drop("feed").collect(), valid_rows
        )


def test_late_session_reattributes_order_from_direct_traffic(spark, tmp_path):
    tables = worked_example()
    one_untracked_order = {
        "raw_orders": tables["raw_orders"][:1],
        "raw_web_sessions": [],
    }
    data_dir = write_shop_tables(tmp_path / "in", tables | one_untracked_order)

    def run_attribution() -> list:
        return live.stream_last_click_attribution(
            spark, data_dir, f"{tmp_path}/out"
        ).collect()

    assert run_attribution() == [(date(2024, 1, 15), "organic/direct", 1, 200)]
    append_parquet_file(Path(data_dir), "raw_web_sessions", tables["raw_web_sessions"])
    assert run_attribution() == [(date(2024, 1, 15), "search", 1, 200)]


def test_file_with_old_modification_time_is_processed(spark, worked_shop, tmp_path):
    sessions = worked_example()["raw_web_sessions"]
    data_dir = write_shop_tables(tmp_path / "in", {"raw_web_sessions": sessions[:2]})
    live.stream_session_traffic(spark, data_dir, f"{tmp_path}/out")
    os.utime(
        append_parquet_file(Path(data_dir), "raw_web_sessions", sessions[2:]),
        (1e9, 1e9),
    )
    traffic_df = live.stream_session_traffic(spark, data_dir, f"{tmp_path}/out")
    assert_matches_reference_sql(traffic_df, worked_shop, "stream_session_traffic")


def test_late_order_can_clear_alert(spark, tmp_path):
    data_dir = write_shop_tables(
        tmp_path / "in", {**worked_example(), "raw_orders": []}
    )

    def ingest_and_get_alerts(*statuses: str) -> list[date]:
        append_parquet_file(
            Path(data_dir),
            "raw_orders",
            [(1, 3, None, "2024-05-01", s, None, 0, None) for s in statuses],
        )
        live.stream_failure_alerts(spark, data_dir, f"{tmp_path}/out")
        alerts_df = Table(
            spark, f"{tmp_path}/out/live_failure_alerts/failure_alerts"
        ).read()
        return sorted(row.window_end for row in alerts_df.collect())

    assert ingest_and_get_alerts("Returned", "Cancelled", *["Delivered"] * 17) == []
    assert ingest_and_get_alerts("Delivered") == [
        date(2024, 5, day) for day in range(1, 8)
    ]
    assert ingest_and_get_alerts("Delivered") == []


def test_query_with_trigger_interval_stays_active(spark, messy_shop, tmp_path):
    data_dir = write_shop_tables(tmp_path / "in", {})
    items = generate_messy_tables()["raw_order_items"]
    stream_df = staging.stage_order_items(
        stream_table(spark, data_dir, "raw_order_items", files_per_batch=1)
    )
    totals_stream = start_order_totals_stream(
        stream_df, f"{tmp_path}/out", interval="100 milliseconds"
    )
    try:
        assert [spark.conf.get(name, None) for name in STATE_STORE_CONFIG] == [
            None,
            None,
        ]
        for offset in (0, 1):
            append_parquet_file(Path(data_dir), "raw_order_items", items[offset::2])
            totals_stream.query.processAllAvailable()
        assert totals_stream.query.isActive
        assert (
            "rocksdbSstFileSize"
            in totals_stream.query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        totals_stream.query.stop()
    assert_matches_reference_sql(
        cast_decimals_to_double(totals_stream.read()), messy_shop, "order_financials"
    )
