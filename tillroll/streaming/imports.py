"""Streaming import of CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, isnull, lit, when

from tillroll.operators.frames import union_by_name
from tillroll.operators.imports import (
    FEEDS,
    LINE_KEY,
    QUARANTINE_COLUMNS,
    summarise_import,
    validate_lines,
)
from tillroll.sources.tables import Table, route_rows
from tillroll.streaming.sinks import StreamHandle, start

IMPORTED_TABLE_PREFIX = "imported_"
QUARANTINE_TABLE = "quarantined_lines"


def start_import_stream(
    landing: DataFrame, folder: str, interval: str | None = None
) -> StreamHandle:
    """Append valid rows to a table per feed and quarantine invalid lines. The handle reads a summary of both."""
    validated = union_by_name(validate_lines(landing, feed) for feed in FEEDS)
    destination = when(
        isnull("reject_reason"), concat(lit(IMPORTED_TABLE_PREFIX), "feed")
    ).otherwise(QUARANTINE_TABLE)
    columns_by_table = {
        IMPORTED_TABLE_PREFIX + feed.name: (*LINE_KEY, "feed", *feed.schema.names)
        for feed in FEEDS
    }
    columns_by_table[QUARANTINE_TABLE] = QUARANTINE_COLUMNS
    tables = {
        name: Table(landing.sparkSession, f"{folder}/{name}")
        for name in columns_by_table
    }
    for name, table in tables.items():
        table.create_if_missing(validated.select(*columns_by_table[name]).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        route_rows(batch_df, destination, folder, columns_by_table, batch_id)

    def read_import_summary() -> DataFrame:
        return summarise_import(
            union_by_name(table.read() for table in tables.values())
        )

    return StreamHandle(
        start(validated, process_batch, folder, interval), read_import_summary
    )
