"""Line-by-line parsing and validation of CSV exports, so that a malformed line does not affect the others."""

from collections.abc import Collection
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillroll.functions.casts import parse_text
from tillroll.functions.csv_fields import split_record, unquote
from tillroll.sources.schemas import RAW_SCHEMAS, STRING, LONG, id_columns

REJECT_REASONS = ("bad_shape", "bad_value", "missing_id")
LINE_KEY = ("file_name", "line_no")
QUARANTINE_COLUMNS = (*LINE_KEY, "feed", "line_text", "reject_reason")

_INTEGER_PATTERN = r"\A-?[0-9]{1,10}\z"


class Feed(NamedTuple):
    """A type of CSV export. The first field of its schema is the record ID."""

    name: str
    schema: StructType


def with_string_ids(schema: StructType, but: Collection[str] = ()) -> StructType:
    string_cols = [name for name in id_columns(schema.names) if name not in but]
    return StructType(
        [
            StructField(field.name, STRING) if field.name in string_cols else field
            for field in schema
        ]
    )


ORDERS_FEED = Feed("orders", with_string_ids(RAW_SCHEMAS["raw_orders"]))
ORDER_ITEMS_FEED = Feed("order_items", with_string_ids(RAW_SCHEMAS["raw_order_items"]))
FEEDS = (ORDERS_FEED, ORDER_ITEMS_FEED)


def validate_lines(landing: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's non-header lines into typed fields, or set ``reject_reason`` if a line is invalid.

    The first matching reason is used: ``bad_shape`` for malformed quoting or a wrong field count,
    ``bad_value`` for a date, count or amount in a non-standard format, then ``missing_id``.
    """
    field_names = feed.schema.names
    fields = col("fields")
    split_lines = (
        landing.filter((col("feed") == feed.name) & (col("line_no") > 1))
        .withColumn("fields", split_record(col("line_text"), len(field_names)))
        .withColumns(
            {
                f"text_{name}": unquote(fields[index])
                for index, name in enumerate(field_names)
            }
        )
    )

    def parse_field(field: StructField) -> Column:
        text = col(f"text_{field.name}")
        value = parse_text(text, field.dataType)
        return (
            when(text.rlike(_INTEGER_PATTERN), value)
            if field.dataType == LONG
            else value
        )

    non_string_cols = [field.name for field in feed.schema if field.dataType != STRING]
    has_parse_error = reduce(
        or_, [isnotnull(f"text_{name}") & isnull(name) for name in non_string_cols]
    )
    reject_conditions = (fields.isNull(), has_parse_error, isnull(field_names[0]))
    reason = coalesce(
        *[
            when(condition, name)
            for condition, name in zip(reject_conditions, REJECT_REASONS, strict=True)
        ]
    )
    is_valid = isnull("reject_reason")
    return (
        split_lines.withColumns(
            {field.name: parse_field(field) for field in feed.schema}
        )
        .withColumn("reject_reason", reason)
        .select(
            *QUARANTINE_COLUMNS,
            *[when(is_valid, col(name)).alias(name) for name in field_names],
        )
    )


def summarise_import(validated_lines: DataFrame) -> DataFrame:
    """Count total, accepted and rejected lines per file, with one column per reject reason."""
    reason = col("reject_reason")
    return validated_lines.groupBy("file_name", "feed").agg(
        count("*").alias("line_count"),
        count_if(reason.isNull()).alias("accepted"),
        *[count_if(reason == name).alias(name) for name in REJECT_REASONS],
    )
