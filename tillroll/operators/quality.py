"""Data quality checks for the uniqueness, foreign key and date constraints that the marts assume but don't enforce."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tillroll.functions.money import zero_if_null
from tillroll.operators.frames import union_by_name
from tillroll.operators.skew import repartition_by_row_count, mark_duplicates, skew_join
from tillroll.session import create_literal_df, run_concurrently

Tables = Mapping[str, DataFrame]

# Low-cardinality threshold: a single task can hold this many distinct values per column.
FEW_VALUES = 50_000

_ROWS = "_rows"
_FILLED = "_filled"
_TIMES = "_times"


class QualityCheck(NamedTuple):
    """A named check on one table. ``failing`` takes that table and all raw tables, and returns the failing rows."""

    table_name: str
    check_name: str
    failing: Callable[[DataFrame, Tables], DataFrame]


def repeated_key(table_name: str, *key: str) -> QualityCheck:
    """Build a uniqueness check that reports all but the first row per key. Keys containing nulls are ignored."""

    def find_duplicates(rows: DataFrame, _: Tables) -> DataFrame:
        non_key_cols = [name for name in rows.columns if name not in key]
        return mark_duplicates(
            rows.dropna(subset=key), key, non_key_cols, sample=rows
        ).filter("is_repeat")

    return QualityCheck(table_name, "repeated_key", find_duplicates)


def foreign_key_check(
    table_name: str, name: str, column: str, target_table: str, target_column: str
) -> QualityCheck:
    """Build a check that reports rows whose non-null ``column`` has no match in the target table."""

    def find_orphans(rows: DataFrame, tables: Tables) -> DataFrame:
        target_keys = (
            tables[target_table].select(col(target_column).alias(column)).distinct()
        )
        return skew_join(
            rows.filter(isnotnull(column)), target_keys, column, "anti", sample=rows
        )

    return QualityCheck(table_name, name, find_orphans)


def unknown_customer(table_name: str) -> QualityCheck:
    return foreign_key_check(
        table_name, "unknown_customer", "customer_id", "raw_customers", "id"
    )


def missing_date(table_name: str, column: str = "date") -> QualityCheck:
    return QualityCheck(
        table_name, "missing_date", lambda rows, _: rows.filter(isnull(column))
    )


def _orders_before_signup(orders: DataFrame, tables: Tables) -> DataFrame:
    signups = tables["raw_customers"].select(
        col("id").alias("customer_id"), "signup_date"
    )
    return skew_join(orders, signups, "customer_id").filter(
        col("order_date") < col("signup_date")
    )


RAW_CHECKS = (
    repeated_key("raw_customers", "id"),
    missing_date("raw_customers", "signup_date"),
    repeated_key("raw_products", "id"),
    repeated_key("raw_orders", "id"),
    unknown_customer("raw_orders"),
    foreign_key_check(
        "raw_orders", "unknown_session", "session_id", "raw_web_sessions", "session_id"
    ),
    foreign_key_check("raw_orders", "no_lines", "id", "raw_order_items", "order_id"),
    missing_date("raw_orders", "order_date"),
    QualityCheck("raw_orders", "before_signup", _orders_before_signup),
    repeated_key("raw_order_items", "item_id"),
    foreign_key_check(
        "raw_order_items", "unknown_order", "order_id", "raw_orders", "id"
    ),
    foreign_key_check(
        "raw_order_items", "unknown_product", "product_id", "raw_products", "id"
    ),
    repeated_key("raw_web_sessions", "session_id"),
    unknown_customer("raw_web_sessions"),
    missing_date("raw_web_sessions"),
    repeated_key("raw_marketing_performance", "date", "channel"),
    missing_date("raw_marketing_performance"),
    unknown_customer("raw_email_engagement"),
    missing_date("raw_email_engagement"),
)


def failing_rows(
    tables: Tables, checks: Sequence[QualityCheck] = RAW_CHECKS
) -> DataFrame:
    """Return each failing row as JSON, once per failed check."""

    def run_check(check: QualityCheck) -> DataFrame:
        rows = tables[check.table_name]
        return check.failing(rows, tables).select(
            lit(check.table_name).alias("table_name"),
            lit(check.check_name).alias("check_name"),
            to_json(struct(*rows.columns), {"ignoreNullFields": "false"}).alias(
                "row_json"
            ),
        )

    return union_by_name(
        run_concurrently(tables[checks[0].table_name].sparkSession, run_check, checks)
    )


def build_quality_report(
    tables: Tables, failures: DataFrame, checks: Sequence[QualityCheck] = RAW_CHECKS
) -> DataFrame:
    """Report the checked and failing row counts for every check, including checks that passed."""
    key = ["table_name", "check_name"]
    check_keys = [(check.table_name, check.check_name) for check in checks]
    all_rows = union_by_name(
        tables[name].select(lit(name).alias("table_name")) for name in dict(check_keys)
    )
    return (
        create_literal_df(
            failures.sparkSession, check_keys, "table_name string, check_name string"
        )
        .join(
            all_rows.groupBy("table_name").agg(count("*").alias("checked")),
            "table_name",
            "left",
        )
        .join(failures.groupBy(*key).agg(count("*").alias("failing")), key, "left")
        .select(
            *key,
            zero_if_null("checked").alias("checked_rows"),
            zero_if_null("failing").alias("failing_rows"),
        )
    )


def size_estimates(rows: DataFrame) -> list[Column]:
    """Return aggregates for the row count (``rows``) and each column's approximate cardinality (``values``)."""
    cardinalities = array(*[approx_count_distinct(name, 0.2) for name in rows.columns])
    return [count("*").alias("rows"), cardinalities.alias("values")]


def profile_columns(
    rows: DataFrame, table_name: str, size_stats: Mapping | None = None
) -> DataFrame:
    """Compute the row count, null count and exact distinct count of each column.

    ``size_stats`` holds the table's ``size_estimates`` and only affects the counting strategy. Collect them as
    observed metrics while writing the table to avoid an extra pass. Low-cardinality columns are counted in the
    same pass as rows and nulls. Each high-cardinality column is repartitioned by value to limit the number of
    distinct values per task.
    """
    size_stats = size_stats or rows.agg(*size_estimates(rows)).first()
    high_cardinality_cols = [
        name
        for name, cardinality in zip(rows.columns, size_stats["values"], strict=True)
        if cardinality > FEW_VALUES
    ]
    sample = rows.select(*high_cardinality_cols)

    def count_high_cardinality(name: str) -> DataFrame:
        non_null_values = rows.select(name).filter(isnotnull(name))
        partitioned_values = repartition_by_row_count(
            non_null_values, [name], size_stats["rows"], sample, has_nulls=False
        )
        return partitioned_values.agg(count_distinct(name).alias(name))

    counts = union_by_name(
        [
            _count_low_cardinality(rows, high_cardinality_cols),
            *map(count_high_cardinality, high_cardinality_cols),
        ]
    )
    column_profiles = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            zero_if_null(F.max(_ROWS)).alias("row_count"),
            zero_if_null(F.max(col(_ROWS) - col(_FILLED)[index])).alias("null_count"),
            zero_if_null(F.max(name)).alias("distinct_count"),
        )
        for index, name in enumerate(rows.columns)
    ]
    return counts.agg(array(*column_profiles).alias("columns")).select(
        inline("columns")
    )


def _count_low_cardinality(
    rows: DataFrame, high_cardinality_cols: Sequence[str]
) -> DataFrame:
    """Count total rows, non-null values in every column, and distinct values in the low-cardinality columns."""
    low_cardinality_cols = [
        name for name in rows.columns if name not in high_cardinality_cols
    ]
    # This pass only needs a non-null flag for high-cardinality columns.
    flags = {
        _ROWS: lit(True),
        **{name: when(isnotnull(name), True) for name in high_cardinality_cols},
    }
    grouping_sets = [list(flags), *([name] for name in low_cardinality_cols)]
    group_counts = (
        rows.withColumns(flags)
        .groupingSets(grouping_sets, *flags, *low_cardinality_cols)
        .agg(count("*").alias(_TIMES))
    )

    def count_non_null(name: str) -> Column:
        return zero_if_null(F.sum(when(isnotnull(name), col(_TIMES))))

    return group_counts.agg(
        count_non_null(_ROWS).alias(_ROWS),
        array(*map(count_non_null, rows.columns)).alias(_FILLED),
        *[count(name).alias(name) for name in low_cardinality_cols],
    )
