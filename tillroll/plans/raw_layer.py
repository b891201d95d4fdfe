"""The warehouse's own copy of the raw tables, which receives incremental loads so the inputs stay unchanged."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from tillroll.functions.casts import exact_cast_sql
from tillroll.operators import changes, imports
from tillroll.operators.frames import symmetric_difference, union_by_name
from tillroll.operators.lookups import IdBloomFilter, filter_by_id_ranges
from tillroll.operators.skew import skew_join
from tillroll.plans.layers import order_month_partitioning
from tillroll.plans.shop import ShopTables
from tillroll.session import checkpoint_to_shared_dir, run_concurrently
from tillroll.sources.files import HadoopFolder
from tillroll.sources.inputs import input_location
from tillroll.sources.published import Partitioning, PublishedTable
from tillroll.sources.schemas import INPUT_SCHEMAS, RAW_SCHEMAS

QUARANTINE_TABLE = "quarantined_lines"

_ORDERS = "raw_orders"
_ITEMS = "raw_order_items"
_CHANGES = "order_changes"


class RawLayer:
    """The raw tables of a warehouse.

    Ids are stored as strings to match the CSV exports. Imported rows record their source file and line number.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def table(self, name: str) -> PublishedTable:
        """Return a raw table. Orders are partitioned by month, and append-only tables by delivery batch."""
        partitioning = order_month_partitioning() if name == _ORDERS else None
        if name in (_ITEMS, _CHANGES, QUARANTINE_TABLE):
            partitioning = _delivery_partitioning("first")
        return PublishedTable(
            self.spark, input_location(self.location, name), partitioning
        )

    def version(self) -> int:
        """Return a version number that increases whenever orders or order items change."""
        return self.table(_ORDERS).version() + self.table(_ITEMS).version()

    def finish_swaps(self) -> None:
        """Complete any swaps left pending by an interrupted run, so that ``version`` includes those writes."""
        for name in (_ORDERS, _ITEMS):
            self.table(name).finish_swap()

    def start_from(self, source: ShopTables) -> None:
        """Initialise the layer by copying the seven raw tables and, if present, the channel map."""

        def copy_table(name: str) -> None:
            df = _cast_to_storage_schema(source.table(name), name)
            if name in (_ORDERS, _ITEMS):
                df = df.selectExpr(
                    "*", "string(null) AS file_name", "bigint(null) AS line_no"
                )
            self.table(name).replace(df)

        has_channel_map = HadoopFolder(self.spark, source.data_dir).exists(
            "channel_map.parquet"
        )
        run_concurrently(
            self.spark, copy_table, [*RAW_SCHEMAS, *["channel_map"] * has_channel_map]
        )

    def deliver(self, landing_df: DataFrame, order_changes: DataFrame) -> DataFrame:
        """Append newly landed CSV lines, quarantine invalid ones, and apply the latest change to each order.

        A change record replaces the whole order, so it also supersedes rows for that order in later exports.
        Returns the ``order_id`` of every order whose rows or items may have changed.
        """
        orders, items = run_concurrently(
            self.spark,
            lambda feed: checkpoint_to_shared_dir(
                imports.validate_lines(landing_df, feed)
            ),
            imports.FEEDS,
        )
        rejected_df = union_by_name([orders, items]).filter(isnotnull("reject_reason"))
        append_specs = [
            (
                QUARANTINE_TABLE,
                rejected_df.select(*imports.QUARANTINE_COLUMNS),
                imports.LINE_KEY,
            ),
            (_ITEMS, _select_valid_rows(items, _ITEMS), imports.LINE_KEY),
            (
                _CHANGES,
                _cast_to_storage_schema(order_changes, _CHANGES).distinct(),
                ["change_id"],
            ),
        ]
        run_concurrently(self.spark, lambda spec: self._add_new(*spec), append_specs)

        valid_orders = _select_valid_rows(orders, _ORDERS)
        changed_ids = _cast_to_storage_schema(order_changes, _CHANGES).select(
            "order_id"
        )
        affected_ids = checkpoint_to_shared_dir(
            changed_ids.union(valid_orders.select("id")).distinct()
        )
        candidate_changes = filter_by_id_ranges(
            self.table(_CHANGES).read(), "order_id", affected_ids
        )
        change_history = skew_join(candidate_changes, affected_ids, "order_id", "semi")
        latest_changes = checkpoint_to_shared_dir(
            changes.latest_versions(change_history).withColumnRenamed("order_id", "id")
        )

        def merge_orders(existing_df: DataFrame) -> DataFrame:
            combined_df = union_by_name(
                [
                    existing_df,
                    _exclude_existing_rows(valid_orders, existing_df, imports.LINE_KEY),
                ]
            )
            unchanged_df = skew_join(combined_df, latest_changes, "id", "anti")
            return union_by_name(
                [unchanged_df, changes.drop_deleted_orders(latest_changes)]
            ).select(*existing_df.columns)

        replace_order_rows(self.table(_ORDERS), affected_ids.toDF("id"), merge_orders)
        return affected_ids.union(_select_valid_rows(items, _ITEMS).select("order_id"))

    def _add_new(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        table = self.table(name)
        table.finish_swap()
        if not table.exists():
            table.replace(df)
        elif not (
            new_df := checkpoint_to_shared_dir(
                _exclude_existing_rows(df, table.read(), key_columns)
            )
        ).isEmpty():
            delivery_id = uuid.uuid4().hex
            PublishedTable(
                self.spark, table.location, _delivery_partitioning(delivery_id)
            ).replace(new_df, only=[delivery_id])


def replace_order_rows(
    table: PublishedTable,
    order_ids: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the rows of the given orders with ``transform(existing_rows)`` in a month-partitioned table.

    ``order_ids`` has a single column, named after the table's key column. The orders' partitions are located
    by scanning only ids and dates. Only those partitions are read in full, and only partitions whose contents
    change are rewritten. Rows of other orders are copied without a shuffle.
    """
    table.finish_swap()
    (key,), month_col = order_ids.columns, table.partitioning.label

    def collect_months(df: DataFrame) -> set[str]:
        return {month for (month,) in df.select(month_col).distinct().collect()}

    bloom_filter = IdBloomFilter(order_ids)

    def join_order_ids(df: DataFrame, how: str, sample_df: DataFrame) -> DataFrame:
        return skew_join(
            bloom_filter.passing(df, key), order_ids, key, how, sample=sample_df
        )

    order_dates = filter_by_id_ranges(
        table.read().select(key, "order_date"), key, order_ids
    )
    source_months = collect_months(join_order_ids(order_dates, "semi", order_dates))
    source_df = table.read(source_months)
    old_df = checkpoint_to_shared_dir(join_order_ids(source_df, "semi", source_df))
    new_df = checkpoint_to_shared_dir(transform(old_df))
    if changed_months := collect_months(symmetric_difference(new_df, old_df)):
        existing_df = table.read(changed_months & source_months)
        merged_df = join_order_ids(existing_df, "anti", source_df).unionByName(
            new_df.filter(month_col.isin(*changed_months))
        )
        passthrough_df = bloom_filter.others(existing_df, key).unionByName(
            table.read(changed_months - source_months)
        )
        table.replace(
            passthrough_df.unionByName(table.partitioning.gathered(merged_df)),
            only=changed_months,
        )


def _delivery_partitioning(delivery_id: str) -> Partitioning:
    return Partitioning("delivery", lit(delivery_id))


def _cast_to_storage_schema(df: DataFrame, name: str) -> DataFrame:
    source_schema = df.schema
    target_schema = imports.with_string_ids(INPUT_SCHEMAS[name], but=["change_id"])
    casts = [
        exact_cast_sql(field.name, source_schema[field.name].dataType, field.dataType)
        for field in target_schema
    ]
    return df.selectExpr(*casts).toDF(*target_schema.names)


def _select_valid_rows(validated_df: DataFrame, name: str) -> DataFrame:
    return validated_df.filter(isnull("reject_reason")).select(
        *RAW_SCHEMAS[name].names, *imports.LINE_KEY
    )


def _exclude_existing_rows(
    df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    return df.join(
        existing_df.filter(isnotnull(key_columns[0])), list(key_columns), "anti"
    ).select(*df.columns)
