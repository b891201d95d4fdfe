"""Jobs that incrementally update stored tables from new exports and order changes."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import isnotnull

from tillroll.operators import changes, finance
from tillroll.operators.frames import union_by_name
from tillroll.plans import layers
from tillroll.plans.raw_layer import RawLayer, replace_order_rows
from tillroll.plans.shop import ShopTables, resolve_output_dir, cast_decimals_to_double
from tillroll.plans.warehouse import NAMESPACE, Warehouse
from tillroll.session import checkpoint_to_shared_dir, create_literal_df
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.published import PublishedTable

CURRENT_ORDERS_TABLE = "current_orders"
ORDER_STATES = "order_states"
ORDER_HISTORY = "order_history"
REFRESH_REPORT_TABLE = "refresh_report"

_REPORT_SCHEMA = """phase string, namespace string, model string, row_count long, revenue_ht double,
    margin double, raw_version long, tables_version long"""


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving orders, corrections and deletions into the stored order table, and return it.

    The first run initializes the table from the raw orders. Each stored row records the change it came from,
    so the merge is idempotent and handles out-of-order changes.
    """
    shop = ShopTables(spark, data_dir)
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/{CURRENT_ORDERS_TABLE}",
        ["order_id"],
    )
    if not table.exists():
        table.fill(changes.orders_to_initial_changes(shop.orders))
    # Any change supersedes an order's initial version, so only previously changed rows need to be looked up.
    existing_df = table.lookup(shop.order_changes.select("order_id").distinct()).filter(
        isnotnull("change_id")
    )
    table.upsert(changes.latest_versions(existing_df.unionByName(shop.order_changes)))
    return cast_decimals_to_double(changes.drop_deleted_orders(table.read()))


def order_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain every order version with its validity period (SCD Type 2), so past figures can be reproduced.

    The first run stores the raw orders as initial versions. ``order_states`` also retains no-op changes,
    because a late-arriving change can fall between them. The merge is therefore idempotent and handles
    out-of-order changes. Use ``changes.orders_as_of`` for point-in-time queries.
    """
    shop = ShopTables(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    states_table = KeyedTable(spark, f"{target_dir}/{ORDER_STATES}", ["order_id"])
    history_table = KeyedTable(spark, f"{target_dir}/{ORDER_HISTORY}", ["order_id"])
    if not history_table.exists():
        states_table.fill(changes.orders_to_initial_changes(shop.orders))
        history_table.fill(changes.build_initial_versions(states_table.read()))
    changed_ids_df = checkpoint_to_shared_dir(
        shop.order_changes.select("order_id").distinct()
    )
    merged_df = checkpoint_to_shared_dir(
        changes.deduplicate_changes(
            states_table.lookup(changed_ids_df).unionByName(shop.order_changes)
        )
    )
    states_table.upsert(merged_df, replacing=changed_ids_df)
    history_table.upsert(
        changes.build_order_versions(merged_df), replacing=changed_ids_df
    )
    return cast_decimals_to_double(history_table.read())


def refresh_finance_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply order changes to the stored finance mart, rewriting only the affected monthly partitions.

    If ``output_dir`` has no finance mart yet, it is built first. ``order_changes`` must contain all changes
    since the mart was built; changes that were already applied cause no rewrite.
    """
    shop = ShopTables(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir or shop.warehouse_dir)
    mart = layers.model_table(spark, target_dir, layers.FINANCE_MART)
    if not mart.exists():
        shop.store(layers.FINANCE_MART, target_dir)
    latest_changes_df = checkpoint_to_shared_dir(
        changes.latest_versions(shop.order_changes)
    )
    totals_df = finance.order_financials(shop.lines_of(latest_changes_df))
    updates_df = finance.finance_mart(
        changes.drop_deleted_orders(latest_changes_df), totals_df, shop.customers
    )
    replace_order_rows(mart, latest_changes_df.select("order_id"), lambda _: updates_df)
    return cast_decimals_to_double(mart.read())


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Ingest new CSV exports and order changes into the warehouse's raw layer and refresh all models.

    The first run copies the raw tables into ``output_dir`` and builds the warehouse from them. Every run then
    ingests ``landing_csv`` and ``order_changes``, which the staging views reflect immediately, and refreshes
    the five materialized tables if anything changed. Order totals and the two order marts are recomputed only
    for the affected orders, unless a run was interrupted or another job has since written to a table.
    Repeating a load or retrying an interrupted run is idempotent.

    Returns each model's row count, revenue and margin, as read from the catalog by a new session, in three
    phases: after the initial build (``built``), the latest load (``loaded``) and the refresh (``refreshed``).
    """
    source = ShopTables(spark, data_dir)
    location = resolve_output_dir(spark, output_dir)
    raw_layer = RawLayer(spark, f"{location}/raw")
    phase_log = _PhaseLog(spark, location, namespace or NAMESPACE)
    if phase_log.raw_version("built") is None:
        raw_layer.start_from(source)
        Warehouse(spark, raw_layer.location, location).build()
        phase_log.record("built", raw_layer.version())
    layers.record_raw_layer_path(spark, location, raw_layer.location)
    raw_layer.finish_swaps()
    was_up_to_date = phase_log.tables_reflect(raw_layer.version())
    affected_ids_df = raw_layer.deliver(
        source.table("landing_csv"), source.table("order_changes")
    )
    if phase_log.raw_version("loaded") != raw_layer.version():
        phase_log.record("loaded", raw_layer.version())
    warehouse = Warehouse.open(spark, location)
    if phase_log.raw_version("refreshed") != raw_layer.version():
        if was_up_to_date:
            warehouse.refresh(affected_ids_df)
        else:
            warehouse.build(layers.MATERIALIZED_MODELS)
            # Another job may have changed a table's schema, leaving its view with stale column references.
            warehouse.attach(namespace or NAMESPACE)
        phase_log.record("refreshed", raw_layer.version())
    else:
        warehouse.attach(namespace or NAMESPACE)
    return phase_log.table.read().drop("raw_version", "tables_version")


class _PhaseLog:
    """Persisted metrics for each refresh phase, also used to resume an interrupted run."""

    def __init__(self, spark: SparkSession, location: str, namespace: str):
        self._location = location
        self._namespace = namespace
        self.table = PublishedTable(spark, f"{location}/{REFRESH_REPORT_TABLE}")
        self.table.finish_swap()
        # Union with the full schema so that columns missing from a stored report are filled with nulls.
        empty_df = create_literal_df(spark, [], _REPORT_SCHEMA)
        self._rows = (
            union_by_name([empty_df, self.table.read()]).collect()
            if self.table.exists()
            else []
        )
        self._figures: dict[str, Row] = {}
        self._files: dict[str, set[str]] = {}

    def raw_version(self, phase: str) -> int | None:
        return next((row[-2] for row in self._rows if row[0] == phase), None)

    def tables_reflect(self, raw_version: int) -> bool:
        """Return whether the materialized tables were built from this raw version and not modified since."""
        versions = (raw_version, self._tables_version())
        return None not in versions and any(
            row[0] != "loaded" and row[-2:] == versions for row in self._rows
        )

    def record(self, phase: str, raw_version: int) -> None:
        self._measure()
        versions = (raw_version, self._tables_version())
        self._rows = [row for row in self._rows if row[0] != phase] + [
            (phase, f"{self._namespace}_{layer}", model, *metrics, *versions)
            for model, layer, *metrics in self._figures.values()
        ]
        self.table.replace(
            create_literal_df(self.table.spark, self._rows, _REPORT_SCHEMA).coalesce(1)
        )

    def _measure(self) -> None:
        """Update each model's metrics by reading it from the catalog in a new session.

        Every write produces new file names, so a model with the same input files as in this run's previous
        phase is unchanged and is not rescanned.
        """
        warehouse = Warehouse.open(self.table.spark.newSession(), self._location)
        if not self._figures:
            warehouse.attach(self._namespace)
        models = warehouse.models(self._namespace)
        input_files = {name: set(df.inputFiles()) for name, df in models.items()}
        if changed_models := {
            name: df
            for name, df in models.items()
            if input_files[name] != self._files.get(name)
        }:
            self._figures |= {
                row.model: row
                for row in warehouse.summary(only=changed_models).collect()
            }
        self._files = input_files

    def _tables_version(self) -> int | None:
        """Return a version that increases with every write to a materialized table, or None if one is missing."""
        tables = [
            layers.model_table(self.table.spark, self._location, name)
            for name in layers.MATERIALIZED_MODELS
        ]
        for table in tables:
            table.finish_swap()
        return (
            sum(table.version() for table in tables)
            if all(table.exists() for table in tables)
            else None
        )
