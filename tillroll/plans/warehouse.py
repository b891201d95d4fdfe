"""The warehouse: staging views, intermediate tables and marts, and the analyses that read them."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_format, lit

from tillroll.operators import cohorts, correlation, customers, rfm, staging
from tillroll.operators.frames import union_by_name
from tillroll.operators.lookups import IdBloomFilter
from tillroll.plans.layers import (
    LINES_MODEL,
    MODELS,
    PER_ORDER_MODELS,
    STAGING,
    BUILD_STAGES,
    MATERIALIZED_MODELS,
    model_table,
    record_raw_layer_path,
    get_raw_layer_path,
)
from tillroll.plans.segments import export_segments
from tillroll.plans.shop import (
    ModelUnavailableError,
    ShopTables,
    resolve_output_dir,
    publish_view,
)
from tillroll.session import checkpoint_to_shared_dir, run_concurrently
from tillroll.sources.files import HadoopFolder
from tillroll.sources.inputs import input_location
from tillroll.sources.schemas import RAW_SCHEMAS

NAMESPACE = "ecommerce"


class BuildFailedError(RuntimeError):
    """Raised when models fail to build. Failed and skipped downstream models keep their previous contents."""

    def __init__(self, errors: dict[str, Exception], skipped: list[str]):
        self.errors, self.skipped = errors, skipped
        reasons = "".join(f"\n{name}: {error}" for name, error in errors.items())
        super().__init__(
            f"failed: {', '.join(errors)}; skipped: {', '.join(skipped) or 'none'}{reasons}"
        )


class Warehouse(ShopTables):
    """Models built from the raw tables in ``data_dir`` and materialized under ``location``.

    Each table is a plain Parquet directory that is named after its model and always holds the current rows.
    """

    def __init__(self, spark: SparkSession, data_dir: str, location: str):
        super().__init__(spark, data_dir)
        self.warehouse_dir = location

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open an existing warehouse using its recorded raw layer path."""
        if get_raw_layer_path(spark, location) is None:
            raise ModelUnavailableError(f"no warehouse has been built at {location}")
        return cls(spark, location, location)

    def build(self, names: Collection[str] = tuple(MODELS)) -> None:
        """Rebuild the named models. A failure does not stop models that do not depend on the failed one."""
        self._in_steps(names, self._publish)

    def refresh(self, order_ids_df: DataFrame) -> None:
        """Refresh the materialized tables, which must be up to date except for the given orders and their lines."""
        bloom_filter = IdBloomFilter(order_ids_df)
        # Both order marts sample and join these rows, so checkpoint them to filter the orders only once.
        affected_orders_df = checkpoint_to_shared_dir(
            bloom_filter.passing(self.orders, "order_id")
        )

        def refresh_model(name: str) -> None:
            if name in PER_ORDER_MODELS:
                self._recompute_orders(name, bloom_filter, affected_orders_df)
            else:
                self.store(name)

        self._in_steps(MATERIALIZED_MODELS, refresh_model)

    def _in_steps(
        self, names: Collection[str], build_model: Callable[[str], None]
    ) -> None:
        record_raw_layer_path(self.spark, self.warehouse_dir, self.data_dir)
        errors: dict[str, Exception] = {}
        skipped: list[str] = []

        def try_build(name: str) -> None:
            try:
                build_model(name)
            except Exception as error:
                errors[name] = error

        for stage in BUILD_STAGES:
            selected = [name for name in stage if name in names]
            skipped += [
                name
                for name in selected
                if {*errors, *skipped} & set(stage[name].inputs)
            ]
            run_concurrently(
                self.spark,
                try_build,
                [name for name in selected if name not in skipped],
            )
        if errors:
            raise BuildFailedError(errors, skipped) from next(iter(errors.values()))

    def attach(self, namespace: str = NAMESPACE) -> None:
        """Register every model in the Spark catalog as ``<namespace>_<layer>.<model>``.

        Models are registered as views over fixed paths, so they reflect every load, rebuild and refresh.
        A metastore persists the views. Without one, each new application must attach the warehouse again.
        """
        location = HadoopFolder(self.spark, self.warehouse_dir).location
        raw_dir = HadoopFolder(self.spark, self.data_dir).location

        def create_view(name: str) -> None:
            if MODELS[name].layer == STAGING:
                (raw_name,) = MODELS[name].inputs
                columns = staging.build_select_expressions(
                    raw_name, self.table(raw_name).schema
                )
                path = input_location(raw_dir, raw_name)
            else:
                columns = self.read(name).columns
                path = f"{location}/{name}"
            query = (
                f"SELECT {', '.join(columns)} FROM parquet.{_quote_identifier(path)}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {_qualified_table_name(namespace, name)} AS {query}"
            )

        for layer in {model.layer for model in MODELS.values()}:
            db_location = f"{location}/_catalog/{layer}".replace("\\", "\\\\").replace(
                "'", "\\'"
            )
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_database_name(namespace, layer)} LOCATION '{db_location}'"
            )
        run_concurrently(self.spark, create_view, MODELS)

    def models(self, namespace: str | None = None) -> dict[str, DataFrame]:
        """Return every model, read from the catalog if ``namespace`` is given and from storage otherwise."""

        def load_model(name: str) -> DataFrame:
            return (
                self.spark.table(_qualified_table_name(namespace, name))
                if namespace
                else self.read(name)
            )

        return dict(
            zip(MODELS, run_concurrently(self.spark, load_model, MODELS), strict=True)
        )

    def summary(
        self, namespace: str | None = None, only: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Return the row count, net revenue and margin per model in ``only``, or else in ``models(namespace)``."""
        models = only or self.models(namespace)
        return union_by_name(
            _compute_model_metrics(name, df) for name, df in models.items()
        )

    def _publish(self, name: str) -> None:
        if MODELS[name].layer != STAGING:
            self.store(name)
            return
        df = self.compute(name)
        if self._casts_may_fail(*MODELS[name].inputs):
            # Views are lazy, so validate the casts with a noop write before building downstream models.
            df.write.format("noop").mode("append").save()
        self._opened[name] = publish_view(df, name)

    def _recompute_orders(
        self, name: str, bloom_filter: IdBloomFilter, orders: DataFrame
    ) -> None:
        """Recompute the rows for the ``orders`` that pass the Bloom filter and copy all other rows unchanged."""
        model = MODELS[name]
        table = model_table(self.spark, self.warehouse_dir, name)

        def filter_input(input_name: str, rows: DataFrame) -> DataFrame:
            if input_name == "stg_orders":
                return orders
            return (
                bloom_filter.passing(rows, "order_id")
                if "order_id" in rows.columns
                else rows
            )

        recomputed_df = model.build(
            *map(filter_input, model.inputs, self.read_all(model.inputs))
        )
        if table.partitioning:
            recomputed_df = table.partitioning.gathered(recomputed_df)
        table.replace(
            bloom_filter.others(table.read(), "order_id").unionByName(recomputed_df)
        )
        self._opened[name] = table.read()

    def _casts_may_fail(self, raw_name: str) -> bool:
        """Return whether any raw column's type differs from both its declared type and its staging type."""
        actual_schema = self.table(raw_name).schema
        declared_schema = RAW_SCHEMAS[raw_name]
        return any(
            actual_schema[column.source].dataType
            not in (declared_schema[column.source].dataType, column.data_type)
            for column in staging.STAGED_COLUMNS[raw_name]
        )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Rebuild all twelve models in layer order, and report the row count, revenue and margin of each.

    Models are registered in the Spark catalog under ``ecommerce_staging``, ``ecommerce_intermediate`` and
    ``ecommerce_marts``, unless ``namespace`` overrides the prefix. ``output_dir`` can then be passed as the
    ``data_dir`` of any report, which reads the materialized tables instead of recomputing line amounts.
    """
    warehouse = Warehouse(spark, data_dir, resolve_output_dir(spark, output_dir))
    warehouse.build()
    warehouse.attach(namespace or NAMESPACE)
    return warehouse.summary()


def run_statistical_analyses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report cohort retention, spend correlation and segment shares together, and export the segments.

    ``output_dir`` is where ``build_warehouse`` stored its tables. If it is omitted and ``data_dir`` is not a
    warehouse, the line amounts are built first.
    """
    warehouse_dir = output_dir or ShopTables(spark, data_dir).warehouse_dir
    warehouse = Warehouse(spark, data_dir, resolve_output_dir(spark, warehouse_dir))
    if warehouse_dir is None:
        warehouse.build([LINES_MODEL])
    warehouse.read_all(
        ["stg_orders", LINES_MODEL, "stg_customers", "stg_marketing_performance"]
    )
    delivered_df = checkpoint_to_shared_dir(
        warehouse.delivered.select(*customers.PURCHASE_COLUMNS, "signup_date")
    )

    def compute_retention() -> DataFrame:
        retention_df = cohorts.cohort_retention(cohorts.cohort_activity(delivered_df))
        return retention_df.select(
            date_format("cohort_month", "yyyy-MM"), "month_index", "retention_rate"
        )

    def compute_spend_correlation() -> DataFrame:
        revenue_df = correlation.daily_revenue(delivered_df)
        spend_df = correlation.daily_ad_spend(warehouse.marketing)
        correlation_df = correlation.lagged_correlation(
            correlation.spend_revenue_series(revenue_df, spend_df)
        )
        return correlation_df.select(lit("ad_spend"), "lag", "pearson_r")

    def compute_and_export_segments() -> DataFrame:
        segments_df = rfm.segment_buyers(delivered_df)
        export_segments(segments_df, warehouse.warehouse_dir)
        return rfm.segment_shares(segments_df).select(
            rfm.SEGMENT_COLUMN, lit(0), "share"
        )

    analyses = {
        "retention": compute_retention,
        "correlation": compute_spend_correlation,
        "segments": compute_and_export_segments,
    }

    def run_analysis(name: str) -> DataFrame:
        return checkpoint_to_shared_dir(analyses[name]()).select(lit(name), "*")

    result_dfs = run_concurrently(spark, run_analysis, analyses)
    return union_by_name(
        df.toDF("analysis", "label", "period", "value") for df in result_dfs
    )


def _compute_model_metrics(name: str, rows: DataFrame) -> DataFrame:
    def sum_by_suffix(suffix: str) -> Column:
        column = next(
            (column for column in rows.columns if column.endswith(suffix)), None
        )
        return (F.sum(column) if column else lit(None)).cast("double")

    return rows.agg(
        lit(name).alias("model"),
        lit(MODELS[name].layer).alias("layer"),
        count("*").alias("row_count"),
        sum_by_suffix("_ht_eur").alias("revenue_ht"),
        sum_by_suffix("_margin_eur").alias("margin"),
    )


def _qualified_table_name(namespace: str, model: str) -> str:
    return f"{_database_name(namespace, MODELS[model].layer)}.{model}"


def _database_name(namespace: str, layer: str) -> str:
    return _quote_identifier(f"{namespace}_{layer}")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
