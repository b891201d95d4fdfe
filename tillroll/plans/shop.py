"""Shared job utilities: access to the shop's input tables and models, and helpers for job outputs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from tillroll.operators import advertising, attribution, customers, finance, staging
from tillroll.operators.lookups import filter_by_id_ranges
from tillroll.plans import layers
from tillroll.session import new_scratch_path, run_concurrently
from tillroll.sources.inputs import SchemaError, scan_table
from tillroll.sources.published import PublishedTable
from tillroll.sources.tables import TableNotFoundError


class ModelUnavailableError(LookupError):
    """Raised when a warehouse model was never built, or its raw table is missing or malformed."""


def _model_property(name: str) -> property:
    return property(lambda shop: shop.read(name), doc=f"The model ``{name}``.")


class ShopTables:
    """Lazily loaded staging tables and models.

    ``data_dir`` contains either the input tables or a warehouse. With input tables, every model is computed.
    With a warehouse, the materialized line amounts, order totals and marts are read instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        raw_dir = layers.get_raw_layer_path(spark, data_dir)
        self.spark = spark
        self.data_dir = raw_dir or data_dir
        self.warehouse_dir = data_dir if raw_dir else None
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = scan_table(self.spark, self.data_dir, name)
        return self._opened[name]

    def read(self, name: str) -> DataFrame:
        """Return the named model from ``layers.MODELS``."""
        if name not in self._opened:
            self._opened[name] = (
                self._published(name) if self.warehouse_dir else self.compute(name)
            )
        return self._opened[name]

    def read_all(self, names: Sequence[str]) -> list[DataFrame]:
        """Read several models concurrently, since file listing is slow for large tables."""
        return run_concurrently(self.spark, self.read, names)

    def compute(self, name: str) -> DataFrame:
        """Compute a model from its inputs, even if it is already materialized."""
        model = layers.MODELS[name]
        if model.layer == layers.STAGING:
            return model.build(*map(self.table, model.inputs))
        return model.build(*self.read_all(model.inputs))

    def store(self, name: str, output_dir: str | None = None) -> DataFrame:
        """Materialize a model in ``output_dir`` (the warehouse by default) and return the stored table."""
        target_dir = resolve_output_dir(self.spark, output_dir or self.warehouse_dir)
        table = layers.model_table(self.spark, target_dir, name)
        table.replace(self.compute(name))
        self._opened[name] = table.read()
        return self._opened[name]

    def lines_of(self, orders_df: DataFrame) -> DataFrame:
        """Return the lines for a batch of orders, reading only the row groups that contain them.

        The result may also include lines of other orders.
        """
        order_ids_df = orders_df.select("order_id")
        if self.warehouse_dir:
            return finance.prefilter_lines_by_orders(
                filter_by_id_ranges(self.lines, "order_id", order_ids_df), order_ids_df
            )
        items_df = staging.stage_order_items(
            filter_by_id_ranges(self.table("raw_order_items"), "order_id", order_ids_df)
        )
        return finance.prefilter_lines_by_orders(
            finance.line_financials(items_df), order_ids_df
        )

    @cached_property
    def order_changes(self) -> DataFrame:
        return staging.stage_order_changes(self.table("order_changes"))

    @cached_property
    def delivered(self) -> DataFrame:
        return customers.delivered_order_values(
            *self.read_all(["stg_orders", layers.LINES_MODEL, "stg_customers"])
        )

    @cached_property
    def channel_revenue(self) -> DataFrame:
        if self.warehouse_dir:
            source_revenue_df = attribution.daily_source_revenue_from_mart(
                self.read(layers.ATTRIBUTION_MART)
            )
        else:
            input_dfs = self.read_all(layers.MODELS[layers.ATTRIBUTION_MART].inputs)
            source_revenue_df = attribution.daily_source_revenue(*input_dfs)
        return advertising.daily_channel_revenue(
            source_revenue_df, self.table("channel_map")
        )

    def _published(self, name: str) -> DataFrame:
        try:
            if name in layers.MATERIALIZED_MODELS:
                return layers.model_table(self.spark, self.warehouse_dir, name).read()
            return self.compute(name)
        except (AnalysisException, TableNotFoundError, SchemaError) as error:
            raise ModelUnavailableError(
                f"the model {name} cannot be read: {error}"
            ) from error

    customers = _model_property("stg_customers")
    products = _model_property("stg_products")
    orders = _model_property("stg_orders")
    items = _model_property("stg_order_items")
    sessions = _model_property("stg_web_sessions")
    marketing = _model_property("stg_marketing_performance")
    emails = _model_property("stg_email_engagement")
    lines = _model_property(layers.LINES_MODEL)
    order_totals = _model_property(layers.ORDER_TOTALS_MODEL)
    finance_mart = _model_property(layers.FINANCE_MART)
    customer_mart = _model_property(layers.CUSTOMER_MART)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a job's result to double, the type that BI tools expect."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return str(output_dir) if output_dir else new_scratch_path(spark)


def materialize(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and return the stored table."""
    spark = df.sparkSession
    table = PublishedTable(spark, f"{resolve_output_dir(spark, output_dir)}/{name}")
    table.replace(df)
    return table.read()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name``, replacing any existing view."""
    df.createOrReplaceTempView(name)
    return df
