"""Definitions, dependencies and storage locations of the twelve warehouse models."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit

from tillroll.operators import attribution, customers, finance, staging
from tillroll.sources.files import HadoopFolder
from tillroll.sources.published import Partitioning, PublishedTable

STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"
LINES_MODEL = "int_order_items_enriched"
ORDER_TOTALS_MODEL = "int_orders_financial_aggregated"
FINANCE_MART = "mart_finance_dashboard"
ATTRIBUTION_MART = "mart_marketing_attribution"
CUSTOMER_MART = "mart_customer_lifetime_value"

_RAW_LAYER_METADATA_DIR = "_raw_layer"


class Model(NamedTuple):
    """A warehouse model definition.

    ``build`` is called with the ``inputs``: a raw table for a staging view, or upstream models for a
    materialized table.
    """

    layer: str
    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


# Each stage depends only on earlier stages, so the models within a stage are built concurrently.
BUILD_STAGES = (
    {
        "stg_customers": Model(STAGING, staging.stage_customers, ("raw_customers",)),
        "stg_products": Model(STAGING, staging.stage_products, ("raw_products",)),
        "stg_orders": Model(STAGING, staging.stage_orders, ("raw_orders",)),
        "stg_order_items": Model(
            STAGING, staging.stage_order_items, ("raw_order_items",)
        ),
        "stg_web_sessions": Model(
            STAGING, staging.stage_web_sessions, ("raw_web_sessions",)
        ),
        "stg_marketing_performance": Model(
            STAGING, staging.stage_marketing, ("raw_marketing_performance",)
        ),
        "stg_email_engagement": Model(
            STAGING, staging.stage_email, ("raw_email_engagement",)
        ),
    },
    {LINES_MODEL: Model(INTERMEDIATE, finance.line_financials, ("stg_order_items",))},
    {ORDER_TOTALS_MODEL: Model(INTERMEDIATE, finance.order_financials, (LINES_MODEL,))},
    {
        FINANCE_MART: Model(
            MARTS,
            finance.finance_mart,
            ("stg_orders", ORDER_TOTALS_MODEL, "stg_customers"),
        ),
        ATTRIBUTION_MART: Model(
            MARTS,
            attribution.last_click_attribution,
            ("stg_orders", "stg_web_sessions", ORDER_TOTALS_MODEL),
        ),
        CUSTOMER_MART: Model(
            MARTS,
            customers.customer_lifetime_value,
            ("stg_customers", "stg_orders", ORDER_TOTALS_MODEL),
        ),
    },
)
MODELS = {name: model for stage in BUILD_STAGES for name, model in stage.items()}
MATERIALIZED_MODELS = [name for name, model in MODELS.items() if model.layer != STAGING]
# Models in which each order's rows are computed independently of all other orders.
PER_ORDER_MODELS = (ORDER_TOTALS_MODEL, FINANCE_MART, ATTRIBUTION_MART)


def order_month_partitioning() -> Partitioning:
    return Partitioning(
        "order_month", coalesce(date_format("order_date", "yyyy-MM"), lit("undated"))
    )


def model_table(spark: SparkSession, warehouse_dir: str, name: str) -> PublishedTable:
    """Return a model's table. The two order-level marts are partitioned by order month."""
    partitioning = (
        order_month_partitioning() if name in (FINANCE_MART, ATTRIBUTION_MART) else None
    )
    return PublishedTable(spark, f"{warehouse_dir}/{name}", partitioning)


def get_raw_layer_path(spark: SparkSession, warehouse_dir: str) -> str | None:
    """Return the raw layer path recorded in ``warehouse_dir``, or None if it contains no warehouse."""
    warehouse = HadoopFolder(spark, warehouse_dir)
    metadata_files = [
        name for name in warehouse.names(_RAW_LAYER_METADATA_DIR) if name.isdigit()
    ]
    return (
        warehouse.read_text(f"{_RAW_LAYER_METADATA_DIR}/{metadata_files[-1]}")
        if metadata_files
        else None
    )


def record_raw_layer_path(
    spark: SparkSession, warehouse_dir: str, raw_dir: str
) -> None:
    warehouse = HadoopFolder(spark, warehouse_dir)
    raw_dir = HadoopFolder(spark, raw_dir).location
    if get_raw_layer_path(spark, warehouse_dir) != raw_dir:
        warehouse.create_text(
            f"{_RAW_LAYER_METADATA_DIR}/{len(warehouse.names(_RAW_LAYER_METADATA_DIR)):010d}",
            raw_dir,
        )
