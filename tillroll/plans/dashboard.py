"""Build the three dashboard pages from the materialized warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.operators import advertising, attribution, cohorts, failures, finance, rfm
from tillroll.operators.frames import union_by_name
from tillroll.plans import layers
from tillroll.plans.shop import ShopTables, materialize, resolve_output_dir
from tillroll.plans.warehouse import Warehouse
from tillroll.session import run_concurrently

_REQUIRED_MODELS = (
    "stg_customers",
    "stg_orders",
    "stg_marketing_performance",
    layers.LINES_MODEL,
    layers.ORDER_TOTALS_MODEL,
    layers.FINANCE_MART,
    layers.ATTRIBUTION_MART,
)
_AXIS_TYPES = {"label": "string", "month": "date", "month_index": "long"}


def build_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the dashboard's finance, advertising and CRM pages without recomputing line financials.

    Reads the warehouse in ``output_dir``, or ``data_dir`` if that is a warehouse. If none exists, it is built first.
    Each page overwrites its ``dashboard_<page>`` table, with one row per measure and chart data point.
    If a model cannot be read, the error names it and all pages are left unchanged.
    """
    inputs = ShopTables(spark, data_dir)
    output_path = resolve_output_dir(spark, output_dir or inputs.warehouse_dir)
    if not (inputs.warehouse_dir or layers.get_raw_layer_path(spark, output_path)):
        Warehouse(spark, data_dir, output_path).build()
    warehouse = Warehouse.open(spark, inputs.warehouse_dir or output_path)
    warehouse.read_all(_REQUIRED_MODELS)
    pages = {
        "finance": _finance_page(warehouse),
        "advertising": _advertising_page(warehouse, inputs.table("channel_map")),
        "crm": _crm_page(warehouse),
    }

    def write_page(page: str) -> DataFrame:
        return materialize(
            pages[page].select(lit(page).alias("page"), "*"),
            output_path,
            f"dashboard_{page}",
        )

    return union_by_name(run_concurrently(spark, write_page, pages))


def _finance_page(warehouse: ShopTables) -> DataFrame:
    summary = finance.finance_summary(warehouse.finance_mart)
    summary_chart = _to_chart_rows(
        summary,
        ["revenue_ht", "margin", "margin_rate"],
        label="country",
        month="order_month",
    )
    failure_rates = failures.failure_rate_by_country(
        warehouse.orders, warehouse.customers
    )
    return summary_chart.union(
        _to_chart_rows(failure_rates, ["failure_rate"], label="country")
    )


def _advertising_page(warehouse: ShopTables, channel_map: DataFrame) -> DataFrame:
    source_revenue = attribution.daily_source_revenue_from_mart(
        warehouse.read(layers.ATTRIBUTION_MART)
    )
    channel_revenue = advertising.daily_channel_revenue(source_revenue, channel_map)
    roas = advertising.channel_roas(channel_revenue, warehouse.marketing)
    return _to_chart_rows(roas, ["revenue_ht", "ad_spend_eur", "roas"], label="channel")


def _crm_page(warehouse: ShopTables) -> DataFrame:
    cohort_ltv = cohorts.cohort_cumulative_ltv(
        warehouse.customers, warehouse.orders, warehouse.order_totals
    )
    ltv_chart = _to_chart_rows(
        cohort_ltv,
        ["ltv_per_customer"],
        month="cohort_month",
        month_index="month_index",
    )
    segment_shares = rfm.segment_shares(rfm.buyer_segments(warehouse.delivered))
    return ltv_chart.union(
        _to_chart_rows(segment_shares, ["customers", "share"], label=rfm.SEGMENT_COLUMN)
    )


def _to_chart_rows(df: DataFrame, measures: Sequence[str], **axes: str) -> DataFrame:
    """Unpivot to ``(measure, label, month, month_index, value)``. ``axes`` maps chart axes to source columns."""
    axis_exprs = [
        f"CAST({axes.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in _AXIS_TYPES.items()
    ]
    wide_df = df.selectExpr(
        *axis_exprs, *[f"double({name}) AS {name}" for name in measures]
    )
    return wide_df.unpivot(list(_AXIS_TYPES), measures, "measure", "value").select(
        "measure", *_AXIS_TYPES, "value"
    )
