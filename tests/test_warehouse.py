"""Tests for warehouse builds, failure handling and reads."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_matches_reference_sql
from tests.settings import spark_settings
from tests.shops import worked_example, write_shop_tables
from tests.watching import recorded_plans
from tillroll.plans import layers, staging, warehouse
from tillroll.plans.catalog import JOBS
from tillroll.plans.segments import SEGMENT_EXPORT
from tillroll.plans.shop import ShopTables, cast_decimals_to_double
from tillroll.sources.csv_files import CsvExport
from tillroll.sources.inputs import SchemaError

SQL_DEFINITION_NAMES = {
    "stg_customers": "stage_customers",
    "stg_products": "stage_products",
    "stg_orders": "stage_orders",
    "stg_order_items": "stage_order_items",
    "stg_web_sessions": "stage_web_sessions",
    "stg_marketing_performance": "stage_marketing",
    "stg_email_engagement": "stage_email",
    "int_order_items_enriched": "line_financials",
    "int_orders_financial_aggregated": "order_financials",
    "mart_finance_dashboard": "finance_mart",
    "mart_marketing_attribution": "last_click_attribution",
    "mart_customer_lifetime_value": "customer_lifetime_value",
}


def write_shop_with_column(
    data_dir: Path, table: str, column: str, value: str | None
) -> str:
    """Write the worked example with ``column`` set to ``value``, or dropped if ``value`` is None."""
    write_shop_tables(data_dir, worked_example())
    (file,) = Path(data_dir, f"{table}.parquet").iterdir()
    arrow_table = pq.read_table(file).drop_columns(column)
    pq.write_table(
        (
            arrow_table
            if value is None
            else arrow_table.append_column(column, pa.array([value] * len(arrow_table)))
        ),
        file,
    )
    return str(data_dir)


def test_dashboard_reports_missing_model_and_preserves_existing_pages(
    spark, worked_shop, tmp_path
):
    crm_row_count = (
        JOBS["build_dashboard"](spark, worked_shop, f"{tmp_path}/out")
        .filter("page = 'crm'")
        .count()
    )
    (tmp_path / "out" / layers.ATTRIBUTION_MART).rename(tmp_path / "elsewhere")
    with pytest.raises(warehouse.ModelUnavailableError, match=layers.ATTRIBUTION_MART):
        JOBS["build_dashboard"](spark, worked_shop, f"{tmp_path}/out")
    assert (
        spark.read.parquet(f"{tmp_path}/out/dashboard_crm").count() == crm_row_count > 0
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job, tables", [("build_warehouse", 2), ("raw_quality_checks", 7)]
)
def test_each_table_is_sampled_for_hot_keys_once(spark, messy_shop, job, tables):
    with spark_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), recorded_plans() as plans:
        JOBS[job](spark, messy_shop)
    sampled_tables = [
        re.search(r"(raw_\w+)\.parquet", plan)[1] for plan in plans if "Sample " in plan
    ]
    assert len(sampled_tables) == len(set(sampled_tables)) == tables


def test_build_reports_missing_column_and_skips_downstream_models(spark, tmp_path):
    data_dir = write_shop_with_column(tmp_path, "raw_order_items", "unit_cost", None)
    with pytest.raises(
        warehouse.BuildFailedError, match="raw_order_items lacks .* unit_cost"
    ) as exc_info:
        warehouse.build_warehouse(spark, data_dir)
    assert isinstance(exc_info.value.errors["stg_order_items"], SchemaError)
    assert exc_info.value.skipped == list(SQL_DEFINITION_NAMES)[7:]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_staging_casts_valid_values_and_raises_on_invalid_ones(spark, tmp_path, ansi):
    def stage_quantities(raw_value: str) -> set:
        data_dir = write_shop_with_column(
            tmp_path / raw_value, "raw_order_items", "quantity", raw_value
        )
        return {
            row.quantity for row in staging.stage_order_items(spark, data_dir).collect()
        }

    with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert stage_quantities("12") == {12}
        with pytest.raises(
            PySparkException, match="quantity:bigint cannot hold the value abc"
        ):
            stage_quantities("abc")


def test_analyses_read_materialized_models(spark, worked_shop, tmp_path):
    with pytest.raises(
        warehouse.ModelUnavailableError, match="int_order_items_enriched"
    ):
        warehouse.run_statistical_analyses(spark, worked_shop, str(tmp_path))
    warehouse.Warehouse(spark, worked_shop, str(tmp_path)).build([layers.LINES_MODEL])
    with pytest.raises(warehouse.ModelUnavailableError, match="stg_orders"):
        warehouse.run_statistical_analyses(spark, f"{tmp_path}/nowhere", str(tmp_path))

    metrics_df = warehouse.run_statistical_analyses(spark, worked_shop, str(tmp_path))
    assert_matches_reference_sql(metrics_df, worked_shop, "run_statistical_analyses")
    exported_df = CsvExport(spark, f"{tmp_path}/{SEGMENT_EXPORT}").read()
    assert_matches_reference_sql(
        cast_decimals_to_double(exported_df), worked_shop, "rfm_segments"
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, worked_shop):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        revenue_df = (
            ShopTables(spark, worked_shop)
            .delivered.groupBy("order_date")
            .sum("total_ht_eur")
        )
        plan = revenue_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(status,Delivered)" in plan
    assert [
        column
        for column in ("unit_cost", "payment_method", "country")
        if column in plan
    ] == []
