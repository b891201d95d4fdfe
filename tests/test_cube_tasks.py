"""Tests that the finance cube's partition count scales with the mart, keeping task size bounded."""

import pytest

from tests.comparing import assert_matches_reference_sql
from tests.watching import max_fixed_shuffle_partitions, recorded_plans
from tillroll.operators import skew
from tillroll.plans.finance import finance_dashboard_cube
from tillroll.plans.shop import ShopTables


@pytest.mark.usefixtures("as_if_large")
def test_order_id_and_revenue_shuffles_have_bounded_partition_size(
    spark, messy_shop, monkeypatch
):
    monkeypatch.setattr(
        skew, "ROWS_PER_TASK", ShopTables(spark, messy_shop).orders.count() // 10
    )
    with recorded_plans() as plans:
        cube_df = finance_dashboard_cube(spark, messy_shop)
    assert_matches_reference_sql(cube_df, messy_shop, "finance_dashboard_cube")
    assert (
        max_fixed_shuffle_partitions(plans, "order_id") >= 10
        and max_fixed_shuffle_partitions(plans, "order_revenue_ht_eur") >= 10
    )
