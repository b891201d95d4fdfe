"""Tests that the order-to-session lookback join scales its partition count to keep task size bounded."""

import pytest

from tests.comparing import assert_matches_reference_sql
from tests.watching import max_fixed_shuffle_partitions, recorded_plans
from tillroll.operators import skew
from tillroll.plans.catalog import JOBS
from tillroll.plans.shop import ShopTables


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["multi_touch_attribution", "attribution_model_comparison"]
)
def test_lookback_join_partitions_scale_with_session_count(
    spark, messy_shop, monkeypatch, name
):
    monkeypatch.setattr(
        skew, "ROWS_PER_TASK", ShopTables(spark, messy_shop).sessions.count() // 12
    )
    with recorded_plans() as plans:
        assert_matches_reference_sql(JOBS[name](spark, messy_shop), messy_shop, name)
    assert (
        max_fixed_shuffle_partitions(plans, "visitor_id")
        == max_fixed_shuffle_partitions(plans, "customer_id")
        >= 12
    )
