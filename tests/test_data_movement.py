"""Tests that warehouse builds and refreshes avoid unnecessary scans and shuffles."""

import re
from collections import Counter
from datetime import date, datetime

import pytest

from tests.comparing import assert_matches_reference_sql, assert_same_rows
from tests.settings import spark_settings
from tests.shops import generate_messy_tables, write_shop_tables
from tests.watching import recorded_plans
from tillroll.operators import attribution, lookups
from tillroll.plans import layers, updates
from tillroll.plans.raw_layer import RawLayer, replace_order_rows
from tillroll.plans.shop import ShopTables
from tillroll.sources.published import PublishedTable


@pytest.fixture
def shop_with_one_deletion(tmp_path) -> str:
    tables = generate_messy_tables()
    deletion = (
        1,
        max(order[0] for order in tables["raw_orders"]),
        datetime(2025, 1, 1),
        True,
        *[None] * 7,
    )
    return write_shop_tables(
        tmp_path / "in", tables | {"landing_csv": [], "order_changes": [deletion]}
    )


@pytest.mark.parametrize(
    "max_blocks, most_passing", [(1_000, 1_600), (10, 6_000), (1, 10_001)]
)
def test_bloom_filter_splits_table_without_false_negatives(
    spark, monkeypatch, max_blocks, most_passing
):
    monkeypatch.setattr(lookups, "MAX_BLOCKS", max_blocks)
    df = spark.range(-1, 10_000).selectExpr("nullif(id, -1) AS id")
    target_ids_df = df.filter("id % 10 = 0 OR id IS NULL")
    bloom_filter = lookups.IdBloomFilter(target_ids_df.selectExpr("string(id) AS text"))
    candidates = bloom_filter.passing(df, "id").collect()
    assert (
        set(target_ids_df.collect()) <= set(candidates)
        and len(candidates) <= most_passing
    )
    assert_same_rows(candidates + bloom_filter.others(df, "id").collect(), df.collect())


def test_raw_layer_is_copied_without_shuffle(spark, worked_shop, tmp_path):
    with recorded_plans() as plans:
        RawLayer(spark, str(tmp_path)).start_from(ShopTables(spark, worked_shop))
    assert plans and not any("Exchange" in plan for plan in plans)


@pytest.mark.usefixtures("as_if_large")
def test_sessions_without_orders_are_filtered_before_attribution_join(
    spark, worked_shop, monkeypatch
):
    shop = ShopTables(spark, worked_shop)
    original_join = attribution.skew_join
    right_row_counts = {}

    def spy_join(left, right, key, *args, **kwargs):
        right_row_counts[key] = right.count()
        return original_join(left, right, key, *args, **kwargs)

    monkeypatch.setattr(attribution, "skew_join", spy_join)
    unmatched_sessions_df = spark.range(5_000).selectExpr(
        "concat('idle', id) AS session_id"
    )
    sessions_df = shop.sessions.unionByName(
        unmatched_sessions_df, allowMissingColumns=True
    )
    attribution.last_click_attribution(shop.orders, sessions_df, shop.order_totals)
    assert right_row_counts["session_id"] < 250


def test_refresh_recomputes_only_changed_orders_unless_table_is_stale(
    spark, shop_with_one_deletion, messy_shop, worked_shop, tmp_path, monkeypatch
):
    model = layers.MODELS[layers.FINANCE_MART]
    order_counts = []
    output_dir = f"{tmp_path}/out"

    def spy_build(orders_df, *args):
        order_counts.append(orders_df.select("order_id").distinct().count())
        return model.build(orders_df, *args)

    monkeypatch.setitem(
        layers.MODELS, layers.FINANCE_MART, model._replace(build=spy_build)
    )
    phases_df = updates.refresh_warehouse(spark, shop_with_one_deletion, output_dir)
    assert_matches_reference_sql(phases_df, shop_with_one_deletion, "refresh_warehouse")
    build_count, refresh_count = order_counts
    assert refresh_count < build_count / 10

    ShopTables(spark, worked_shop).store(layers.FINANCE_MART, output_dir)
    updates.refresh_warehouse(spark, messy_shop, output_dir)
    full_rebuild_df = ShopTables(spark, f"{output_dir}/raw").finance_mart
    assert_same_rows(
        ShopTables(spark, output_dir).finance_mart.collect(), full_rebuild_df.collect()
    )


@pytest.mark.usefixtures("as_if_large")
def test_refresh_avoids_redundant_scans(spark, messy_shop):
    with spark_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), recorded_plans() as plans:
        phases_df = updates.refresh_warehouse(spark, messy_shop)
    assert_matches_reference_sql(phases_df, messy_shop, "refresh_warehouse")

    build_idx, load_idx, refresh_idx = (
        i for i, plan in enumerate(plans) if re.match("Union\n.*row_count#", plan)
    )
    assert [plans[i].count("FileScan") for i in (build_idx, load_idx, refresh_idx)] == [
        12,
        2,
        5,
    ]

    def count_raw_scans(phase_plans: list[str]) -> Counter:
        return Counter(re.findall(r"/raw/(\w+)\.parquet\]", "".join(phase_plans)))

    assert count_raw_scans(plans[:build_idx])["raw_email_engagement"] == 0
    assert count_raw_scans(plans[:build_idx])["raw_order_items"] == 1
    # The customer mart scans all orders twice (sample and join), and the two order marts share one scan.
    assert count_raw_scans(plans[load_idx + 1 : refresh_idx])["raw_orders"] == 3


@pytest.mark.usefixtures("as_if_large")
def test_replace_order_rows_samples_partitions_once_and_preserves_nulls_and_duplicates(
    spark, tmp_path
):
    schema = "id string, order_date date"
    january = date(2024, 1, 5)
    march = date(2024, 3, 5)
    unchanged_rows = [
        (None, january),
        (None, march),
        ("2", None),
        *[("3", january), ("4", march)] * 50,
    ]
    table = PublishedTable(
        spark, f"{tmp_path}/orders", layers.order_month_partitioning()
    )
    table.replace(
        spark.createDataFrame([*unchanged_rows, *[("1", january)] * 50], schema)
    )
    ids_df = spark.createDataFrame([("1",), ("1",), (None,)], "id string")
    with recorded_plans() as plans:
        replace_order_rows(
            table, ids_df, lambda _: spark.createDataFrame([("1", march)], schema)
        )
    assert_same_rows(table.read().collect(), [*unchanged_rows, ("1", march)])
    assert sum("Sample " in plan for plan in plans) == 2
