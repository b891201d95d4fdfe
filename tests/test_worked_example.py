"""Business rule tests against an example dataset with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import DoubleType

from tests.comparing import assert_same_rows
from tests.shops import worked_example, write_shop_tables
from tillroll.operators import (
    attribution,
    cohorts,
    customers,
    failures,
    finance,
    sessions,
    staging,
    vat,
)
from tillroll.plans.catalog import JOBS
from tillroll.plans.shop import ShopTables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
CHAMPIONS = "Champions / Loyal Customers"
NEW = "New Customers / Potential"
AT_RISK = "At Risk / Can't Lose Them"
LOST = "Lost / Hibernating"


@pytest.fixture
def shop(spark, worked_shop) -> ShopTables:
    return ShopTables(spark, worked_shop)


@pytest.fixture
def run(spark, worked_shop):
    def run_job(job: str, *columns: str, data_dir: str = worked_shop) -> list[tuple]:
        return [
            tuple(row)
            for row in JOBS[job](spark, data_dir).select(*columns or "*").collect()
        ]

    return run_job


@pytest.fixture
def shop_with(tmp_path):
    def write_with_extra_rows(**extra_rows: list[tuple]) -> str:
        tables = worked_example()
        return write_shop_tables(
            tmp_path,
            {name: rows + extra_rows.get(name, []) for name, rows in tables.items()},
        )

    return write_with_extra_rows


def test_order_totals_count_valid_lines_not_units(run):
    revenues = {
        "101": 200,
        "102": 50,
        "103": 100,
        "104": 100,
        "105": 400,
        "107": 200,
        "108": 50,
        "109": 50,
    }
    columns = (
        "order_id",
        "total_items_ordered",
        "order_revenue_ht_eur",
        "order_net_margin_eur",
    )
    expected = [
        (order_id, 1, revenue, 0.6 * revenue) for order_id, revenue in revenues.items()
    ]
    assert_same_rows(run("order_financials", *columns), expected)


@pytest.mark.parametrize(
    ("job", "column", "bridge_column", "expected"),
    [
        ("finance_mart", "order_revenue_ht_eur", "finance_revenue", 1100),
        ("last_click_attribution", "order_revenue_ht_eur", "attribution_revenue", 1150),
        ("customer_lifetime_value", "lifetime_value_ht_eur", "lifetime_revenue", 1050),
        ("delivered_order_values", "total_ht_eur", "analysis_revenue", 1200),
    ],
)
def test_revenue_totals_differ_and_reconcile(run, job, column, bridge_column, expected):
    assert sum(value for (value,) in run(job, column)) == expected
    assert (
        sum(value for (value,) in run("revenue_reconciliation", bridge_column))
        == expected
    )


def test_analyses_can_use_mart_revenue_definition(shop):
    order_values_df = customers.delivered_order_values(
        shop.orders, shop.lines, shop.customers, True
    )
    assert sum(row.total_ht_eur for row in order_values_df.collect()) == 1050


def test_discount_code_defaults_only_when_null(run):
    codes = dict(run("stage_orders", "order_id", "discount_code"))
    assert (codes["101"], codes["102"], codes["104"]) == ("NO_CODE", "WELCOME", "")


def test_monetary_columns_can_be_staged_as_double(shop):
    items_df = staging.stage_order_items(shop.table("raw_order_items"), DoubleType())
    totals_df = finance.order_financials(finance.line_financials(items_df))
    assert totals_df.filter(
        "order_id = '107'"
    ).first().order_revenue_ht_eur == pytest.approx(200.0)


def test_missing_utm_tags_default_independently(run):
    rows = run(
        "last_click_attribution",
        "order_id",
        "utm_source",
        "utm_medium",
        "utm_campaign",
        "device",
    )
    untracked = [
        (order_id, "organic/direct", "none", "none", None)
        for order_id in "104 105 107 108 109".split()
    ]
    tracked = [
        ("101", "search", "cpc", "brand", "desktop"),
        ("102", "social", "cpc", "none", "mobile"),
        ("103", "organic/direct", "none", "none", "tablet"),
    ]
    assert_same_rows(rows, tracked + untracked)


def test_duplicate_session_fans_out_order_unless_deduplicated(spark, shop_with):
    shop = ShopTables(
        spark,
        shop_with(
            raw_web_sessions=[("s1", 1, "2024-01-16", "video", None, None, None, 1)]
        ),
    )

    def get_attributed_sources(sessions_df):
        attributed_df = attribution.last_click_attribution(
            shop.orders, sessions_df, shop.order_totals
        )
        return sorted(
            row.utm_source for row in attributed_df.filter("order_id = '101'").collect()
        )

    assert get_attributed_sources(shop.sessions) == ["search", "video"]
    assert get_attributed_sources(sessions.filter_valid_sessions(shop.sessions)) == [
        "search"
    ]


def test_non_buyers_have_zero_totals_and_null_active_duration(run):
    columns = (
        "customer_id",
        "lifetime_orders_count",
        "lifetime_margin_eur",
        "customer_active_duration_days",
    )
    rows = run("customer_lifetime_value", *columns)
    assert {
        ("1", 2, 150, 17),
        ("2", 1, 60, 0),
        ("5", 0, 0, None),
        ("9", 0, 0, None),
    } < set(rows)


def test_rfm_scores_and_segments(run):
    assert_same_rows(
        run("rfm_segments"),
        [
            ("1", 34, 2, 300, 3, 4, 4, CHAMPIONS),
            ("10", 1, 1, 200, 4, 1, 3, NEW),
            ("2", 34, 1, 150, 3, 1, 2, NEW),
            ("3", 41, 1, 100, 1, 2, 1, LOST),
            ("4", 4, 1, 400, 4, 3, 4, CHAMPIONS),
            ("9", 50, 1, 50, 1, 4, 1, AT_RISK),
        ],
    )


def test_segment_shares_are_sorted_descending(run):
    shares = run("segment_shares")
    assert shares == [
        (CHAMPIONS, 2, 1 / 3),
        (NEW, 2, 1 / 3),
        (AT_RISK, 1, 1 / 6),
        (LOST, 1, 1 / 6),
    ]


def test_buyer_with_only_null_order_dates_has_no_segment(run, shop_with):
    data_dir = shop_with(
        raw_orders=[(111, 5, None, None, "Delivered", "card", 0, None)],
        raw_order_items=[(12, 111, 1, 1, "Delivered", None, 20, 40)],
    )
    columns = ("customer_id", "Recency", "Monetary", "R_Score", "Customer_Segment")
    assert ("5", None, 0, None, None) in run(
        "rfm_segments", *columns, data_dir=data_dir
    )


def test_retention_uses_first_period_as_denominator(run):
    january_rows = [
        (JANUARY, month, buyers, 3, buyers / 3)
        for month, buyers in enumerate((3, 2, 1))
    ]
    assert_same_rows(
        run("cohort_retention"), [*january_rows, (FEBRUARY, 1, 1, None, None)]
    )


def test_order_before_signup_shifts_retention_baseline(run, shop_with):
    data_dir = shop_with(
        raw_orders=[(111, 1, None, "2023-12-31", "Delivered", "card", 0, None)],
        raw_order_items=[(12, 111, 1, 1, "Delivered", 120, 20, 40)],
    )
    assert (JANUARY, 0, 3, 1, 3.0) in run("cohort_retention", data_dir=data_dir)
    signup_retention = run(
        "signup_retention_matrix", "cohort_month", "m0", "m1", data_dir=data_dir
    )
    assert signup_retention == [(JANUARY, 0.6, 0.4), (FEBRUARY, None, 0.5)]


def test_cohort_activity_pivots_to_matrix(shop):
    matrix_df = cohorts.pivot_cohort_matrix(
        cohorts.cohort_activity(shop.delivered), "active_customers", range(3)
    )
    assert matrix_df.collect() == [(JANUARY, 3, 2, 1), (FEBRUARY, None, 1, None)]


def test_cumulative_ltv_is_per_signup(run):
    rows = run("cohort_ltv_matrix", "cohort_month", "m0", "m1", "m2")
    assert rows == [(JANUARY, 60, 90, 130), (FEBRUARY, 0, 200, None)]


def test_lags_look_ahead_by_trading_days(run):
    assert sorted(run("spend_revenue_series")) == [
        (date(2024, 1, 15), 250, 50, 50, 100),
        (date(2024, 1, 16), 50, 10, 100, 200),
        (date(2024, 1, 25), 100, 25, 200, 400),
        (date(2024, 2, 1), 200, 35, 400, 200),
    ]
    same_day, next_day = run("lagged_correlation")
    assert same_day == (0, 4, pytest.approx(0.976187, abs=1e-6))
    assert next_day == (1, 4, pytest.approx(0))


def test_failure_rates_include_orders_without_lines(run, shop):
    expected = [("France", 5, 1, 1 / 5), ("Belgique", 1, 0, 0), ("Suisse", 3, 1, 1 / 3)]
    assert_same_rows(run("failure_rate_by_country"), expected)
    return_rates_df = failures.failure_rate_by_country(
        shop.orders, shop.customers, failed_statuses=["Returned"]
    )
    assert [
        row.country for row in return_rates_df.filter("failed_orders > 0").collect()
    ] == ["France"]


def test_return_on_ad_spend(run):
    assert_same_rows(
        run("channel_roas"),
        [
            ("Search Ads", 200, 200, 1),
            ("Social Ads", 50, 80, 0.625),
            ("Video Ads", 0, 0, None),
            ("organic/direct", 900, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("lookback_days", "expected"),
    [
        (19, {"social": 2 / 3, "search": 1 / 3}),
        (18, {"social": 0.5, "search": 0.5}),
        (0, {"social": 1}),
    ],
)
def test_lookback_window_bounds_are_inclusive(shop, lookback_days, expected):
    weights_df = attribution.multi_touch_attribution(
        shop.orders, shop.sessions, shop.order_totals, lookback_days
    )
    assert {
        row.utm_source: row.weight
        for row in weights_df.filter("order_id = '102'").collect()
    } == expected


def test_same_day_click_ties_resolve_to_highest_email_id(run):
    assert run("email_driven_orders") == [("102", "10", "cart", 7, 50)]


def test_vat_rounds_half_cents_away_from_zero(spark, shop_with):
    half_cent_items = [
        (20, 101, 1, 1, None, 0.03, 0, 0),
        (21, 101, 1, 1, None, -0.09, 0, 0),
    ]
    shop = ShopTables(spark, shop_with(raw_order_items=half_cent_items))

    def compute_tax_by_item(**options):
        vat_df = vat.country_vat_margin(
            shop.items, shop.orders, shop.customers, **options
        )
        return {row.item_id: row.total_tax_eur for row in vat_df.collect()}

    standard_tax = compute_tax_by_item()
    reduced_tax = compute_tax_by_item(rates={"France": Decimal("0.055")})
    assert (standard_tax["20"], standard_tax["21"]) == (
        Decimal("0.01"),
        Decimal("-0.02"),
    )
    assert (standard_tax["3"], reduced_tax["3"]) == (10, Decimal("3.13"))
    assert standard_tax["6"] == reduced_tax["6"] == Decimal("8.10")
