"""Report tests on small variations of the worked example. All expected values are hand-calculated."""

import json
from datetime import date, datetime, timedelta
from itertools import count
from math import sqrt

import pytest

from tests.comparing import assert_same_rows
from tests.shops import worked_example, write_shop_tables
from tillroll.plans.catalog import JOBS, job_options
from tillroll.sources.tables import Table

JAN, FEB, MAR, APR, MAY = (date(2024, month, 1) for month in range(1, 6))
CHAMPIONS = "Champions / Loyal Customers"
NEW = "New Customers / Potential"
AT_RISK = "At Risk / Can't Lose Them"
LOST = "Lost / Hibernating"
EXAMPLE_TABLES = worked_example()


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the worked example with table overrides. Output is written to ``tmp_path/out``."""
    run_ids = count()

    def run_job(job: str, **table_overrides: list[tuple]) -> list:
        data_dir = write_shop_tables(
            tmp_path / str(next(run_ids)), EXAMPLE_TABLES | table_overrides
        )
        options = [str(tmp_path / "out")] if job_options(JOBS[job]) else []
        return JOBS[job](spark, data_dir, *options).collect()

    return run_job


def build_sales_tables(
    *sales: tuple, beside: dict | None = None
) -> dict[str, list[tuple]]:
    """Build delivered single-item orders from (customer ID, days after 1 January, net value) tuples.

    If ``beside`` is given, its existing orders and items precede the new rows.
    """
    base_tables = beside or {}
    numbered_sales = list(enumerate(sales, 500))
    orders = [
        (n, customer_id, None, JAN + timedelta(day), "Delivered", "card", 0, None)
        for n, (customer_id, day, _) in numbered_sales
    ]
    items = [
        (n, n, 1, 1, "Delivered", value, 0, 0) for n, (*_, value) in numbered_sales
    ]
    return {
        name: base_tables.get(name, []) + rows
        for name, rows in (("raw_orders", orders), ("raw_order_items", items))
    }


def duplicate_table_rows(*table_names: str) -> dict[str, list[tuple]]:
    return {name: EXAMPLE_TABLES[name] * 2 for name in table_names}


def test_quality_checks_count_and_store_failing_rows(spark, run, tmp_path):
    pre_signup_order = (111, 4, None, "2024-02-09", "Shipped", "card", 0, None)
    report = run(
        "raw_quality_checks",
        raw_orders=[*EXAMPLE_TABLES["raw_orders"], pre_signup_order, pre_signup_order],
    )
    failing_ids = {
        "repeated_key": [111],
        "unknown_customer": [109],
        "unknown_session": [105],
    }
    failing_ids |= {"no_lines": [110, 111, 111], "before_signup": [111, 111]}
    assert len(report) == 19
    assert_same_rows(
        [row for row in report if row.failing_rows],
        [("raw_orders", name, 12, len(ids)) for name, ids in failing_ids.items()],
    )
    stored_failures = spark.read.parquet(f"{tmp_path}/out/quality_failures").collect()
    assert_same_rows(
        [(row.check_name, json.loads(row.row_json)["id"]) for row in stored_failures],
        [(name, order_id) for name, ids in failing_ids.items() for order_id in ids],
    )


def test_finance_summary_reconciles_with_mart(run):
    summary = run("finance_summary")
    expected_groups = [
        (JAN, "France", 1, 200),
        (JAN, "Suisse", 1, 100),
        (FEB, "France", 1, 50),
        (FEB, "Belgique", 1, 100),
    ]
    expected_groups += [(MAR, "France", 2, 450), (MAR, "Suisse", 1, 200)]
    assert_same_rows(
        summary, [(*group, 0.6 * group[3], 0.6) for group in expected_groups]
    )
    assert sum(row.revenue_ht for row in summary) == sum(
        row.order_revenue_ht_eur for row in run("finance_mart")
    )


def test_cube_has_exact_medians_and_same_total_per_grouping_set(run):
    cube = run(
        "finance_dashboard_cube",
        raw_orders=[*EXAMPLE_TABLES["raw_orders"], EXAMPLE_TABLES["raw_orders"][4]],
    )
    assert_same_rows(
        [(row.country, *row[5:]) for row in cube if row.rolled_up in (11, 15)],
        [
            (None, 8, 7, 1500, 900, 150),
            ("France", 5, 4, 1100, 660, 200),
            ("Belgique", 1, 1, 100, 60, 100),
            ("Suisse", 2, 2, 300, 180, 150),
        ],
    )
    assert {
        sum(row.revenue_ht for row in cube if row.rolled_up == grouping_id)
        for grouping_id in range(16)
    } == {1500}


def test_french_vat_on_swiss_order_is_reported_as_discrepancy(run):
    items = [
        *EXAMPLE_TABLES["raw_order_items"],
        (12, 104, 2, 3, "Delivered", 60, 10, 20),
    ]
    assert_same_rows(
        run(
            "vat_by_country_quarter",
            raw_order_items=items,
            **duplicate_table_rows("raw_orders"),
        ),
        [
            ("France", JAN, 3, 0, 130, 130, 0),
            ("Belgique", JAN, 1, 0, 21, 21, 0),
            ("Suisse", JAN, 3, 1, 54.3, 37.8, 16.5),
        ],
    )


def test_top_products_include_ties_for_tenth_place(run):
    margins = [12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 3, 2]
    top_products = run(
        "top_products_by_margin",
        raw_products=[(n, "Lamp", "Home", 0, 0) for n in range(12)],
        raw_order_items=[
            (n, 1, n, 1, "Shipped", margin + 3, 1, 2)
            for n, margin in enumerate(margins)
        ],
    )
    expected = [
        (str(n), "Lamp", "Home", 1, m + 2, m, min(n + 1, 10), m / 80)
        for n, m in enumerate(margins[:11])
    ]
    assert_same_rows(top_products, expected)


def test_product_pairs_rank_by_shared_baskets_then_numeric_id(run):
    baskets = {
        101: [1, 9, 9, 10],
        102: [1, 9, 10, 404],
        103: [1],
        104: [2, 10],
        105: [404],
        108: [1, 2],
    }
    items = [
        (order, product, "Shipped")
        for order, products in baskets.items()
        for product in products
    ]
    product_pairs = run(
        "products_bought_together",
        raw_products=[(n, "Lamp", "Home", 0, 0) for n in (1, 2, 9, 10)],
        raw_order_items=[
            (n, o, p, 1, status, 1, 0, 0)
            for n, (o, p, status) in enumerate([*items, (103, 2, "Cancelled")])
        ],
        **duplicate_table_rows("raw_orders"),
    )
    assert_same_rows(
        [row for row in product_pairs if row.product_id in ("1", "2")],
        [
            ("1", "9", 1, 2, 2 / 3, 4 / 3),
            ("1", "10", 2, 2, 2 / 3, 8 / 9),
            ("2", "10", 1, 1, 1, 4 / 3),
        ],
    )


def test_discounts_are_measured_against_list_prices(run):
    assert_same_rows(
        run("discount_code_performance"),
        [
            ("NO_CODE", 4, 4, 900, 540, 22.8, 0.6),
            ("WELCOME", 1, 1, 50, 30, 0, 0.6),
            ("", 1, 1, 100, 60, 11.9, 0.6),
        ],
    )


def test_only_elevated_failure_rate_is_flagged_as_anomaly(run):
    outcomes = [(3, "Returned"), (3, "Shipped"), (1, "Cancelled")] * 10 + [
        (1, "Delivered")
    ] * 70
    orders = [
        (n, customer_id, None, MAY, status, "card", 0, None)
        for n, (customer_id, status) in enumerate(outcomes)
    ]
    assert_same_rows(
        run(
            "country_failure_anomalies",
            raw_orders=[*orders, (200, 2, None, APR, "Returned", "card", 0, None)],
        ),
        [
            (MAY, "Suisse", 20, 0.5, 0.125, 3.75, True),
            (MAY, "France", 80, 0.125, 0.5, -3.75, False),
            (APR, "Belgique", 1, 1, None, None, False),
        ],
    )


def test_clean_sessions_deduplicates_by_id_and_quarantines_rejected_rows(
    spark, run, tmp_path
):
    reason_by_session = {
        (None, 1, None, 0): "missing_id",
        ("a", 1, None, 0): "missing_date",
        ("a", 1, JAN, 0): "no_pages",
        ("a", 10, FEB, None): None,
        ("a", 9, FEB, 1): "repeated_id",
        ("a", 1, MAR, 1): "repeated_id",
    }
    flagged_rows = run(
        "clean_sessions",
        raw_web_sessions=[
            (*session[:3], "É", None, None, None, session[3])
            for session in reason_by_session
        ],
    )
    expected = [
        (session_id, str(customer_id), day, "é", None, None, None, pages, reason)
        for (session_id, customer_id, day, pages), reason in reason_by_session.items()
    ]
    valid_df, quarantined_df = (
        Table(spark, f"{tmp_path}/out/{name}_sessions").read()
        for name in ("kept", "quarantined")
    )
    assert_same_rows(flagged_rows, expected)
    assert valid_df.collect() == [expected[3][:-1]]
    assert_same_rows(quarantined_df.collect(), [row for row in expected if row[-1]])


def test_campaign_conversion_does_not_double_count_duplicates(run):
    assert_same_rows(
        run(
            "campaign_conversion",
            **duplicate_table_rows("raw_orders", "raw_web_sessions"),
        ),
        [
            ("social", "cpc", "winter", "mobile", 1, 0, 0, 0, 0),
            ("search", "cpc", "brand", "desktop", 1, 1, 1, 200, 200),
            ("social", "cpc", "none", "mobile", 1, 1, 1, 50, 50),
            ("organic/direct", "none", "none", "tablet", 1, 1, 1, 100, 100),
        ],
    )


def test_tracking_coverage_separates_untracked_orders_from_direct_traffic(run):
    assert_same_rows(
        run("tracking_coverage", **duplicate_table_rows("raw_orders")),
        [
            (JAN, "tagged_session", 1, 200, 2 / 3),
            (JAN, "no_session_id", 1, 100, 1 / 3),
            (FEB, "tagged_session", 1, 50, 1 / 3),
            (FEB, "untagged_session", 1, 100, 2 / 3),
            (MAR, "unknown_session", 1, 400, 4 / 7),
            (MAR, "no_session_id", 3, 300, 3 / 7),
        ],
    )


def test_attribution_models_allocate_same_total_revenue(run):
    # Touchpoints, in days before the order: the 200 EUR order has social (2) and search (0);
    # the 50 EUR order has social (19), search (17) and social (0).
    decay_weights = {days: 0.5 ** (days / 7) for days in (2, 17, 19)}
    search_revenue = 200 / (1 + decay_weights[2]) + 50 * decay_weights[17] / (
        1 + decay_weights[17] + decay_weights[19]
    )
    assert_same_rows(
        run("attribution_model_comparison"),
        [
            ("search", 0, 200, 350 / 3, search_revenue),
            ("social", 250, 50, 400 / 3, 250 - search_revenue),
            ("organic/direct", *[900] * 4),
        ],
    )


@pytest.mark.parametrize("unused_channels", [0, 70])
def test_shapley_attribution_ignores_unused_channels(run, unused_channels):
    # Coalition values: Search 1/2, Social 0, Other 1; Search + Other 2/3, the other pairs 1/2; all three 1/2.
    journeys = [
        ["search"],
        ["search"],
        ["social"],
        ["search", "social"],
        [None],
        ["social", "search", "mail"],
    ]
    shapley_values = run(
        "shapley_attribution",
        raw_web_sessions=[
            ("s", customer_id, JAN, source, None, None, None, 1)
            for customer_id, journey in enumerate(journeys)
            for source in journey
        ],
        channel_map=[
            *EXAMPLE_TABLES["channel_map"],
            *((f"tv{n}", f"TV {n}") for n in range(unused_channels)),
        ],
        **build_sales_tables((0, 5, 10), (3, 0, 10), (4, 5, 10)),
    )
    assert_same_rows(
        shapley_values,
        [
            ("Search Ads", 4, 2, 7 / 36),
            ("Social Ads", 3, 1, -5 / 36),
            ("Other", 2, 1, 16 / 36),
        ],
    )


def test_ad_efficiency_compares_reported_clicks_with_tracked_sessions(run):
    assert_same_rows(
        run("ad_channel_efficiency"),
        [
            (JAN, "Search Ads", 140, 13_000, 230, 1, 230 / 13_000, 140 / 230, 1 / 230),
            (JAN, "Social Ads", 45, 9_000, 90, 1, 0.01, 0.5, 1 / 90),
            (FEB, "Social Ads", 35, 7_000, 70, 1, 0.01, 0.5, 1 / 70),
            (MAR, "Search Ads", 60, 6_000, 120, 0, 0.02, 0.5, 0),
            (MAR, "Video Ads", 0, 0, 0, 0, None, None, None),
        ],
    )


def test_cohort_payback_occurs_when_margin_reaches_spend(run):
    extra_spend = [
        ("2024-01-02", "Social Ads", 135, 0, 0),
        ("2024-02-02", "Social Ads", 205.01, 0, 0),
    ]
    assert_same_rows(
        run(
            "acquisition_cost_payback",
            raw_marketing_performance=EXAMPLE_TABLES["raw_marketing_performance"]
            + extra_spend,
        ),
        [
            (JAN, "Search Ads", 2, 140, 70, 150, 1),
            (JAN, "Social Ads", 2, 180, 90, 180, 2),
            (FEB, "Social Ads", 1, 240.01, 240.01, 240, None),
        ],
    )


def test_halo_correlates_spend_with_next_day_direct_revenue(run):
    spend = [
        (JAN + timedelta(day), "TV", amount, 0, 0)
        for day, amount in enumerate([1, 2, 4])
    ]
    assert_same_rows(
        run(
            "cross_channel_halo",
            raw_marketing_performance=spend,
            **build_sales_tables((1, 0, 10), (1, 1, 10), (1, 2, 20), (1, 3, 40)),
        ),
        [
            ("TV", "organic/direct", *row)
            for row in ((0, 3, 150 / sqrt(42 * 600)), (1, 3, 1), (2, 2, 1))
        ],
    )


def test_carryover_fits_50_percent_decay_when_revenue_halves_daily(run):
    spend = [(JAN, "TV", 8, 0, 0), (JAN + timedelta(3), "TV", None, 0, 0)]
    sales_tables = build_sales_tables(
        (1, 0, 80), (1, 1, 40), (1, 2, 20), (1, 3, 10), (1, 4, 999)
    )
    by_decay = {
        row.decay_percent: row[2:]
        for row in run(
            "ad_carryover_correlation", raw_marketing_performance=spend, **sales_tables
        )
    }
    assert by_decay[50] == pytest.approx((4, 1)) and by_decay[0] == pytest.approx(
        (4, 340 / sqrt(48 * 2875))
    )
    assert max(by_decay, key=by_decay.get) == 50 and len(by_decay) == 10


def test_email_funnel_groups_messages_by_month_of_first_event(run):
    events = [
        (1, "2024-01-31", "sent"),
        (1, FEB, "open"),
        (1, MAR, "open"),
        (2, JAN, "click"),
        (2, JAN, "OPEN"),
    ]
    events += [(3, None, "bounce")]
    assert_same_rows(
        run(
            "email_funnel",
            raw_email_engagement=[
                (n, 1, day, "promo", event) for n, day, event in events * 2
            ],
        ),
        [
            (JAN, "promo", 2, 1, 1, 1, 0, 0, 0.5, 0.5),
            (None, "promo", 1, 0, 0, 0, 1, 0, 0, 0),
        ],
    )


def test_holdout_uplift_compares_revenue_within_14_days(run):
    assignments = [(1, False), (2, False), (3, True), (4, True), (5, None), (99, True)]
    holdout = [
        (customer_id, " Cart" if customer_id == 1 else "cart", "2024-01-02", is_holdout)
        for customer_id, is_holdout in assignments
    ] * 2
    sales_tables = build_sales_tables(
        (1, 1, 30), (1, 14, 20), (2, 0, 500), (2, 5, 10), (3, 3, 20), (4, 15, 500)
    )
    (cart,) = run(
        "email_holdout_uplift",
        email_holdout=[*holdout, (9, "cart", "2024-01-04", False)],
        trial_orders=sales_tables["raw_orders"],
        trial_order_items=sales_tables["raw_order_items"],
    )
    assert cart[:6] == ("cart", 2, 2, 30, 10, 20) and cart.incremental_revenue == 40
    assert cart.ci_high - 20 == pytest.approx(
        20 - cart.ci_low
    ) and cart.ci_high > 20 + 1.96 * sqrt(400 + 100)


def test_retention_by_channel_uses_all_signups_as_denominator(run):
    assert_same_rows(
        run("signup_retention_by_channel", **duplicate_table_rows("raw_orders")),
        [
            (JAN, "Search Ads", 0, 2, 2, 1),
            (JAN, "Search Ads", 1, 2, 1, 0.5),
            (JAN, "Social Ads", 1, 2, 1, 0.5),
            (JAN, "Social Ads", 2, 2, 1, 0.5),
            (JAN, "Organic", 0, 1, 1, 1),
            (FEB, "Social Ads", 1, 1, 1, 1),
        ],
    )


def test_repeat_purchase_curve_right_censors_recent_buyers(run):
    sales_tables = build_sales_tables(
        *[
            (customer_id, day, 10)
            for customer_id, days in enumerate(
                [(0, 10, 12), (0, 0, 20), (25,), (0, 40)]
            )
            for day in days
        ]
    )
    assert_same_rows(
        run(
            "repeat_purchase_curve",
            raw_customers=[
                (customer_id, JAN, None, None, None, None) for customer_id in range(4)
            ],
            **sales_tables,
        ),
        [(None, 10, 4, 1, 0.25), (None, 20, 2, 1, 0.625), (None, 40, 1, 1, 1)],
    )


def test_every_buyer_is_retained_or_lapsed_in_following_month(run):
    assert sorted(
        run(
            "monthly_buyer_flows",
            **build_sales_tables((3, 125, 70), beside=EXAMPLE_TABLES),
        )
    ) == [
        (JAN, 3, 0, 0, 0, 400, 0),
        (FEB, 1, 1, 0, 2, 150, 50),
        (MAR, 2, 0, 0, 2, 600, 0),
        (APR, 0, 0, 0, 2, 0, 0),
        (MAY, 0, 0, 1, 0, 0, 70),
    ]


# Customers 3 and 5 order exactly 90 days after the last order in the worked example.
JUNE_SALES_TABLES = build_sales_tables(
    (3, 154, 1), (5, 154, 9000), beside=EXAMPLE_TABLES
)


def test_rfm_five_segments_ignore_monetary_value(run):
    actual = {
        row.customer_id: (row.R_Score, row.F_Score, row[-1])
        for row in run("rfm_five_segments", **JUNE_SALES_TABLES)
    }
    assert actual == {
        "1": (2, 4, "À risque de churn"),
        "2": (2, 1, "Clients Dormants"),
        "3": (4, 4, "Champions"),
        "4": (3, 2, "Potentiels"),
        "5": (4, 2, "Potentiels"),
        "9": (1, 3, "À risque de churn"),
        "10": (3, 1, "Nouveaux Acheteurs"),
    }


def test_segment_migration_shares_are_relative_to_previous_segment(run):
    half_share_transitions = [
        (CHAMPIONS, AT_RISK),
        (CHAMPIONS, NEW),
        (NEW, LOST),
        (NEW, NEW),
    ]
    full_share_transitions = [
        (LOST, CHAMPIONS),
        (AT_RISK, AT_RISK),
        ("Not yet a buyer", NEW),
    ]
    assert_same_rows(
        run("rfm_segment_migration", **JUNE_SALES_TABLES),
        [(*t, 1, 0.5) for t in half_share_transitions]
        + [(*t, 1, 1) for t in full_share_transitions],
    )


def test_segment_profiles_per_country(run):
    assert_same_rows(
        run("rfm_segment_profile"),
        [
            (CHAMPIONS, "France", 2, 19, 1.5, 700, 350, 1),
            (NEW, "Belgique", 1, 34, 1, 150, 150, 1),
            (NEW, "Suisse", 1, 1, 1, 200, 200, 0),
            (AT_RISK, "France", 1, 50, 1, 50, 50, 0),
            (LOST, "Suisse", 1, 41, 1, 100, 100, 0),
        ],
    )


def test_mailing_lists_contain_only_unsuppressed_buyers_from_latest_run(
    spark, run, tmp_path
):
    run("crm_customer_profiles")
    opt_outs = [
        (20, 4, None, "promo", "UNSUBSCRIBE"),
        (21, 9, MAR, "promo", "bounce"),
        (22, 3, MAR, "promo", "bounce "),
    ]
    emails = EXAMPLE_TABLES["raw_email_engagement"] + opt_outs
    profiles = {
        row[0]: row[1:]
        for row in run(
            "crm_customer_profiles",
            raw_email_engagement=emails,
            **duplicate_table_rows("raw_web_sessions"),
        )
    }
    assert profiles["1"] == (
        CHAMPIONS,
        2,
        250,
        "Home",
        3,
        FEB,
        date(2024, 1, 25),
        False,
    )
    assert profiles["5"] == (None, 0, 0, None, 0, None, None, False)
    assert profiles["9"] == (AT_RISK, 0, 0, None, 0, None, None, True)
    mailing_lists_df = spark.read.csv(f"{tmp_path}/out/mailing_lists_csv", header=True)
    assert dict(mailing_lists_df.select("customer_id", "list").collect()) == {
        "1": "Champions_Loyal_Customers",
        "2": "New_Customers_Potential",
        "10": "New_Customers_Potential",
        "3": "Lost_Hibernating",
    }


def test_order_history_merges_late_changes_in_event_time_order(run):
    def make_change(change_id: int, day: int, status: str | None) -> tuple:
        return (
            change_id,
            101,
            datetime(2025, 1, day),
            status is None,
            1,
            "s1",
            "2024-01-15",
            status,
            "card",
            5,
            "NO_CODE",
        )

    def get_validity_periods(*changes: tuple) -> list[tuple]:
        versions = sorted(
            row[1:]
            for row in run("order_history", order_changes=changes)
            if row.order_id == "101"
        )
        return [
            (row[0], row[1] and row[1].day, row[2] and row[2].day, row[6])
            for row in versions
        ]

    assert get_validity_periods(
        make_change(1, 4, "Delivered"),
        make_change(2, 6, None),
        make_change(3, 8, "Delivered"),
    ) == [
        (1, None, 6, "Delivered"),
        (2, 8, None, "Delivered"),
    ]
    assert get_validity_periods(
        make_change(4, 2, "Returned"),
        make_change(5, 8, None),
        make_change(0, 6, "Shipped"),
    ) == [
        (1, None, 2, "Delivered"),
        (2, 2, 4, "Returned"),
        (3, 4, 6, "Delivered"),
    ]
