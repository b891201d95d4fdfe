"""Tests that approximate results stay within their error bounds of the exact results."""

import numpy as np
import pytest

from tests.comparing import fetch_reference_rows, run_sql
from tillroll.operators import estimates
from tillroll.plans import marketing, retention, segments
from tillroll.plans.definitions import load_sql_definition
from tillroll.session import create_literal_df


@pytest.fixture(params=["sample_shop", "messy_shop", "blank_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: list, exact: list) -> None:
    """Assert that rows match, allowing the last column to differ by 5% or 2, whichever is larger."""
    actual, expected = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert len(estimated) == len(exact) and actual.keys() == expected.keys()
    for key, count in expected.items():
        assert actual[key] >= 1 and abs(actual[key] - count) <= max(2, 0.05 * count)


def assert_plausible_interval(row, values: np.ndarray) -> None:
    """Check the row's mean and confidence interval against a NumPy bootstrap of the same values."""
    assert row.mean_value == pytest.approx(values.mean())
    if len(values) < 30:
        assert row.ci_low is None and row.ci_high is None
        return
    means = np.random.default_rng(0).choice(values, (10_000, len(values))).mean(axis=1)
    low_min, low_max, high_min, high_max = np.percentile(means, [0.5, 6, 94, 99.5])
    assert low_min - 1e-9 <= row.ci_low <= low_max + 1e-9
    assert high_min - 1e-9 <= row.ci_high <= high_max + 1e-9


def test_approx_cohort_activity_matches_reference(spark, shop):
    estimated = retention.approx_cohort_activity(spark, shop).collect()
    assert_close_counts(estimated, fetch_reference_rows(shop, "cohort_cells"))


def test_approx_source_reach_matches_reference(spark, shop):
    estimated = marketing.approx_source_reach(spark, shop).collect()
    assert_close_counts(estimated, fetch_reference_rows(shop, "source_reach"))


def test_approx_source_reach_at_high_cardinality(spark):
    # Each day has 10,000 visitors, half of whom also visited the previous day.
    # This exceeds the cardinality that the sketches can count exactly.
    sessions = spark.range(400_000).selectExpr(
        "string(id % 10000 + id div 10000 * 5000) AS customer_id",
        "date_from_unix_date(id div 10000) AS session_date",
        "'search' AS utm_source",
    )
    for day, row in enumerate(
        sorted(estimates.approx_source_reach(sessions).collect()), start=1
    ):
        assert row.sessions_30d == min(day, 30) * 10_000
        assert row.customers_30d == pytest.approx((min(day, 30) + 1) * 5_000, rel=0.05)


def test_approx_quartile_edges_are_within_rank_error(spark, shop):
    metrics = run_sql(shop, load_sql_definition("rfm_metrics")).df()
    edges = segments.approx_rfm_edges(spark, shop).collect()
    assert [row[:2] for row in edges] == [
        (name, k) for name in ("Recency", "Monetary") for k in (1, 2, 3)
    ]
    for metric, quartile, customer_count, edge in edges:
        values = metrics[metric].dropna()
        assert customer_count == len(values)
        assert (edge is None) == values.empty
        if customer_count:
            assert (values < edge).sum() <= (quartile / 4 + 0.005) * customer_count + 1
            assert (values <= edge).sum() >= (quartile / 4 - 0.005) * customer_count - 1


def test_heavy_hitters_includes_values_at_exact_threshold(spark):
    sessions = spark.range(0, 100_000, numPartitions=7).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 1010 THEN 'one short' ELSE string(id) END AS a",
        "if(id < 1000, 'bunched', null) AS b",
    )
    actual = estimates.heavy_hitters(sessions, ["a", "b"]).collect()
    assert sorted(actual) == [("a", "spread", 1_000), ("b", "bunched", 1_000)]


def test_lifetime_value_intervals(spark, shop):
    by_channel = {}
    for row in fetch_reference_rows(shop, "customer_lifetime_value"):
        by_channel.setdefault(row[3], []).append(row[6])
    intervals = retention.lifetime_value_intervals(spark, shop).collect()
    assert {row[0]: row.customers for row in intervals} == {
        k: len(v) for k, v in by_channel.items()
    }
    for row in intervals:
        assert_plausible_interval(row, np.array(by_channel[row.acquisition_channel]))


def test_bootstrap_intervals_handle_outliers_and_are_independent_of_partitioning(spark):
    typical_spend = np.random.default_rng(1).lognormal(4, 1, 3_000).round(2)
    groups = {
        "one huge buyer": np.append(typical_spend, typical_spend.sum().round() / 2),
        "few buyers": np.append(typical_spend[:29], 5_000),
        "too few": typical_spend[:29],
        "hardly any spend": np.append(np.zeros(200), 70),
        "all alike": np.full(50, 12.5),
    }
    rows = [
        (name, f"{name} {i}", value)
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    df = create_literal_df(spark, rows, "channel string, id string, spent double")
    intervals, repartitioned_intervals = (
        sorted(
            estimates.bootstrap_mean_intervals(
                df.repartition(n), "channel", "spent", "id"
            ).collect()
        )
        for n in (1, 5)
    )
    assert intervals == repartitioned_intervals
    for row in intervals:
        assert_plausible_interval(row, groups[row.channel])
