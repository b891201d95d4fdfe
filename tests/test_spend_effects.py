"""Tests that correlations and regressions recover known effects from synthetic daily data."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.comparing import assert_same_rows, fetch_reference_rows
from tillroll.models import marketing_mix
from tillroll.models.spend_response import spend_lag_regression
from tillroll.operators import correlation
from tillroll.plans import predictions
from tillroll.session import create_literal_df


def daily(spark, column: str, values):
    rows = [
        (day(i), Decimal(f"{value:.2f}"))
        for i, value in enumerate(values)
        if not np.isnan(value)
    ]
    return create_literal_df(spark, rows, f"date date, {column} decimal(18, 2)")


def create_ad_spend_df(spark, spend_by_channel):
    rows = [
        (day(i), channel, Decimal(f"{value:.2f}"))
        for channel, values in spend_by_channel.items()
        for i, value in enumerate(values)
    ]
    return create_literal_df(
        spark, rows, "date date, channel string, ad_spend_eur decimal(18, 2)"
    )


def day(offset: int) -> date:
    return date(2023, 1, 1) + timedelta(offset)


def generate_random_spend(num_days: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1_000, num_days).astype(float)


def test_next_day_effect_correlates_only_at_lag_one(spark):
    spend = generate_random_spend(200)
    revenue_df = daily(spark, "revenue_ht", 3 * np.roll(spend, 1))
    spend_df = daily(spark, "ad_spend_eur", spend)
    by_trading_day = correlation.lagged_correlation(
        correlation.spend_revenue_series(revenue_df, spend_df)
    )
    same_day_corr = np.corrcoef(spend[:-2], np.roll(spend, 1)[:-2])[0, 1]
    assert by_trading_day.collect() == [
        (0, 198, pytest.approx(same_day_corr)),
        (1, 198, pytest.approx(1)),
    ]
    by_calendar_day = correlation.halo_correlation(
        revenue_df, spend_df, lags=(1, 7)
    ).collect()
    assert by_calendar_day == [
        (1, 199, pytest.approx(1)),
        (7, 193, pytest.approx(0, abs=0.2)),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_correlation_is_null_for_constant_spend(spark):
    revenue_df = daily(spark, "revenue_ht", generate_random_spend(50))
    spend_df = daily(spark, "ad_spend_eur", [0.1] * 50)
    series_df = correlation.spend_revenue_series(revenue_df, spend_df).repartition(7)
    assert correlation.lagged_correlation(series_df).collect() == [
        (0, 48, None),
        (1, 48, None),
    ]


def test_regression_recovers_exact_coefficients_with_missing_days(spark):
    spend = generate_random_spend(60)
    revenue = (
        500
        + 2 * (np.arange(60) - 2)
        + spend
        + 3 * np.roll(spend, 1)
        - 0.5 * np.roll(spend, 2)
    )
    spend[20], revenue[40] = np.nan, np.nan
    fit = spend_lag_regression(
        daily(spark, "revenue_ht", revenue), daily(spark, "ad_spend_eur", spend)
    )
    terms = {
        "intercept": 500,
        "trend": 2,
        "spend_lag_0": 1,
        "spend_lag_1": 3,
        "spend_lag_2": -0.5,
    }
    assert fit.collect() == [
        (term, coefficient, 54, 1) for term, coefficient in terms.items()
    ]


def test_regression_returns_nulls_for_degenerate_inputs(spark):
    def fit(revenue, spend):
        result_df = spend_lag_regression(
            daily(spark, "revenue_ht", revenue), daily(spark, "ad_spend_eur", spend)
        )
        return result_df.first()[1:]

    assert fit(generate_random_spend(30), 0.1 * np.arange(30)) == (None, 28, None)
    assert fit(generate_random_spend(6), generate_random_spend(6, seed=1)) == (
        None,
        4,
        None,
    )
    assert fit([], []) == (None, 0, None)
    assert fit([7] * 30, generate_random_spend(30)) == (7, 28, None)


@pytest.mark.parametrize("fixture", ["sample_shop", "messy_shop"])
def test_regression_matches_numpy(spark, request, fixture):
    shop = request.getfixturevalue(fixture)
    revenue, spend = (
        dict(fetch_reference_rows(shop, name))
        for name in ("daily_revenue", "daily_ad_spend")
    )
    days = [
        d
        for d in sorted(revenue)
        if all(d - timedelta(lag) in spend for lag in range(3))
    ]
    x = np.array(
        [
            [1, (d - days[0]).days, *(spend[d - timedelta(lag)] for lag in range(3))]
            for d in days
        ]
    )
    y = np.array([revenue[d] for d in days])
    coefficients = np.linalg.lstsq(x, y)[0]
    fit = predictions.spend_lag_regression(spark, shop).collect()
    assert [row.coefficient for row in fit] == pytest.approx(coefficients)
    assert fit[0][2:] == (
        len(days),
        pytest.approx(1 - (y - x @ coefficients).var() / y.var()),
    )


def simulate_spend_response(
    spend: np.ndarray, decay: float, delay: int, saturation: float, ceiling: float
) -> np.ndarray:
    adstock = (1 - decay) * np.convolve(spend, decay ** np.arange(len(spend)))[
        : len(spend)
    ]
    return np.roll(ceiling * adstock / (adstock + saturation * adstock.mean()), delay)


def test_mix_model_recovers_response_curves_and_reallocates_budget(spark):
    days = np.arange(600)
    spend = {
        name: generate_random_spend(600, seed)
        for seed, name in enumerate(("Search", "Video", "Useless"))
    }
    incremental = {
        "Search": simulate_spend_response(
            spend["Search"], decay=0.2, delay=0, saturation=1, ceiling=3_000
        ),
        "Video": simulate_spend_response(
            spend["Video"], decay=0.6, delay=1, saturation=4, ceiling=15_000
        ),
    }
    baseline = (
        5_000 + 4 * days + 800 * np.sin(days * 2 * np.pi / 365) + 600 * (days % 7 == 5)
    )
    revenue = (
        baseline
        + sum(incremental.values())
        + np.random.default_rng(9).normal(0, 20, 600)
    )

    mix = marketing_mix.fit_marketing_mix(
        daily(spark, "revenue_ht", revenue), create_ad_spend_df(spark, spend)
    )
    by_channel = {row.channel: row for row in mix.collect()}
    assert [
        (by_channel[name].decay_percent, by_channel[name].delay_days)
        for name in incremental
    ] == [(20, 0), (60, 1)]
    for name, channel_revenue in incremental.items():
        assert by_channel[name].incremental_revenue == pytest.approx(
            channel_revenue.sum(), rel=0.1
        )
        assert (
            by_channel[name].marginal_roas < by_channel[name].roas
            and by_channel[name].curve_is_identified
        )
    assert (
        by_channel["Useless"].marginal_roas < 0.1
        and not by_channel["Useless"].curve_is_identified
    )
    assert by_channel["Useless"].proposed_spend_eur == pytest.approx(
        0.5 * spend["Useless"].sum()
    )
    assert by_channel["Video"].proposed_spend_eur == pytest.approx(
        1.5 * spend["Video"].sum()
    )


def test_days_without_sales_count_as_zero_revenue(spark):
    rng = np.random.default_rng(4)
    spend = np.repeat(
        generate_random_spend(400) * (generate_random_spend(400, seed=1) < 400), 3
    )
    incremental = simulate_spend_response(
        spend, decay=0.3, delay=0, saturation=2, ceiling=100
    )
    revenue = 50.0 * rng.poisson((5 + incremental) / 50)
    assert (revenue == 0).mean() > 0.5
    revenue_df = daily(spark, "revenue_ht", np.where(revenue > 0, revenue, np.nan))
    (result,) = marketing_mix.fit_marketing_mix(
        revenue_df, create_ad_spend_df(spark, {"Search": spend})
    ).collect()
    assert (result.n_days, result.ad_spend_eur) == (1200, spend.sum())
    assert (
        result.roas_low
        < incremental.sum() / spend.sum()
        < result.roas_high
        < 2 * result.roas_low
    )
    assert result.incremental_revenue == pytest.approx(incremental.sum(), rel=0.2)


def test_roas_estimates_and_interval_coverage_with_thirty_channels(spark):
    spend = {f"Channel {n}": generate_random_spend(700, seed=n) for n in range(30)}
    incremental = {
        name: simulate_spend_response(spend[name], 0.3, 0, 2, ceiling=200 * n)
        for n, name in enumerate(spend, 1)
    }
    revenue = (
        20_000
        + sum(incremental.values())
        + np.random.default_rng(99).normal(0, 800, 700)
    )
    mix = marketing_mix.fit_marketing_mix(
        daily(spark, "revenue_ht", revenue), create_ad_spend_df(spark, spend)
    ).collect()
    true_roas = [incremental[row.channel].sum() / row.ad_spend_eur for row in mix]
    assert (
        len(mix) == 30
        and np.corrcoef(true_roas, [row.marginal_roas for row in mix])[0, 1] > 0.95
    )
    assert (
        sum(
            row.roas_low <= roas <= row.roas_high
            for row, roas in zip(mix, true_roas, strict=True)
        )
        >= 27
    )


def test_linear_response_is_flagged_unidentified_and_null_channel_is_not_reallocated(
    spark,
):
    spend = {
        name: generate_random_spend(400, seed)
        for seed, name in enumerate(("Linear", "Weak", None))
    }
    revenue = (
        1_000
        + 3 * spend["Linear"]
        + 9 * spend[None]
        + np.random.default_rng(9).normal(0, 20, 400)
    )
    mix = marketing_mix.fit_marketing_mix(
        daily(spark, "revenue_ht", revenue), create_ad_spend_df(spark, spend)
    )
    by_channel = {row.channel: row for row in mix.collect()}
    assert by_channel["Linear"].marginal_roas == pytest.approx(3, rel=0.05)
    assert not by_channel["Linear"].curve_is_identified
    assert (
        by_channel[None].roas > 8
        and by_channel[None].proposed_spend_eur == spend[None].sum()
    )


def test_channel_names_are_normalized_and_credits_netted_when_model_cannot_be_fitted(
    spark,
):
    spend = {
        "Big": [90] * 5,
        " big": [10, 10, -200],
        "Refund": [-7],
        "": [2],
        None: [1] * 5,
    }
    mix = marketing_mix.fit_marketing_mix(
        daily(spark, "revenue_ht", generate_random_spend(2)),
        create_ad_spend_df(spark, spend),
    )
    actual = mix.select(
        "channel", "ad_spend_eur", "roas", "proposed_spend_eur"
    ).collect()
    assert_same_rows(
        actual, [("Big", 270, None, 270), ("Refund", -7, None, -7), (None, 7, None, 7)]
    )


@pytest.mark.parametrize(
    "fixture", ["sample_shop", "messy_shop", "blank_shop", "empty_shop"]
)
def test_proposed_spend_preserves_total_budget_without_reducing_revenue(
    spark, request, fixture
):
    shop = request.getfixturevalue(fixture)
    mix = predictions.marketing_mix_model(spark, shop).toPandas()
    assert mix.ad_spend_eur.sum() == pytest.approx(
        sum(dict(fetch_reference_rows(shop, "daily_ad_spend")).values())
    )
    assert mix.proposed_spend_eur.sum() == pytest.approx(mix.ad_spend_eur.sum())
    assert (mix.proposed_spend_eur / mix.ad_spend_eur).round(9).between(0.5, 1.5).all()
    assert mix.proposed_revenue.sum() >= mix.incremental_revenue.sum()
    assert (mix.incremental_revenue >= 0).all()
