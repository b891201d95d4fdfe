"""Tests for model accuracy on holdout periods, data leakage and edge-case inputs."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, datediff, expr, when

from tests.comparing import assert_same_rows, fetch_reference_rows, run_sql
from tillroll.models import buyers, clusters, outcomes, uplift
from tillroll.operators.frames import max_date_literal
from tillroll.plans import predictions
from tillroll.plans.catalog import JOBS
from tillroll.plans.definitions import load_sql_definition
from tillroll.plans.shop import ShopTables
from tillroll.session import create_literal_df

# Maps each prediction job to the reference SQL definition of its output, excluding the prediction column.
OUTCOMES = {
    "churn_prediction": "churn_outcomes",
    "predicted_lifetime_value": "value_outcomes",
    "order_failure_risk": "order_outcomes",
    "session_conversion_model": "session_outcomes",
}


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def assert_same_predictions(left_df, right_df) -> None:
    assert_same_rows(
        *([(row[0], row[-1]) for row in df.collect()] for df in (left_df, right_df))
    )


@pytest.mark.parametrize("name", OUTCOMES)
@pytest.mark.parametrize(
    "fixture", ["messy_shop", "worked_shop", "blank_shop", "empty_shop"]
)
def test_every_holdout_row_has_valid_prediction(spark, request, name, fixture):
    shop = request.getfixturevalue(fixture)
    rows = JOBS[name](spark, shop).collect()
    assert_same_rows(
        [row[:-1] for row in rows], fetch_reference_rows(shop, OUTCOMES[name])
    )
    upper_bound = np.inf if name == "predicted_lifetime_value" else 1
    assert all(0 <= row[-1] < upper_bound for row in rows)


@pytest.mark.parametrize(
    ("name", "least_area", "most_bias"),
    [
        ("churn_prediction", 0.8, 0.05),
        ("order_failure_risk", 0.7, 0.01),
        ("session_conversion_model", 0.8, 0.02),
    ],
)
def test_classifiers_meet_auc_and_calibration_thresholds(
    spark, sample_shop, name, least_area, most_bias
):
    scored = (
        JOBS[name](spark, sample_shop).toDF("id", "outcome", "probability").toPandas()
    )
    assert_same_rows(
        scored[["id", "outcome"]].to_numpy(),
        fetch_reference_rows(sample_shop, OUTCOMES[name]),
    )
    assert roc_auc(scored.outcome, scored.probability) >= least_area
    assert scored.probability.mean() == pytest.approx(
        scored.outcome.mean(), abs=most_bias
    )


def test_predicted_value_matches_total_and_identifies_top_customers(spark, sample_shop):
    scored = predictions.predicted_lifetime_value(spark, sample_shop).toPandas()
    assert scored.predicted_value.sum() == pytest.approx(
        scored.actual_value.sum(), rel=0.2
    )
    top_quintile = scored.nlargest(len(scored) // 5, "predicted_value")
    assert top_quintile.actual_value.sum() >= 0.55 * scored.actual_value.sum()


@pytest.mark.parametrize(
    ("predict", "days"), [(buyers.predict_churn, 90), (buyers.predict_value, 180)]
)
def test_holdout_orders_do_not_leak_into_buyer_predictions(
    spark, sample_shop, predict, days
):
    delivered = ShopTables(spark, sample_shop).delivered
    age_days = datediff(max_date_literal(delivered, "order_date"), "order_date")
    assert_same_predictions(
        predict(delivered), predict(delivered.where(~age_days.between(1, days - 1)))
    )


@pytest.mark.parametrize(
    ("predict", "days"), [(buyers.predict_churn, 90), (buyers.predict_value, 180)]
)
def test_forecast_at_cutoff_matches_backtest(spark, sample_shop, predict, days):
    delivered = ShopTables(spark, sample_shop).delivered
    history_df = delivered.where(
        datediff(max_date_literal(delivered, "order_date"), "order_date") >= days
    )
    backtest_df = predict(delivered)
    forecast_df = buyers.forecast_buyers(history_df)
    assert_same_predictions(
        backtest_df, forecast_df.select("customer_id", backtest_df.columns[-1])
    )


@pytest.mark.parametrize(
    "fixture", ["messy_shop", "worked_shop", "blank_shop", "empty_shop"]
)
def test_forecast_covers_every_buyer_with_dated_order(spark, request, fixture):
    shop = request.getfixturevalue(fixture)
    rows = predictions.buyer_forecast(spark, shop).collect()
    dated_orders = run_sql(shop, load_sql_definition("delivered_orders")).filter(
        "order_date IS NOT NULL"
    )
    spend_by_customer = dated_orders.aggregate(
        "customer_id::VARCHAR, sum(worth)::DOUBLE", "customer_id"
    )
    assert_same_rows([row[:2] for row in rows], spend_by_customer.fetchall())
    assert all(
        0 <= row.churn_probability <= 1 and 0 <= row.predicted_value < np.inf
        for row in rows
    )


def test_holdout_statuses_do_not_leak_into_failure_predictions(spark, sample_shop):
    shop = ShopTables(spark, sample_shop)
    flipped = expr(
        "decode(order_status, 'Delivered', 'Returned', 'Returned', 'Delivered', order_status)"
    )
    is_holdout = (
        datediff(max_date_literal(shop.orders, "order_date"), "order_date") < 90
    )
    status = when(is_holdout, flipped).otherwise(col("order_status"))
    assert_same_predictions(
        outcomes.predict_order_failure(shop.orders, shop.customers),
        outcomes.predict_order_failure(
            shop.orders.withColumn("order_status", status), shop.customers
        ),
    )


def test_holdout_orders_do_not_leak_into_conversion_predictions(spark, sample_shop):
    shop = ShopTables(spark, sample_shop)
    scored = outcomes.predict_session_conversion(shop.sessions, shop.orders)
    non_holdout_orders = shop.orders.join(scored, "session_id", "anti")
    assert_same_predictions(
        scored, outcomes.predict_session_conversion(shop.sessions, non_holdout_orders)
    )


def test_clusters_are_compact_and_converged(spark, sample_shop):
    clustered = predictions.rfm_clusters(spark, sample_shop).toPandas()
    expected = run_sql(sample_shop, load_sql_definition("rfm_metrics")).filter(
        "Recency IS NOT NULL"
    )
    assert_same_rows(clustered.drop(columns="cluster").to_numpy(), expected.fetchall())
    features = [
        clustered.Recency,
        np.log(clustered.Frequency),
        np.log1p(clustered.Monetary.clip(lower=0)),
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features]
    )
    centroids = np.array(
        [points[clustered.cluster == k].mean(axis=0) for k in range(5)]
    )
    nearest = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert (nearest == clustered.cluster).mean() >= 0.99
    assert (
        np.square(points - centroids[clustered.cluster]).sum()
        <= 0.3 * np.square(points).sum()
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 4, 5, 6, 7])
def test_all_clusters_are_used_when_most_buyers_have_identical_features(
    spark, distinct_points
):
    metrics = spark.range(2_000 if distinct_points else 0).selectExpr(
        f"if(id < {distinct_points}, id * id, 0) + 1 AS Recency",
        "1 AS Frequency",
        "-5.0 AS Monetary",
    )
    assignments = (
        clusters.assign_buyer_clusters(metrics)
        .select("Recency", "cluster")
        .distinct()
        .collect()
    )
    assert len(assignments) == distinct_points
    assert {row.cluster for row in assignments} == set(range(min(5, distinct_points)))


def compute_uplift(
    spark,
    purchases: list[tuple],
    sends: list[tuple],
    num_customers: int,
    **options: int,
) -> list:
    """Compute email uplift from (customer, day, amount) purchases and (customer, day, email type) sends.

    All customers sign up on day 0.
    """
    start = date(2024, 1, 1)
    delivered = create_literal_df(
        spark,
        [
            (customer, str(i), start + timedelta(d), Decimal(amount))
            for i, (customer, d, amount) in enumerate(purchases)
        ],
        "customer_id string, order_id string, order_date date, total_ht_eur decimal(12, 2)",
    )
    emails = create_literal_df(
        spark,
        [
            (customer, start + timedelta(d), email_type, "sent")
            for customer, d, email_type in sends * 2
        ],
        "customer_id string, email_date date, email_type string, email_event string",
    )
    customers = spark.range(num_customers).selectExpr(
        "string(id) AS customer_id", f"date '{start}' AS signup_date"
    )
    return sorted(
        uplift.email_uplift(emails, delivered, customers, **options).collect()
    )


@pytest.mark.parametrize("window_days", [14, 40])
def test_uplift_intervals_have_95_percent_coverage_for_small_campaigns(
    spark, window_days
):
    rng = random.Random(window_days)
    purchases = []
    sends = []
    for i in range(12_000):
        customer, day = str(i), rng.randint(100, 250)
        baseline_days = [0, *rng.sample(range(1, 360), rng.choice([0, 2, 12]))]
        purchases += [
            (customer, baseline_day, rng.randint(10, 120))
            for baseline_day in baseline_days
        ]
        if i < 9_000:
            sends.append((customer, day, f"type {i % 300}"))
            purchases += [(customer, day + 1, 50)] * (rng.random() < 0.3)
    campaigns = compute_uplift(spark, purchases, sends, 12_000, window_days=window_days)
    assert len(campaigns) == 300
    assert (
        0.93 <= np.mean([row.ci_low <= 15 <= row.ci_high for row in campaigns]) <= 0.995
    )


def test_uplift_corrects_for_selection_bias(spark):
    # Loyalty emails mostly target frequent buyers and have no effect. Each coupon adds a 40 euro order.
    # Win-back emails also have no effect, and are sent to frequent buyers on the day they churn.
    rng = random.Random(3)
    purchases, sends = [], []
    for customer in map(str, range(12_000)):
        is_frequent_buyer = rng.random() < 0.3
        purchases.append((customer, 0, 50))
        churn_day = (
            rng.randint(200, 300) if is_frequent_buyer and rng.random() < 0.3 else None
        )
        for day in range(1, 360):
            if day == churn_day:
                sends.append((customer, day, "winback"))
                break
            if is_frequent_buyer and rng.random() < 0.1:
                purchases.append((customer, day, 50))
            if 100 <= day <= 200 and rng.random() < (
                0.01 if is_frequent_buyer else 0.0005
            ):
                sends.append((customer, day, "Loyalty"))
            if 230 <= day <= 330 and rng.random() < 0.002:
                sends.append((customer, day, "coupon"))
                purchases.append((customer, day + 2, 40))

    coupon, loyalty, winback = compute_uplift(spark, purchases, sends, 12_000)
    assert coupon.sends + loyalty.sends + winback.sends == len(sends)
    assert loyalty.revenue_per_send > 50
    for row, effect in ((coupon, 40), (loyalty, 0), (winback, 0)):
        assert (
            row.ci_low < effect < row.ci_high and abs(row.uplift_per_send - effect) < 5
        )


@pytest.mark.parametrize(
    "fixture", ["sample_shop", "messy_shop", "blank_shop", "empty_shop"]
)
def test_uplift_counts_every_send(spark, request, fixture):
    shop = request.getfixturevalue(fixture)
    rows = predictions.email_uplift(spark, shop).collect()
    assert_same_rows(
        [row[:2] for row in rows], fetch_reference_rows(shop, "email_sends")
    )
    assert all(0 <= row.matched_sends <= row.sends for row in rows)
    for row in (row for row in rows if row.matched_sends):
        assert row.ci_low <= row.uplift_per_send <= row.ci_high
        assert (
            row.baseline_per_send >= 0 and row.uplift_per_send <= row.revenue_per_send
        )


@pytest.mark.parametrize("fixture", ["sample_shop", "messy_shop", "empty_shop"])
def test_holdout_uplift_compares_treatment_and_control_means(spark, request, fixture):
    shop = request.getfixturevalue(fixture)
    rows = predictions.email_holdout_uplift(spark, shop).collect()
    assert_same_rows(
        [row[:5] for row in rows], fetch_reference_rows(shop, "trial_arms")
    )
    assert all(row.ci_low <= row.uplift_per_send <= row.ci_high for row in rows)
