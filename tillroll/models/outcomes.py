"""Order failure and session conversion models. Each trains on earlier data and scores a recent holdout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_sub, floor, isnotnull, lit, log2

from tillroll.functions.tags import TAGS, tag_or_default
from tillroll.models.fitting import fit_logistic_regression
from tillroll.operators.finance import is_delivered
from tillroll.operators.frames import max_date_literal
from tillroll.operators.sessions import filter_valid_sessions
from tillroll.operators.skew import skew_join
from tillroll.rules import DELIVERED, FAILED_STATUSES
from tillroll.session import checkpoint_to_shared_dir

HOLDOUT_DAYS = 90
TERMINAL_STATUSES = (DELIVERED, *FAILED_STATUSES)
CHECKOUT_ATTRIBUTES = (
    "country",
    "payment_method",
    "discount_code",
    "acquisition_channel",
)


def predict_order_failure(
    orders: DataFrame, customers: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict the failure probability of holdout orders in a terminal status, using checkout attributes."""
    terminal_orders = orders.dropna(subset="order_date").filter(
        col("order_status").isin(*TERMINAL_STATUSES)
    )
    labelled = (
        skew_join(terminal_orders, customers, "customer_id", "left")
        .select(
            "order_id",
            "order_date",
            (~is_delivered()).alias("failed"),
            *CHECKOUT_ATTRIBUTES
        )
        .distinct()
    )
    is_training = _is_in_training_period(terminal_orders, "order_date", holdout_days)
    features = {name: col(name) for name in CHECKOUT_ATTRIBUTES}
    predict = fit_logistic_regression(
        labelled.filter(is_training), features, col("failed")
    )
    scored = predict(labelled.filter(~is_training), "failure_probability")
    return scored.select("order_id", "failed", "failure_probability")


def predict_session_conversion(
    sessions: DataFrame, orders: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict the conversion probability of valid holdout sessions, using tags, device and page depth."""
    converted_sessions = orders.select(
        "session_id", lit(True).alias("converted")
    ).distinct()
    labelled = checkpoint_to_shared_dir(
        filter_valid_sessions(sessions)
        .drop("customer_id")
        .join(converted_sessions, "session_id", "left")
        .withColumn("converted", isnotnull("converted"))
    )
    # Bucket page depth because its effect is non-monotonic: conversion rises with page views, then drops for bots.
    depth_bucket = coalesce(
        floor(2 * log2("pages_viewed")).cast("string"), lit("unknown")
    )
    features = {
        **{tag: tag_or_default(tag) for tag in TAGS},
        "device": col("device"),
        "depth": depth_bucket,
    }
    is_training = _is_in_training_period(labelled, "session_date", holdout_days)
    predict = fit_logistic_regression(
        labelled.filter(is_training), features, col("converted")
    )
    scored = predict(labelled.filter(~is_training), "conversion_probability")
    return scored.select("session_id", "converted", "conversion_probability")


def _is_in_training_period(
    df: DataFrame, date_column: str, holdout_days: int
) -> Column:
    return col(date_column) <= date_sub(max_date_literal(df, date_column), holdout_days)
