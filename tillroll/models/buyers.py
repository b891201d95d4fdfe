"""Customer churn and future value models.

To predict the horizon after a cutoff date, each model trains on a snapshot taken one horizon earlier, with
labels observed up to the cutoff. This prevents data leakage, and lets the same code either forecast from the
latest order date or backtest on the last months of history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_sub,
    datediff,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from tillroll.functions.money import safe_divide, total
from tillroll.models.fitting import (
    Features,
    fit_poisson_regression,
    fit_logistic_regression,
)
from tillroll.operators.customers import daily_customer_spend
from tillroll.operators.frames import max_date_literal
from tillroll.session import checkpoint_to_shared_dir

CHURN_DAYS = 90
VALUE_DAYS = 180
RECENT_DAYS = 90
# Prior weight, in order days, for shrinking a buyer's spend per order day towards the mean across buyers.
TYPICAL_SPEND_WEIGHT = 2


def predict_churn(delivered: DataFrame, horizon_days: int = CHURN_DAYS) -> DataFrame:
    """Return each buyer's churn probability and label, where churn is no order in the last ``horizon_days``."""
    daily_spend = checkpoint_to_shared_dir(daily_customer_spend(delivered))
    cutoff = date_sub(max_date_literal(daily_spend, "order_date"), horizon_days)
    scored = _with_churn_probability(
        _build_snapshot(daily_spend, cutoff, horizon_days),
        daily_spend,
        cutoff,
        horizon_days,
    )
    return scored.select(
        "customer_id", _churn_label().alias("churned"), "churn_probability"
    )


def predict_value(delivered: DataFrame, horizon_days: int = VALUE_DAYS) -> DataFrame:
    """Return each buyer's predicted and actual net revenue in the last ``horizon_days``."""
    daily_spend = checkpoint_to_shared_dir(daily_customer_spend(delivered))
    cutoff = date_sub(max_date_literal(daily_spend, "order_date"), horizon_days)
    scored = _with_predicted_value(
        _build_snapshot(daily_spend, cutoff, horizon_days),
        daily_spend,
        cutoff,
        horizon_days,
    )
    return scored.select("customer_id", "past_value", "actual_value", "predicted_value")


def forecast_buyers(
    delivered: DataFrame, churn_days: int = CHURN_DAYS, value_days: int = VALUE_DAYS
) -> DataFrame:
    """Forecast each buyer's churn probability and value as of the latest order date."""
    daily_spend = checkpoint_to_shared_dir(daily_customer_spend(delivered))
    cutoff = max_date_literal(daily_spend, "order_date")
    with_value = _with_predicted_value(
        _build_snapshot(daily_spend, cutoff, 0), daily_spend, cutoff, value_days
    )
    scored = _with_churn_probability(with_value, daily_spend, cutoff, churn_days)
    return scored.select(
        "customer_id", "past_value", "churn_probability", "predicted_value"
    )


def _with_churn_probability(
    buyers: DataFrame, daily_spend: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    training_df = _build_snapshot(
        daily_spend, date_sub(cutoff, horizon_days), horizon_days
    )
    return fit_logistic_regression(training_df, _purchase_features(), _churn_label())(
        buyers, "churn_probability"
    )


def _with_predicted_value(
    buyers: DataFrame, daily_spend: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    """Add ``predicted_value``: the expected number of order days times the expected spend per order day.

    With less than one horizon of training history, fall back to each buyer's historical order rate.
    """
    buyers = checkpoint_to_shared_dir(buyers)
    training_df = _build_snapshot(
        daily_spend, date_sub(cutoff, horizon_days), horizon_days
    )
    if predict := fit_poisson_regression(
        training_df, _purchase_features(), col("later_order_days")
    ):
        scored = predict(buyers, "expected_days")
    else:
        order_rate = col("order_days") / (col("tenure") + horizon_days)
        scored = buyers.withColumn("expected_days", order_rate * horizon_days)

    mean_spend = buyers.agg(avg(safe_divide("past_value", "order_days"))).scalar()
    smoothed_spend = safe_divide(
        col("past_value") + TYPICAL_SPEND_WEIGHT * mean_spend,
        col("order_days") + TYPICAL_SPEND_WEIGHT,
    )
    predicted_value = least("expected_days", lit(horizon_days)) * greatest(
        smoothed_spend, lit(0)
    )
    return scored.withColumn("predicted_value", predicted_value)


def _build_snapshot(
    daily_spend: DataFrame, cutoff: Column, horizon_days: int
) -> DataFrame:
    """Return features as of ``cutoff`` and next-horizon labels for customers who had ordered by then."""
    age = col("age")
    is_past = age >= 0
    return (
        daily_spend.withColumn("age", datediff(cutoff, "order_date"))
        .filter(age >= -horizon_days)
        .groupBy("customer_id")
        .agg(
            F.min(when(is_past, age)).alias("recency"),
            F.max(age).alias("tenure"),
            count_if(is_past).alias("order_days"),
            count_if(is_past & (age < RECENT_DAYS)).alias("recent_order_days"),
            total(when(is_past, col("spent"))).alias("past_value"),
            count_if(~is_past).alias("later_order_days"),
            total(when(~is_past, col("spent"))).alias("actual_value"),
        )
        .filter(col("order_days") > 0)
    )


def _churn_label() -> Column:
    return col("later_order_days") == 0


def _purchase_features() -> Features:
    return {
        "months_idle": log1p(col("recency") / 30),
        "months_known": log1p(col("tenure") / 30),
        "order_days": log("order_days"),
        "recent_order_days": log1p("recent_order_days"),
    }
