"""Email uplift measured with a randomised holdout, in which some triggered emails were withheld."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    least,
    lower,
    trim,
    var_samp,
    when,
)

from tillroll.functions.money import safe_divide, total
from tillroll.functions.statistics import margin_of_error_95
from tillroll.operators.customers import daily_customer_spend
from tillroll.operators.frames import max_date_literal


def holdout_uplift(
    holdout: DataFrame, delivered: DataFrame, window_days: int = 14
) -> DataFrame:
    """Compare treatment and control revenue in the ``window_days`` from the trigger date, per email type.

    Assignment is random, so the difference is the email's causal effect regardless of who was targeted.
    ``delivered`` holds the orders from the trial period. Rows are deduplicated, and email types are
    normalised for case and padding. Rows with nulls, such as a missing date or flag, are dropped, as are
    windows that extend past the last order. The 95% confidence interval needs at least two rows in each arm.
    """
    purchases = daily_customer_spend(delivered).withColumnRenamed(
        "customer_id", "buyer_id"
    )
    window_start = col("trigger_date")
    window_end = date_add("trigger_date", window_days - 1)
    enrolled = (
        holdout.dropna()
        .distinct()
        .filter(window_end <= max_date_literal(delivered, "order_date"))
    )
    is_same_customer = col("customer_id") == col("buyer_id")
    outcomes = (
        enrolled.join(
            purchases,
            is_same_customer & col("order_date").between(window_start, window_end),
            "left",
        )
        .groupBy(*holdout.columns)
        .agg(total("spent").alias("revenue"))
    )

    def summarise_arm(is_in_arm: Column) -> tuple[Column, Column, Column]:
        """Return the arm's sample size, mean revenue and variance of the mean."""
        revenue = when(is_in_arm, col("revenue"))
        size = count(revenue)
        return (
            size,
            safe_divide(F.sum(revenue), size),
            safe_divide(var_samp(revenue), size),
        )

    treatment_size, treatment_mean, treatment_variance = summarise_arm(~col("held_out"))
    control_size, control_mean, control_variance = summarise_arm(col("held_out"))
    uplift = treatment_mean - control_mean
    margin = margin_of_error_95(
        treatment_variance + control_variance, least(treatment_size, control_size) - 1
    )
    return outcomes.groupBy(lower(trim("email_type")).alias("email_type")).agg(
        treatment_size.alias("mailed"),
        control_size.alias("held_out"),
        treatment_mean.alias("revenue_per_send"),
        control_mean.alias("baseline_per_send"),
        uplift.alias("uplift_per_send"),
        (uplift - margin).alias("ci_low"),
        (uplift + margin).alias("ci_high"),
        (uplift * treatment_size).alias("incremental_revenue"),
    )
