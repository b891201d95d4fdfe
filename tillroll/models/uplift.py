"""Incremental repeat revenue from emails, estimated with matched controls.

Emails are not sent at random: win-back messages go to lapsed buyers, who would spend little anyway. So each
send is matched to control days on which customers in the same stratum received no email. Strata are defined
by calendar month, time since the last order, number of prior orders, and whether another email was sent
recently.

Recipients may still differ from controls in unobserved ways. That difference persists, whereas the effect
of an email decays, so the control baseline is scaled by the ratio between the two groups in the following
window. An effect that outlasts its window is therefore underestimated. Short-lived purchase intent, such as
an abandoned cart, still biases the estimate upwards; only a randomised holdout (see ``trials``) removes that.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    lower,
    pmod,
    trim,
    unix_date,
    when,
)

from tillroll.functions.calendar import month_start
from tillroll.functions.money import zero_if_null, safe_divide, total
from tillroll.functions.statistics import margin_of_error_95
from tillroll.operators.customers import daily_customer_spend
from tillroll.operators.frames import null_safe_join, max_date_literal, union_by_name
from tillroll.rules import SENT
from tillroll.session import checkpoint_to_shared_dir

MATCHING_COLUMNS = ("month", "idle_band", "order_band", "emailed_lately")
UNKNOWN_EMAIL_TYPE = "untyped"
# Each day uses one lookback and two lookahead windows, so this spacing keeps control days from overlapping.
WINDOWS_PER_COMPARISON = 3

# Revenue in the first and second windows from a day, plus the second-order terms needed for variances.
_MOMENTS = {
    "first": "first",
    "second": "second",
    "first_squared": "first * first",
    "product": "first * second",
    "second_squared": "second * second",
}


def email_uplift(
    emails: DataFrame, delivered: DataFrame, customers: DataFrame, window_days: int = 14
) -> DataFrame:
    """Compare repeat revenue in the ``window_days`` from a send with its counterfactual, per email type.

    A send is unmatched if its two windows extend past the last order or its stratum has no control days.
    The 95% confidence interval clusters residuals by customer, since a customer's sends are not independent.
    Its variance is floored at the level implied by control days, which a small sample can underestimate.
    """
    customer_days = checkpoint_to_shared_dir(
        _build_customer_day_features(emails, delivered, customers, window_days)
    )
    moment_means = [
        avg(expr(sql)).alias(f"quiet_{name}") for name, sql in _MOMENTS.items()
    ]
    control_stats = checkpoint_to_shared_dir(
        customer_days.filter(isnull("email_type") & isnotnull("first"))
        .groupBy(*MATCHING_COLUMNS)
        .agg(F.count("*").alias("quiet_days"), *moment_means)
    )
    sends = customer_days.filter(isnotnull("email_type"))
    matched = null_safe_join(
        sends.filter(isnotnull("first")), control_stats, MATCHING_COLUMNS
    )

    matched_count = col("matched_sends")
    control_ratio = col("carry")
    revenue = safe_divide("first", matched_count)
    baseline = when(
        matched_count > 0,
        greatest(safe_divide(control_ratio * col("second"), matched_count), lit(0.0)),
    )
    per_send_columns = {"revenue_per_send": revenue, "baseline_per_send": baseline}
    estimates = checkpoint_to_shared_dir(
        _estimate_counterfactuals(matched, control_stats).withColumns(per_send_columns)
    )

    uplift = col("revenue_per_send") - col("baseline_per_send")
    residual = col("first") - control_ratio * col("second") - uplift * col("sends")
    residuals = (
        matched.groupBy("email_type", "customer_id")
        .agg(
            F.count("*").alias("sends"),
            F.sum("first").alias("first"),
            F.sum("second").alias("second"),
        )
        .join(estimates.select("email_type", "carry", *per_send_columns), "email_type")
        .groupBy("email_type")
        .agg(
            F.count("*").alias("recipients"), F.sum(residual**2).alias("residual_noise")
        )
    )
    variance = greatest("residual_noise", "expected_noise") + col("comparison_noise")
    margin = margin_of_error_95(variance, col("recipients") - 1) / matched_count
    return (
        sends.groupBy("email_type")
        .agg(F.count("*").alias("sends"))
        .join(estimates.join(residuals, "email_type"), "email_type", "left")
        .select(
            "email_type",
            "sends",
            zero_if_null(matched_count).alias("matched_sends"),
            "revenue_per_send",
            "baseline_per_send",
            uplift.alias("uplift_per_send"),
            (uplift - margin).alias("ci_low"),
            (uplift + margin).alias("ci_high"),
            (uplift * matched_count).alias("incremental_revenue"),
        )
    )


def _estimate_counterfactuals(
    matched: DataFrame, control_stats: DataFrame
) -> DataFrame:
    """Aggregate revenue in both windows per email type, with ratio and variance estimates from the controls.

    ``carry`` is the ratio of first-window to second-window revenue on control days. ``expected_noise`` and
    ``comparison_noise`` are the variances that the sends and the finite control sample add to total uplift.
    """
    send_count = col("sends")
    control_count = col("quiet_days")
    # A small control sample with no orders would imply zero variance, so add one average day to each stratum.
    sum_of_squares = F.sum(
        control_count * (col("quiet_first_squared") + col("quiet_second_squared"))
    )
    prior_variance = control_stats.agg(
        zero_if_null(safe_divide(sum_of_squares, F.sum(control_count)))
    ).first()[0]
    control_columns = ["quiet_days", *(f"quiet_{name}" for name in _MOMENTS)]
    strata = matched.groupBy("email_type", *MATCHING_COLUMNS, *control_columns).agg(
        F.count("*").alias("sends"),
        F.sum("first").alias("first"),
        F.sum("second").alias("second"),
    )

    def expected_sum(moment: str, weight: Column = send_count) -> Column:
        return total(weight * col(f"quiet_{moment}"))

    control_ratio = when(
        expected_sum("second") > 0,
        safe_divide(expected_sum("first"), expected_sum("second")),
    ).otherwise(1.0)
    baseline_scale = coalesce(
        safe_divide(F.sum("second"), expected_sum("second")), lit(1.0)
    )

    def estimate_variance(weight: Column) -> Column:
        squared_terms = expected_sum(
            "first_squared", weight
        ) + control_ratio**2 * expected_sum("second_squared", weight)
        return (
            squared_terms
            - 2 * control_ratio * expected_sum("product", weight)
            + prior_variance * F.sum(weight / control_count)
        )

    return strata.groupBy("email_type").agg(
        F.sum(send_count).alias("matched_sends"),
        F.sum("first").alias("first"),
        F.sum("second").alias("second"),
        control_ratio.alias("carry"),
        estimate_variance(send_count).alias("expected_noise"),
        (
            baseline_scale**2 * estimate_variance(send_count**2 / control_count)
        ).alias("comparison_noise"),
    )


def _build_customer_day_features(
    emails: DataFrame, delivered: DataFrame, customers: DataFrame, window_days: int
) -> DataFrame:
    """Build matching features and outcomes for sends and control days. Control rows have a null email type.

    ``first`` is repeat revenue in the window starting on the day, and ``second`` in the window after it.
    Orders and emails are first reduced to daily grain, which bounds partition size even for the guest account.
    """
    purchases = checkpoint_to_shared_dir(
        daily_customer_spend(delivered).withColumnRenamed("order_date", "day")
    )
    max_order_date = max_date_literal(purchases, "day")
    sends = emails.filter(
        (lower(trim("email_event")) == SENT) & isnotnull("email_date")
    ).select(
        "customer_id",
        col("email_date").alias("day"),
        coalesce(lower(trim("email_type")), lit(UNKNOWN_EMAIL_TYPE)).alias(
            "email_type"
        ),
    )
    control_days = _select_control_days(
        customers, sends, WINDOWS_PER_COMPARISON * window_days
    )
    timeline = union_by_name([purchases, sends.dropna().distinct(), control_days])

    customer_window = Window.partitionBy("customer_id").orderBy("day_number")
    preceding_window = customer_window.rangeBetween(Window.unboundedPreceding, -1)
    history_columns = {
        "signed_up": F.max("signup_date").over(customer_window),
        "last_order": F.max(when(isnotnull("spent"), col("day"))).over(
            preceding_window
        ),
        "orders_before": F.count("spent").over(preceding_window),
        "emailed_today": F.count("email_type").over(customer_window.rangeBetween(0, 0))
        > 0,
        "emailed_lately": F.count("email_type").over(
            customer_window.rangeBetween(-window_days, -1)
        )
        > 0,
    }
    repeat_spend = when(col("orders_before") > 0, col("spent").cast("double"))
    first_revenue, second_revenue = (
        zero_if_null(
            F.sum(repeat_spend).over(
                customer_window.rangeBetween(start, start + window_days - 1)
            )
        )
        for start in (0, window_days)
    )
    is_complete = date_add("day", 2 * window_days - 1) <= max_order_date
    return (
        timeline.withColumn("day_number", unix_date("day"))
        .withColumns(history_columns)
        .withColumns(
            {
                "first": when(is_complete, first_revenue),
                "second": when(is_complete, second_revenue),
            }
        )
        .filter(
            isnotnull("email_type") | (isnotnull("signup_date") & ~col("emailed_today"))
        )
        .select(
            "customer_id",
            "email_type",
            month_start("day").alias("month"),
            _log2_bucket(datediff("day", coalesce("last_order", "signed_up"))).alias(
                "idle_band"
            ),
            _log2_bucket(col("orders_before")).alias("order_band"),
            "emailed_lately",
            "first",
            "second",
        )
    )


def _select_control_days(
    customers: DataFrame, sends: DataFrame, spacing_days: int
) -> DataFrame:
    """Return each customer's signup date (when welcome emails go out) and a hash-based sample of later send dates."""
    accounts = customers.select("customer_id", "signup_date").dropna()
    send_dates = sends.select(
        "day", pmod(unix_date("day"), spacing_days).alias("turn")
    ).distinct()
    sampled_days = (
        accounts.withColumn("turn", pmod(F.hash("customer_id"), spacing_days))
        .join(broadcast(send_dates), "turn")
        .filter(col("day") > col("signup_date"))
    )
    return union_by_name(
        [accounts.withColumn("day", col("signup_date")), sampled_days.drop("turn")]
    )


def _log2_bucket(count: Column) -> Column:
    return floor(log2(1 + count))
