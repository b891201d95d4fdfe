"""Cohort retention and customer lifetime value by months since signup.

``delivered_orders`` is the output of ``delivered_order_values``. Every window here runs after aggregation, so
its size is bounded by the date range rather than by order volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    product,
    sequence,
    sort_array,
    when,
)

from tillroll.functions.calendar import (
    calendar_months_between,
    days_between,
    month_start,
)
from tillroll.functions.money import zero_if_null, safe_divide, total
from tillroll.operators.customers import add_cohort_index, select_purchase_columns
from tillroll.operators.finance import is_delivered, join_orders_with_customers
from tillroll.operators.frames import null_safe_join

COHORT_CELL_KEY = ("cohort_month", "month_index")
HORIZON_MONTHS = 24


def cohort_signups(customers: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count customers per signup month, including non-buyers."""
    customers_with_signup = customers.filter(isnotnull("signup_date"))
    cohorts = customers_with_signup.groupBy(
        month_start("signup_date").alias("cohort_month"), *group_cols
    )
    return cohorts.agg(count("*").alias("signups"))


def cohort_activity(delivered_orders: DataFrame) -> DataFrame:
    """Count distinct buyers per signup month and month index. Cells without buyers are omitted."""
    cells = add_cohort_index(
        delivered_orders.dropna(subset=["signup_date", "order_date"])
    ).groupBy(*COHORT_CELL_KEY)
    return cells.agg(count_distinct("customer_id").alias("active_customers"))


def cohort_retention(
    activity: DataFrame, signups: DataFrame | None = None
) -> DataFrame:
    """Compute the retention rate of each ``cohort_activity`` cell as active customers over cohort size.

    By default, cohort size is the cohort's buyer count at the smallest month index across all cohorts (the
    heatmap's first column). As a result, rates can exceed 1, a cohort with no buyers at that index has null
    rates, and a single order dated before its signup can shift the baseline for all cohorts. Pass the output
    of ``cohort_signups`` to divide by signups instead.
    """
    if signups is not None:
        with_size = activity.join(
            signups.withColumnRenamed("signups", "cohort_size"), "cohort_month", "left"
        )
    else:
        is_baseline_month = col("month_index") == F.min("month_index").over(
            Window.partitionBy()
        )
        with_baseline = activity.withColumn(
            "cohort_size", when(is_baseline_month, col("active_customers"))
        )
        cohort_window = Window.partitionBy("cohort_month")
        with_size = with_baseline.withColumn(
            "cohort_size", F.max("cohort_size").over(cohort_window)
        )
    return with_size.withColumn(
        "retention_rate", safe_divide("active_customers", "cohort_size")
    )


def pivot_cohort_matrix(
    cells: DataFrame, metric: str, months: Sequence[int] = range(HORIZON_MONTHS)
) -> DataFrame:
    """Pivot a cohort metric into a heatmap with one row per cohort and one ``mK`` column per month index."""
    pivoted = (
        cells.groupBy("cohort_month")
        .pivot("month_index", list(months))
        .agg(F.max(metric))
    )
    return pivoted.toDF("cohort_month", *[f"m{month}" for month in months]).orderBy(
        "cohort_month"
    )


def cohort_revenue_and_margin(
    customers: DataFrame,
    orders: DataFrame,
    order_totals: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum delivered revenue and margin, as defined in the marts, per cohort cell from month 0 onwards."""
    customer_orders = join_orders_with_customers(
        orders.filter(is_delivered()), order_totals, customers
    )
    return (
        add_cohort_index(customer_orders)
        .filter(col("month_index") >= 0)
        .groupBy(*COHORT_CELL_KEY, *group_cols)
        .agg(
            total("order_revenue_ht_eur").alias("revenue"),
            total("order_net_margin_eur").alias("margin"),
        )
    )


def cohort_running_total(amount_col: str, cohort_keys: Sequence[str]) -> Column:
    """Return the running total of ``amount_col`` within each cohort, ordered by month index."""
    return F.sum(zero_if_null(amount_col)).over(
        Window.partitionBy(*cohort_keys).orderBy("month_index")
    )


def cohort_cumulative_ltv(
    customers: DataFrame,
    orders: DataFrame,
    order_totals: DataFrame,
    months: int = HORIZON_MONTHS,
) -> DataFrame:
    """Compute cumulative net revenue per signup for each cohort and month index, up to the latest date seen."""
    dates = orders.select("order_date").union(customers.select("signup_date"))
    latest_date = dates.agg(F.max("order_date")).scalar()
    spine = (
        cohort_signups(customers)
        .withColumn(
            "age",
            least(
                calendar_months_between("cohort_month", latest_date), lit(months - 1)
            ),
        )
        .withColumn("month_index", explode(sequence(lit(0), "age")))
    )
    cumulative_revenue = cohort_running_total("revenue", ["cohort_month"])
    return spine.join(
        cohort_revenue_and_margin(customers, orders, order_totals),
        list(COHORT_CELL_KEY),
        "left",
    ).select(
        *COHORT_CELL_KEY,
        col("signups").alias("cohort_customers"),
        zero_if_null("revenue").alias("revenue"),
        cumulative_revenue.alias("cumulative_revenue"),
        safe_divide(cumulative_revenue, "signups").alias("ltv_per_customer"),
    )


def signup_retention_by_channel(
    delivered_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the share of signups who buy at each month index, per signup month and acquisition channel."""
    cohort_keys = ["cohort_month", "acquisition_channel"]
    activity = (
        add_cohort_index(delivered_orders)
        .filter(col("month_index") >= 0)
        .select("customer_id", *COHORT_CELL_KEY)
        .distinct()
        .join(customers, "customer_id")
        .groupBy(*cohort_keys, "month_index")
        .agg(count("*").alias("active_customers"))
    )
    return (
        null_safe_join(
            activity, cohort_signups(customers, ["acquisition_channel"]), cohort_keys
        )
        .select(*cohort_keys, "month_index", "signups", "active_customers")
        .withColumn("retention_rate", safe_divide("active_customers", "signups"))
    )


def repeat_purchase_curve(
    delivered_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the Kaplan-Meier probability of reordering within ``days`` of a first order, per acquisition channel.

    Buyers with a single order date are right-censored at the latest order date, so that recent buyers do
    not bias the curve downwards.
    """
    # The set size is bounded by the date range, and Spark partially aggregates it before the shuffle.
    order_dates = sort_array(collect_set("order_date"))
    buyers = (
        select_purchase_columns(delivered_orders)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_day"),
            F.max("order_date").alias("last_day"),
            days_between(F.min("order_date"), get(order_dates, 1)).alias(
                "repeated_after"
            ),
        )
    )
    censored_start_date = when(isnull("repeated_after"), col("first_day")).alias(
        "waiting_since"
    )
    buyer_counts = (
        buyers.join(customers, "customer_id")
        .groupBy("acquisition_channel", "repeated_after", censored_start_date)
        .agg(count("*").alias("buyers"), F.max("last_day").alias("last_day"))
    )
    censored_duration = days_between(
        "waiting_since", F.max("last_day").over(Window.partitionBy())
    )
    channel_window = Window.partitionBy("acquisition_channel")
    survival_probability = product(1 - safe_divide("repeaters", "at_risk")).over(
        channel_window.orderBy("days")
    )
    return (
        buyer_counts.withColumn("days", coalesce("repeated_after", censored_duration))
        .withColumn(
            "at_risk", F.sum("buyers").over(channel_window.orderBy(desc("days")))
        )
        .filter(isnotnull("repeated_after"))
        .select(
            "acquisition_channel", "days", "at_risk", col("buyers").alias("repeaters")
        )
        .withColumn("repeat_probability", 1 - survival_probability)
    )


def monthly_buyer_flows(delivered_orders: DataFrame) -> DataFrame:
    """Compute monthly new, retained, reactivated and lapsed buyer counts, and new versus returning revenue."""
    previous_month = lag("order_month").over(
        Window.partitionBy("customer_id").orderBy("order_month")
    )
    buyer_months = (
        select_purchase_columns(delivered_orders)
        .groupBy("customer_id", month_start("order_date").alias("order_month"))
        .agg(F.sum("total_ht_eur").alias("spent"))
        .withColumn("gap", calendar_months_between(previous_month, "order_month"))
    )
    gap, spent = col("gap"), col("spent")
    metrics = {
        "buyers": count("*"),
        "new_buyers": count_if(gap.isNull()),
        "retained_buyers": count_if(gap == 1),
        "reactivated_buyers": count_if(gap > 1),
        "new_revenue": total(when(gap.isNull(), spent)),
        "returning_revenue": total(when(gap.isNotNull(), spent)),
    }
    active_months = buyer_months.groupBy(col("order_month").alias("busy_month")).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )

    # Fill calendar gaps: explode each month with orders to cover the empty months that follow it.
    fill_end_month = add_months(
        lead("busy_month").over(Window.orderBy("busy_month")), -1
    )
    has_orders = col("order_month") == col("busy_month")
    previous_buyers = lag("buyers", default=0).over(Window.orderBy("order_month"))
    return (
        active_months.withColumn("until", coalesce(fill_end_month, "busy_month"))
        .withColumn(
            "order_month",
            explode(sequence("busy_month", "until", expr("interval 1 month"))),
        )
        .withColumns(
            {name: when(has_orders, col(name)).otherwise(0) for name in metrics}
        )
        .select(
            "order_month",
            "new_buyers",
            "retained_buyers",
            "reactivated_buyers",
            (previous_buyers - col("retained_buyers")).alias("lapsed_buyers"),
            "new_revenue",
            "returning_revenue",
        )
    )
