"""Email marketing funnel metrics and click-based order attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    isnull,
    posexplode,
    sequence,
    struct,
)

from tillroll.functions.calendar import month_start
from tillroll.functions.money import zero_if_null, safe_divide
from tillroll.operators.finance import is_delivered
from tillroll.operators.skew import skew_join
from tillroll.rules import BOUNCE, CLICK, OPEN, SENT, UNSUBSCRIBE

FUNNEL_STEPS = {
    "sent": SENT,
    "opened": OPEN,
    "clicked": CLICK,
    "bounced": BOUNCE,
    "unsubscribed": UNSUBSCRIBE,
}


def email_funnel(emails: DataFrame) -> DataFrame:
    """Count messages at each funnel step, by email type and month of first event.

    Steps are counted independently because image blockers can cause clicks without a recorded open.
    """
    messages = emails.groupBy("email_id", "email_type").agg(
        month_start(F.min("email_date")).alias("email_month"),
        *[
            bool_or(col("email_event") == event).alias(step)
            for step, event in FUNNEL_STEPS.items()
        ],
    )
    return (
        messages.groupBy("email_month", "email_type")
        .agg(
            count("*").alias("messages"),
            *[count_if(step).alias(step) for step in FUNNEL_STEPS],
        )
        .withColumns(
            {
                "open_rate": safe_divide("opened", "messages"),
                "click_rate": safe_divide("clicked", "messages"),
            }
        )
    )


def email_driven_orders(
    orders: DataFrame, order_totals: DataFrame, emails: DataFrame, window_days: int = 7
) -> DataFrame:
    """Attribute each delivered order to the customer's latest email click in the attribution window.

    The window runs from ``window_days`` before the order through the order date. The latest click is
    precomputed per customer and date, which avoids a many-to-many join between orders and clicks. Same-day
    ties are broken by the highest numeric ``email_id``, then by ``email_type`` ascending with nulls last.
    """
    sort_key = struct(
        col("days_since_click").cast("long").alias("days_since_click"),
        (-col("email_id").try_cast("decimal(38, 0)")).alias("newest_first"),
        isnull("email_type").alias("untyped"),
        "email_type",
        "email_id",
    )
    attribution_dates = sequence("email_date", date_add("email_date", window_days))
    latest_clicks = (
        emails.filter(col("email_event") == CLICK)
        .dropna(subset=["customer_id", "email_date"])
        .select(
            "*", posexplode(attribution_dates).alias("days_since_click", "order_date")
        )
        .groupBy("customer_id", "order_date")
        .agg(F.min(sort_key).alias("click"))
    )
    attributed_orders = (
        skew_join(
            orders.filter(is_delivered()), latest_clicks, ["customer_id", "order_date"]
        )
        .select(
            "order_id", "click.email_id", "click.email_type", "click.days_since_click"
        )
        .dropDuplicates(["order_id"])
    )
    revenue = zero_if_null("order_revenue_ht_eur").alias("revenue_ht")
    return attributed_orders.join(order_totals, "order_id", "left").select(
        *attributed_orders.columns, revenue
    )
