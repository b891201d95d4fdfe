"""Declared schemas of the input tables. Amounts are in euros; TTC includes tax and HT excludes it."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.functions.money import MONEY_TYPE

STRING = StringType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BOOLEAN = BooleanType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def id_columns(column_names: list[str]) -> list[str]:
    return [name for name in column_names if name == "id" or name.endswith("_id")]


_ORDER_DETAILS = {
    "customer_id": LONG,
    "session_id": STRING,
    "order_date": DATE,
    "status": STRING,
    "payment_method": STRING,
    "shipping_fees": MONEY_TYPE,
    "discount_code_used": STRING,
}

# The seven raw exports from the shop's source systems.
RAW_SCHEMAS = {
    "raw_customers": build_schema(
        id=LONG,
        signup_date=DATE,
        first_acquisition_channel=STRING,
        country=STRING,
        age=LONG,
        gender=STRING,
    ),
    "raw_products": build_schema(
        id=LONG,
        name=STRING,
        category=STRING,
        cost_price=MONEY_TYPE,
        retail_price=MONEY_TYPE,
    ),
    "raw_orders": build_schema(id=LONG, **_ORDER_DETAILS),
    "raw_order_items": build_schema(
        item_id=LONG,
        order_id=LONG,
        product_id=LONG,
        quantity=LONG,
        item_status=STRING,
        unit_price_paid_ttc=MONEY_TYPE,
        unit_tax_amount=MONEY_TYPE,
        unit_cost=MONEY_TYPE,
    ),
    "raw_web_sessions": build_schema(
        session_id=STRING,
        customer_id=LONG,
        date=DATE,
        utm_source=STRING,
        utm_medium=STRING,
        utm_campaign=STRING,
        device=STRING,
        pages_viewed=LONG,
    ),
    "raw_marketing_performance": build_schema(
        date=DATE, channel=STRING, ad_spend=MONEY_TYPE, impressions=LONG, clicks=LONG
    ),
    "raw_email_engagement": build_schema(
        email_id=LONG, customer_id=LONG, date=DATE, email_type=STRING, event=STRING
    ),
}

INPUT_SCHEMAS = {
    **RAW_SCHEMAS,
    # Change data capture (CDC) feed: each row holds the full order after a change.
    "order_changes": build_schema(
        change_id=LONG,
        order_id=LONG,
        changed_at=TIMESTAMP_NTZ,
        is_deleted=BOOLEAN,
        **_ORDER_DETAILS
    ),
    # Unparsed lines of the CSV files awaiting import.
    "landing_csv": build_schema(
        file_name=STRING, line_no=LONG, feed=STRING, line_text=STRING
    ),
    # Maps each paid traffic source to its ad channel.
    "channel_map": build_schema(utm_source=STRING, channel=STRING),
    # A randomised email holdout test: each customer's email and group assignment, and the test period's sales.
    "email_holdout": build_schema(
        customer_id=LONG, email_type=STRING, trigger_date=DATE, held_out=BOOLEAN
    ),
    "trial_orders": RAW_SCHEMAS["raw_orders"],
    "trial_order_items": RAW_SCHEMAS["raw_order_items"],
}
