"""The staging layer: rename and cast raw columns to the warehouse schema.

Every row is kept, and nothing is trimmed or merged. Ids are cast to strings regardless of their source type.
A value that cannot be cast losslessly fails the query. All functions also accept streaming DataFrames.

Columns are defined as SQL expressions, so that one definition serves both DataFrames and catalog views.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from tillroll.functions.casts import exact_cast_sql
from tillroll.functions.money import MONEY_TYPE
from tillroll.functions.tags import TAGS, UNICODE_LOWER_SQL
from tillroll.rules import NO_DISCOUNT
from tillroll.sources.schemas import DATE, BOOLEAN, TIMESTAMP_NTZ, STRING, LONG


class StagedColumn(NamedTuple):
    source: str
    data_type: DataType = STRING
    renamed: str | None = None
    formula: str = "{}"


_ORDER_DETAILS = (
    StagedColumn("customer_id"),
    StagedColumn("session_id"),
    StagedColumn("order_date", DATE),
    StagedColumn("status", STRING, "order_status"),
    StagedColumn("payment_method"),
    StagedColumn("shipping_fees", MONEY_TYPE, "shipping_fees_eur"),
    StagedColumn(
        "discount_code_used",
        STRING,
        "discount_code",
        f"coalesce({{}}, '{NO_DISCOUNT}')",
    ),
)

STAGED_COLUMNS = {
    "raw_customers": (
        StagedColumn("id", STRING, "customer_id"),
        StagedColumn("signup_date", DATE),
        StagedColumn("first_acquisition_channel", STRING, "acquisition_channel"),
        StagedColumn("country"),
        StagedColumn("age", LONG, "customer_age"),
        StagedColumn("gender", STRING, "customer_gender"),
    ),
    "raw_products": (
        StagedColumn("id", STRING, "product_id"),
        StagedColumn("name", STRING, "product_name"),
        StagedColumn("category", STRING, "product_category"),
        StagedColumn("cost_price", MONEY_TYPE, "cost_price_eur"),
        StagedColumn("retail_price", MONEY_TYPE, "retail_price_ttc_eur"),
    ),
    "raw_orders": (StagedColumn("id", STRING, "order_id"), *_ORDER_DETAILS),
    "order_changes": (
        StagedColumn("order_id"),
        *_ORDER_DETAILS,
        StagedColumn("changed_at", TIMESTAMP_NTZ),
        StagedColumn("change_id", LONG),
        StagedColumn("is_deleted", BOOLEAN),
    ),
    "raw_order_items": (
        StagedColumn("item_id"),
        StagedColumn("order_id"),
        StagedColumn("product_id"),
        StagedColumn("quantity", LONG),
        StagedColumn("item_status"),
        StagedColumn("unit_price_paid_ttc", MONEY_TYPE, "unit_price_paid_ttc_eur"),
        StagedColumn("unit_tax_amount", MONEY_TYPE, "unit_tax_amount_eur"),
        StagedColumn("unit_cost", MONEY_TYPE, "unit_cost_eur"),
    ),
    "raw_web_sessions": (
        StagedColumn("session_id"),
        StagedColumn("customer_id"),
        StagedColumn("date", DATE, "session_date"),
        *(StagedColumn(tag, formula=UNICODE_LOWER_SQL) for tag in TAGS),
        StagedColumn("device"),
        StagedColumn("pages_viewed", LONG),
    ),
    "raw_marketing_performance": (
        StagedColumn("date", DATE),
        StagedColumn("channel"),
        StagedColumn("ad_spend", MONEY_TYPE, "ad_spend_eur"),
        StagedColumn("impressions", LONG),
        StagedColumn("clicks", LONG),
    ),
    "raw_email_engagement": (
        StagedColumn("email_id"),
        StagedColumn("customer_id"),
        StagedColumn("date", DATE, "email_date"),
        StagedColumn("email_type"),
        StagedColumn("event", STRING, "email_event"),
    ),
    "email_holdout": (
        StagedColumn("customer_id"),
        StagedColumn("email_type"),
        StagedColumn("trigger_date", DATE),
        StagedColumn("held_out", BOOLEAN),
    ),
}


def stage_customers(raw: DataFrame) -> DataFrame:
    return _stage(raw, "raw_customers")


def stage_products(raw: DataFrame, money_type: DataType = MONEY_TYPE) -> DataFrame:
    return _stage(raw, "raw_products", money_type)


def stage_orders(raw: DataFrame, money_type: DataType = MONEY_TYPE) -> DataFrame:
    """Stage orders, replacing null discount codes with ``NO_CODE``. Empty strings are preserved."""
    return _stage(raw, "raw_orders", money_type)


def stage_order_changes(raw: DataFrame, money_type: DataType = MONEY_TYPE) -> DataFrame:
    """Stage order change records: the staged order columns plus change timestamp, change id and delete flag."""
    return _stage(raw, "order_changes", money_type)


def stage_order_items(raw: DataFrame, money_type: DataType = MONEY_TYPE) -> DataFrame:
    return _stage(raw, "raw_order_items", money_type)


def stage_web_sessions(raw: DataFrame) -> DataFrame:
    """Stage web sessions, lowercasing the UTM tags because they are entered manually."""
    return _stage(raw, "raw_web_sessions")


def stage_marketing(raw: DataFrame, money_type: DataType = MONEY_TYPE) -> DataFrame:
    return _stage(raw, "raw_marketing_performance", money_type)


def stage_email(raw: DataFrame) -> DataFrame:
    return _stage(raw, "raw_email_engagement")


def stage_email_holdout(raw: DataFrame) -> DataFrame:
    return _stage(raw, "email_holdout")


def build_select_expressions(
    table: str, source_schema: StructType, money_type: DataType = MONEY_TYPE
) -> list[str]:
    """Build the SQL expression for each staged column of a raw table whose files have ``source_schema``."""
    expressions = []
    for source_col, data_type, alias, sql_template in STAGED_COLUMNS[table]:
        target_type = money_type if data_type == MONEY_TYPE else data_type
        cast_expr = exact_cast_sql(
            source_col, source_schema[source_col].dataType, target_type
        )
        expressions.append(f"{sql_template.format(cast_expr)} AS {alias or source_col}")
    return expressions


def _stage(raw: DataFrame, table: str, money_type: DataType = MONEY_TYPE) -> DataFrame:
    return raw.selectExpr(*build_select_expressions(table, raw.schema, money_type))
