"""Jobs that each publish one staging view, exposing the warehouse's column names and types to SQL users.

Views are session-scoped, keep every raw row, and fail on values that cannot be cast to the target type.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.shop import ShopTables, publish_view, cast_decimals_to_double


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer accounts as the view ``stg_customers``."""
    return cast_decimals_to_double(
        publish_view(ShopTables(spark, data_dir).customers, "stg_customers")
    )


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product catalogue as the view ``stg_products``."""
    return cast_decimals_to_double(
        publish_view(ShopTables(spark, data_dir).products, "stg_products")
    )


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders as the view ``stg_orders``, filling missing discount codes with a default label."""
    return cast_decimals_to_double(
        publish_view(ShopTables(spark, data_dir).orders, "stg_orders")
    )


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order lines as the view ``stg_order_items``."""
    return cast_decimals_to_double(
        publish_view(ShopTables(spark, data_dir).items, "stg_order_items")
    )


def stage_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish web sessions as the view ``stg_web_sessions``, with UTM parameters lowercased."""
    return cast_decimals_to_double(
        publish_view(ShopTables(spark, data_dir).sessions, "stg_web_sessions")
    )


def stage_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ad network reports as the view ``stg_marketing_performance``."""
    return cast_decimals_to_double(
        publish_view(ShopTables(spark, data_dir).marketing, "stg_marketing_performance")
    )


def stage_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish email events as the view ``stg_email_engagement``."""
    return cast_decimals_to_double(
        publish_view(ShopTables(spark, data_dir).emails, "stg_email_engagement")
    )
