"""Jobs that rank and segment buyers by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from tillroll.operators import estimates, profiles, rfm
from tillroll.plans.shop import (
    ShopTables,
    materialize,
    resolve_output_dir,
    cast_decimals_to_double,
)
from tillroll.rules import FIVE_SEGMENT_RULES
from tillroll.sources.csv_files import CsvExport
from tillroll.sources.published import Partitioning

SEGMENT_EXPORT = "rfm_segments_csv"
PROFILES = "crm_customer_profiles"
MAILING_LISTS = "mailing_lists_csv"


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's recency, order frequency and net spend.

    Returns one row per customer with a delivered order. These metrics feed scoring, segmentation and
    clustering.
    """
    return cast_decimals_to_double(
        rfm.rfm_metrics(ShopTables(spark, data_dir).delivered)
    )


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer a unique global rank by order frequency.

    Ranks are consecutive, starting at 1 for the least frequent buyer. Ties are broken by customer id, compared
    as a string.
    """
    frequency_df = rfm.purchase_history(ShopTables(spark, data_dir).delivered).select(
        "customer_id", "Frequency"
    )
    return cast_decimals_to_double(
        rfm.add_frequency_rank(frequency_df).withColumnRenamed("Frequency", "frequency")
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's three RFM quartile scores, for campaigns that define their own audiences."""
    return cast_decimals_to_double(
        rfm.rfm_scores(rfm.rfm_metrics(ShopTables(spark, data_dir).delivered))
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each buyer by quartile, assign one of four segments and export the result as CSV.

    The CRM selects its audiences from the ``rfm_segments_csv`` export, which each run overwrites. Only recency
    and frequency determine the segment; spend is scored but does not affect it.
    """
    segments = rfm.segment_buyers(ShopTables(spark, data_dir).delivered)
    export_segments(segments, resolve_output_dir(spark, output_dir))
    return cast_decimals_to_double(segments)


def rfm_five_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of the marketing team's five segments.

    Uses the same scores as ``rfm_segments``, but splits recent low-frequency buyers into new and
    high-potential customers.
    """
    return cast_decimals_to_double(
        rfm.segment_buyers(ShopTables(spark, data_dir).delivered, FIVE_SEGMENT_RULES)
    )


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of buyers in each of the four segments, largest first."""
    return rfm.segment_shares(rfm.buyer_segments(ShopTables(spark, data_dir).delivered))


def rfm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise size, value, purchase behaviour and email engagement by segment and country.

    Shows how much each segment is worth and whether it still responds to email.
    """
    shop = ShopTables(spark, data_dir)
    return cast_decimals_to_double(
        rfm.segment_profile(shop.delivered, shop.customers, shop.emails)
    )


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise buyer transitions between segments over the last 90 days.

    Returns one row per pair of previous and current segment. Quartiles are computed separately for each
    snapshot, so transitions are relative to other buyers.
    """
    return rfm.segment_migration(ShopTables(spark, data_dir).delivered)


def approx_rfm_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartile boundaries of recency and spend, for scoring without exact quartiles.

    Returns six rows: three boundaries for each of the two metrics.
    """
    return estimates.approx_quartile_edges(
        rfm.rfm_metrics(ShopTables(spark, data_dir).delivered)
    )


def crm_customer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize each customer's CRM profile and export each segment's mailing list as CSV.

    A profile includes the segment, lifetime value, top category, visits and email status. The lists in
    ``mailing_lists_csv`` are partitioned by segment and exclude customers who unsubscribed or bounced.
    """
    shop = ShopTables(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    segments = rfm.buyer_segments(shop.delivered)
    categories = profiles.top_categories(shop.orders, shop.lines, shop.products)
    profiles_df = profiles.customer_profiles(
        shop.customer_mart, segments, categories, shop.sessions, shop.emails
    )
    materialized_df = materialize(profiles_df, target_dir, PROFILES)
    segment_partitioning = Partitioning(
        "list", regexp_replace(rfm.SEGMENT_COLUMN, "[^A-Za-z]+", "_")
    )
    CsvExport(spark, f"{target_dir}/{MAILING_LISTS}", segment_partitioning).replace(
        profiles.filter_mailable(materialized_df)
    )
    return cast_decimals_to_double(materialized_df)


def export_segments(segments: DataFrame, output_dir: str) -> None:
    """Overwrite the CRM's CSV export with ``segments``, sorted by customer id as a string."""
    sorted_df = segments.orderBy(segments["customer_id"].cast("string"))
    CsvExport(segments.sparkSession, f"{output_dir}/{SEGMENT_EXPORT}").replace(
        sorted_df
    )
