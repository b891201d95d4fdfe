"""Jobs that ingest CSV exports and run data quality checks on them."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import isnull, when

from tillroll.operators import imports, quality
from tillroll.operators.frames import union_by_name
from tillroll.plans.shop import (
    ShopTables,
    materialize,
    resolve_output_dir,
    cast_decimals_to_double,
)
from tillroll.session import run_concurrently, create_isolated_session
from tillroll.sources.csv_files import read_csv
from tillroll.sources.files import HadoopFolder
from tillroll.sources.inputs import input_location
from tillroll.sources.published import PublishedTable
from tillroll.sources.schemas import INPUT_SCHEMAS, RAW_SCHEMAS
from tillroll.sources.tables import route_rows


def load_raw_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the seven CSV exports into the raw tables and profile each column's row, null and value counts.

    ``data_dir`` contains one directory of CSV files per table, named after the table. Optional input tables,
    such as ``channel_map``, are also loaded if present. A header or value that does not match the declared
    schema fails the load and leaves that table unchanged. ``output_dir`` can then be used as the ``data_dir``
    of the batch jobs.
    """
    source_folder = HadoopFolder(spark, data_dir)
    target_dir = resolve_output_dir(spark, output_dir)
    # Use an isolated session: an Observation makes its session unserialisable, which breaks MLlib models in it.
    isolated_spark = create_isolated_session(spark)

    def load_and_profile(name: str) -> DataFrame:
        table = PublishedTable(spark, input_location(target_dir, name))
        csv_df = read_csv(isolated_spark, f"{data_dir}/{name}", INPUT_SCHEMAS[name])
        size_observation = Observation()
        table.replace(csv_df.observe(size_observation, *quality.size_estimates(csv_df)))
        return quality.profile_columns(table.read(), name, size_observation.get)

    table_names = [
        name
        for name in INPUT_SCHEMAS
        if name in RAW_SCHEMAS or source_folder.exists(name)
    ]
    return union_by_name(run_concurrently(spark, load_and_profile, table_names))


def import_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import landed order CSV lines, quarantining invalid ones with a reject reason.

    A single invalid line must not block an export. Valid, typed rows overwrite ``imported_orders`` and
    rejected rows overwrite ``quarantined_orders``. Returns the validation result of every non-header line.
    """
    return _import_feed(spark, data_dir, output_dir, imports.ORDERS_FEED)


def import_order_items_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import landed order item CSV lines, quarantining invalid ones with a reject reason.

    Valid, typed rows overwrite ``imported_order_items`` and rejected rows overwrite
    ``quarantined_order_items``. Returns the validation result of every non-header line.
    """
    return _import_feed(spark, data_dir, output_dir, imports.ORDER_ITEMS_FEED)


def raw_quality_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicate keys, orphaned foreign keys and invalid dates, and write the rows to ``quality_failures``.

    The marts neither enforce these constraints nor repair violations, so the report indicates how reliable
    they are. Returns one row per table and check.
    """
    shop = ShopTables(spark, data_dir)
    tables = dict(
        zip(RAW_SCHEMAS, run_concurrently(spark, shop.table, RAW_SCHEMAS), strict=True)
    )
    failures = materialize(quality.failing_rows(tables), output_dir, "quality_failures")
    return quality.build_quality_report(tables, failures)


def _import_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: imports.Feed
) -> DataFrame:
    """Overwrite ``imported_<feed>`` and ``quarantined_<feed>``, and return each line's validation result."""
    imported_name = f"imported_{feed.name}"
    quarantine_name = f"quarantined_{feed.name}"
    tables = route_rows(
        imports.validate_lines(ShopTables(spark, data_dir).table("landing_csv"), feed),
        when(isnull("reject_reason"), imported_name).otherwise(quarantine_name),
        resolve_output_dir(spark, output_dir),
        {
            imported_name: [*imports.LINE_KEY, *feed.schema.names],
            quarantine_name: imports.QUARANTINE_COLUMNS,
        },
    )
    rejected_df = (
        tables[quarantine_name].read().select(*imports.LINE_KEY, "reject_reason")
    )
    return cast_decimals_to_double(
        union_by_name([tables[imported_name].read(), rejected_df])
    )
