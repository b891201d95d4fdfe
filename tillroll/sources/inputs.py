"""Readers for input tables at ``<data_dir>/<name>.parquet``, either a single Parquet file or a directory."""

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.types import StructField, StructType

from tillroll.functions.money import MONEY_TYPE
from tillroll.sources.files import HadoopFolder
from tillroll.sources.published import PublishedTable
from tillroll.sources.schemas import (
    DATE,
    BOOLEAN,
    INPUT_SCHEMAS,
    TIMESTAMP_NTZ,
    STRING,
    LONG,
)

BYTES_PER_CORE_AND_BATCH = 512 * 1024 * 1024
# By default Spark silently skips files that are more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"

# SQL sentinel values that a stream reads when a file lacks a column. They never occur in real data; boolean
# columns are never null, so NULL serves as their sentinel.
_MISSING_COLUMN_SENTINELS = {
    STRING: "'<no such column in this file>'",
    LONG: "-9223372036854775807L",
    MONEY_TYPE: "-9999999876.54BD",
    DATE: "DATE '1601-02-03'",
    TIMESTAMP_NTZ: "TIMESTAMP_NTZ '1601-02-03 04:05:06'",
    BOOLEAN: "NULL",
}


class SchemaError(ValueError):
    """Raised when an input table is missing declared columns."""


def input_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema of its files, whether written by this library or another tool.

    The inferred schema is validated instead of applying the declared one, because the Parquet reader would
    fill a missing column with nulls.
    """
    df = spark.read.parquet(input_location(data_dir, name))
    missing_cols = [
        column for column in INPUT_SCHEMAS[name].names if column not in df.columns
    ]
    if missing_cols:
        raise SchemaError(f"{name} lacks the column(s) {', '.join(missing_cols)}")
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    Unless ``files_per_batch`` is given, a backlog is split into micro-batches proportional to the cluster size.
    A table that is missing a declared column is rejected immediately. A later file that is missing one fails
    the micro-batch that uses the column, so the file is not marked as processed.
    """
    location = input_location(data_dir, name)
    if PublishedTable(spark, location).exists():
        raise ValueError(
            f"{location} is replaced as a whole by each load, so it cannot be read as a stream"
        )
    try:
        scan_table(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    declared_schema = INPUT_SCHEMAS[name]
    fields_with_sentinels = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]},
        )
        for field in declared_schema
    ]
    reader = spark.readStream.schema(StructType(fields_with_sentinels)).option(
        "maxFileAge", MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        batch_bytes = BYTES_PER_CORE_AND_BATCH * spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if HadoopFolder(spark, data_dir).is_file(f"{name}.parquet"):
        # The file stream source accepts a single file only as a glob, so wrap the name in braces.
        location = input_location(
            re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir)), f"{{{name}}}"
        )
    return reader.parquet(location).select(
        *[_require_column(name, field) for field in declared_schema]
    )


def _require_column(table_name: str, field: StructField) -> Column:
    is_missing = col(field.name).eqNullSafe(
        expr(_MISSING_COLUMN_SENTINELS[field.dataType])
    )
    error_expr = raise_error(f"a file of {table_name} lacks the column {field.name}")
    return when(is_missing, error_expr).otherwise(col(field.name)).alias(field.name)
