"""Lossless reading and writing of RFC 4180 CSV files in UTF-8 with a header row.

Null is an empty field and an empty string is ``""``. Whitespace, backslashes and line breaks are preserved.
The one exception is a file with Windows line endings, where Spark reads a CRLF inside a field as LF.
"""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.functions.casts import require_converted, parse_text
from tillroll.session import checkpoint_to_shared_dir
from tillroll.sources.published import PublishedTable

# Multiline CSV files are not splittable across tasks, so cap the file size.
ROWS_PER_FILE = 1_000_000

_CSV_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "emptyValue": '""',
    "maxRecordsPerFile": ROWS_PER_FILE,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_STRICT_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    # The reader distinguishes "" from an empty field only if nullValue is a string that never occurs in the data.
    "nullValue": uuid.uuid4().hex,
    # Defaults to NUL, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files. Sort order is preserved across files, in file name order."""
    df.write.options(**_CSV_DIALECT_OPTIONS, **_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read CSV files, failing on a header, field count or value that does not match ``schema``.

    Fields are read as strings and cast afterwards, because the CSV reader would parse ``4,95`` as 495.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.read.options(**_CSV_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS).csv(
        path, string_schema
    )

    def parse_field(field: StructField) -> Column:
        value = col(field.name)
        return require_converted(
            parse_text(value, field.dataType), value, f"column {field.simpleString()}"
        )

    return raw_df.withColumns(
        {
            field.name: parse_field(field)
            for field in schema
            if field.dataType != StringType()
        }
    )


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a directory's text files as ``landing_csv`` rows, with per-file line numbers.

    Large files are split across tasks, so lines are numbered within each block and then offset by the line
    count of the preceding blocks.
    """
    escaped_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    lines_df = checkpoint_to_shared_dir(
        spark.read.text(path).select(
            url_decode(escaped_name).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - col("lines")
    block_offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .withColumn("shift", preceding_line_count - col("first_serial") + 1)
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    joined_df = lines_df.join(block_offsets_df, ["file_name", "block"])
    return joined_df.select("file_name", line_no, lit(feed).alias("feed"), "line_text")


class CsvExport(PublishedTable):
    """A CSV export for downstream tools, in a directory that holds only the latest version."""

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.options(**_CSV_DIALECT_OPTIONS, **_WRITE_OPTIONS).csv(path)

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        return read_csv(self.spark, paths, schema)
