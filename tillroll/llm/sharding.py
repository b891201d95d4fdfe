"""Hilbert curve sharding, which enables data skipping for filters on any of several columns.

A sharded corpus is a directory with the rows in ``data/shard=N`` and per-file min/max statistics in ``bounds``.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    input_file_name,
    isnotnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.hilbert import MAX_INDEX_BITS, hilbert_index
from tillroll.llm.prefix_sums import with_prefix_sum
from tillroll.llm.scratch import ScratchStore, scratch_tables
from tillroll.operators.ranking import ordinal_rank
from tillroll.session import run_concurrently, ship_library

_BYTES_PER_PADDING_ROW = 4096


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 8
) -> DataFrame:
    """Add ``shard``, ``slot`` (position within the shard) and ``curve_index`` columns to ``docs``.

    Each dimension is a column of any orderable type and is split into ``2 ** bits`` buckets at its exact
    quantiles. Rows are sorted by the Hilbert index of their buckets, then by ``doc_id`` and the hash of
    ``text``, and split into contiguous shards whose row counts differ by at most one. Shards and slots are
    zero-based.

    Nulls sort first in each dimension. Rows with the same index can span several shards, and duplicate rows
    each get their own slot. If there are fewer rows than shards, some or all shards are empty. Text is passed
    through unchanged, and existing columns with any of the three output names are replaced.
    """
    if (
        shards < 1
        or not 1 <= bits <= 16
        or not 0 < bits * len(dimensions) <= MAX_INDEX_BITS
    ):
        raise ValueError(
            f"need a shard, and dimensions of 1 to 16 bits each and {MAX_INDEX_BITS} in all"
        )
    spark = docs.sparkSession
    ship_library(spark)

    @arrow_udf("long")
    def curve_index(*buckets: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([bucket.to_numpy() for bucket in buckets], bits))

    with scratch_tables(spark) as scratch:
        buckets = run_concurrently(
            spark, lambda name: _quantile_bucket(docs, name, bits, scratch), dimensions
        )
        ranked = _rank_by_curve_index(docs, curve_index(*buckets))

    shard = expr(f"((rank - 1) * {shards}) div rows")
    shard_offset = call_function("div", shard * col("rows") + shards - 1, lit(shards))
    output_row = (
        col("row")
        .withField("curve_index", col("curve_index"))
        .withField("shard", shard.cast("int"))
        .withField("slot", col("rank") - 1 - shard_offset)
    )
    return ranked.select(output_row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, folder: str, dimensions: Sequence[str], shards: int, bits: int = 8
) -> "ShardedCorpus":
    """Write the result of ``assign_shards`` to a new ``folder``, with each file sorted by slot."""
    sharded_docs = assign_shards(docs, dimensions, shards, bits)
    sharded_docs.limit(0).write.parquet(f"{folder}/schema")
    sorted_docs = sharded_docs.sortWithinPartitions("shard", "slot")
    sorted_docs.write.partitionBy("shard").parquet(f"{folder}/data", compression="zstd")

    corpus = ShardedCorpus(docs.sparkSession, folder)
    min_values, max_values = (
        struct(*[agg(name).alias(name) for name in dimensions])
        for agg in (F.min, F.max)
    )
    by_file = (
        corpus.read()
        .select(input_file_name().alias("_file"), *dimensions)
        .groupBy("_file")
    )
    bounds = by_file.agg(count("*"), min_values, max_values).toDF(
        "path", "n_rows", "lowest", "highest"
    )
    bounds.withColumn("path", substring_index("path", "/", -2)).write.parquet(
        f"{folder}/bounds"
    )
    return corpus


class ShardedCorpus:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def files(self, ranges: Mapping[str, tuple]) -> DataFrame:
        """Return the files whose bounds overlap ``ranges``, a mapping of dimension to inclusive (low, high)."""
        bounds = self._spark.read.parquet(f"{self._folder}/bounds")
        for name, (low, high) in ranges.items():
            bounds = bounds.filter(
                (col("highest")[name] >= low) & (col("lowest")[name] <= high)
            )
        return bounds

    def read(self, ranges: Mapping[str, tuple] | None = None) -> DataFrame:
        """Read all rows, or only those within ``ranges``, skipping files that cannot match."""
        empty_df = self._spark.read.parquet(f"{self._folder}/schema")
        data_path = f"{self._folder}/data"
        paths = (
            [
                f"{data_path}/{unquote(file.path)}"
                for file in self.files(ranges).collect()
            ]
            if ranges
            else [data_path]
        )
        if not paths:
            return empty_df
        df = (
            self._spark.read.schema(empty_df.schema)
            .option("basePath", data_path)
            .parquet(*paths)
        )
        for name, (low, high) in (ranges or {}).items():
            df = df.filter(df[name].between(low, high))
        return df.to(empty_df.schema)


def _rank_by_curve_index(docs: DataFrame, curve_index: Column) -> DataFrame:
    """Return each ``row`` with its ``curve_index``, its ``rank`` along the curve and the total count ``rows``.

    The curve clusters long texts together, while Spark balances range partitions by row count. To avoid skew,
    each long text is followed through the sort by empty padding rows, which balances partitions by bytes.
    """
    sort_keys = {
        "curve_index": curve_index,
        "doc_id": docs["doc_id"],
        "content": xxhash64(docs["text"]),
        # Break ties by input partition so that even a long run of duplicates can be split across partitions.
        "origin": spark_partition_id(),
    }
    keyed = docs.select(
        struct("*").alias("row"), *[key.alias(name) for name, key in sort_keys.items()]
    )
    n_padding_rows = zeroifnull(
        floor(octet_length("row.text") / _BYTES_PER_PADDING_ROW)
    )
    is_padding = col("copy") > 0
    padded = keyed.withColumn("copy", explode(sequence(lit(0), n_padding_rows)))
    padded = padded.withColumn("row", when(~is_padding, col("row")))
    return ordinal_rank(
        padded, list(sort_keys), count_name="rows", is_ballast=is_padding
    )


def _quantile_bucket(
    docs: DataFrame, dimension: str, bits: int, scratch: ScratchStore
) -> Column:
    """Return a row's bucket for ``dimension``: the fraction of rows with a lower value, quantized to ``bits`` bits."""
    value_counts = scratch.store(docs.groupBy(docs[dimension].alias("value")).count())
    total = value_counts.agg(F.sum("count")).first()[0] or 1
    cumulative = with_prefix_sum(
        value_counts, "count", "lower", ["value"], scratch
    ).filter(isnotnull("value"))
    by_bucket = cumulative.groupBy(expr(f"(lower * {1 << bits}) div {total}"))
    bucket_minimums = sorted(by_bucket.agg(F.min("value")).collect())
    if not bucket_minimums:
        return lit(0)
    bucket_ids, lower_bounds = map(list, zip(*bucket_minimums, strict=True))
    edges = lit(lower_bounds).cast(
        f"array<{docs.schema[dimension].dataType.simpleString()}>"
    )

    def binary_search_step(idx: Column, step: Column) -> Column:
        return when(
            get(edges, idx + step - 1) <= docs[dimension], idx + step
        ).otherwise(idx)

    bucket_idx = aggregate(
        lit([1 << power for power in range(bits, -1, -1)]), lit(0), binary_search_step
    )
    return lit([0, *bucket_ids])[bucket_idx]
