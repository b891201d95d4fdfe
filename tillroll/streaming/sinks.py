"""Helpers for starting ``foreachBatch`` queries and updating summary tables incrementally."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.session import checkpoint_to_shared_dir, create_literal_df
from tillroll.sources.keyed_tables import KeyedTable
from tillroll.sources.tables import Table

# Per-order or per-customer state outgrows the executor heap, so use the RocksDB state store unless the
# session overrides it.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamHandle(NamedTuple):
    """A running query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        self.query.awaitTermination()
        return self.read()


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` (e.g. "1 minute"), or once with ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _use_state_store_defaults(stream.sparkSession):
        return writer.option("checkpointLocation", f"{folder}/_progress").start()


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, for deriving output schemas before the query starts."""
    return create_literal_df(stream.sparkSession, [], stream.schema)


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving column types and order."""
    measures = [field for field in df.schema if field.name not in keys]
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name) for field in measures
    ]
    return df.groupBy(*keys).agg(*sums).select(*df.columns)


def apply_summary_delta(
    summary: Table,
    delta_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    add_derived_columns: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Add signed counts and sums to a summary table, dropping groups whose first count column falls to 0.

    ``add_derived_columns`` then computes non-additive columns, such as rates. Summaries have one row per day
    or month and dimension value, so a full rewrite is cheap.
    """
    count_column = next(name for name in delta_df.columns if name not in keys)
    totals = sum_by_keys(delta_df.union(summary.read().select(*delta_df.columns)), keys)
    summary.replace(
        add_derived_columns(totals.filter(col(count_column) != 0)), batch_id
    )


class IncrementalAggregator(NamedTuple):
    """Maintains a summary table incrementally when new rows can revise the contribution of earlier ones.

    ``detail`` stores the minimum state needed. For each batch, the detail rows that match it on the ``scope``
    columns are looked up and merged with it, and the before/after delta is applied to the summary.

    The merged rows are then upserted into ``detail``. With ``is_log``, which suits a detail table that has no
    other readers, the batch is appended instead and nothing is ever rewritten.
    """

    detail: KeyedTable
    scope: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    summary: Table
    summary_keys: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]
    is_log: bool = False

    def create_if_missing(self, detail_schema: StructType) -> None:
        self.detail.create_if_missing(detail_schema)
        self.summary.create_if_missing(self.summarize(self.detail.read()).schema)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch of already merged rows that have the detail table's schema."""
        if self.detail.holds_batch(batch_id):
            return
        batch_df = checkpoint_to_shared_dir(batch_df)
        if self.detail.paths():
            before_df = checkpoint_to_shared_dir(
                self.merge(self.detail.lookup(batch_df.select(*self.scope)))
            )
            after_df = self.merge(before_df.unionByName(batch_df))
            delta_df = self.summarize(after_df).unionByName(self._withdrawn(before_df))
        else:
            after_df = batch_df
            delta_df = self.summarize(batch_df)
        # Commit the summary first: a replay after a failure between the two writes needs the old detail rows.
        apply_summary_delta(self.summary, delta_df, self.summary_keys, batch_id)
        if self.is_log:
            self.detail.add(batch_df, batch_id)
        else:
            self.detail.upsert(after_df, batch_id)

    def _withdrawn(self, detail_df: DataFrame) -> DataFrame:
        summary_df = self.summarize(detail_df)
        measures = [
            name for name in summary_df.columns if name not in self.summary_keys
        ]
        return summary_df.withColumns({name: -col(name) for name in measures})


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the config on start, so it can be reset right after."""
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
