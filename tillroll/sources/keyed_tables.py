"""Tables partitioned by key range, so that a batch reads and rewrites only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    lit,
    pmod,
    trunc,
    xxhash64,
)
from pyspark.sql.types import DateType

from tillroll.operators.frames import null_safe_join
from tillroll.session import checkpoint_to_shared_dir
from tillroll.sources.tables import Table

# These define the partition layout, so changing any of them requires rebuilding the tables.
IDS_PER_RANGE = 1 << 16
NUM_RANGE_PARTITIONS = 4096
NUM_HASH_PARTITIONS = 32


class KeyedTable(Table):
    """A table that supports lookups and upserts by ``keys``. Key matching is null-safe.

    The first key determines a row's partition. Dates are partitioned by week and numbers by id range, since
    recent values arrive together. Non-numeric strings have no useful ordering and are hash-partitioned.
    """

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        super().__init__(spark, location)
        self.keys = list(keys)

    def fill(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.replace_partitions(df, self._key_range(df))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, which must contain the first key and may contain others."""
        return null_safe_join(
            self.read(self._ranges_of(keys_df)), keys_df, keys_df.columns, "semi"
        )

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing existing rows with the same keys, or with the keys in ``replacing`` if given."""
        if self.holds_batch(batch_id):
            return
        if not self._folders():
            self.add(df, batch_id)
            return
        df = checkpoint_to_shared_dir(df)
        replaced_keys_df = (df if replacing is None else replacing).select(*self.keys)
        affected_partitions = self._ranges_of(replaced_keys_df)
        unchanged_df = null_safe_join(
            self.read(affected_partitions), replaced_keys_df, self.keys, "anti"
        )
        self.replace_partitions(
            unchanged_df.unionByName(df),
            self._key_range(df),
            affected_partitions,
            batch_id,
        )

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` without rewriting existing data."""
        self.append(df, batch_id, self._key_range(df))

    def _ranges_of(self, df: DataFrame) -> set[str]:
        return {
            partition
            for (partition,) in df.select(self._key_range(df)).distinct().collect()
        }

    def _key_range(self, df: DataFrame) -> Column:
        key = col(self.keys[0])
        if df.schema[self.keys[0]].dataType == DateType():
            return coalesce(trunc(key, "week").cast("string"), lit("undated"))
        range_partition = pmod(
            floor(key.try_cast("long") / IDS_PER_RANGE), NUM_RANGE_PARTITIONS
        )
        hash_partition = concat(lit("h"), pmod(xxhash64(key), NUM_HASH_PARTITIONS))
        return coalesce(range_partition.cast("string"), hash_partition)
