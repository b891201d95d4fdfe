"""Tables and exports published at a fixed path that holds only the current rows, for any tool to read.

Spark's ``overwrite`` mode deletes a folder before it writes, so a failed job loses the data. Here the new
files are written to a staging folder first. A manifest then records the swap, and renames apply it: the old
folder moves to ``_history`` and the staged one replaces it. A job that fails before writing the manifest
leaves the table unchanged, and a swap interrupted after that is completed by the next write. Nothing is
deleted, and each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Collection
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillroll.session import create_literal_df
from tillroll.sources.files import HadoopFolder
from tillroll.sources.tables import TableNotFoundError

_SCHEMA_FILE = "_schema.json"
_UNPARTITIONED_PATH = "."


class Partitioning(NamedTuple):
    """Hive-style partitioning into ``name=label`` subfolders. Labels must be path-safe."""

    name: str
    label: Column

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance the rows by partition value, so that a small batch writes few files."""
        return (
            df.withColumn(self.name, self.label)
            .hint("rebalance", self.name)
            .drop(self.name)
        )


class PublishedTable:
    """A table stored as a plain Parquet folder at ``location``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.partitioning = partitioning
        parent, _, self._name = HadoopFolder(spark, location).location.rpartition("/")
        self._parent = HadoopFolder(spark, f"{parent}/")
        self._history = f"_history/{self._name}"
        self._note = f"{self._history}/swapping.json"
        self.location = f"{parent}/{self._name}"

    def exists(self) -> bool:
        return self._parent.exists(
            f"{self._name}/{_SCHEMA_FILE}"
        ) or self._parent.exists(self._note)

    def version(self) -> int:
        """Return the number of completed writes."""
        return len(self._parent.names(f"{self._history}/swapped"))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        if self._parent.exists(self._note):
            raise TableNotFoundError(
                f"a write to {self.location} is not finished; run its job again"
            )
        if not self.exists():
            raise TableNotFoundError(f"no table has been written at {self.location}")
        schema = StructType.fromJson(
            json.loads(self._parent.read_text(f"{self._name}/{_SCHEMA_FILE}"))
        )
        paths = [self.location]
        if partitions is not None:
            existing_partitions = self._folders(partitions) & self._partitions_in(
                self._name
            )
            paths = [
                f"{self.location}/{folder}" for folder in sorted(existing_partitions)
            ]
        return (
            self._load(schema, paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def replace(self, df: DataFrame, only: Collection[str] | None = None) -> None:
        """Overwrite the whole table, or just the partitions listed in ``only``, with ``df``.

        Rows are not shuffled: each task writes a file to every partition that it has rows for.
        """
        self.finish_swap()
        if not self.exists() and self._parent.exists(self._name):
            raise FileExistsError(
                f"{self.location} was not written by this library, so it is left alone"
            )
        if only is not None and df.dtypes != (stored_dtypes := self.read([]).dtypes):
            raise ValueError(f"{self.location} holds {stored_dtypes}, not {df.dtypes}")

        write_id = uuid.uuid4().hex
        staging_dir = f"{self._history}/{write_id}/new"
        targets = None if only is None else self._folders(only)
        written = self._write(df, staging_dir, targets)
        if targets is None:
            schema_json = json.dumps(df.schema.toNullable().jsonValue())
            self._parent.create_bytes(
                f"{staging_dir}/{_SCHEMA_FILE}", schema_json.encode()
            )
            swaps = {_UNPARTITIONED_PATH: True}
        else:
            swaps = {folder: folder in written for folder in targets | written}
        self._parent.create_text(
            self._note, json.dumps({"write": write_id, "has_new_rows": swaps})
        )
        self.finish_swap()

    def finish_swap(self) -> None:
        """Complete the pending swap, if any. Idempotent, so an interrupted swap can be resumed."""
        if not self._parent.exists(self._note):
            return
        manifest = json.loads(self._parent.read_text(self._note))
        write_dir = f"{self._history}/{manifest['write']}"
        for folder, has_new_rows in manifest["has_new_rows"].items():
            base_dirs = (self._name, f"{write_dir}/new", f"{write_dir}/old")
            live_path, staged_path, archive_path = (
                str(PurePosixPath(base, folder)) for base in base_dirs
            )
            is_staged = self._parent.exists(staged_path)
            if (is_staged or not has_new_rows) and self._parent.exists(live_path):
                self._parent.move(live_path, archive_path)
            if is_staged:
                self._parent.move(staged_path, live_path)
        self._parent.move(
            self._note, f"{self._history}/swapped/{manifest['write']}.json"
        )

    def _write(
        self, df: DataFrame, staging_dir: str, targets: set[str] | None
    ) -> set[str]:
        """Write ``df`` to the staging folder and return the partition folders created."""
        path = f"{self._parent.location}/{staging_dir}"
        if not self.partitioning:
            self._save(df.write, path)
            return set()
        name, label = self.partitioning
        self._save(df.withColumn(name, label).write.partitionBy(name), path)
        written = self._partitions_in(staging_dir)
        if targets is not None and (unexpected := sorted(written - targets)):
            raise ValueError(
                f"rows fall in partitions that are not being replaced: {', '.join(unexpected)}"
            )
        if not written and (
            targets is None or self._partitions_in(self._name) <= targets
        ):
            # Other tools need at least one file to infer the schema from.
            self._save(df.limit(0).write, f"{path}/{name}=none")
        return self._partitions_in(staging_dir)

    def _folders(self, labels: Collection[str]) -> set[str]:
        return {f"{self.partitioning.name}={label}" for label in labels}

    def _partitions_in(self, folder: str) -> set[str]:
        return {name for name in self._parent.names(folder) if "=" in name}

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        # IDs are stored as strings, which Snappy compresses poorly.
        writer.parquet(path, compression="zstd")

    def _load(self, schema: StructType, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
