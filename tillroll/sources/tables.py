"""Transactional tables for streams and merges, which commit their data and last batch ID atomically.

Spark always writes to a new folder, and a small numbered commit file in ``_commits`` then records the table's
data folders and last batch ID. A job that fails before committing changes nothing that readers see. Each
table supports one writer at a time. For outputs that other tools read by path, see ``published``.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tillroll.session import create_literal_df
from tillroll.sources.files import HadoopFolder

_PARTITION_COLUMN = "part"


class TableNotFoundError(LookupError):
    """A table was read before anything was committed to it."""


class Commit(NamedTuple):
    schema: StructType
    folders: list[str]
    batch_id: int | None


class Table:
    """A Parquet table at ``location``.

    Streaming writes pass their ``batch_id``, which makes them idempotent: an already committed batch is
    skipped, so Spark's replay after a restart creates no duplicates.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = HadoopFolder(spark, location)
        self._known_version = 0

    @property
    def location(self) -> str:
        return self._folder.location

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the number of commits, using exponential search to avoid listing a long commit log."""
        step = 1
        while step:
            if self._folder.exists(_commit_file_path(self._known_version + step)):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version

    def holds_batch(self, batch_id: int | None) -> bool:
        """Check if the batch is already committed. Spark only replays the last one, so an older ID is an error."""
        if batch_id is None or not self.exists():
            return False
        last_batch_id = self._current().batch_id
        if last_batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self.location} is past batch {batch_id}; the stream's progress was reset"
            )
        return batch_id == last_batch_id

    def paths(self) -> list[str]:
        """Return the current version's data folders, for tools that read the files directly."""
        return [f"{self.location}/{folder}" for folder in self._current().folders]

    def superseded_paths(self) -> list[str]:
        """Return the folders that only earlier versions use. Cleanup is left to the platform's retention policy."""
        all_folders = {
            folder
            for version in range(self.version())
            for folder in self._at(version + 1).folders
        }
        return [
            f"{self.location}/{folder}"
            for folder in sorted(all_folders - set(self._folders()))
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        commit = self._current()
        if partitions is None:
            return self._load(commit.schema, commit.folders)
        return self._load(
            commit.schema,
            [f for f in commit.folders if _parse_partition_label(f) in partitions],
        )

    def create_if_missing(self, schema: StructType) -> None:
        if not self.exists():
            self._commit(Commit(schema, [], None))

    def replace(self, df: DataFrame, batch_id: int | None = None) -> None:
        if not self.holds_batch(batch_id):
            self._commit(Commit(df.schema, [self._write(df)], batch_id))

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition: Column | None = None,
    ) -> None:
        if not self.holds_batch(batch_id):
            self._require_stored_columns(df)
            new_folders = (
                [self._write(df)]
                if partition is None
                else self._write_by(df, partition)
            )
            self._commit(Commit(df.schema, [*self._folders(), *new_folders], batch_id))

    def replace_partitions(
        self,
        df: DataFrame,
        partition: Column,
        only: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Write ``df`` partitioned by the ``partition`` expression.

        Overwrites the whole table, or just the partitions listed in ``only``. A listed partition that
        receives no rows becomes empty, and the files of unlisted partitions are not rewritten.
        """
        if self.holds_batch(batch_id):
            return
        folders = self._write_by(df, partition)
        if only is not None:
            self._require_stored_columns(df)
            if unexpected := sorted(
                set(map(_parse_partition_label, folders)) - set(only)
            ):
                raise ValueError(
                    f"rows fall in partitions that are not being replaced: {', '.join(unexpected)}"
                )
            folders += [
                folder
                for folder in self._folders()
                if _parse_partition_label(folder) not in only
            ]
        self._commit(Commit(df.schema, folders, batch_id))

    def _require_stored_columns(self, df: DataFrame) -> None:
        incoming_schema = df.schema.simpleString()
        if self.exists() and incoming_schema != (
            stored_schema := self._current().schema.simpleString()
        ):
            raise ValueError(
                f"{self.location} holds {stored_schema}, not {incoming_schema}"
            )

    def _current(self) -> Commit:
        version = self.version()
        if not version:
            raise TableNotFoundError(f"no table has been written at {self.location}")
        return self._at(version)

    def _at(self, version: int) -> Commit:
        record = json.loads(self._folder.read_text(_commit_file_path(version)))
        return Commit(
            StructType.fromJson(record["schema"]), record["folders"], record["batch_id"]
        )

    def _folders(self) -> list[str]:
        return self._current().folders if self.exists() else []

    def _commit(self, commit: Commit) -> None:
        version = self.version()
        if commit.batch_id is None and version:
            commit = commit._replace(batch_id=self._current().batch_id)
        record = {**commit._asdict(), "schema": commit.schema.toNullable().jsonValue()}
        self._folder.create_text(_commit_file_path(version + 1), json.dumps(record))

    def _write(self, df: DataFrame) -> str:
        folder = _new_data_folder()
        df.write.parquet(f"{self.location}/{folder}")
        return folder

    def _write_by(self, df: DataFrame, partition: Column) -> list[str]:
        partitioned_df = df.withColumn(_PARTITION_COLUMN, partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        return _write_partitions(partitioned_df, self._folder)

    def _load(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.location}/{folder}" for folder in folders]
        )


def route_rows(
    df: DataFrame,
    table_name: Column,
    folder: str,
    columns_by_table: Mapping[str, Sequence[str]],
    batch_id: int | None = None,
) -> dict[str, Table]:
    """Write each row to the table under ``folder`` given by ``table_name``, in a single pass over ``df``.

    The tables are overwritten, or appended to when a streaming ``batch_id`` is given. Their data files share
    one directory under ``folder``, alongside the tables.
    """
    tables = {
        name: Table(df.sparkSession, f"{folder}/{name}") for name in columns_by_table
    }
    pending_tables = [
        name for name, table in tables.items() if not table.holds_batch(batch_id)
    ]
    if not pending_tables:
        return tables
    # A single write has one schema, so a column is null, and takes no space, in tables that do not declare it.
    columns = [
        when(col(_PARTITION_COLUMN).isin(target_tables), col(column)).alias(column)
        for column in df.columns
        if (
            target_tables := [
                name
                for name, declared in columns_by_table.items()
                if column in declared
            ]
        )
    ]
    routed_df = df.withColumn(_PARTITION_COLUMN, table_name).select(
        _PARTITION_COLUMN, *columns
    )
    written = _write_partitions(routed_df, HadoopFolder(df.sparkSession, folder))
    for name in pending_tables:
        existing_folders = [] if batch_id is None else tables[name]._folders()
        new_folders = [
            f"../{path}" for path in written if _parse_partition_label(path) == name
        ]
        schema = StructType([df.schema[column] for column in columns_by_table[name]])
        tables[name]._commit(
            Commit(schema, [*existing_folders, *new_folders], batch_id)
        )
    return tables


def _write_partitions(df: DataFrame, parent: HadoopFolder) -> list[str]:
    folder = _new_data_folder()
    df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{parent.location}/{folder}")
    return [
        f"{folder}/{name}"
        for name in parent.names(folder)
        if _parse_partition_label(name) is not None
    ]


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _new_data_folder() -> str:
    return f"data/{uuid.uuid4().hex}"


def _parse_partition_label(folder: str) -> str | None:
    _, found, label = folder.rpartition(f"{_PARTITION_COLUMN}=")
    return label if found else None
