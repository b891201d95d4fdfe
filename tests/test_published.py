"""Tests that a published table is a plain Parquet directory at a fixed path holding only the latest version."""

from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, expr

from tillroll.sources.files import HadoopFolder
from tillroll.sources.published import Partitioning, PublishedTable
from tillroll.sources.tables import TableNotFoundError


def ids(table: PublishedTable) -> list[int]:
    parquet_ids = sorted(
        row.id for row in table.spark.read.parquet(table.location).collect()
    )
    assert parquet_ids == sorted(
        row.id for row in table.read().collect()
    ) and table.read().columns == ["id"]
    return parquet_ids


@pytest.fixture
def by_tens(spark, tmp_path) -> PublishedTable:
    return PublishedTable(
        spark, f"{tmp_path}/a folder/numbers", Partitioning("tens", expr("id div 10"))
    )


def test_replace_supports_self_overwrite_and_preserves_data_on_failed_write(
    spark, tmp_path
):
    table = PublishedTable(spark, f"{tmp_path}/numbers")
    with pytest.raises(TableNotFoundError):
        table.read()
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    with pytest.raises(PySparkException):
        table.replace(spark.range(8).filter(assert_true(col("id") < 7).isNull()))
    assert ids(table) == [10, 11, 12] and table.version() == 2
    (previous_version_dir,) = tmp_path.glob("_history/numbers/*/old")
    assert spark.read.parquet(str(previous_version_dir)).count() == 3


def test_replace_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError):
        PublishedTable(spark, f"{tmp_path}/theirs").replace(spark.range(5))
    assert spark.read.parquet(f"{tmp_path}/theirs").count() == 2


def test_replace_overwrites_only_listed_partitions_and_keeps_empty_table_readable(
    spark, by_tens
):
    by_tens.replace(spark.range(0, 30, 5))
    unchanged_files = by_tens.read(["0"]).inputFiles()
    by_tens.replace(spark.range(11, 32, 20), only=["1", "2", "3"])
    assert (
        ids(by_tens) == [0, 5, 11, 31]
        and by_tens.read(["0", "2"]).inputFiles() == unchanged_files
    )
    with pytest.raises(ValueError, match="not being replaced: tens=0"):
        by_tens.replace(spark.range(9, 11), only=["1"])
    by_tens.replace(spark.range(0), only=["0", "1", "3"])
    assert ids(by_tens) == []


@pytest.mark.parametrize("only", [None, ["0", "1", "2"]])
def test_finish_swap_recovers_from_failure_at_any_rename(
    spark, by_tens, monkeypatch, only
):
    original_move = HadoopFolder.move
    for fail_at in range(3 if only is None else 5):
        by_tens.replace(spark.range(5, 16, 10))
        call_counter = count()

        def failing_move(
            folder: HadoopFolder,
            name: str,
            new_name: str,
            fail_at: int = fail_at,
            call_counter: count = call_counter,
        ) -> None:
            if next(call_counter) == fail_at:
                raise OSError("stopped by the test")
            original_move(folder, name, new_name)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(HadoopFolder, "move", failing_move)
            by_tens.replace(spark.range(11, 22, 10), only)
        with pytest.raises(TableNotFoundError, match="not finished"):
            by_tens.read()
        by_tens.finish_swap()
        assert ids(by_tens) == [11, 21]
