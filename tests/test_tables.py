"""Tests for atomic table writes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, expr, lit

from tests.comparing import assert_same_rows
from tillroll.session import create_literal_df
from tillroll.sources.files import HadoopFolder
from tillroll.sources.keyed_tables import IDS_PER_RANGE, KeyedTable
from tillroll.sources.tables import TableNotFoundError, Table, route_rows


def ids(table: Table, partitions=None) -> list[int]:
    return sorted(row.id for row in table.read(partitions).collect())


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/part=of a path/numbers")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(TableNotFoundError, match="numbers"):
        table.read()


def test_replace_can_read_from_same_table(spark, table):
    table.replace(spark.range(3))
    original_paths = table.paths()
    table.replace(table.read().select((col("id") + 10).alias("id")))
    assert ids(Table(spark, table.location)) == [10, 11, 12]
    assert table.superseded_paths() == original_paths
    assert spark.read.parquet(*original_paths).count() == 3


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(8).filter(assert_true(col("id") < 7).isNull()))
    assert ids(table) == [0, 1, 2]


def test_append_skips_replayed_batch(spark, table):
    for batch_id in (0, 0, 1, 1, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert ids(table) == [0, 1, 2]


def test_append_rejects_batch_after_checkpoint_reset(spark, table):
    table.append(spark.range(1), batch_id=5)
    with pytest.raises(ValueError, match="progress was reset"):
        table.append(spark.range(1), batch_id=0)
    assert ids(table) == [0]


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.append(spark.range(1).selectExpr("string(id) AS id"))


def test_only_listed_partitions_are_overwritten(spark, table):
    partition_expr = expr("string(id div 10)")
    table.replace_partitions(spark.range(0, 30, 5), partition_expr)
    unchanged_paths = [path for path in table.paths() if path.endswith("=0")]
    table.replace_partitions(
        spark.range(11, 32, 20), partition_expr, only={"1", "2", "3"}
    )
    assert ids(table) == [0, 5, 11, 31]
    assert ids(table, {"0", "2"}) == [0, 5]
    assert table.read().columns == ["id"]
    assert set(unchanged_paths) < set(table.paths())

    with pytest.raises(ValueError, match="not being replaced: 0"):
        table.replace_partitions(spark.range(9, 11), partition_expr, only={"1"})
    assert ids(table) == [0, 5, 11, 31]


def test_route_rows_overwrites_table_that_receives_no_rows(spark, tmp_path):
    def route_by_parity(df):
        parity = expr("if(id % 2 = 0, 'even', 'odd')")
        with_note_df = df.withColumn("note", lit("x"))
        return route_rows(
            with_note_df, parity, str(tmp_path), {"even": ["id"], "odd": ["id", "note"]}
        )

    tables = route_by_parity(spark.range(4))
    assert (ids(tables["even"]), ids(tables["odd"])) == ([0, 2], [1, 3])
    tables = route_by_parity(spark.range(6, 7))
    assert (ids(tables["even"]), ids(tables["odd"])) == ([6], [])
    assert (tables["even"].read().columns, tables["odd"].read().columns) == (
        ["id"],
        ["id", "note"],
    )
    assert spark.read.parquet(*tables["even"].paths()).collect() == [(6, None)]


def test_upsert_overwrites_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for batch_id, keys in enumerate(
        [("a", None), ("7", None), ("a",), ("", None), ("7",), ("7", "c")]
    ):
        updates = dict.fromkeys(keys, batch_id if batch_id != 2 else None)
        expected |= updates
        table.upsert(
            create_literal_df(spark, updates.items(), "key string, value int"), batch_id
        )
        assert_same_rows(table.read().collect(), expected.items())
        assert table.holds_batch(batch_id)
    lookup_keys_df = create_literal_df(spark, [(None,), ("7",), ("z",)], "key string")
    assert dict(table.lookup(lookup_keys_df).collect()) == {None: 3, "7": 5}


def test_single_key_lookup_and_upsert_touch_one_range_partition(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.fill(
        spark.range(0, 10 * IDS_PER_RANGE, 4096).selectExpr(
            "string(id) AS key", "0 AS value"
        )
    )
    paths_before = set(table.paths())
    update_df = create_literal_df(spark, [("4096", 1)], "key string, value int")
    assert len(table.lookup(update_df.select("key")).inputFiles()) == 1
    table.upsert(update_df)
    assert (
        len(paths_before) == len(table.paths()) == 10
        and len(paths_before - set(table.paths())) == 1
    )
    assert table.read().agg(count("*"), F.sum("value")).first() == (160, 1)


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.create_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "première"
