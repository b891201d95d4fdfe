import random
import zlib
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.hilbert import hilbert_index
from tillroll.llm.sharding import assign_shards, write_shards


def assert_balanced_shards(rows: list, num_shards: int) -> None:
    counts = Counter(row.shard for row in rows)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in sorted_rows] == [
        slot for size in sizes for slot in range(size)
    ]
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 5), (2, 1), (2, 5), (3, 4), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_assign_shards_orders_rows_by_hilbert_index_of_quantile_buckets(
    spark, as_if_large
):
    rng = random.Random(0)
    langs = ["en", "en", "fr", "é", None]
    sources = ["hot"] * 5 + ["a", "B", "", None]
    rows = [
        (
            i,
            rng.choice(EDGE_CASE_TEXTS),
            rng.choice(langs),
            rng.choice(sources),
            i * i % 97,
        )
        for i in range(400)
    ]
    rows += [(7, "copy", "en", "hot", 5)] * 200
    rows += [(None,) * 5, (900, generate_text(0, 90_000), "fr", "a", None)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "rank", "row", "slot", "value"
    )
    actual = assign_shards(docs_df, jobs.SHARD_DIMENSIONS, shards=7, bits=4).collect()

    def get_quantile_buckets(column: str) -> list[int]:
        keys = [(row[column] is not None, row[column]) for row in actual]
        return [16 * sum(other < key for other in keys) // len(keys) for key in keys]

    assert_balanced_shards(actual, 7)
    assert_same_rows(
        [row[:7] for row in actual], [(*row, "own rank", "own row") for row in rows]
    )
    assert [row.curve_index for row in actual] == hilbert_index(
        list(map(get_quantile_buckets, jobs.SHARD_DIMENSIONS)), 4
    ).tolist()
    assert_same_rows(
        assign_shards(docs_df.repartition(5), jobs.SHARD_DIMENSIONS, 7, 4).collect(),
        actual,
    )


def test_filter_on_either_dimension_prunes_most_files(spark, tmp_path):
    rng = random.Random(1)
    start_date = date(2024, 1, 1)
    rows = [
        (i, "text", rng.expovariate(1), start_date + timedelta(rng.randrange(300)))
        for i in range(4000)
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, score double, day date")
    corpus = write_shards(
        docs_df, str(tmp_path / "odd name"), ["score", "day"], shards=36
    )

    score_range = (0.2, 0.3)
    day_range = (date(2024, 7, 1), date(2024, 7, 20))
    num_files = corpus.files({}).count()
    assert (
        corpus.files({"score": score_range}).count()
        <= num_files / 3
        >= corpus.files({"day": day_range}).count()
    )
    filtered_df = corpus.read({"score": score_range, "day": day_range})
    assert len(filtered_df.inputFiles()) <= num_files / 8
    expected = [
        row
        for row in rows
        if score_range[0] <= row[2] <= score_range[1]
        and day_range[0] <= row[3] <= day_range[1]
    ]
    assert_same_rows(filtered_df.select(*docs_df.columns).collect(), expected)
    assert corpus.read({"score": (-2, -1)}).count() == 0


def test_clustered_long_texts_do_not_skew_sort_partitions(spark, as_if_large):
    sizes_df = spark.range(2000, numPartitions=4).selectExpr(
        "id AS doc_id", "if(id % 20 = 0, 400000, 50) AS n"
    )
    sharded_df = assign_shards(
        sizes_df.withColumn("text", expr("repeat('x', int(n))")), ["n"], shards=2
    )
    partition_bytes = dict(sharded_df.groupBy(spark_partition_id()).sum("n").collect())
    assert max(partition_bytes.values()) < 0.25 * sum(partition_bytes.values())


def test_job_reports_size_and_checksum_with_fewer_rows_than_shards(spark, tmp_path):
    rows = [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    create_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = jobs.hilbert_shards(spark, str(tmp_path)).collect()
    contents = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert_same_rows(
        [row[:4] for row in actual],
        [(i, len(c) + 1, zlib.crc32(c), "rows") for i, c in enumerate(contents)],
    )
    assert_balanced_shards(actual, 8)
