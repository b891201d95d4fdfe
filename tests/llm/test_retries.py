"""Verify that mid-task failures, such as executor loss, do not change results or the files they list."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.comparing import assert_same_rows
from tests.settings import spark_settings
from tillroll.llm import jobs


@pytest.fixture
def first_attempts_die(spark, monkeypatch) -> Iterator[list[bool]]:
    """Fail the first attempt of every ``mapInArrow`` task after it has consumed its input.

    Append to the yielded list to enable fault injection.
    """
    enabled, df_class = [], type(spark.range(0))
    map_in_arrow = df_class.mapInArrow

    def flaky_map_in_arrow(df: DataFrame, func, schema: str) -> DataFrame:
        def fail_first_attempt(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost by the test")

        return map_in_arrow(
            df,
            (lambda batches: func(fail_first_attempt(batches))) if enabled else func,
            schema,
        )

    monkeypatch.setattr(df_class, "mapInArrow", flaky_map_in_arrow)
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield enabled


@pytest.mark.parametrize(
    "job",
    [
        jobs.web_archive,
        jobs.token_files,
        jobs.near_duplicate_classes,
        jobs.language_predictions,
    ],
)
def test_task_retries_do_not_change_results(
    spark, sample_shop, first_attempts_die, job
):
    expected = job(spark, sample_shop).collect()
    first_attempts_die.append(True)
    assert_same_rows(job(spark, sample_shop).collect(), expected)
