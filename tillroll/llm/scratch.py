"""Temporary storage for the intermediate tables of multi-step jobs, in the cluster's shared directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import new_scratch_path

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchStore:
    """Materializes intermediate DataFrames as Parquet, which truncates lineage and survives executor loss.

    Unlike a checkpoint, a Parquet table gives Spark accurate size statistics and supports column pruning.
    Materializing an aggregate before joining it back also lets adaptive query execution split skewed join keys.
    """

    def __init__(self, spark: SparkSession):
        self.folder = new_scratch_path(spark)
        self._steps = count()

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self._steps)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchStore]:
    """Yield a new scratch store and delete its directory on exit. Checkpoint any results needed afterwards.

    Within the context, Spark cleans up each step's shuffle files as soon as that step is materialized.
    """
    scratch = ScratchStore(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
        scratch_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch.folder)
        scratch_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(scratch_path, True)
