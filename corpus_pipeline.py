"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory that also contains the
``labels`` and ``benchmark`` tables. Each stage processes the full output of the previous one and preserves
its input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillroll.llm import decontamination, mixing, near_duplicates, quality, sharding
from tillroll.llm.jobs import SHARD_DIMENSIONS, SHARDS, SOURCE_WEIGHTS, read_table
from tillroll.session import new_scratch_path
from tillroll.sources.published import PublishedTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or those learned from labels, including null and empty texts."""
    rules = quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, rules)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each group of exact and near duplicates, and all rows with a null id."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet each source's budget, treating null as its own source.

    Copies keep their ``doc_id``. One copy per source is truncated, so ``n_chars`` is recomputed.
    """
    return mixing.mix_documents(docs, SOURCE_WEIGHTS).withColumn(
        "n_chars", length("text").cast("long")
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``curve_index``, ``shard`` and ``slot`` to every row, including duplicates."""
    return sharding.assign_shards(docs, SHARD_DIMENSIONS, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as a Parquet table in ``output_dir``.

    A table is published only once its stage completes. After an interruption, ``resume`` reuses the completed
    tables and runs the remaining stages, so the input must not have changed. Without ``resume``, output from
    an earlier run raises ``FileExistsError``.
    """
    output_root = output_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = PublishedTable(spark, f"{output_root}/{name}")
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        elif resume:
            table.finish_swap()
        else:
            raise FileExistsError(
                f"{table.location} is from an earlier run; resume it, or take a new folder"
            )
        docs = table.read()
    return docs
