"""Job entry points that run each operator on the tables in a data directory with our standard settings.

The input tables are ``documents(doc_id, text, lang, source, n_chars)``, ``labels(doc_id, quality)``,
``benchmark(item_id, text)`` and ``pages(page_id, url, html)``. Jobs that write files use ``output_dir``,
defaulting to a new path under the shared directory, and build their result by reading those files back.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from tillroll.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    sharding,
    token_shards,
    url_filter,
    warc,
)
from tillroll.llm.url_filter import UrlRule
from tillroll.session import new_scratch_path
from tillroll.sources.inputs import input_location

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SHARDS = 8
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
URL_RULES = (
    UrlRule(blocks=False, host="org"),
    UrlRule(blocks=True, host="example.org", path="/es/"),
    UrlRule(blocks=True, host="example.org", path="/en/1"),
    UrlRule(blocks=False, host="com", path="/fr/"),
    UrlRule(blocks=True, host="com", path="/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_location(data_dir, name))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and those learned from labels."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.evaluate_quality(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-word window with a benchmark item, allowing two substitutions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, benchmark)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled from each document for a corpus-sized data mix, capped at three epochs."""
    return mixing.plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).drop("draw")


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token shards and return each document's start offset, token count and token id checksum.

    ``tokenizer_dir`` contains the vocabulary and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_table(spark, data_dir, "documents")
    output_path = output_dir or new_scratch_path(spark)
    corpus = token_shards.write_token_shards(
        docs, output_path, tokenizer_file, END_OF_DOCUMENT_ID
    )
    return corpus.documents().select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def hilbert_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write shards with equal row counts and return each document's position, size and checksum.

    Shards are balanced by ``rows`` rather than assigned by key, so there is no stable assignment when a
    shard is added and ``grown_shard`` is always null. Null text is treated as empty.
    """
    docs = read_table(spark, data_dir, "documents")
    output_path = output_dir or new_scratch_path(spark)
    text_bytes = coalesce("text", lit("")).cast("binary")
    corpus = sharding.write_shards(docs, output_path, SHARD_DIMENSIONS, SHARDS)
    return corpus.read().select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicates.find_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def web_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages as WARC, then look up every URL in the capture index and read its records."""
    pages = read_table(spark, data_dir, "pages")
    archive = warc.write_archive(pages, output_dir or new_scratch_path(spark))
    records = archive.records(archive.captures_of(pages))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. URLs matched by a rule are the training data for classifying the rest."""
    pages = read_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(url_filter.match_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model)


def language_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training.

    The model is saved to ``output_dir`` and can be loaded with ``language.LanguageModel`` to score other texts.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = language.train_language_model(docs.filter(~held_out), output_dir)
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
