"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean log frequency of its known n-grams, using the longest length that has a match. A text's
score is the sum of its word scores. Words and n-grams are stored as 64-bit hashes, called features.

The model is a table of every feature in the training data, so it grows with that data. Common words, which
make up most of any text, are broadcast and scored map-side. Rare words are scored with a join.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    rint,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.expressions import evaluate_once, let, sanitize_text
from tillroll.llm.scratch import ScratchStore, scratch_tables
from tillroll.llm.tasks import Batches, map_batches, rebatch_by_text_size
from tillroll.llm.words import (
    Words,
    folded_alphabet,
    concat_ranges,
    mix64,
    split_words,
    window_hashes,
)
from tillroll.operators.frames import union_by_name
from tillroll.session import checkpoint_to_shared_dir, new_scratch_path
from tillroll.sources.files import HadoopFolder

UNDETERMINED_LANGUAGE = "und"
NGRAM_LENGTHS = (4, 3, 2, 1)
WHOLE_WORD_LEVEL = 0
MAX_BROADCAST_ENTRIES = 4_000_000

_SLICE_BYTES = 2 << 20
# Pseudo-count for a feature unseen in a language, relative to the largest language's total count.
_SMOOTHING_COUNT = 0.1
# Log frequencies are stored as fixed-point integers so that their sums do not depend on row order.
_FIXED_POINT_SCALE = 1_000_000
_LANGUAGES_FILE = "languages.json"
_FEATURES_SCHEMA = "feature long, gains map<int, int>, frequency double, level int"
_PARTIAL_SCORES_SCHEMA = "doc_id long, has_letter boolean, n_words long, scores array<long>, rare array<string>"


class LanguageModel:
    """A model saved by ``train_language_model``, loaded from ``model_dir``.

    ``languages`` is sorted by descending training word count, so ties go to the most common language.
    """

    def __init__(self, spark: SparkSession, model_dir: str):
        self.languages: list[str] = json.loads(
            HadoopFolder(spark, model_dir).read_text(_LANGUAGES_FILE)
        )
        self._features = spark.read.schema(_FEATURES_SCHEMA).parquet(
            f"{model_dir}/features"
        )

    def features(self, level: int) -> DataFrame:
        """Return ``(feature, gains, frequency)`` for whole words, or for n-grams of length ``level``.

        ``gains`` maps the index of each language containing the feature to its log frequency in that
        language, minus that of an unseen feature. ``frequency`` is the mean over those languages.
        """
        return self._features.where(col("level") == level).drop("level")


def train_language_model(
    docs: DataFrame, model_dir: str | None = None
) -> LanguageModel:
    """Train a model on the word and n-gram counts of ``docs(text, lang)``, ignoring rows where either is null.

    The model is written to ``model_dir``, which must be new and defaults to a path under the shared
    directory. Duplicate rows are counted each time, and languages with no words are omitted.
    """
    spark = docs.sparkSession
    model_dir = model_dir or new_scratch_path(spark)
    labelled = docs.where(isnotnull("lang")).select(
        "lang", sanitize_text().alias("text")
    )
    with scratch_tables(spark) as scratch:
        partial_counts = map_batches(
            labelled, _count_features, "lang string, level byte, feature long, n long"
        )
        counts = scratch.store(
            partial_counts.groupBy("lang", "level", "feature").agg(
                F.sum("n").alias("n")
            )
        )
        totals = scratch.store(
            counts.groupBy("lang", "level")
            .agg(F.sum("n").alias("total"))
            .withColumn(
                "unseen",
                _SMOOTHING_COUNT / F.max("total").over(Window.partitionBy("level")),
            )
        )
        sort_keys = (
            totals.where(col("level") == WHOLE_WORD_LEVEL)
            .select(-col("total"), "lang")
            .collect()
        )
        languages = [language for _, language in sorted(sort_keys)]

        language_index = (
            array_position(lit(languages).cast("array<string>"), col("lang")).cast(
                "int"
            )
            - 1
        )
        frequency = col("n") / col("total")
        gain = rint(log(frequency / col("unseen")) * _FIXED_POINT_SCALE).cast("int")
        gains = map_from_entries(collect_list(struct(language_index, gain)))
        by_feature = counts.join(totals, ["lang", "level"]).groupBy("level", "feature")
        features = by_feature.agg(
            gains.alias("gains"), avg(frequency).alias("frequency")
        )
        features.write.partitionBy("level").parquet(f"{model_dir}/features")
    HadoopFolder(spark, model_dir).create_text(_LANGUAGES_FILE, json.dumps(languages))
    return LanguageModel(spark, model_dir)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each row, based only on its full ``text``. ``score`` is in [0, 1].

    At most ``max_broadcast_entries`` (word, language) pairs are broadcast, at 16 bytes each. The limit
    affects shuffle volume but never the result.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. A text with no known features gets the most common language with a chance-level score. Rows
    are scored independently, so duplicate rows and null ids need no special handling. Other columns are
    ignored, and empty input gives an empty result.
    """
    if not model.languages:
        return docs.select(
            "doc_id",
            lit(UNDETERMINED_LANGUAGE).alias("lang_pred"),
            lit(0.0).alias("score"),
        )
    with scratch_tables(docs.sparkSession) as scratch:
        partial_scores = _score_common_words(
            docs, _CommonWords.of(model, max_broadcast_entries)
        )
        scored_docs = scratch.store(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare_words = scored_docs.select("row", explode("rare").alias("text"))
        word_hash = xxhash64("text").alias("word")
        rare_scores = (
            rare_words.select("row", word_hash)
            .join(
                _compute_word_gains(
                    rare_words.select("text").distinct().select(word_hash, "text"),
                    model,
                    scratch,
                ),
                "word",
            )
            .groupBy("row", "language")
            .agg(F.sum("gain").alias("gain"))
            .groupBy("row")
            .agg(
                map_from_entries(collect_list(struct("language", "gain"))).alias(
                    "rare_scores"
                )
            )
        )
        return checkpoint_to_shared_dir(
            _predict_languages(
                scored_docs.join(rare_scores, "row", "left"), model.languages
            )
        )


@dataclass(frozen=True)
class _CommonWords:
    """Lookup table with one entry per (common word, language) pair, sorted by feature."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    n_languages: int

    @classmethod
    def of(cls, model: LanguageModel, max_entries: int) -> "_CommonWords":
        """Collect the model's most frequent words.

        Each language's frequencies sum to 1, so at most ``max_entries`` entries meet the mean frequency threshold.
        """
        common_words = model.features(WHOLE_WORD_LEVEL).where(
            col("frequency") * max_entries >= len(model.languages)
        )
        entries = common_words.select("feature", explode("gains")).toArrow()
        features, languages, gains = (column.to_numpy() for column in entries.columns)
        order = np.argsort(features.view(np.uint64))
        return cls(
            features.view(np.uint64)[order],
            languages[order],
            gains[order],
            len(model.languages),
        )

    def scores(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's per-language scores from its common words, and the indices of all other words."""
        codes, unique_hashes = pd.factorize(words.hashes)
        start, stop = (
            self.features.searchsorted(unique_hashes, side)
            for side in ("left", "right")
        )
        entry_indices = concat_ranges(start, stop - start)
        entry_codes = np.repeat(np.arange(len(unique_hashes)), stop - start)
        gains = np.zeros((self.n_languages, len(unique_hashes)), np.int32)
        gains[self.languages[entry_indices], entry_codes] = self.gains[entry_indices]
        prefix_sums = (
            np.append(0, language_gains[codes].cumsum(dtype=np.int64))
            for language_gains in gains
        )
        scores = np.column_stack(
            [np.diff(totals[words.bounds]) for totals in prefix_sums]
        )
        return scores, np.flatnonzero((start == stop)[codes])


def _score_common_words(docs: DataFrame, common_words: _CommonWords) -> DataFrame:
    """Return each text's partial ``scores`` from common words, and the ``rare`` words still to be scored."""
    common_words_bc = docs.sparkSession.sparkContext.broadcast(common_words)

    def score_batches(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            words = _tokenize(batch["text"].to_pylist())
            scores, rare_indices = common_words_bc.value.scores(words)
            rare_words = pa.ListArray.from_arrays(
                rare_indices.searchsorted(words.bounds),
                _words_to_strings(words, rare_indices),
            )
            has_letter = pc.match_substring_regex(batch["text"], r"\pL")
            yield [
                batch["doc_id"],
                has_letter,
                np.diff(words.bounds),
                list(scores),
                rare_words,
            ]

    return map_batches(
        docs.select("doc_id", sanitize_text().alias("text")),
        score_batches,
        _PARTIAL_SCORES_SCHEMA,
    )


def _compute_word_gains(
    words: DataFrame, model: LanguageModel, scratch: ScratchStore
) -> DataFrame:
    """Return ``(word, language, gain)`` for distinct ``words(word, text)``, using each word's first matching level."""
    # Each feature's map has exactly one entry at position 0, so counting those rows counts a word's known features.
    n_known = F.sum("n_first").over(Window.partitionBy("word"))
    gains_by_level = []
    for level in (WHOLE_WORD_LEVEL, *NGRAM_LENGTHS):
        words = scratch.store(words)
        if gains_by_level and not words.count():
            break
        gains = (
            _extract_features(words, level)
            .join(model.features(level), "feature")
            .select("word", posexplode("gains").alias("place", "language", "gain"))
        )
        if level != WHOLE_WORD_LEVEL:
            gains = (
                gains.groupBy("word", "language")
                .agg(
                    F.sum("gain").alias("total"),
                    count_if(col("place") == 0).alias("n_first"),
                )
                .withColumn("gain", rint(col("total") / n_known).cast("int"))
            )
        gains_by_level.append(scratch.store(gains.select("word", "language", "gain")))
        words = words.join(gains_by_level[-1], "word", "anti")
    return union_by_name(gains_by_level)


def _extract_features(words: DataFrame, level: int) -> DataFrame:
    """Return ``(word, feature)`` for each feature of ``words(word, text)`` at the given level."""

    def extract(batches: Batches) -> Iterator[list]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            tokens = _tokenize(batch["text"].to_pylist())
            indices = np.arange(len(batch))
            features, word_indices = (
                (tokens.hashes, indices)
                if level == WHOLE_WORD_LEVEL
                else _extract_ngrams(tokens, indices, level)
            )
            yield [batch["word"].take(word_indices), features.view(np.int64)]

    return map_batches(words, extract, "word long, feature long")


def _predict_languages(scored_docs: DataFrame, languages: list[str]) -> DataFrame:
    """Return the top-scoring language and its softmax probability.

    Words are not independent, so scores are divided by the square root of the word count.
    """
    totals = col("totals")
    scale = _FIXED_POINT_SCALE * sqrt(greatest("n_words", lit(1)))
    combined_scores = transform(
        "scores", lambda score, i: score + zeroifnull(col("rare_scores")[i])
    )
    odds = let(
        array_max(totals),
        lambda max_score: transform(
            totals, lambda score: exp((score - max_score) / scale)
        ),
    )
    probability = 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)
    language = lit(languages)[array_position(totals, array_max(totals)).cast("int") - 1]
    return scored_docs.select(
        "doc_id", "has_letter", "n_words", evaluate_once(totals=combined_scores)
    ).select(
        "doc_id",
        when(col("has_letter"), language)
        .otherwise(UNDETERMINED_LANGUAGE)
        .alias("lang_pred"),
        when(col("has_letter"), probability).otherwise(0.0).alias("score"),
    )


def _count_features(batches: Batches) -> Iterator[list]:
    for batch in rebatch_by_text_size(batches, 2 * _SLICE_BYTES):
        for language in batch["lang"].unique():
            words = _tokenize(
                batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            )
            codes, unique_indices = _deduplicate_words(words)
            word_counts = np.bincount(codes)
            counts_by_level = {
                WHOLE_WORD_LEVEL: (words.hashes[unique_indices], word_counts)
            }
            for length in NGRAM_LENGTHS:
                ngrams, word_indices = _extract_ngrams(words, unique_indices, length)
                ngram_codes, unique_ngrams = pd.factorize(ngrams)
                counts_by_level[length] = (
                    unique_ngrams,
                    np.bincount(ngram_codes, word_counts[word_indices]).astype(
                        np.int64
                    ),
                )
            for level, (features, counts) in counts_by_level.items():
                key_columns = [
                    pa.repeat(language, len(counts)),
                    np.full(len(counts), level, np.int8),
                ]
                yield [*key_columns, features.view(np.int64), counts]


def _tokenize(texts: list[str]) -> Words:
    return split_words(texts, folded_alphabet("LM"))


def _words_to_strings(words: Words, indices: np.ndarray) -> pa.Array:
    """Return the words at ``indices`` as lowercase strings."""
    code_points = words.letters[
        concat_ranges(
            words.starts[indices], words.ends[indices] - words.starts[indices] + 1
        )
    ]
    return pa.array(
        code_points.astype("<u4").tobytes().decode("utf-32-le").split("\0")[:-1],
        pa.string(),
    )


def _deduplicate_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's code among the distinct words, and the index of one occurrence per distinct word."""
    codes, unique_hashes = pd.factorize(words.hashes)
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, unique_indices


def _extract_ngrams(
    words: Words, indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of the words at ``indices``, and each source word's position in ``indices``.

    For lengths above 1, words are padded with their surrounding separators to mark word boundaries.
    """
    padding = int(length > 1)
    sizes = words.ends[indices] - words.starts[indices] + 2 * padding
    code_points = words.letters[concat_ranges(words.starts[indices] - padding, sizes)]
    ngrams = window_hashes(mix64(code_points.astype(np.uint64)), range(length))
    word_indices = np.repeat(np.arange(len(indices)), sizes)
    within_word = word_indices[: len(ngrams)] == word_indices[length - 1 :]
    return ngrams[within_word], word_indices[: len(ngrams)][within_word]
