import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_by_id,
    create_df,
    generate_words,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.language import (
    WHOLE_WORD_LEVEL,
    LanguageModel,
    identify_languages,
    train_language_model,
)

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "aa": ["ka", "ti", "mo", "ra", "su"],
    "bb": ["ka", "é", "lo", "ri", "ne"],
    "cc": ["да", "ри", "мо", "ka"],
}


def generate_language_text(language: str, seed: int, count: int) -> str:
    return " ".join(generate_words(seed, count, SYLLABLES[language])).capitalize() + "."


TRAINING_ROWS = [
    (language, generate_language_text(language, seed, 40))
    for seed, language in enumerate(["aa", "aa", "bb", "cc"] * 12)
]


def extract_word_features(word: str) -> list[list[str]]:
    padded = f" {word} "
    return [
        [word],
        *([padded[i : i + n] for i in range(len(padded) - n + 1)] for n in (4, 3, 2)),
        list(word),
    ]


def reference_probabilities(text: str) -> np.ndarray:
    counts = defaultdict(Counter)
    for language, training_text in TRAINING_ROWS:
        for word in re.findall(r"\w+", training_text.lower()):
            for level, features in enumerate(extract_word_features(word)):
                counts[language, level].update(features)
    words = re.findall(r"[^\W\d]+", text.lower())

    scores = np.zeros(3)
    for word in words:
        for level, features in enumerate(extract_word_features(word)):
            counters = [counts[language, level] for language in SYLLABLES]
            freqs = np.array(
                [
                    [counter[feature] / counter.total() for counter in counters]
                    for feature in features
                ]
            ).reshape(-1, 3)
            if len(seen_freqs := freqs[freqs.any(axis=1)]):
                unseen_freq = 0.1 / max(counter.total() for counter in counters)
                scores += np.log(
                    np.where(seen_freqs > 0, seen_freqs, unseen_freq)
                ).mean(axis=0)
                break
    exp_scores = np.exp((scores - scores.max()) / math.sqrt(len(words)))
    return exp_scores / exp_scores.sum()


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (None, generate_language_text("bb", 99, 500)),
        ("dd", None),
        ("dd", "123"),
    ]
    return train_language_model(
        create_df(spark, TRAINING_ROWS + ignored_rows, LABELLED_SCHEMA)
    )


def test_scores_match_reference_backoff_for_any_broadcast_limit(
    spark, model, as_if_large
):
    texts = [
        "ka",
        "KA ti",
        "timorasutimo",
        "élonerilone 42 ka",
        "qqлqqд",
        "xéx",
        "zzz",
        generate_language_text("cc", 500, 6),
    ]
    docs = create_df(spark, enumerate(texts))
    expected = np.array([reference_probabilities(text) for text in texts])
    joined, hybrid, broadcast = (
        sorted(identify_languages(docs, model, n).collect()) for n in (0, 300, 10**6)
    )
    assert joined == hybrid == broadcast
    assert model.languages == list(SYLLABLES)
    assert [row.lang_pred for row in joined] == [
        model.languages[i] for i in expected.argmax(axis=1)
    ]
    assert [row.score for row in joined] == pytest.approx(
        expected.max(axis=1), abs=1e-5
    )


def test_saved_model_retains_words_seen_only_once(spark, tmp_path):
    loan_word = "katimorasukati"
    train_language_model(
        create_df(spark, [*TRAINING_ROWS, ("bb", loan_word)], LABELLED_SCHEMA),
        str(tmp_path / "model"),
    )
    loaded_model = LanguageModel(spark, str(tmp_path / "model"))

    vocabulary = {
        word for _, text in TRAINING_ROWS for word in re.findall(r"\w+", text.lower())
    }
    assert loaded_model.features(WHOLE_WORD_LEVEL).count() == len(vocabulary) + 1
    predictions = collect_by_id(
        identify_languages(
            create_df(spark, [(1, loan_word), (2, f"{loan_word}mo")]), loaded_model, 10
        )
    )
    assert (predictions[1].lang_pred, predictions[2].lang_pred) == ("bb", "aa")


def test_handles_edge_case_texts_null_ids_and_duplicates(spark, model):
    bilingual_text = f"{generate_language_text('aa', 1, 20_000)} {generate_language_text('bb', 2, 400_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 😀 \u0301"),
        (4, "漢字"),
        (5, bilingual_text),
        *[(None, "мо" * 50_000)] * 2,
    ]
    predictions = identify_languages(
        with_conflicting_columns(create_df(spark, rows), "lang", "score"), model
    ).collect()
    assert_same_rows(
        [row[:2] for row in predictions],
        zip([i for i, _ in rows], ["und"] * 3 + ["aa", "bb", "cc", "cc"], strict=True),
    )
    assert [
        row.score for row in sorted(row for row in predictions if row.doc_id)
    ] == pytest.approx([0, 0, 0, 1 / 3, 1])


def test_model_without_languages_predicts_undetermined(spark):
    model = train_language_model(create_df(spark, [(None, "words")], LABELLED_SCHEMA))
    assert identify_languages(create_df(spark, [(1, "words")]), model).collect() == [
        (1, "und", 0.0)
    ]


def test_held_out_documents_are_identified_without_label_leakage(
    spark, sample_shop, tmp_path
):
    docs = jobs.read_table(spark, sample_shop, "documents")
    held_out = {
        doc.doc_id: doc.lang
        for doc in docs.collect()
        if zlib.crc32(str(doc.doc_id).encode()) % 3 == 1
    }
    mislabelled_df = docs.withColumn(
        "lang", when(col("doc_id").isin(*held_out), "wrong").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))

    predictions = collect_by_id(jobs.language_predictions(spark, str(tmp_path)))
    assert {i for i, row in predictions.items() if row.held_out} == held_out.keys()
    assert (
        np.mean(
            [predictions[i].lang_pred == language for i, language in held_out.items()]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
