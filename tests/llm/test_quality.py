import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    get_physical_plan,
    split_on_whitespace,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tillroll.llm.quality import drop_low_quality, evaluate_quality, learn_quality_rules

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id long, quality int"
SYMBOL_RULE = Rule((Condition("symbols_per_word", True, 0.2),), 1, 1)


def reference_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    base_failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A ", "é#", "\n", "\r\n", "<😀> "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(150)
    ]
    at_repeat_threshold = f"p q r s t {generate_text(1, 40)} p q r s t"
    long_text = f"{generate_text(2, 150_000)}\n{generate_text(2, 20_000)}"
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                at_repeat_threshold,
                long_text,
                "x " * 50_000,
            ]
        ),
        (None, "no id"),
        (3, "one"),
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(create_df(spark, rows), "words", "n_words", "kept"), []
    )
    assert_same_rows(
        quality_df.select("doc_id", *COUNT_COLUMNS).collect(),
        [(i, *reference_counts(text)) for i, text in rows],
    )


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = rng.random((6000, 4))
    true_labels = (features[:, 0] > 0.9) | (
        (features[:, 1] > 0.6) & (features[:, 2] <= 0.3)
    )
    noisy_labels = true_labels ^ (rng.random(6000) < 0.03)
    rules = learn_rules("abcd", features[:4000], noisy_labels[:4000])

    assert len(rules) <= 4 and "d" not in {
        c.feature for rule in rules for c in rule.conditions
    }
    held_out_df = create_df(
        spark,
        np.column_stack([features, true_labels])[4000:].tolist(),
        "a double, b double, c double, d double, bad double",
    )
    accuracy_df = held_out_df.agg(
        avg((first_matching_rule(rules).isNotNull() == (col("bad") == 1)).cast("int"))
    )
    assert accuracy_df.first()[0] > 0.985
    assert (
        held_out_df.where(str(rules[0])).count()
        == held_out_df.where(rules[0].applies()).count()
    )


def test_random_or_missing_labels_yield_no_rules():
    rng = np.random.default_rng(1)
    assert learn_rules("abc", rng.random((2000, 3)), rng.random(2000) < 0.3) == []
    assert learn_rules("abc", np.empty((0, 3)), np.empty(0, bool)) == []
    assert learn_rules("abc", np.ones((50, 3)), np.arange(50) < 20) == []


def test_first_matching_rule_takes_precedence(spark):
    rules = [Rule((Condition("x", True, threshold),), 1, 1) for threshold in (5.0, 1.0)]
    result = create_df(spark, [(0.0,), (2.0,), (9.0,)], "x double").select(
        "x", first_matching_rule(rules)
    )
    assert dict(result.collect()) == {0.0: None, 2.0: "x > 1.0", 9.0: "x > 5.0"}


def test_learned_rules_generalize_to_held_out_documents(spark, sample_shop):
    docs, labels = (
        jobs.read_table(spark, sample_shop, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 2 = 0"), max_rows=150)
    held_out_df = (
        evaluate_quality(docs, rules)
        .where("not base_failed")
        .join(labels.where("doc_id % 2 = 1"), "doc_id")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out_df.collect())
    assert (
        confusion_matrix[0, False] >= 5
        and confusion_matrix[0, True] == confusion_matrix[1, False] == 0
    )


def test_tolerates_null_duplicate_and_unmatched_labels(spark):
    # Generate synthetic low-quality documents by inserting symbols between words.
    rows = [
        (i, generate_text(i, 40).replace(" ", " | " if i < 15 else " "))
        for i in range(60)
    ]
    labels = [(i, int(i >= 15)) for i in range(60)] * 2 + [
        (20, None),
        (None, 0),
        (999, 0),
        (3, 1),
    ]
    docs = create_df(spark, [*rows, *rows[:30], (70, None)])
    rules = learn_quality_rules(docs, create_df(spark, labels, LABELS_SCHEMA))
    assert {row.doc_id for row in drop_low_quality(docs, rules).collect()} == set(
        range(15, 60)
    )


def test_filtering_preserves_columns_and_avoids_python_udfs(spark):
    rows = [
        (1, generate_text(1, 60_000)),
        (2, "short"),
        (3, generate_text(3, 30).replace(" ", "## ")),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows), "row", "kept", "rule", "carried"
    )
    filtered_df = drop_low_quality(docs, [SYMBOL_RULE])
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(filtered_df))
    assert get_physical_plan(filtered_df).count("regexp_extract_all") == 1
    assert filtered_df.collect() == docs.where("doc_id = 1").collect()
