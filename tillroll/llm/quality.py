"""Quality filtering with two fixed rules and a learned decision list, using only built-in Spark expressions.

Evaluating a corpus is a single projection, with no shuffle and no Python UDFs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.decision_lists import Rule, first_matching_rule, learn_rules
from tillroll.llm.expressions import (
    count_matching_chars,
    evaluate_once,
    let,
    ratio_or_zero,
    sanitize_text,
    extract_words,
)
from tillroll.llm.training import bounded_sample, collect_training_arrays

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOL_PATTERN = "[#*$%&|<>]"
MAX_TRAINING_ROWS = 20_000

# Rule features besides ``n_words``, as (numerator, denominator) counts from ``compute_text_statistics``.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "sentences_per_word": ("n_sentence_marks", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
}
FEATURES = ("n_words", *RATIOS)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rejection rules from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, where 0 means bad.

    Training uses a deterministic sample of at most ``max_rows`` labeled documents, excluding those that
    already fail the fixed rules. Null labels and labels for unknown documents are ignored, and a document
    with conflicting labels is treated as bad. Returns an empty list if the data supports no rule.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("is_bad")).dropna()
    )
    sampled_labels = bounded_sample(
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi"), max_rows
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = compute_text_statistics(labeled_docs, "doc_id", "is_bad").filter(
        ~col("base_failed")
    )
    deduplicated = examples.groupBy("doc_id").agg(
        F.min(struct(*FEATURES, "is_bad")).alias("example")
    )
    return learn_rules(
        FEATURES,
        *collect_training_arrays(deduplicated.select("example.*"), FEATURES, "is_bad"),
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, first matching learned ``rule`` and ``kept`` flag.

    A document is kept if it passes the fixed rules and matches no learned rule. Rows are evaluated
    independently, so duplicates and null IDs get no special handling. Null text has no words and is rejected.
    Long texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    return _with_verdict(compute_text_statistics(docs, "doc_id"), rules)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` marks as kept, preserving all columns."""
    evaluated = _with_verdict(
        compute_text_statistics(docs, struct("*").alias("row")), rules
    )
    return evaluated.filter("kept").select("row.*")


def compute_text_statistics(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` followed by counts over the full ``text``, ``RATIOS`` and ``base_failed``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by any 5-gram that occurs more than once. A text fails the fixed rules if it has fewer than 10
    words or if more than 20% of its words are in repeated 5-grams.
    """
    text = sanitize_text()
    tokenized = docs.select(
        struct(*passthrough_cols).alias("carried"),
        evaluate_once(
            # Strip the most common characters first so that the character counts scan a shorter string.
            marks=regexp_replace(text, "[a-z ]+", ""),
            words=extract_words(text),
            lines=F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        ),
    )
    remaining_chars = col("marks")
    words = col("words")
    lines = col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matching_chars(remaining_chars, SYMBOL_PATTERN),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_window_hashes(words), _count_repeated_words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_sentence_marks": count_matching_chars(remaining_chars, "[.!?]"),
        "n_digits": count_matching_chars(remaining_chars, "[0-9]"),
        "n_capitals": count_matching_chars(remaining_chars, r"\p{Lu}"),
    }
    is_too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col(
        "n_words"
    )
    return (
        tokenized.select(
            "carried.*",
            evaluate_once(**{name: n.cast("long") for name, n in counts.items()}),
        )
        .withColumns(
            {
                name: ratio_or_zero(col(numer), col(denom))
                for name, (numer, denom) in RATIOS.items()
            }
        )
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_too_repetitive)
    )


def _with_verdict(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    passes_fixed_rules = ~col("base_failed")
    with_rule = statistics.withColumn(
        "rule", when(passes_fixed_rules, first_matching_rule(rules))
    )
    return with_rule.withColumn("kept", passes_fixed_rules & isnull("rule"))


def _window_hashes(words: Column) -> Column:
    n_windows = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    windows = arrays_zip(
        *[F.slice(words, offset + 1, n_windows) for offset in range(REPEAT_WINDOW)]
    )
    return transform(windows, lambda window: xxhash64(window))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting makes equal hashes adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, idx - 1)["hash"],
                get(sorted_windows, idx + 1)["hash"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(start - get(starts, idx - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    indexed_windows = transform(
        windows, lambda window, idx: struct(window.alias("hash"), idx.alias("start"))
    )
    n_covered = let(
        let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) == size(windows), 0).otherwise(n_covered)
