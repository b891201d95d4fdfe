"""License detection using n-gram matching and diagonal voting.

Word n-grams in the corpus are hashed and joined to the template n-grams. Each hit votes for a diagonal,
defined as its position in the text minus its position in the template. An exact copy of a template puts all
its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent one. Nearby
diagonals are merged into bands, and each band with enough votes is aligned with its template word by word.

Each hit includes a few words of context, so spans can be verified without rescanning the corpus or
shuffling the full text.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.expressions import (
    evaluate_once,
    lower_ascii,
    sanitize_text,
    word_count,
    extract_words,
)
from tillroll.llm.license_templates import TEMPLATES, Template
from tillroll.llm.tasks import map_rows
from tillroll.operators.frames import null_safe_join, union_by_name
from tillroll.session import create_literal_df

# Words are delimited by ASCII punctuation, whitespace and control characters. These are listed individually
# because Java matches such a character class with a lookup table, while ranges use a much slower call chain.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
NGRAM_WORDS = 3
CONTEXT_WORDS = 4
# Maximum gap between adjacent diagonals in a band, and therefore the longest insertion a match tolerates.
MAX_SHIFT = 8
# Shorter templates must match exactly, since changing a single word could name a different license.
MIN_INEXACT_WORDS = 10
MAX_BROADCAST_WORDS = 1_000_000

_SPANS_SCHEMA = "doc_id long, label string, is_base boolean, first_word long, last_word long, score double"


class _CompiledTemplate(NamedTuple):
    """A tokenized template and its matching parameters."""

    template: int
    words: list[str]
    gram_words: int
    max_shift: int
    min_votes: int


class _Span(NamedTuple):
    matched: int
    score: float
    first_word: int
    last_word: int
    template: Template


def find_license_spans(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.8
) -> DataFrame:
    """Find the spans of ``docs(doc_id, text)`` that match a license template.

    Returns ``(doc_id, label, is_base, first_word, last_word, score)`` for each match. Word positions are
    zero-based and matching ignores ASCII case. ``score`` is the number of aligned words divided by the
    template length or the span length, whichever is greater. When matches overlap, the one with the most
    aligned words is kept, with ties broken by higher score, then later position. Base phrases are always kept.

    Null text has no matches. Rows with the same ID, including null, are treated as copies of one document.
    Long texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    patterns = [
        _compile_template(idx, template, min_score)
        for idx, template in enumerate(templates)
    ]
    bands = _group_into_bands(
        union_by_name(
            _count_votes(docs, batch) for batch in _batch_for_broadcast(patterns)
        )
    )

    def verify_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, candidates in groupby(rows, itemgetter(0)):
            spans = (
                span
                for _, i, hits in candidates
                for span in _extract_spans(hits, patterns[i], templates[i])
            )
            for span in _remove_overlaps(
                [span for span in spans if span.score >= min_score]
            ):
                label, _, is_base = span.template
                yield doc_id, label, is_base, span.first_word, span.last_word, span.score

    return map_rows(
        bands.repartition("doc_id").sortWithinPartitions("doc_id"),
        verify_candidates,
        _SPANS_SCHEMA,
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.8
) -> DataFrame:
    """Summarize the results of ``find_license_spans`` for each row of ``docs``.

    The output has ``doc_id``, ``n_words`` and the following columns. ``n_base`` is the number of base phrase
    matches, and ``first_word`` and ``last_word`` are the start positions of the first and last of them, or
    null. ``base_labels`` and ``labels`` are sorted, comma-separated strings, empty if nothing matched.
    ``score`` is the highest match score, or 0.
    """

    def concat_distinct_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    is_base = col("is_base")
    match_summary = (
        find_license_spans(docs, templates, min_score)
        .groupBy("doc_id")
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("first_word"))).alias("first_word"),
            F.max(when(is_base, col("first_word"))).alias("last_word"),
            concat_distinct_labels(when(is_base, col("label"))).alias("base_labels"),
            concat_distinct_labels(col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = docs.select(
        "doc_id", word_count(sanitize_text(), WORD_PATTERN).alias("n_words")
    )
    no_match_defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return null_safe_join(word_counts, match_summary, ["doc_id"], "left").fillna(
        no_match_defaults
    )


def _compile_template(
    template_id: int, template: Template, min_score: float
) -> _CompiledTemplate:
    """Tokenize a template and derive its matching parameters from ``min_score``.

    An edit only affects the n-grams that contain it, so at least ``min_votes`` n-grams still match after
    the maximum number of edits.
    """
    words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
    if not words:
        raise ValueError(f"a template of {template.label} has no words")
    ngram_size = min(NGRAM_WORDS, len(words))
    max_edits = (
        round(len(words) * (1 / min_score - 1))
        if len(words) >= MIN_INEXACT_WORDS
        else 0
    )
    min_votes = max(len(words) - ngram_size + 1 - max_edits * ngram_size, 1)
    return _CompiledTemplate(
        template_id, words, ngram_size, min(max_edits, MAX_SHIFT), min_votes
    )


def _explode_ngrams(df: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per position (``at``) and n-gram ``length``, with the hash in ``gram``."""
    words, pos = col("words"), col("at")
    hashes = {
        n: xxhash64(lit(n), *[get(words, pos + k) for k in range(n)])
        for n in ngram_sizes
    }
    ngrams = [
        struct(lit(n).alias("length"), ngram_hash.alias("gram"))
        for n, ngram_hash in hashes.items()
    ]
    positions = df.withColumn(
        "at", explode(sequence(lit(0), greatest(size(words) - 1, lit(0))))
    )
    return positions.select("*", inline(array(*ngrams)))


def _count_votes(docs: DataFrame, patterns: Sequence[_CompiledTemplate]) -> DataFrame:
    """Collect n-gram hits by document, template and diagonal."""
    ngram_sizes = sorted({NGRAM_WORDS, *(pattern.gram_words for pattern in patterns)})
    schema = "template int, words array<string>, gram_words int, max_shift int, min_votes int"
    template_ngrams = (
        _explode_ngrams(
            create_literal_df(docs.sparkSession, patterns, schema), ngram_sizes
        )
        .filter("length = gram_words")
        .select(
            "gram", "template", "max_shift", "min_votes", col("at").alias("template_at")
        )
    )
    tokenized = docs.select(
        "doc_id",
        evaluate_once(words=extract_words(lower_ascii(sanitize_text()), WORD_PATTERN)),
    )
    pos = col("at")
    template_pos = col("template_at")
    start = greatest(pos - least(template_pos, lit(CONTEXT_WORDS)), lit(0))
    context_words = F.slice(
        "words", start + 1, pos - start + col("length") + CONTEXT_WORDS
    )
    hit = struct(pos, start.alias("start"), context_words.alias("words"))
    # Slice out the context before aggregating so that Spark does not copy the full word array for every hit.
    vote = evaluate_once(diagonal=pos - template_pos, hit=hit)
    group_keys = ["doc_id", "template", "max_shift", "min_votes"]
    return (
        _explode_ngrams(tokenized, ngram_sizes)
        .join(broadcast(template_ngrams), "gram")
        .select(*group_keys, vote)
        .groupBy(*group_keys, "diagonal")
        .agg(collect_set("hit").alias("hits"))
    )


def _batch_for_broadcast(
    patterns: Sequence[_CompiledTemplate],
) -> Iterator[list[_CompiledTemplate]]:
    """Split templates into batches of about ``MAX_BROADCAST_WORDS`` words.

    Scanning the corpus once per batch is cheaper than shuffling it.
    """
    batch, batch_words = [], 0
    for pattern in patterns:
        if batch_words >= MAX_BROADCAST_WORDS:
            yield batch
            batch, batch_words = [], 0
        batch.append(pattern)
        batch_words += len(pattern.words)
    yield batch


def _group_into_bands(votes: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and return ``(doc_id, template, hits)`` for those with enough votes."""
    diagonal_window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    shift = col("diagonal") - lag("diagonal").over(diagonal_window)
    return (
        votes.withColumn("is_apart", shift > col("max_shift"))
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy("doc_id", "template", "min_votes", "band")
        .agg(flatten(collect_list("hits")).alias("hits"))
        .filter(size("hits") >= col("min_votes"))
        .select("doc_id", "template", "hits")
    )


def _extract_spans(
    hits: list[dict], pattern: _CompiledTemplate, template: Template
) -> Iterator[_Span]:
    """Yield the best span in a band, then repeat the search on the hits before and after it.

    Repeated phrases within a template vote for intermediate diagonals, which can merge adjacent copies of
    the template into one band.
    """
    stack = [hits]
    while stack:
        hits = stack.pop()
        yield (span := _align_template(hits, pattern.words, template))
        hits_before = [hit for hit in hits if hit["at"] < span.first_word]
        hits_after = [hit for hit in hits if hit["at"] > span.last_word]
        stack += [
            subset
            for subset in (hits_before, hits_after)
            if pattern.min_votes <= len(subset) < len(hits)
        ]


def _align_template(
    hits: list[dict], template_words: list[str], template: Template
) -> _Span:
    """Align the template with the context words of a band's hits. Words outside any context are mismatches."""
    words_by_pos = {
        hit["start"] + k: word for hit in hits for k, word in enumerate(hit["words"])
    }
    offset = min(words_by_pos)
    words = [words_by_pos.get(pos) for pos in range(offset, max(words_by_pos) + 1)]
    *blocks, _ = SequenceMatcher(
        None, words, template_words, autojunk=False
    ).get_matching_blocks()
    if not blocks:
        return _Span(0, 0.0, offset, offset, template)
    start = blocks[0].a
    stop = blocks[-1].a + blocks[-1].size
    n_matched = sum(block.size for block in blocks)
    score = n_matched / max(len(template_words), stop - start)
    return _Span(n_matched, score, offset + start, offset + stop - 1, template)


def _remove_overlaps(spans: list[_Span]) -> Iterator[_Span]:
    covered_positions: set[int] = set()
    for span in sorted(spans, reverse=True):
        positions = range(span.first_word, span.last_word + 1)
        if span.template.is_base:
            yield span
        elif covered_positions.isdisjoint(positions):
            covered_positions.update(positions)
            yield span
