import random
from itertools import combinations

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    generate_words,
    with_conflicting_columns,
    substitute_words,
)
from tillroll.llm import decontamination, jobs
from tillroll.llm.decontamination import (
    SpacedSeeds,
    contamination_report,
    drop_contaminated,
    find_contaminated_spans,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def has_overlap(words: list[str], item: list[str]) -> bool:
    """Return whether at least 11 words match in any aligned 13-word window.

    Items of 8 to 10 words must match in full, and shorter items never match.
    """
    for shift in range(-len(item), len(words)):
        matches = [
            0 <= shift + i < len(words) and words[shift + i] == word
            for i, word in enumerate(item)
        ]
        if len(item) >= 8 and any(
            sum(matches[i : i + 13]) >= min(11, len(item)) for i in range(len(item))
        ):
            return True
    return False


@pytest.mark.parametrize(
    "cell_bits", [(16, 23), (1, 1)], ids=["roomy filter", "saturated filter"]
)
def test_overlaps_match_brute_force(spark, as_if_large, monkeypatch, cell_bits):
    monkeypatch.setattr(decontamination, "FILTER_CELL_BITS", cell_bits)
    rng = random.Random(0)
    items = [
        generate_words(seed, count)
        for seed, count in enumerate([5, 8, 9, 12, 13, 14, 25, 40])
    ]
    docs = []
    for seed in range(100, 500):
        passage = rng.choice(items)[rng.choice([0, 0, 1, 4]) :]
        mutated = substitute_words(
            passage, [pos for pos in range(40) if rng.random() < seed % 4 / 10]
        )
        docs.append(
            generate_words(seed, seed % 3 * 4)
            + mutated
            + generate_words(-seed, seed % 5)
        )
    texts = [enumerate(map(" ".join, word_lists)) for word_lists in (docs, items)]
    spans = find_contaminated_spans(
        create_df(spark, texts[0]), create_df(spark, texts[1], BENCHMARK_SCHEMA)
    ).collect()
    expected = {
        (d, i)
        for d, words in enumerate(docs)
        for i, item in enumerate(items)
        if has_overlap(words, item)
    }
    assert {(span.doc_id, span.item_id) for span in spans} == expected
    assert 100 < len(expected) < 300


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item = generate_words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = create_df(
        spark,
        enumerate(
            " ".join(substitute_words(item, positions)) for positions in substitutions
        ),
    )
    report = contamination_report(
        docs, create_df(spark, [(7, " ".join(item))], BENCHMARK_SCHEMA)
    )
    assert {row.doc_id for row in report.filter("contaminated").collect()} == set(
        range(78)
    )


def test_span_offsets_are_correct_regardless_of_case_and_punctuation(spark):
    item = ["été", *generate_words(1, 29)]
    uppercased = ",\u2014\n".join(substitute_words(item, [9, 20])).upper()
    verbatim = " ".join(item[3:20])
    text = f"😀 {generate_text(2, 80_000)} «{uppercased}» {generate_text(3, 30)} {verbatim}."
    spans = find_contaminated_spans(
        create_df(spark, [(0, "first"), (1, text)]),
        create_df(spark, [(5, " ".join(item))], BENCHMARK_SCHEMA),
    )
    assert [text[span.start : span.end] for span in sorted(spans.collect())] == [
        uppercased,
        verbatim,
    ]


def test_handles_nulls_and_duplicates_in_documents_and_benchmark(spark):
    item = generate_text(1, 20)
    benchmark = create_df(
        spark,
        [(None, item), (None, item), (2, None), (3, ""), (4, item)],
        BENCHMARK_SCHEMA,
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (20, item),
        (20, item),
        (None, item),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows), "item_id", "seed", "contaminated"
    )
    expected = [
        (i, True, 2, 4, len(item)) if text == item else (i, False, 0, None, 0)
        for i, text in rows
    ]
    assert_same_rows(contamination_report(docs, benchmark).collect(), expected)
    assert_same_rows(
        drop_contaminated(docs, benchmark).collect(),
        docs.filter("doc_id < 20").collect(),
    )
    assert drop_contaminated(
        docs, create_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(rows)


def test_job_flags_every_document_containing_a_benchmark_item(spark, sample_shop):
    docs, items = (
        jobs.read_table(spark, sample_shop, name).collect()
        for name in ("documents", "benchmark")
    )
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, sample_shop).collect()
        if row.contaminated
    }
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


@pytest.mark.parametrize(
    "masks", [("11111111",), ("11110011",), ("0111", "1111"), ("111", "1111")]
)
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError):
        SpacedSeeds(masks)
