import random
import re

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    lower_ascii,
    generate_text,
    generate_words,
    get_physical_plan,
    with_conflicting_columns,
    substitute_words,
)
from tillroll.llm import jobs, licenses
from tillroll.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from tillroll.llm.licenses import find_license_spans, scan_licenses

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def reference_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_base_summary(doc_id: int | None, text: str | None) -> tuple:
    words = reference_words(text)
    matches = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in PHRASES.items()
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_reference_search(spark, as_if_large):
    rng = random.Random(0)
    fragments = [
        "MIT ",
        "mit-",
        "License ",
        "license.\n",
        "Apache_",
        "general ",
        "PUBLIC ",
        "lesser ",
        "é",
        "İ",
        "3 ",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(200)
    ]
    long_text = f"{generate_text(1, 100_000)} {'MIT license ' * 3000}general public"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, long_text]),
        (None, "mit license"),
        *[(900, "Apache License")] * 2,
    ]
    actual = scan_licenses(
        with_conflicting_columns(create_df(spark, rows), "words", "at", "score")
    ).collect()
    assert_same_rows(
        [row[:6] for row in actual], [reference_base_summary(*row) for row in rows]
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert all(row.score == (1 if row.labels else 0) for row in actual)


def test_word_boundaries_match_reference_without_regex_ranges(spark):
    characters = map(chr, [*range(0x180), 0x2028, 0x212A, 0xFFFF, 0x1F600])
    # Synthetic texts: try each character as the delimiter in a license name.
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(f"{c}MIT{c}License{c}{c}x" for c in characters)]
        )
    ]
    rows += [(None, None), *[(-1, "Apache_License")] * 2]
    result = scan_licenses(create_df(spark, rows))
    char_classes = re.findall(r"\[\^([^\]]*)\]\+", get_physical_plan(result))
    assert char_classes and not any("-" in char_class for char_class in char_classes)
    assert_same_rows(
        [row[:6] for row in result.collect()],
        [reference_base_summary(*row) for row in rows],
    )


def test_each_name_and_notice_template_matches_only_its_own_label(spark):
    templates = [*NAME_TEMPLATES, *NOTICE_TEMPLATES]
    texts = [
        f"{generate_text(n, 20)} {template.text} {generate_text(-n, 9)}"
        for n, template in enumerate(templates)
    ]
    spans = find_license_spans(create_df(spark, enumerate(texts))).filter("not is_base")
    expected = [
        (n, t.label, False, 20, 19 + len(reference_words(t.text)), 1.0)
        for n, t in enumerate(templates)
    ]
    assert_same_rows(spans.collect(), expected)


def test_alignment_tolerates_small_edits_and_rejects_near_misses(spark):
    words = reference_words(NOTICE_TEMPLATES[0].text)
    # These notices are deliberately corrupted for the test.
    edited = (
        substitute_words(words[:20], [3])
        + generate_words(1, 5)
        + words[20:45]
        + words[48:]
    )
    reordered = [word for start in (46, 23, 0) for word in words[start : start + 23]]
    texts = [
        edited,
        words + words,
        words[: len(words) // 2],
        reordered,
        substitute_words(words, range(0, 70, 4)),
    ]
    spans = sorted(
        find_license_spans(create_df(spark, enumerate(map(" ".join, texts)))).collect()
    )
    n = len(words)
    assert_same_rows(
        spans,
        [
            (0, "mit", False, 0, n + 1, (n - 4) / (n + 2)),
            (1, "mit", False, 0, n - 1, 1.0),
            (1, "mit", False, n, 2 * n - 1, 1.0),
        ],
    )


def test_adjacent_copies_of_template_with_repeated_phrase_yield_separate_spans(spark):
    notice = " ".join(f"{generate_text(n, 3)} of this work" for n in range(6))
    spans = find_license_spans(
        create_df(spark, [(1, " ".join([notice] * 3))]), [Template("refrain", notice)]
    )
    assert sorted(span[3:] for span in spans.collect()) == [
        (0, 35, 1),
        (36, 71, 1),
        (72, 107, 1),
    ]


def test_matches_all_templates_when_they_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_WORDS", 30)
    templates = [Template(f"own-{n}", generate_text(n, 25)) for n in range(4)] + [
        Template("word", "Copyleft")
    ]
    docs = create_df(spark, enumerate(template.text for template in templates))
    assert {
        i: row.labels
        for i, row in collect_by_id(scan_licenses(docs, templates)).items()
    } == {n: template.label for n, template in enumerate(templates)}
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(docs, [Template("empty", "...")])


def test_job_scans_full_texts_without_shuffling_ngrams(spark, sample_shop):
    docs = (
        jobs.read_table(spark, sample_shop, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = jobs.license_labels(spark, sample_shop)
    assert not re.search(r"Exchange hashpartitioning\(gram", get_physical_plan(result))
    rows_by_id = collect_by_id(result)
    assert_same_rows(
        [row[:6] for row in rows_by_id.values()],
        [reference_base_summary(*doc) for doc in docs],
    )
    assert all(
        ("cc-by-nc" in rows_by_id[i].labels) == ("CC BY-NC" in text) for i, text in docs
    )
