from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tillroll.llm.mixing import mix_documents, plan_mix

SOURCE_DOCS_SCHEMA = "doc_id long, source string, text string"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            s: (budget - sum(capped.values())) * weight / sum(uncapped.values())
            for s, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                s: max_epochs * sizes[s]
                for s, target in targets.items()
                if target > max_epochs * sizes[s]
            }
        ):
            return capped | targets
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    counts = {
        "Z": 300,
        "a": 40,
        "b": 2,
        "": 25,
        "é": 31,
        "😀": 60,
        "\uffff": 9,
        None: 45,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        (i, source, generate_text(i, 1 + i % 37)) for i, source in enumerate(sources)
    ]
    edge_cases = [(1000 + i, "a", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *docs,
        *edge_cases,
        (2000, "blank", None),
        (None, "a", "no id"),
        (2001, "Z", generate_text(0, 4000)),
    ]


def test_each_source_meets_its_target_exactly(spark, as_if_large, rows):
    plan = plan_mix(
        create_df(spark, rows + rows[:50], SOURCE_DOCS_SCHEMA), (1, 2, 3)
    ).collect()
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_on_whitespace(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = reference_targets(
        sizes, {s: 1 + n % 3 for n, s in enumerate(sorted_sources)}, sizes.total(), 3
    )

    assert {row.doc_id: row.size for row in plan} == {
        i: len(split_on_whitespace(text)) for i, _, text in rows
    }
    assert (
        len(plan) == len(rows) and sum(targets[s] == 3 * sizes[s] for s in sizes) >= 3
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [
            row.taken / row.size
            for row in sorted(source_rows, key=lambda row: row.draw)
            if row.size
        ]
        assert epochs == sorted(epochs, reverse=True) and all(
            3 >= n >= epochs[0] - 1 for n in epochs
        )
        assert sum(not n.is_integer() for n in epochs) <= 1


def test_mix_depends_on_seed_but_not_on_partitioning(spark, rows):
    docs = create_df(spark, rows, SOURCE_DOCS_SCHEMA)
    plans = [
        set(plan_mix(docs.repartition(n), (1, 2, 3), seed=seed).collect())
        for n, seed in ((1, 0), (7, 0), (7, 1))
    ]
    assert plans[0] == plans[1] != plans[2]


def test_mixed_documents_match_planned_word_counts(spark, rows):
    docs = with_conflicting_columns(
        create_df(spark, rows + rows[290:320], SOURCE_DOCS_SCHEMA),
        "size",
        "key",
        "row",
        "epoch",
    )
    weights = {"Z": 1.0, "a": 1.5, None: 2.0, "absent": 5.0}
    mixed_df = mix_documents(docs, weights, share=0.35, epoch_column="copy")
    assert mixed_df.columns == [*docs.columns, "copy"]

    mixed_rows = mixed_df.collect()
    text_by_id = {i: text for i, _, text in rows}
    word_counts = Counter()
    for row in mixed_rows:
        assert text_by_id[row.doc_id].startswith(row.text) and row.epoch == "own epoch"
        word_counts[row.doc_id] += len(split_on_whitespace(row.text))
    assert word_counts == {
        row.doc_id: row.taken
        for row in plan_mix(docs, weights, 0.35).collect()
        if row.taken
    }
    assert {row.source for row in mixed_rows} == {"Z", "a", None}
    assert len({(row.doc_id, row["copy"]) for row in mixed_rows}) == len(mixed_rows)


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs = create_df(spark, [(1, "a", "x y"), (2, "b", "x y z")], SOURCE_DOCS_SCHEMA)
    assert {
        row.doc_id: row.taken
        for row in plan_mix(docs, (1,), share=9, max_epochs=2).collect()
    } == {1: 4, 2: 6}
    with pytest.raises(ValueError):
        plan_mix(docs, {"a": -1})
