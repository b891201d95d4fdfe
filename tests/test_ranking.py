"""Tests that distributed ranks and quantiles match pandas."""

import statistics
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from tillroll.operators.ranking import (
    TieBreaker,
    exact_median,
    ordinal_rank,
    quantile_scores,
)
from tillroll.session import create_literal_df

pytestmark = pytest.mark.usefixtures("as_if_large")

labels = st.sampled_from(["a", "", None])
cents = st.one_of(
    st.integers(-3, 3), st.integers(9_990, 10_010), st.integers(-(10**11), 10**11)
)


def create_amounts_df(spark, values):
    rows = [
        (i, None if value is None else Decimal(value) / 100)
        for i, value in enumerate(values)
    ]
    return create_literal_df(spark, rows, "id long, amount decimal(12, 2)")


def test_ranks_are_consecutive_across_partitions_with_many_ties(spark):
    buyers = spark.range(5_000).select(
        col("id").cast("string"), expr("if(id % 9 = 0, id % 4, 1) AS n")
    )
    ranked = ordinal_rank(buyers, ["n", "id"], count_name="buyers").collect()
    sorted_rows = sorted(ranked, key=lambda row: (row.n, row.id))
    assert [row.rank for row in sorted_rows] == list(range(1, 5_001))
    assert {row.buyers for row in ranked} == {5_000}


@pytest.mark.parametrize(
    "bins, rows", [(2, 2), (4, 5), (4, 6), (4, 7), (4, 8), (8, 69), (4, 30_000)]
)
def test_quantile_scores_with_tie_breaker_match_qcut_of_ranks(spark, bins, rows):
    buyers = spark.range(rows).selectExpr(
        "'c-' || id AS id", "if(id % 3 = 0, 1000 + id % 4, 1) AS n"
    )
    scored = quantile_scores(
        buyers, {"bin": "n"}, bins, ties=TieBreaker("n", "id", 2)
    ).collect()
    sorted_rows = sorted(scored, key=lambda row: (row.n, row.id))
    assert [row.bin for row in sorted_rows] == (
        pd.qcut(range(rows), bins, labels=False) + 1
    ).tolist()


@given(st.lists(st.none() | cents, max_size=40))
@example([100, 200, 400, 800, 1600, 3200])
@example([5, 5, 5, 5, 5, 6, None])
@example([7])
def test_quantile_scores_use_interpolated_bin_edges(spark, values):
    edges = pd.Series(values, dtype="float").quantile([0.25, 0.5, 0.75])
    expected = [
        None if value is None else 1 + (edges < value).sum() for value in values
    ]
    scored = quantile_scores(create_amounts_df(spark, values), {"score": "amount"})
    assert [row.score for row in sorted(scored.collect())] == expected


@given(st.lists(st.integers(0, 9), min_size=2, max_size=14))
@example([1, 1, 2, 3, 4])
@example([1, 2, 3, 4, 4])
@example([1, 1, 2, 3, 4, 5])
def test_strict_mode_rejects_duplicate_edges_like_qcut(spark, values):
    try:
        expected = (pd.qcut(values, 4, labels=False) + 1).tolist()
    except ValueError:
        with pytest.raises(ValueError, match="edges of amount coincide"):
            quantile_scores(
                create_amounts_df(spark, values), {"score": "amount"}, strict=True
            )
    else:
        scored = quantile_scores(
            create_amounts_df(spark, values), {"score": "amount"}, strict=True
        )
        assert [row.score for row in sorted(scored.collect())] == expected


@given(st.lists(st.tuples(labels, st.none() | cents, st.integers(1, 5)), max_size=60))
def test_weighted_medians_per_group(spark, rows):
    expanded = {}
    for group, value, weight in rows:
        if value is not None:
            expanded.setdefault(group, []).extend([value] * weight)
    df = create_literal_df(spark, rows, "label string, amount long, copies long")
    actual_df = exact_median(df, ["label"], "amount", "median", weight="copies")
    assert dict(actual_df.collect()) == {
        group: statistics.median(values) for group, values in expanded.items()
    }
