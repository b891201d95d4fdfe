"""Tests for Markov and Shapley attribution against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import combinations, pairwise
from math import comb
from pathlib import Path

import numpy as np
import pytest

from tests.comparing import assert_same_rows, fetch_reference_rows
from tests.shops import worked_example, write_shop_tables
from tillroll.plans import marketing

START, BUY, LOSE = 0, 1, 2


def removal_effects_by_brute_force(data_dir: str) -> list[tuple]:
    touches = defaultdict(set)
    for customer, day, source, converted in fetch_reference_rows(
        data_dir, "journey_touches"
    ):
        touches[customer, converted].add(
            (day, "organic/direct" if source is None else source)
        )
    transitions, visits = Counter(), Counter()
    for (_, converted), pairs in touches.items():
        path = [START, *(source for _, source in sorted(pairs))]
        transitions.update(pairwise([*path, BUY if converted else LOSE]))
        visits.update(path)

    transition_matrix = np.array(
        [[transitions[a, b] / visits[a] for b in [*visits, BUY]] for a in visits]
    )

    @cache
    def conversion_prob(removed_source: str | None) -> float:
        idx = [i for i, state in enumerate(visits) if state != removed_source]
        return np.linalg.solve(
            np.eye(len(idx)) - transition_matrix[np.ix_(idx, idx)],
            transition_matrix[idx, -1],
        )[0]

    sources = [state for state in visits if state != START]
    if not sources or not conversion_prob(None):
        return [(source, visits[source], None, None) for source in sources]
    effects = {
        source: 1 - conversion_prob(source) / conversion_prob(None)
        for source in sources
    }
    return [
        (name, visits[name], effect, effect / sum(effects.values()))
        for name, effect in effects.items()
    ]


@pytest.mark.parametrize(
    "fixture", ["sample_shop", "messy_shop", "worked_shop", "blank_shop", "empty_shop"]
)
def test_removal_effects_match_brute_force(spark, request, fixture):
    shop = request.getfixturevalue(fixture)
    attribution_df = marketing.markov_attribution(spark, shop)
    assert_same_rows(attribution_df.collect(), removal_effects_by_brute_force(shop))


def write_random_journeys(
    data_dir: Path, num_sources: int, **tables: list[tuple]
) -> str:
    """Write a random shop dataset in which one shared account has about a third of the sessions."""
    rng = random.Random(num_sources)
    start_date = date(2024, 1, 1)
    visitor_ids = (
        rng.choice([0, rng.randint(1, 700), rng.randint(1, 700)]) for _ in range(3000)
    )
    sessions = [
        (
            "s",
            customer,
            start_date + timedelta(rng.randrange(20)),
            f"s{rng.randrange(num_sources)}",
            *[None] * 4,
        )
        for customer in visitor_ids
    ]
    orders = [
        (i, i, None, start_date + timedelta(15), "Delivered", None, 0, None)
        for i in range(1, 700, 3)
    ]
    return write_shop_tables(
        data_dir, {"raw_web_sessions": sessions, "raw_orders": orders, **tables}
    )


def test_markov_attribution_with_hundreds_of_sources(spark, tmp_path):
    shop = write_random_journeys(tmp_path, 300)
    assert_same_rows(
        marketing.markov_attribution(spark, shop).collect(),
        removal_effects_by_brute_force(shop),
    )


def test_markov_attribution_is_null_without_conversions(spark, tmp_path):
    shop = write_shop_tables(tmp_path, {**worked_example(), "raw_orders": []})
    expected = [
        ("organic/direct", 1, None, None),
        ("search", 1, None, None),
        ("social", 2, None, None),
    ]
    assert_same_rows(marketing.markov_attribution(spark, shop).collect(), expected)


def test_shapley_values_when_channels_span_multiple_batches(spark, tmp_path):
    shop = write_random_journeys(
        tmp_path, 12, channel_map=[(f"s{n}", f"s{n}") for n in range(12)]
    )
    paths = defaultdict(set)
    for customer, _, source, converted in fetch_reference_rows(shop, "journey_touches"):
        paths[customer, converted].add(source)
    channels = sorted(set().union(*paths.values()))
    coalitions = [
        frozenset(members)
        for size in range(13)
        for members in combinations(channels, size)
    ]
    payoff = {
        c: np.mean(
            [converted for (_, converted), path in paths.items() if path <= c] or [0]
        )
        for c in coalitions
    }
    expected = {
        name: sum(
            (payoff[c | {name}] - payoff[c]) / (12 * comb(11, len(c)))
            for c in coalitions
            if name not in c
        )
        for name in channels
    }
    actual_df = marketing.shapley_attribution(spark, shop).select(
        "channel", "shapley_value"
    )
    assert dict(actual_df.collect()) == pytest.approx(expected)
