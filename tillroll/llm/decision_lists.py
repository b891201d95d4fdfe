"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995).

A rule is grown on two thirds of the examples by adding the threshold with the best information gain, and
pruned back on the other third. It stays if it saves more bits on the labels than it takes to write down.
The examples that it covers are then set aside, and the next rule is learned from the rest.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

_PRUNING_FOLDS = 3


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """For an array or a column of the feature's values."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    covered: int
    correct: int

    def applies(self) -> Column:
        return reduce(
            and_,
            [condition.holds(col(condition.feature)) for condition in self.conditions],
        )

    def __str__(self) -> str:
        """The rule as a SQL predicate."""
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """The text of the first rule that applies to a row, or null."""
    cases = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        cases = cases.when(rule.applies(), str(rule))
    return cases


def learn_rules(
    names: Sequence[str], values: np.ndarray, positive: np.ndarray
) -> list[Rule]:
    """Ordered rules that pick out the ``positive`` rows of ``values``, whose columns are ``names``."""
    examples = _Examples(list(names), values, positive)
    rules = []
    while rule := _learn_next_rule(examples):
        rules.append(rule)
        examples = examples.only(~examples.meeting(rule.conditions))
    return rules


class _Examples(NamedTuple):
    names: list[str]
    values: np.ndarray
    positive: np.ndarray

    def only(self, chosen: np.ndarray) -> "_Examples":
        return _Examples(self.names, self.values[chosen], self.positive[chosen])

    def meeting(self, conditions: Sequence[Condition]) -> np.ndarray:
        held = [
            c.holds(self.values[:, self.names.index(c.feature)]) for c in conditions
        ]
        return np.logical_and.reduce(held)


def _learn_next_rule(examples: _Examples) -> Rule | None:
    """Each third serves for pruning in turn, so that one unlucky split cannot end the list."""
    shuffled = np.random.default_rng(0).permutation(len(examples.positive))
    folds = np.argsort(np.lexsort((shuffled, examples.positive))) % _PRUNING_FOLDS
    best, most_saved = None, 0.0
    for fold in range(_PRUNING_FOLDS):
        if grown := _grow_rule(examples.only(folds != fold)):
            conditions = _prune_rule(grown, examples.only(folds == fold))
            covered = examples.meeting(conditions)
            inside = examples.positive[covered]
            outside = examples.positive[~covered]
            rule_bits = len(conditions) * log2(2 * examples.values.size)
            saved = (
                _label_description_length(examples.positive)
                - _label_description_length(inside)
                - _label_description_length(outside)
                - rule_bits
            )
            if inside.mean() > 0.5 and saved > most_saved:
                best = Rule(tuple(conditions), len(inside), int(inside.sum()))
                most_saved = saved
    return best


def _grow_rule(examples: _Examples) -> list[Condition]:
    conditions = []
    while examples.positive.any() and (condition := _find_best_condition(examples)):
        conditions.append(condition)
        examples = examples.only(examples.meeting([condition]))
    return conditions


def _prune_rule(conditions: list[Condition], held_out: _Examples) -> list[Condition]:
    """The shortest beginning of the rule that is right most often on the held-out examples."""

    def net_right(length: int) -> int:
        covered = held_out.positive[held_out.meeting(conditions[:length])]
        return 2 * covered.sum() - len(covered)

    return conditions[: max(range(1, len(conditions) + 1), key=net_right)]


def _find_best_condition(examples: _Examples) -> Condition | None:
    """The threshold with the highest gain. Of equal gains, the one in the widest gap between values wins."""
    total = len(examples.positive)
    positives = examples.positive.sum()
    best, best_merit = None, (1e-9, 0.0)
    for name, column in zip(examples.names, examples.values.T, strict=True):
        order = np.argsort(column)
        ordered = column[order]
        (cuts,) = np.nonzero(np.diff(ordered))
        if not len(cuts):
            continue
        rows_below = cuts + 1
        hits_below = np.cumsum(examples.positive[order])[cuts]
        sides = {
            False: (rows_below, hits_below),
            True: (total - rows_below, positives - hits_below),
        }
        for above, (rows, hits) in sides.items():
            gains = hits * np.log2(np.maximum(hits, 1) * total / (rows * positives))
            low, high = ordered[cuts[gains.argmax()] :][:2]
            merit = (gains.max(), (high - low) / (abs(high) + abs(low)))
            if merit > best_merit:
                best = Condition(name, above, _round_threshold(low, high))
                best_merit = merit
    return best


def _round_threshold(low: float, high: float) -> float:
    """A number with few digits near the middle of the gap, which is easier to read than the midpoint."""
    middle = (low + high) / 2
    rounded = (float(f"{middle:.{digits}g}") for digits in range(1, 18))
    near = (
        value
        for value in rounded
        if abs(value - middle) <= (high - low) / 4 and value < high
    )
    return next(near, float(low))


def _label_description_length(positive: np.ndarray) -> float:
    """The bits that these labels take to write down, given how many of them are positive."""
    counts = np.bincount(positive)
    return float(sum(count * log2(len(positive) / count) for count in counts if count))
