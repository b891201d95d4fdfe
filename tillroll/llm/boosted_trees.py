"""Histogram-based gradient-boosted trees for binary classification, scored as a single Spark expression.

Each tree takes a Newton step on the logistic loss (Friedman, 2001; Chen and Guestrin, 2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, exp, expr, lit

MAX_BINS = 64
# L2 regularisation on leaf values, and the minimum loss reduction required to split a node.
LEAF_PENALTY = 1.0
MIN_GAIN = 1.0
VALIDATION_FRACTION = 0.2


class Split(NamedTuple):
    feature: str
    threshold: float
    up_to: "Split | float"
    above: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    trees: tuple[Split | float, ...]

    def probability(self) -> Column:
        """Return the positive-class probability, computed from each row's feature columns."""
        scores = array(
            *[expr(_tree_to_sql(tree)) for tree in (self.prior, *self.trees)]
        )
        return 1 / (
            1 + exp(-aggregate(scores, lit(0.0), lambda acc, score: acc + score))
        )


def fit_boosted_trees(
    feature_names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    rounds: int = 50,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit a classifier on ``features``, whose columns are ``feature_names``, and boolean ``labels``.

    Some rows are held out for validation, and the ensemble is truncated at the round with the lowest
    validation loss. Empty input gives a model that always predicts 0.5.
    """
    prior = log((labels.sum() + 1) / ((~labels).sum() + 1))
    if not len(labels):
        return BoostedTrees(prior, ())
    thresholds = [_compute_bin_thresholds(column) for column in features.T]
    bins = np.column_stack(list(map(np.searchsorted, thresholds, features.T)))
    is_validation = np.random.default_rng(0).random(len(labels)) < VALIDATION_FRACTION
    log_odds = np.full(len(labels), prior)

    def grow_tree(
        rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth_left: int
    ) -> Split | float:
        """Recursively build a tree for ``rows``, adding its leaf values to ``log_odds`` in place."""
        best_split = (
            _find_best_split(bins[rows], residuals[rows], hessians[rows])
            if depth_left
            else None
        )
        if best_split is None:
            leaf_value = float(
                learning_rate
                * residuals[rows].sum()
                / (hessians[rows].sum() + LEAF_PENALTY)
            )
            log_odds[rows] += leaf_value
            return leaf_value
        feature_idx, split_bin = best_split
        is_left = bins[rows, feature_idx] <= split_bin
        children = [
            grow_tree(subset, residuals, hessians, depth_left - 1)
            for subset in (rows[is_left], rows[~is_left])
        ]
        return Split(
            feature_names[feature_idx],
            float(thresholds[feature_idx][split_bin]),
            *children,
        )

    def compute_validation_loss() -> float:
        return np.logaddexp(
            0, np.where(labels, -log_odds, log_odds)[is_validation]
        ).sum()

    trees, losses = [], [compute_validation_loss()]
    for _ in range(rounds):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = ~is_validation * (
            labels - probs
        ), ~is_validation * probs * (1 - probs)
        trees.append(grow_tree(np.arange(len(labels)), residuals, hessians, depth))
        losses.append(compute_validation_loss())
    return BoostedTrees(prior, tuple(trees[: np.argmin(losses)]))


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return fewer than ``MAX_BINS`` thresholds, each the midpoint of two adjacent distinct values.

    Splits after every distinct value, or only at quantiles if there are more than ``MAX_BINS`` of them.
    """
    distinct_values = np.unique(column)
    split_indices = np.arange(len(distinct_values))
    if len(distinct_values) > MAX_BINS:
        quantiles = np.quantile(
            column, np.arange(1, MAX_BINS) / MAX_BINS, method="lower"
        )
        split_indices = np.unique(distinct_values.searchsorted(quantiles))
    split_indices = split_indices[split_indices < len(distinct_values) - 1]
    return (distinct_values[split_indices] + distinct_values[split_indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    """Return the feature index and last left-child bin of the best split, or None if its gain is too low."""

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        return np.array(
            [np.bincount(column, weights, MAX_BINS) for column in bins.T]
        ).cumsum(axis=1)

    def compute_loss_reduction(
        residual_sum: np.ndarray, hessian_sum: np.ndarray
    ) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + LEAF_PENALTY) / 2

    left_residuals = build_cumulative_histograms(residuals)
    left_hessians = build_cumulative_histograms(hessians)
    gains = (
        compute_loss_reduction(left_residuals, left_hessians)
        + compute_loss_reduction(
            residuals.sum() - left_residuals, hessians.sum() - left_hessians
        )
        - compute_loss_reduction(residuals.sum(), hessians.sum())
    )
    return divmod(int(gains.argmax()), MAX_BINS) if gains.max() >= MIN_GAIN else None


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"IF(`{tree.feature}` <= {tree.threshold!r}D, {_tree_to_sql(tree.up_to)}, {_tree_to_sql(tree.above)})"
