"""Response curve fitting for the marketing mix model, on daily revenue and per-channel adstock series.

Each channel has a grid of candidate curves. Backfitting selects, one channel at a time, the curve and
non-negative ROAS that best explain the residual from the calendar features and the other channels. A ridge
penalty shrinks poorly determined estimates, so any number of channels can be fitted, however low their spend.

Intervals come from a wild block bootstrap of the residuals, combined with draws from the ridge prior. Each
replicate selects its own curves, so the intervals include uncertainty about curve shape.
"""

from itertools import product
from typing import NamedTuple

import numpy as np

from tillroll.operators.correlation import DECAY_PERCENTS

# Candidate half-saturation points, as multiples of the channel's mean adstock. The last is nearly linear.
SATURATION_MULTIPLES = (0.25, 0.5, 1.0, 2.0, 4.0, 16.0)
DELAY_DAYS = (0, 1)
# Approximate spacing between knots of the piecewise linear baseline.
BASELINE_KNOT_DAYS = 28
MIN_DAYS_PER_TERM = 2
BOOTSTRAP_REPLICATES = 200

_BOOTSTRAP_BLOCK_DAYS = 7
_MAX_BACKFIT_ITERATIONS = 60


class CurveShape(NamedTuple):
    decay_percent: int
    delay_days: int
    saturation_multiple: float

    def is_on_edge(self) -> bool:
        """Return whether this shape is on the grid boundary, so the true curve may lie outside the grid."""
        bounds = (SATURATION_MULTIPLES[0], SATURATION_MULTIPLES[-1])
        return (
            self.saturation_multiple in bounds
            or self.decay_percent == DECAY_PERCENTS[-1]
        )


CURVE_SHAPE_GRID = [
    CurveShape(*params)
    for params in product(DECAY_PERCENTS, DELAY_DAYS, SATURATION_MULTIPLES)
]


class ChannelResponse(NamedTuple):
    """A channel's fitted daily response, ``ceiling * stock / (stock + half_saturation_eur)``, with 95% intervals."""

    decay_percent: int
    delay_days: int
    half_saturation_eur: float
    ceiling: float
    roas_low: float
    roas_high: float
    marginal_roas_low: float
    marginal_roas_high: float
    curve_is_identified: bool
    r_squared: float


class _CandidateCurves(NamedTuple):
    """A channel's candidate curves, one per shape, each normalised to a ROAS of 1."""

    daily: np.ndarray
    half_saturations: np.ndarray
    ceilings: np.ndarray
    marginal_returns: np.ndarray


def fit_response_curves(
    days: np.ndarray,
    revenue: np.ndarray,
    adstocks: list[dict[int, np.ndarray]],
    spends: list[float],
) -> list[ChannelResponse]:
    """Fit one response per channel from its daily adstock, keyed by decay rate. Adstock must not be all zero.

    Return an empty list if there are too few days or revenue is constant.
    """
    if not adstocks or np.ptp(revenue) == 0:
        return []
    calendar_features = _build_calendar_features(days)
    num_terms = calendar_features.shape[1] + len(adstocks)
    if len(days) < MIN_DAYS_PER_TERM * calendar_features.shape[1]:
        return []
    calendar_pinv = np.linalg.pinv(calendar_features)

    def residualise(values: np.ndarray) -> np.ndarray:
        return values - calendar_features @ (calendar_pinv @ values)

    candidates = [
        _build_candidate_curves(*channel)
        for channel in zip(adstocks, spends, strict=True)
    ]
    curves = [residualise(channel.daily) for channel in candidates]
    target = residualise(revenue)
    # The prior scale is the ROAS that would result if ads caused all revenue.
    prior_scale = np.abs(revenue).sum() / sum(spends)
    penalty = target.var() / prior_scale**2
    zero_prior = np.zeros((len(curves), 1))
    *_, residual = _backfit(target[:, None], curves, penalty, zero_prior)
    penalty = residual.var() / prior_scale**2
    shape_indices, coefficients, residual = _backfit(
        target[:, None], curves, penalty, zero_prior
    )

    rng = np.random.default_rng(0)
    signs = rng.choice([-1, 1], (len(days), BOOTSTRAP_REPLICATES))[
        np.arange(len(days)) // _BOOTSTRAP_BLOCK_DAYS
    ]
    noise = residualise(signs * residual) * len(days) / max(len(days) - num_terms, 1)
    prior_draws = np.abs(
        rng.normal(0, prior_scale, (len(curves), BOOTSTRAP_REPLICATES))
    )
    bootstrap_fits = _backfit(
        target[:, None] - residual + noise, curves, penalty, prior_draws
    )

    responses = []
    for channel, (shape_index,), (roas,), bootstrap_indices, bootstrap_roas in zip(
        candidates, shape_indices, coefficients, *bootstrap_fits[:2], strict=True
    ):
        shape = CURVE_SHAPE_GRID[shape_index]
        marginal = channel.marginal_returns
        low, high = _bootstrap_interval(roas, bootstrap_roas)
        responses.append(
            ChannelResponse(
                shape.decay_percent,
                shape.delay_days,
                channel.half_saturations[shape_index],
                roas * channel.ceilings[shape_index],
                low,
                high,
                *_bootstrap_interval(
                    roas * marginal[shape_index],
                    bootstrap_roas * marginal[bootstrap_indices],
                ),
                curve_is_identified=bool(roas > high - low) and not shape.is_on_edge(),
                r_squared=1 - residual.var() / revenue.var(),
            )
        )
    return responses


def _build_candidate_curves(
    adstock_by_decay: dict[int, np.ndarray], spend: float
) -> _CandidateCurves:
    adstocks = np.column_stack(
        [adstock_by_decay[shape.decay_percent] for shape in CURVE_SHAPE_GRID]
    )
    half_saturations = adstocks.mean(axis=0) * [
        shape.saturation_multiple for shape in CURVE_SHAPE_GRID
    ]
    half_saturations[half_saturations == 0] = 1
    saturation = adstocks / (adstocks + half_saturations)
    ceilings = spend / np.maximum(saturation.sum(axis=0), np.finfo(float).eps)
    delayed = [
        np.pad(saturation[:, i], (shape.delay_days, 0))[: len(saturation)]
        for i, shape in enumerate(CURVE_SHAPE_GRID)
    ]
    marginal_returns = ceilings * (saturation * (1 - saturation)).sum(axis=0) / spend
    return _CandidateCurves(
        np.column_stack(delayed) * ceilings,
        half_saturations,
        ceilings,
        marginal_returns,
    )


def _build_calendar_features(days: np.ndarray) -> np.ndarray:
    """Build a design matrix with a piecewise linear baseline, weekday dummies and weekday-specific trends.

    Two decaying terms absorb carryover from unobserved spend before the first day, so no days are dropped.
    """
    knots = np.quantile(days, np.linspace(0, 1, len(days) // BASELINE_KNOT_DAYS + 2))
    baseline = [
        np.interp(days, knots, basis_vector) for basis_vector in np.eye(len(knots))
    ]
    weekdays = [days % 7 == weekday for weekday in range(6)]
    elapsed_days = days - days[0]
    weekday_trends = [weekday * elapsed_days / 365.25 for weekday in weekdays]
    return np.column_stack(
        [*baseline, *weekdays, *weekday_trends, 0.4**elapsed_days, 0.8**elapsed_days]
    )


def _backfit(
    targets: np.ndarray,
    curves: list[np.ndarray],
    penalty: float,
    prior_means: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Backfit each column of ``targets``. Return per-channel shape indices and ROAS, and the residuals."""
    residual = targets.copy()
    target_indices = np.arange(targets.shape[1])
    shape_indices = np.zeros(prior_means.shape, int)
    coefficients = np.zeros(prior_means.shape)
    penalised_sq_norms = [
        np.square(candidates).sum(axis=0)[:, None] + penalty + np.finfo(float).tiny
        for candidates in curves
    ]
    for _ in range(_MAX_BACKFIT_ITERATIONS):
        previous_coefficients = coefficients.copy()
        for channel, candidates in enumerate(curves):
            residual += coefficients[channel] * candidates[:, shape_indices[channel]]
            dot_products = np.maximum(
                candidates.T @ residual + penalty * prior_means[channel], 0
            )
            shape_indices[channel] = (
                dot_products**2 / penalised_sq_norms[channel]
            ).argmax(axis=0)
            coefficients[channel] = (dot_products / penalised_sq_norms[channel])[
                shape_indices[channel], target_indices
            ]
            residual -= coefficients[channel] * candidates[:, shape_indices[channel]]
        if np.allclose(coefficients, previous_coefficients, rtol=1e-4):
            break
    return shape_indices, coefficients, residual


def _bootstrap_interval(estimate: float, replicates: np.ndarray) -> tuple[float, float]:
    low, high = np.quantile(replicates, [0.025, 0.975])
    return min(low, estimate), max(high, estimate)
