"""Penalised logistic regression on a table that is known to be small, and its counterpart as a column."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, tanh, when

NEWTON_STEPS = 30
SWEEPS_PER_STEP = 40
MAX_STEP_HALVINGS = 20
TOLERANCE = 1e-7


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Log odds as probabilities, without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def predict_probability(
    intercept: float, terms: Iterable[tuple[Column, float]]
) -> Column:
    """The probability that a model gives: each of its ``terms`` is a condition and the weight that it adds."""
    addends = [
        lit(intercept),
        *(when(holds, weight).otherwise(0.0) for holds, weight in terms),
    ]
    return 0.5 + 0.5 * tanh(_balanced_sum(addends) / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l1: float = 0.0,
    l2: float = 1e-3,
    centre: np.ndarray | float = 0.0,
) -> tuple[float, np.ndarray]:
    """The intercept and weights that minimise the summed log loss plus lasso and ridge penalties.

    A row stands for ``counts`` cases, and its target is the share of them that are positive. The ridge
    draws the intercept and the weights, in that order, towards ``centre``, which is the result without rows.
    Each Newton step solves its quadratic model by coordinate descent (Friedman et al., 2010).
    """
    design = np.column_stack([np.ones(len(features)), features])
    lasso = np.concatenate([[0.0], np.full(features.shape[1], l1)])

    def cost(weights: np.ndarray) -> float:
        log_odds = design @ weights
        log_loss = counts @ (np.logaddexp(0, log_odds) - targets * log_odds)
        return (
            log_loss
            + lasso @ np.abs(weights)
            + l2 * np.sum((weights - centre) ** 2) / 2
        )

    weights = np.zeros(design.shape[1]) + centre
    for _ in range(NEWTON_STEPS):
        chances = sigmoid(design @ weights)
        gradient = design.T @ (counts * (chances - targets)) + l2 * (weights - centre)
        free = np.flatnonzero((weights != 0) | (np.abs(gradient) > lasso))
        scaled = design[:, free] * np.sqrt(counts * chances * (1 - chances))[:, None]
        step = np.zeros_like(weights)
        step[free] = _lasso_step(
            weights[free],
            gradient[free],
            scaled.T @ scaled + l2 * np.eye(len(free)),
            lasso[free],
        )
        enough = cost(weights) * (1 - TOLERANCE)
        trials = (weights + step / 2**halving for halving in range(MAX_STEP_HALVINGS))
        better = next((trial for trial in trials if cost(trial) < enough), None)
        if better is None:
            break
        weights = better
    return float(weights[0]), weights[1:]


def _lasso_step(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, lasso: np.ndarray
) -> np.ndarray:
    """The change of weights that minimises a quadratic model of the loss plus the lasso penalty."""
    moved, slope = weights.copy(), gradient.copy()
    for _ in range(SWEEPS_PER_STEP):
        for place, curvature in enumerate(hessian.diagonal()):
            pull = curvature * moved[place] - slope[place]
            best = (
                max(pull - lasso[place], 0.0) + min(pull + lasso[place], 0.0)
            ) / curvature
            if best != moved[place]:
                slope += hessian[place] * (best - moved[place])
                moved[place] = best
    return moved - weights


def _balanced_sum(addends: list[Column]) -> Column:
    """A sum as a shallow tree, so that hundreds of terms do not exhaust the planner's stack."""
    half = len(addends) // 2
    return (
        _balanced_sum(addends[:half]) + _balanced_sum(addends[half:])
        if half
        else addends[0]
    )
