"""Cumulative-link regression on sparse features.

The model follows McCullagh, "Regression Models for Ordinal Data" (1980): one weight vector gives
a score, and ``P(grade <= k) = sigmoid(threshold[k] - score)`` for ascending thresholds.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MIN_THRESHOLD_GAP = 1e-3
# Most weights quickly converge to zero, so the active set is only recomputed at this interval.
_CHECK_INTERVAL_STEPS = 20


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], self.shape[1])

    def only(self, column_mask: np.ndarray) -> SparseMatrix:
        mask = column_mask[self.columns]
        return SparseMatrix(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > k)`` for each score and each threshold index ``k``."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: SparseMatrix, levels: np.ndarray, penalty: float, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds that maximise the log-likelihood minus ``penalty * sum(weights)``.

    ``levels`` holds zero-based grade indices, and every level must occur. Weights are constrained
    to be non-negative, so the penalty is L1 (lasso). The optimiser is full-batch projected Adam, so
    the result is deterministic.
    """
    cdf = np.cumsum(np.bincount(levels))[:-1] / max(len(levels), 1)
    parameters = np.append(np.zeros(features.shape[1]), np.log(cdf / (1 - cdf)))
    weights, thresholds = np.split(parameters, [features.shape[1]])
    if not len(thresholds):
        return weights, thresholds

    spacing = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    active_features = features
    for step in range(steps):
        score_grad, threshold_grad = _compute_gradients(
            active_features.times(weights), thresholds, levels
        )
        if step % _CHECK_INTERVAL_STEPS == 0:
            active_features = features.only(
                (weights > 0) | (features.transposed_times(score_grad) < -penalty)
            )
        gradient = np.append(
            active_features.transposed_times(score_grad) + penalty, threshold_grad
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= (
            0.2 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-8)
        )
        weights[:] = np.maximum(weights, 0)
        thresholds[:] = np.maximum.accumulate(thresholds - spacing) + spacing
    return weights, thresholds


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_cdf = _sigmoid(cutpoints[levels] - scores)
    upper_cdf = _sigmoid(cutpoints[levels + 1] - scores)
    gap_term = (1 / np.expm1(np.diff(cutpoints)))[levels]
    lower_grad = np.bincount(levels, lower_cdf + gap_term)
    upper_grad = np.bincount(levels, upper_cdf - 1 - gap_term)
    return 1 - upper_cdf - lower_cdf, lower_grad[1:] + upper_grad[:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
