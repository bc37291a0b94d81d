"""Sparse logistic regression with counterfactual logit pairing.

Based on Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (2019).
"""

from typing import NamedTuple

import numpy as np

# Regularisation strengths: L1 on the sum of the weights, L2 on half the sum of their squares.
_LASSO, _RIDGE = 1.0, 1.0
_TOLERANCE = 0.01
_MAX_ENTERING_FEATURES = 16
_MAX_STEPS = 2000


class SparseRows(NamedTuple):
    """A sparse matrix with `count` rows in coordinate (COO) format, without duplicate entries."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one entry per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], num_columns)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense matrix. `columns` must be in ascending order."""
        entry_idx = np.flatnonzero(np.isin(self.columns, columns))
        matrix = np.zeros((self.count, len(columns)))
        matrix[
            self.rows[entry_idx], np.searchsorted(columns, self.columns[entry_idx])
        ] = self.values[entry_idx]
        return matrix


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_paired_logistic(
    features: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    num_features: int,
    pairing_weight: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias to minimise mean log loss plus `pairing_weight` times the mean squared logit gap.

    Each row of `pair_diffs` is the features of a sentence minus those of its counterfactual. The problem is convex.
    Projected Newton steps update an active set: the non-zero weights plus the few zero weights with the most negative
    gradients.
    """
    pairing_scale = 2 * pairing_weight * features.count / max(pair_diffs.count, 1)

    def objective(weights: np.ndarray, bias: float) -> float:
        logits = features.times(weights) + bias
        logit_gaps = pair_diffs.times(weights)
        penalty = (
            _LASSO * weights.sum()
            + (_RIDGE * weights @ weights + pairing_scale * logit_gaps @ logit_gaps) / 2
        )
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty

    weights, bias = np.zeros(num_features), float(
        np.log(labels.mean() / (1 - labels.mean()))
    )
    for _ in range(_MAX_STEPS):
        probs = sigmoid(features.times(weights) + bias)
        pairing_grad = pairing_scale * pair_diffs.transposed_times(
            pair_diffs.times(weights), num_features
        )
        weight_grad = (
            features.transposed_times(probs - labels, num_features)
            + pairing_grad
            + _RIDGE * weights
            + _LASSO
        )
        candidates = np.flatnonzero((weights == 0) & (weight_grad < 0))
        active = np.union1d(
            np.flatnonzero(weights),
            candidates[np.argsort(weight_grad[candidates])[:_MAX_ENTERING_FEATURES]],
        )
        gradient = np.r_[weight_grad[active], (probs - labels).sum()]
        if np.abs(gradient).max() < _TOLERANCE:
            return weights, bias

        design = np.c_[features.dense(active), np.ones(features.count)]
        active_diffs = pair_diffs.dense(active)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None])
        hessian[
            :-1, :-1
        ] += pairing_scale * active_diffs.T @ active_diffs + _RIDGE * np.eye(
            len(active)
        )
        step = _bounded_step(hessian, gradient, np.r_[-weights[active], -np.inf])

        current_loss = objective(weights, bias)
        new_weights = weights.copy()
        while True:
            new_weights[active] = np.maximum(weights[active] + step[:-1], 0)
            if objective(new_weights, bias + step[-1]) <= current_loss:
                break
            step /= 2
        weights, bias = new_weights, bias + step[-1]
    raise RuntimeError(f"The classifier did not converge in {_MAX_STEPS} steps")


def _bounded_step(
    hessian: np.ndarray, gradient: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Return a step towards the minimum of the quadratic model, fixing each coordinate that reaches its lower bound."""
    step = np.zeros(len(gradient))
    free_idx = np.arange(len(gradient))
    while True:
        direction = np.linalg.solve(
            hessian[np.ix_(free_idx, free_idx)], -(gradient + hessian @ step)[free_idx]
        )
        max_step_sizes = np.divide(
            (lower_bounds - step)[free_idx],
            direction,
            out=np.full(len(free_idx), np.inf),
            where=direction < 0,
        )
        step[free_idx] += min(max_step_sizes.min(), 1.0) * direction
        if max_step_sizes.min() >= 1:
            return step
        blocking_idx = free_idx[max_step_sizes.argmin()]
        step[blocking_idx], free_idx = (
            lower_bounds[blocking_idx],
            free_idx[free_idx != blocking_idx],
        )
