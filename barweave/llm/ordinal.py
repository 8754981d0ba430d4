"""Cumulative-link ordinal regression (McCullagh, "Regression models for ordinal data", 1980).

A single weight vector scores each example, and ordered thresholds map the score to a grade:
``P(grade > g) = sigmoid(score - thresholds[g])``.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Newton's method converges quadratically near the optimum, so it is run until rounding error dominates.
_MAX_ITERATIONS = 500
_LOSS_TOLERANCE = 1e-10
_MIN_STEP_SIZE = 1e-12

# Each Newton step's linear solve stops once the squared residual falls to this fraction of its initial value.
_RELATIVE_RESIDUAL_TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``width`` columns."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def exceedance(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade > g)`` for each score and g = 0, 1, and so on. Each row sums to the expected grade."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an L2 term of ``penalty / 2`` times the squared weights.

    Grades start at 0. A grade with no examples gets zero probability through an infinite or repeated threshold.
    """
    observed_grades, level = np.unique(grades, return_inverse=True)
    parameters = np.append(
        np.zeros(features.width), np.arange(len(observed_grades) - 1)
    )
    if len(observed_grades) > 1:
        parameters = _minimize(
            lambda params: _Loss(features, level, penalty, params), parameters
        )
    weights, thresholds = np.split(parameters, [features.width])
    threshold_indices = np.searchsorted(
        observed_grades if len(observed_grades) else [0],
        np.arange(max(grades.max(initial=0), 1)),
        "right",
    )
    return weights, np.concatenate([[-np.inf], thresholds, [np.inf]])[threshold_indices]


class _Loss:
    """The penalized negative log-likelihood and its derivatives at ``params`` (weights followed by thresholds).

    Each example has two margins: its lower threshold minus its score, and its score minus its upper threshold.
    The value is NaN if the thresholds are out of order.
    """

    def __init__(
        self,
        features: SparseRows,
        level: np.ndarray,
        penalty: float,
        params: np.ndarray,
    ):
        self._features, self._level = features, level
        self._penalties = penalty * (np.arange(len(params)) < features.width)
        margins = self._margins(params, np.inf)
        gap = -margins.sum(axis=0)
        self.value = (
            np.logaddexp(0, margins).sum()
            - np.log(-np.expm1(-gap)).sum()
            + self._penalties @ params**2 / 2
        )
        tail_probs = _sigmoid(margins)
        gap_term = 1 / np.expm1(gap)
        self.gradient = (
            self._by_parameter(tail_probs + gap_term) + self._penalties * params
        )
        self._own_curvature = tail_probs * _sigmoid(-margins)
        self._joint_curvature = gap_term * (1 + gap_term)

    def curved(self, direction: np.ndarray) -> np.ndarray:
        """Return the Hessian-vector product with ``direction``."""
        margin_deltas = self._margins(direction, 0.0)
        margin_hvp = (
            self._own_curvature * margin_deltas
            + self._joint_curvature * margin_deltas.sum(axis=0)
        )
        return self._by_parameter(margin_hvp) + self._penalties * direction

    def diagonal(self) -> np.ndarray:
        """Return the diagonal of the Hessian."""
        rows, columns, values, width = self._features
        weight_diagonal = np.bincount(
            columns, values**2 * self._own_curvature.sum(axis=0)[rows], width
        )
        return (
            np.append(
                weight_diagonal,
                self._by_cut(*self._own_curvature + self._joint_curvature),
            )
            + self._penalties
        )

    def _margins(self, params: np.ndarray, outer_threshold: float) -> np.ndarray:
        rows, columns, values, width = self._features
        scores = np.bincount(rows, values * params[columns], len(self._level))
        thresholds = np.concatenate(
            [[-outer_threshold], params[width:], [outer_threshold]]
        )
        return np.stack(
            [thresholds[self._level] - scores, scores - thresholds[self._level + 1]]
        )

    def _by_parameter(self, margin_gradients: np.ndarray) -> np.ndarray:
        (rows, columns, values, width), (lower, upper) = (
            self._features,
            margin_gradients,
        )
        return np.append(
            np.bincount(columns, values * (upper - lower)[rows], width),
            self._by_cut(lower, -upper),
        )

    def _by_cut(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self._level, lower)[1:] + np.bincount(self._level, upper)[:-1]
        )


def _minimize(loss_fn: Callable[[np.ndarray], _Loss], params: np.ndarray) -> np.ndarray:
    """Minimize the loss using Newton's method with a backtracking line search."""
    with np.errstate(all="ignore"):
        loss = loss_fn(params)
        for _ in range(_MAX_ITERATIONS):
            direction, step = _newton_direction(loss), 1.0
            if not (expected_decrease := -loss.gradient @ direction) > _LOSS_TOLERANCE:
                return params
            while (
                not (trial_loss := loss_fn(params + step * direction)).value
                < loss.value - 1e-4 * step * expected_decrease
            ):
                if (step := step / 2) < _MIN_STEP_SIZE:
                    return params
            params, loss = params + step * direction, trial_loss
    raise RuntimeError(
        f"The ordinal regression did not converge in {_MAX_ITERATIONS} steps"
    )


def _newton_direction(loss: _Loss) -> np.ndarray:
    """Solve for the Newton direction by Jacobi-preconditioned conjugate gradients, to avoid forming the Hessian."""
    diagonal = loss.diagonal()
    residual = -loss.gradient
    solution = np.zeros(len(loss.gradient))
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in solution:
        if sq_norm <= _RELATIVE_RESIDUAL_TOLERANCE * initial_sq_norm:
            break
        hessian_product = loss.curved(direction)
        step = sq_norm / (direction @ hessian_product)
        solution = solution + step * direction
        residual = residual - step * hessian_product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
