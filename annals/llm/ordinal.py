"""Sparse cumulative-link (proportional odds) regression on binary features.

One weight vector gives each row a latent score, and ordered thresholds map scores to grades:
``P(grade > g) = sigmoid(score - thresholds[g])``.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_FEATURES_PER_PASS = 48
_MIN_SIGNIFICANCE = 3.5
_MIN_ROWS_PER_FEATURE = 3
_THRESHOLD_PENALTY = 1e-3


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: sorted selected ``features``, their ``weights``, ascending ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, rows: np.ndarray, features: np.ndarray, n_rows: int) -> np.ndarray:
        """Return ``P(grade > g)`` for each row and threshold, given (row, feature) pairs."""
        in_model = np.isin(features, self.features)
        weights = self.weights[np.searchsorted(self.features, features[in_model])]
        return _sigmoid(
            np.bincount(rows[in_model], weights, n_rows)[:, None] - self.thresholds
        )


def fit_ordinal(
    rows: np.ndarray,
    features: np.ndarray,
    grades: np.ndarray,
    n_grades: int,
    penalty: float = 0.05,
) -> OrdinalModel:
    """Maximise the L2-penalised likelihood of the grades, given (row, feature) pairs.

    Features are selected in passes, ranked by their correlation with the current residuals
    (Perkins, Lacker and Theiler, "Grafting"). This keeps long texts from accumulating noise from
    thousands of uninformative words. Selection stops when no significant feature remains. With no
    training rows, the thresholds stay evenly spaced around 0.
    """
    feature_ids, support = np.unique(features, return_counts=True)
    columns = np.searchsorted(feature_ids, features)
    weights = np.zeros(len(feature_ids))
    selected = np.zeros(len(feature_ids), bool)
    steps = np.append(1 - n_grades / 2, np.zeros(n_grades - 2))
    while len(grades):
        is_active = selected[columns]
        active_columns = (np.cumsum(selected) - 1)[columns[is_active]]
        loss_fn = _Loss(rows[is_active], active_columns, grades, n_grades, penalty)
        params = _minimise(loss_fn, np.concatenate((steps, weights[selected])))
        steps, weights[selected] = np.split(params, [n_grades - 1])
        _, residuals, _ = loss_fn.terms(params)
        grad = np.bincount(columns, residuals[rows], len(feature_ids))
        sum_squares = np.bincount(columns, np.square(residuals)[rows], len(feature_ids))
        significance = np.abs(grad) / np.sqrt(
            (sum_squares + 3 * support * residuals.var()) / 4 + 1e-2
        )
        significance[selected | (support < _MIN_ROWS_PER_FEATURE)] = 0
        top_columns = np.argsort(-significance, kind="stable")[:_FEATURES_PER_PASS]
        top_columns = top_columns[significance[top_columns] >= _MIN_SIGNIFICANCE]
        if not len(top_columns):
            break
        selected[top_columns] = True
    return OrdinalModel(
        feature_ids[selected], weights[selected], _steps_to_thresholds(steps)
    )


@dataclass(frozen=True)
class _Loss:
    """The penalised negative log likelihood as a function of threshold steps and weights."""

    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray
    n_grades: int
    penalty: float

    def terms(self, params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the unpenalised loss and its gradients with respect to scores and thresholds."""
        steps, weights = np.split(params, [self.n_grades - 1])
        scores = np.bincount(self.rows, weights[self.columns], len(self.grades))
        cutpoints = np.concatenate(([-np.inf], _steps_to_thresholds(steps), [np.inf]))
        cdf_lower, cdf_upper = (
            _sigmoid(cutpoints[self.grades + side] - scores) for side in (0, 1)
        )
        likelihood = np.maximum(cdf_upper - cdf_lower, 1e-300)
        lower = cdf_lower * (1 - cdf_lower) / likelihood
        upper = cdf_upper * (1 - cdf_upper) / likelihood
        threshold_grad = (
            np.bincount(self.grades, lower, self.n_grades)[1:]
            - np.bincount(self.grades, upper, self.n_grades)[:-1]
        )
        return -np.log(likelihood).sum(), upper - lower, threshold_grad

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        steps, weights = np.split(params, [self.n_grades - 1])
        loss, score_grad, threshold_grad = self.terms(params)
        step_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, _sigmoid(steps[1:])
        )
        weight_grad = np.bincount(self.columns, score_grad[self.rows], len(weights))
        penalty_grad = np.concatenate(
            (_THRESHOLD_PENALTY * steps, self.penalty * weights)
        )
        return (
            loss + penalty_grad @ params / 2,
            np.concatenate((step_grad, weight_grad)) + penalty_grad,
        )


def _steps_to_thresholds(steps: np.ndarray) -> np.ndarray:
    """Convert unconstrained steps to strictly increasing thresholds using softplus increments."""
    return np.cumsum(np.append(steps[0], np.logaddexp(0, steps[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 150,
) -> np.ndarray:
    """Minimise ``loss_fn`` using L-BFGS with a backtracking line search."""
    loss, grad = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(1.0, np.linalg.norm(grad))
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        for _ in range(30):
            next_loss, next_grad = loss_fn(params + direction)
            if next_loss <= loss + 1e-4 * (grad @ direction):
                break
            direction = direction / 2
        if loss - next_loss <= 1e-7 * max(loss, 1.0):
            break
        if direction @ (next_grad - grad) > 0:
            history.append((direction, next_grad - grad))
        params = params + direction
        loss = next_loss
        grad = next_grad
    return params
