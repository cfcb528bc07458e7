"""Ridge-regularised logistic regression on a small sparse matrix."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 40
_SOLVER_STEPS = 60
_TOLERANCE = 1e-3


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def only(self, mask: np.ndarray) -> "Sparse":
        """Return a matrix that keeps the entries selected by `mask` and is zero elsewhere."""
        return Sparse(
            self.rows[mask], self.columns[mask], self.values[mask], self.shape
        )

    def with_column(self, column: np.ndarray) -> "Sparse":
        """Return a copy of the matrix with `column` appended."""
        num_rows, num_columns = self.shape
        new_entries = np.arange(num_rows), np.full(num_rows, num_columns), column
        return Sparse(
            *map(np.concatenate, zip(self, new_entries)), (num_rows, num_columns + 1)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _newton_step(
    features: Sparse, curvature: np.ndarray, ridge: float, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, preconditioned with the Hessian's diagonal."""
    transposed = features.transposed()
    diagonal = transposed._replace(values=features.values**2).times(curvature) + ridge
    step = np.zeros_like(gradient)
    residual = -gradient
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(_SOLVER_STEPS):
        hessian_product = (
            transposed.times(curvature * features.times(direction)) + ridge * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_error = error
        error = residual @ (residual / diagonal)
        if error < 0.01 * initial_error:
            break
        direction = residual / diagonal + error / previous_error * direction
    return step


def fit(features: Sparse, labels: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights that minimise the total log loss plus `ridge` / 2 * ||w||^2. All-zero rows do not affect the fit."""

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + ridge / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features.times(weights))
        gradient = features.transposed().times(probs - labels) + ridge * weights
        if np.abs(gradient).max() < _TOLERANCE:
            break
        step = _newton_step(features, probs * (1 - probs), ridge, gradient)
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
    return weights
