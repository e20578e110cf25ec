"""Utilities for fitting small linear models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Maps weights to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one value per row."""
        return np.bincount(self.columns, self.values * errors[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    objective: Objective, n_weights: int, max_iterations: int = 100
) -> np.ndarray:
    """Return the weights that minimise a smooth convex `objective`, using L-BFGS from zero."""
    weights = np.zeros(n_weights)
    history = deque(maxlen=10)
    loss, gradient = objective(weights)
    for _ in range(max_iterations):
        step = _descent_direction(gradient, history)
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
            if np.abs(step).max() < 1e-12:
                return weights
        grad_delta = trial[1] - gradient
        improvement = loss - trial[0]
        weights, (loss, gradient) = weights + step, trial
        if improvement <= 1e-6 * abs(loss):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return weights


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton step by two-loop recursion over past steps and gradient deltas."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
