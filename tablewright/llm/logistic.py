"""Logistic regression on a small sparse sample."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit weights to a sparse feature matrix in COO format, with an L2 penalty per column."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.bincount(rows, values * weights[columns], len(labels))
        errors = sigmoid(log_odds) - labels
        loss = (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalties @ weights**2 / 2
        return (
            loss,
            np.bincount(columns, values * errors[rows], len(weights))
            + penalties * weights,
        )

    return _minimize_lbfgs(loss_and_gradient, np.zeros(len(penalties)))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(x)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(1, np.linalg.norm(gradient))
        for step, grad_diff in history:
            direction += step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )

        while (trial := objective(x - direction))[0] > loss - 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if loss - trial[0] <= 1e-6 * loss:
            break
        history.append((-direction, trial[1] - gradient))
        x, (loss, gradient) = x - direction, trial
    return x
