"""Fit small models, with a few dozen weights, to a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

# Maps weights to (loss, gradient).
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_MAX_ITERATIONS = 150
_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_map_weights(
    objective: Objective, prior: np.ndarray, precision: np.ndarray | float
) -> np.ndarray:
    """Minimise a negative log-likelihood plus a Gaussian penalty centred on `prior`, using L-BFGS."""

    def compute_penalised_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = objective(weights)
        deviation = weights - prior
        return (
            loss + precision * deviation @ deviation / 2,
            gradient + precision * deviation,
        )

    weights = prior.astype(float)
    loss, gradient = compute_penalised_loss(weights)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while -gradient @ step > _TOLERANCE * (1 + abs(loss)):
            new_loss, new_gradient = compute_penalised_loss(weights + step)
            if new_loss <= loss + 1e-4 * gradient @ step:
                break
            step = step / 2
        else:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        weights, loss, gradient = weights + step, new_loss, new_gradient
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history` (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    gradient = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        gradient = gradient + step * (alpha - grad_diff @ gradient / (step @ grad_diff))
    return gradient
