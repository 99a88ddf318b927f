"""Cumulative-link (proportional odds) regression on sparse features, following McCullagh (1980).

A single weight vector gives each example a latent score, and ordered thresholds divide the scores into levels:
P(level > k) = sigmoid(score - threshold[k]).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


def fit_ordinal(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    n_features: int,
    levels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by maximum likelihood, with an L2 `penalty` on the weights.

    The first three arrays are the design matrix in COO format. `levels` holds each example's zero-based level;
    there must be at least two levels, and each must occur.
    """
    n_thresholds = int(levels.max())

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (thresholds, step_derivatives) = parameters[
            :n_features
        ], _ordered_thresholds(parameters[n_features:])
        scores = np.bincount(row_indices, values * weights[col_indices], len(levels))
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = cutpoints[levels] - scores
        upper = cutpoints[levels + 1] - scores
        # Negative log of sigmoid(upper) - sigmoid(lower), factored to avoid underflow in either tail.
        nll = (
            np.logaddexp(0, lower)
            + np.logaddexp(0, -upper)
            - np.log(-np.expm1(lower - upper))
        )
        width_term = 1 / np.expm1(upper - lower)
        grad_lower = _sigmoid(lower) + width_term
        grad_upper = -_sigmoid(-upper) - width_term
        grad_weights = penalty * weights - np.bincount(
            col_indices, values * (grad_lower + grad_upper)[row_indices], n_features
        )
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] + np.bincount(levels, grad_upper)[:-1]
        )
        grad_steps = np.cumsum(grad_thresholds[::-1])[::-1] * step_derivatives
        return nll.sum() + penalty / 2 * _dot(weights, weights), np.concatenate(
            [grad_weights, grad_steps]
        )

    with np.errstate(all="ignore"):
        solution = _minimise(loss_and_gradient, np.zeros(n_features + n_thresholds))
    return solution[:n_features], _ordered_thresholds(solution[n_features:])[0]


def _ordered_thresholds(unconstrained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert the first threshold and log step sizes to increasing thresholds, and return each step's derivative too."""
    steps = np.exp(unconstrained[1:])
    return np.cumsum([unconstrained[0], *steps]), np.array([1.0, *steps])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading overhead far outweighs its benefit on a busy Spark node."""
    return float((left * right).sum())


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], parameters: np.ndarray
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with a backtracking line search, which also shrinks steps that overflow."""
    loss, gradient = objective(parameters)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        next_loss, next_gradient = objective(parameters + step)
        while (
            not next_loss <= loss + 1e-4 * _dot(gradient, step)
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
            next_loss, next_gradient = objective(parameters + step)
        if not loss - next_loss > _TOLERANCE * loss:
            break
        if _dot(step, next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        parameters = parameters + step
        loss = next_loss
        gradient = next_gradient
    return parameters


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(_dot(gradient, gradient) ** 0.5, 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff))
    return direction
