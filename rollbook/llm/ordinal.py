"""Maximum likelihood for the cumulative-link model ``P(level >= j) = sigmoid(w.x - threshold_j)``.

See McCullagh, "Regression models for ordinal data" (1980). With two levels, the model reduces to
logistic regression.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from rollbook.llm.tokens import SparseVectors

_STEPS = 200
_REMEMBERED_STEPS = 10
_TOLERANCE = 1e-7


def sigmoid(values: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product on one thread. ``@`` starts threads, which is slow under CPU load."""
    return np.einsum("i,i", left, right)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` returns the loss and gradient."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_REMEMBERED_STEPS
    )
    loss, gradient = objective(params)
    for _ in range(_STEPS):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        if history:
            _, grad_diff, curvature = history[-1]
            direction *= curvature / _dot(grad_diff, grad_diff)
        for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
            direction += (alpha - _dot(grad_diff, direction) / curvature) * step
        while (trial := objective(params + direction))[0] > loss + 1e-4 * _dot(
            gradient, direction
        ):
            direction /= 2
        params = params + direction
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        if (
            improvement <= _TOLERANCE * loss
            or (curvature := _dot(direction, grad_diff)) <= 0
        ):
            break
        history.append((direction, grad_diff, curvature))
        loss, gradient = trial
    return params


def fit_cumulative_link(
    features: SparseVectors,
    levels: np.ndarray,
    counts: np.ndarray,
    num_features: int,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``num_features`` shared weights and the increasing thresholds for levels 1 and up.

    Row ``i`` represents ``counts[i]`` examples of ``levels[i]``. Every level from 0 to the highest
    must occur. The loss is the mean negative log-likelihood plus ``ridge * |w|**2 / 2``.
    """
    sample_weights = counts / counts.sum()
    row_sizes = features.sizes()
    keys = features.keys.astype(np.intp)
    level_cdf = np.cumsum(np.bincount(levels, sample_weights))[:-1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        thresholds = np.concatenate(([-np.inf], params[num_features:], [np.inf]))
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        scores = features.totals(features.values * weights[keys])
        logit_below = thresholds[levels] - scores
        logit_above = scores - thresholds[levels + 1]
        gap_factor = -np.expm1(logit_below + logit_above)
        losses = (
            np.logaddexp(0, logit_below)
            + np.logaddexp(0, logit_above)
            - np.log(gap_factor)
        )
        grad_lower, grad_upper = (
            sample_weights * (sigmoid(x) + 1 / gap_factor - 1)
            for x in (logit_below, logit_above)
        )
        grad_weights = np.bincount(
            keys,
            features.values * np.repeat(grad_upper - grad_lower, row_sizes),
            num_features,
        )
        grad_thresholds = (
            np.bincount(levels, grad_lower)[1:] - np.bincount(levels, grad_upper)[:-1]
        )
        loss = _dot(sample_weights, losses) + ridge * _dot(weights, weights) / 2
        return loss, np.concatenate((grad_weights + ridge * weights, grad_thresholds))

    params = _minimise(
        objective,
        np.concatenate((np.zeros(num_features), np.log(level_cdf / (1 - level_cdf)))),
    )
    return params[:num_features], params[num_features:]
