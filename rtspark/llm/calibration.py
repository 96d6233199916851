"""Weighted logistic regression for small summaries on the driver."""

from __future__ import annotations

import numpy as np


def fit_logistic(x: np.ndarray, positive: np.ndarray, total: np.ndarray, penalty: float = 1e-2) -> tuple[float, ...]:
    """Intercept and slopes of log odds, where row i stands for ``total[i]`` observations, of
    which ``positive[i]`` are positive. With one class only, the intercept alone is used."""
    n, hits = total.sum(), positive.sum()
    start = np.log((hits + 0.5) / (n - hits + 0.5))
    weights = np.zeros(x.shape[1] + 1)
    weights[0] = start
    if not 0 < hits < n:
        return tuple(map(float, weights))
    mean = np.average(x, 0, total)
    spread = np.sqrt(np.average((x - mean) ** 2, 0, total))
    spread[spread == 0] = 1.0
    rows = np.column_stack([np.ones(len(x)), (x - mean) / spread])

    def loss(weights: np.ndarray) -> float:
        odds = rows @ weights
        return total @ np.logaddexp(0, odds) - positive @ odds + penalty / 2 * weights[1:] @ weights[1:]

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        gradient = rows.T @ (positive - total * p) - penalty * np.r_[0, weights[1:]]
        hessian = (rows * (total * p * (1 - p))[:, None]).T @ rows + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        # Shorter steps where the full one would overshoot.
        while np.abs(step).max() > 1e-8 and not loss(weights + step) <= loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    slopes = weights[1:] / spread
    return (float(weights[0] - slopes @ mean), *map(float, slopes))
