"""A small weighted logistic regression for tables of bounded size."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1.0,
        steps: int = 50) -> np.ndarray:
    """Coefficients, the intercept last, by Newton steps with an L2 penalty on all but the intercept.

    ``y`` may hold probabilities. No rows, or one class only, still give finite coefficients.
    """
    design = np.column_stack([x, np.ones(len(x))])
    weight = np.ones(len(x)) if weight is None else weight
    penalty = np.diag([ridge] * x.shape[1] + [1e-3])
    beta = np.zeros(design.shape[1])
    for _ in range(steps):
        p = predict(beta, x)
        slope = design.T @ (weight * (y - p)) - penalty @ beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + penalty
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def predict(beta: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -35, 35)))
