"""A small logistic regression for samples that fit on one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Logistic:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class 1."""
        return np.clip((x - self.mean) / self.scale, -20, 20) @ self.weights + self.bias


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> Logistic:
    """Newton's method with a ridge penalty on standardised features. With one class
    or no rows the model gives that class's smoothed share."""
    x = np.asarray(x, float)
    prior = (np.sum(y) + 0.5) / (len(y) + 1)
    mean = x.mean(0) if len(y) else np.zeros(x.shape[1])
    scale = x.std(0) if len(y) else np.ones(x.shape[1])
    scale = np.where(scale > 1e-9, scale, 1.0)
    model = Logistic(mean, scale, np.zeros(x.shape[1]), float(np.log(prior / (1 - prior))))
    if len(np.unique(y)) < 2:
        return model
    z = np.column_stack([np.clip((x - mean) / scale, -20, 20), np.ones(len(y))])
    ridge = np.diag([penalty] * x.shape[1] + [1e-6])
    w = np.append(model.weights, model.bias)
    for _ in range(steps):
        p = sigmoid(z @ w)
        w = w + np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + ridge, z.T @ (y - p) - ridge @ w)
    return Logistic(mean, scale, w[:-1], float(w[-1]))
