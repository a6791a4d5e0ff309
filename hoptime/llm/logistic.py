"""Logistic regression on a sample or histogram of bounded size."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 50


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    counts: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept with Newton's method, using `counts` as sample weights.

    The `ridge` penalty also applies to the intercept, so single-class or empty input still converges.
    """
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (design @ candidate))
        return np.sum(counts * log_losses) + ridge * candidate @ candidate / 2

    for _ in range(_MAX_STEPS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (counts * (probs - labels)) + ridge * weights
        hessian = (design.T * (counts * probs * (1 - probs))) @ design
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])
