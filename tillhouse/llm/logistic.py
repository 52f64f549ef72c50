"""Logistic regression on a few features, for calibrating scores on a bounded sample."""

import numpy as np

_NEWTON_STEPS = 100


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    prior_strength: float,
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior using Newton's method. Row ``i`` represents ``counts[i]`` examples.

    Returns the prior if there are no examples. Weights stay finite even on linearly separable data.
    """
    weights = np.array(prior, float)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (counts * (labels - probs)) - prior_strength * (
            weights - prior
        )
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + prior_strength * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
