"""The sigmoid function and in-memory logistic regression on a matrix of bounded size."""

import numpy as np

MAX_NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    ridge: float,
    counts: np.ndarray | int = 1,
) -> np.ndarray:
    """Fit L2-regularized logistic regression with Newton's method and return the weights.

    The penalty is ``ridge`` / 2 times the squared norm of the weights. ``counts`` gives the number of identical
    observations that each row represents.
    """

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            np.sum(counts * (np.logaddexp(0, logits) - targets * logits))
            + ridge / 2 * candidate @ candidate
        )

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        current_loss = compute_loss(weights)
        gradient = features.T @ (counts * (probs - targets)) + ridge * weights
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
