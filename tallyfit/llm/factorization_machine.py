"""A second-order factorization machine (Rendle, 2010) for binary classification."""

from typing import NamedTuple

import numpy as np

from tallyfit.llm.logistic import sigmoid

N_STEPS = 600
BATCH_ROWS = 256
LINEAR_LEARNING_RATE = 0.05
FACTOR_LEARNING_RATE = 0.01
FACTOR_L1_PENALTY = 0.1


class FactorizationMachine(NamedTuple):
    """Models log odds as a bias, a linear term and pairwise interactions weighted by dot products of latent factors."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of each row. All pairwise interactions cost about one product with the factor matrix."""
        pairwise = np.square(features @ self.factors).sum(axis=1) - np.square(
            features
        ) @ np.square(self.factors).sum(1)
        return self.bias + features @ self.weights + pairwise / 2

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        scales: np.ndarray,
        n_factors: int,
        positive_weight: float = 1.0,
    ) -> "FactorizationMachine":
        """Minimise the logistic loss with mini-batch Adam. With no factors, this reduces to a linear model.

        ``scales`` are the standard deviations of a Gaussian prior on the weights. A group lasso penalty on each
        feature's factors, which decays with the row count, keeps only the interactions that the labels support.
        """
        rng, (n_rows, n_features) = np.random.default_rng(0), features.shape
        initial = (
            np.zeros(1),
            np.zeros(n_features),
            rng.normal(0, 0.02, (n_features, n_factors)),
        )
        model = cls(*map(np.float32, initial))
        rates = (
            LINEAR_LEARNING_RATE,
            LINEAR_LEARNING_RATE * scales,
            FACTOR_LEARNING_RATE,
        )
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        weights = np.where(labels, positive_weight, 1.0)
        for step, batch in enumerate(
            rng.choice(n_rows, (N_STEPS, BATCH_ROWS), p=weights / weights.sum()),
            start=1,
        ):
            grad_bias, grad_weights, grad_factors = model._gradients(
                features[batch].astype(np.float32), labels[batch]
            )
            grad_weights += model.weights / (n_rows * np.square(scales))
            factor_norms = np.linalg.norm(model.factors, axis=1, keepdims=True)
            grad_factors += (
                FACTOR_L1_PENALTY / n_rows**0.5 * model.factors / (factor_norms + 0.02)
            )
            rate_scale = (
                (1 - step / N_STEPS) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            )
            for param, gradient, first_moment, second_moment, rate in zip(
                model,
                (grad_bias, grad_weights, grad_factors),
                first_moments,
                second_moments,
                rates,
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (np.square(gradient) - second_moment)
                param -= (
                    rate * rate_scale * first_moment / (np.sqrt(second_moment) + 1e-6)
                )
        return model

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        errors = (sigmoid(self.margins(features)) - labels).astype(np.float32) / len(
            labels
        )
        grad_factors = features.T @ (errors[:, None] * (features @ self.factors))
        grad_factors -= self.factors * (errors @ np.square(features))[:, None]
        return errors.sum(keepdims=True), errors @ features, grad_factors
