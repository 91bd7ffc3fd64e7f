"""Logistic regression trained with FTRL-Proximal.

Implements Algorithm 1 of McMahan et al., "Ad Click Prediction: a View from the Trenches", KDD 2013.
"""

from dataclasses import dataclass

import numpy as np

from bunkhouse.llm.arrays import Lists


def sigmoid(margin: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with the per-coordinate learning rate `alpha / (beta + L2 norm of past gradients)`.

    A weight is exactly zero unless the magnitude of its linear accumulator (`z` in the paper) exceeds `l1`.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 4

    def fit(
        self, examples: Lists, labels: np.ndarray, feature_values: np.ndarray
    ) -> np.ndarray:
        """Fit and return the feature weights. Each example is a list of distinct indices into `feature_values`."""
        z = np.zeros(len(feature_values))
        grad_norms = np.zeros(len(feature_values))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features = examples[index]
                inputs = feature_values[features]
                old_norms = grad_norms[features]
                weights = self._weights(z[features], old_norms)
                gradients = (sigmoid(weights @ inputs) - labels[index]) * inputs
                grad_norms[features] = new_norms = np.hypot(old_norms, gradients)
                z[features] += (
                    gradients - (new_norms - old_norms) / self.alpha * weights
                )
        return self._weights(z, grad_norms)

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = np.copysign(np.maximum(np.abs(z) - self.l1, 0), -z)
        return soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)
