"""Sparse multinomial logistic regression with follow-the-regularised-leader (FTRL) and temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 50, 160)


class Example(NamedTuple):
    """A training example: a sparse vector with unique indices in ``features``, and its class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., 2013) with per-coordinate learning rates and elastic-net regularisation.

    A weight stays at exactly zero until the magnitude of its accumulated gradient exceeds ``l1``.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 2

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> np.ndarray:
        """Train online in a deterministic shuffled order and return the feature-by-class weight matrix."""
        # As in the paper, z accumulates adjusted gradients and n accumulates squared gradients.
        z = np.zeros((num_features, num_classes), np.float32)
        n = np.zeros_like(z)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                z_old, n_old = z[features], n[features]
                weights = self._leader(z_old, n_old)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                n[features] = n_new = n_old + gradient**2
                z[features] = (
                    z_old
                    + gradient
                    - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
        return self._leader(z, n)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the regularisation terms."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out logits, or 1 if there are none.

    Targets are smoothed following Platt (1999) to avoid overconfidence when the sample has no errors.
    """
    if not len(labels):
        return 1.0
    smoothing = 2 / (len(labels) + 2)
    targets = (1 - smoothing) * np.eye(logits.shape[1])[
        labels
    ] + smoothing / logits.shape[1]
    losses = [
        -(targets * np.log(softmax(logits / temperature) + 1e-30)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
