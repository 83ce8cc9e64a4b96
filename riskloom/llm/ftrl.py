"""Multinomial logistic regression by follow-the-regularised-leader (McMahan et al., 2013)."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

TEMPERATURE_GRID = np.geomspace(0.02, 20, 121)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-coordinate learning rates and elastic-net regularisation.

    The learning rate is ``alpha / (beta + sqrt(n))``. The state has shape (features, 2, classes)
    and holds the adjusted gradient sums z and the squared gradient sums n.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the model weights from ``state``. They are exactly zero where ``|z| <= l1``."""
        z, n = state[:, 0], state[:, 1]
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, examples: Iterable[tuple[np.ndarray, np.ndarray, int]]
    ) -> None:
        """Update ``state`` in place for each (distinct feature indices, values, label) example."""
        for features, values, label in examples:
            active_state = state[features]
            weights = self.weights(active_state)
            error = np.exp(log_softmax(values @ weights))
            error[label] -= 1
            gradient = np.outer(values, error)
            n = active_state[:, 1]
            sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha
            active_state[:, 0] += gradient - sigma * weights
            n += gradient**2
            state[features] = active_state


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log-loss on held-out rows, or 1 if there are none.

    Add-one label smoothing keeps the temperature from collapsing to zero when every row is
    classified correctly.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    targets = (n_rows * np.eye(n_classes)[labels] + 1) / (n_rows + n_classes)
    return float(
        min(TEMPERATURE_GRID, key=lambda t: -(targets * log_softmax(logits / t)).sum())
    )
