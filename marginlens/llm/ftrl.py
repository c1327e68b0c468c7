"""FTRL-proximal logistic regression (McMahan et al., "Ad Click Prediction", 2013)."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class FtrlSettings:
    """Hyperparameters. The per-coordinate learning rate is `alpha / (beta + sqrt(sum(grad^2)))`."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01


class Ftrl:
    """Online learner whose weights are exactly zero while their accumulator `|z|` is <= `l1`."""

    def __init__(self, size: int, settings: FtrlSettings):
        self._settings = settings
        self._pull = np.zeros(size)
        self._squared_gradients = np.zeros(size)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        settings, z = self._settings, self._pull[indices]
        learning_rate = settings.alpha / (
            settings.beta + np.sqrt(self._squared_gradients[indices])
        )
        return (z.clip(-settings.l1, settings.l1) - z) / (
            1 / learning_rate + settings.l2
        )

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model on one sparse example with `values` at distinct feature `indices`."""
        weights = self.weights(indices)
        probability = (1 + math.tanh(weights @ values / 2)) / 2
        gradient = (probability - label) * values
        old_sum_sq = self._squared_gradients[indices]
        new_sum_sq = old_sum_sq + gradient**2
        sigma = (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self._settings.alpha
        self._pull[indices] += gradient - sigma * weights
        self._squared_gradients[indices] = new_sum_sq
