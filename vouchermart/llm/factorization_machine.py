"""A second-order factorization machine for binary classification (Rendle, 2010)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """Concatenated non-zero features for a batch of rows. Each row must have at least one."""

    slots: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> SparseRows:
        """Build a batch from per-row pairs of feature indices and values."""
        slots, values = zip(*rows)
        return cls(
            np.concatenate(slots),
            np.concatenate(values),
            np.array(list(map(len, slots))),
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum per-feature ``terms`` by row along the last axis."""
        return np.add.reduceat(terms, np.cumsum(self.lengths) - self.lengths, axis=-1)


class FactorizationMachine(NamedTuple):
    """A model with linear weights in ``weights[0]`` and latent factors in ``weights[1:]``.

    The interaction weight of two features is the dot product of their factors. A constant feature
    of 1 serves as the bias.
    """

    weights: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rank: int) -> FactorizationMachine:
        """Initialize with zero linear weights and small random factors from a fixed seed."""
        weights = np.random.default_rng(0).normal(0, 0.01, (rank + 1, num_features))
        weights[0] = 0
        return cls(weights)

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        return self._forward(rows)[0]

    def step(
        self, rows: SparseRows, labels: np.ndarray, lr: float, weight_decay: float
    ) -> FactorizationMachine:
        """Take one gradient descent step on the mean log loss, clipping the gradient norm to 1."""
        probabilities, terms, sums = self._forward(rows)
        partials = np.repeat(sums, rows.lengths, axis=1) - terms
        partials[0] = 1
        partials *= (
            np.repeat((probabilities - labels) / len(labels), rows.lengths)
            * rows.values
        )
        num_features = self.weights.shape[1]
        gradient = np.stack(
            [np.bincount(rows.slots, partial, num_features) for partial in partials]
        )
        norm = max(1.0, np.sqrt(np.square(gradient).sum()))
        return FactorizationMachine(
            self.weights * (1 - lr * weight_decay) - lr / norm * gradient
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.weights.take(rows.slots, axis=1) * rows.values
        sums = rows.sums(terms)
        # Sum of pairwise products = (square of the sum - sum of squares) / 2.
        interactions = (np.square(sums[1:]) - rows.sums(np.square(terms[1:]))).sum(
            axis=0
        ) / 2
        return (1 + np.tanh((sums[0] + interactions) / 2)) / 2, terms, sums
