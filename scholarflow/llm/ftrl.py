"""Multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013), using sparse weights and state.

Each key packs the label into the high bits and the feature index into the low bits. Only entries updated by a training
row are stored, so memory scales with the training data rather than with the number of labels times features.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS


class SparseVectors(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    n_rows: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


class FtrlState(NamedTuple):
    """The accumulated gradients ``z`` and squared gradients ``n``, aligned with the sorted ``keys``."""

    keys: np.ndarray = np.empty(0, np.int64)
    z: np.ndarray = np.empty(0, np.float32)
    n: np.ndarray = np.empty(0, np.float32)


@dataclass(frozen=True, kw_only=True)
class FtrlParams:
    """Hyperparameters for the learning rate ``alpha / (beta + sqrt(n))`` and elastic-net penalties ``l1`` and ``l2``.

    Each row updates its true label and the ``rivals`` most probable negative labels; the rest have the smallest
    gradients and are skipped. ``max_weights`` caps the model size: if ``l1`` leaves more nonzero weights, those with
    the least evidence are pruned too.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.005
    l2: float = 0.01
    rivals: int = 4
    max_weights: int = 1 << 22

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


class FtrlLearner:
    """An online learner that trains on successive mini-batches, starting from a copy of ``state``."""

    def __init__(self, settings: FtrlParams, n_labels: int, state: FtrlState):
        self._settings = settings
        self._n_labels = n_labels
        self._keys, self._z, self._n = (values.copy() for values in state)
        self._weights = settings.weights(state.z, state.n)

    @property
    def state(self) -> FtrlState:
        return FtrlState(self._keys, self._z, self._n)

    def learn(self, vectors: SparseVectors, labels: np.ndarray) -> None:
        keys, gradient = self._gradient(vectors, labels)
        indices = self._places_for(keys)
        updated_n = self._n[indices] + gradient * gradient
        sigma = (np.sqrt(updated_n) - np.sqrt(self._n[indices])) / self._settings.alpha
        self._z[indices] += gradient - sigma * self._weights[indices]
        self._n[indices] = updated_n
        self._weights[indices] = self._settings.weights(
            self._z[indices], self._n[indices]
        )
        if len(self._keys) > 2 * self._settings.max_weights:
            top_indices = np.sort(
                np.argsort(-np.abs(self._z), kind="stable")[
                    : self._settings.max_weights
                ]
            )
            self._keys, self._z, self._n, self._weights = (
                values[top_indices] for values in (*self.state, self._weights)
            )

    def _gradient(
        self, vectors: SparseVectors, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        errors = softmax(logits(vectors, self._keys, self._weights, self._n_labels))
        errors[np.arange(len(labels)), labels] -= 1
        # The true label always has the largest absolute error, since it equals the sum of all the others.
        top_labels = np.argsort(-np.abs(errors), axis=1, kind="stable")[
            :, : 1 + self._settings.rivals
        ]
        keys, inverse = np.unique(
            top_labels[vectors.rows].T << FEATURE_BITS | vectors.features,
            return_inverse=True,
        )
        terms = (
            np.take_along_axis(errors, top_labels, axis=1)[vectors.rows].T
            * vectors.values
        )
        return keys, np.bincount(inverse.ravel(), terms.ravel())

    def _places_for(self, keys: np.ndarray) -> np.ndarray:
        """Return the state indices of the sorted ``keys``, inserting zero entries for any that are missing."""
        indices = np.searchsorted(self._keys, keys)
        is_new = indices == np.searchsorted(self._keys, keys, "right")
        self._z, self._n, self._weights = (
            np.insert(values, indices[is_new], 0)
            for values in (self._z, self._n, self._weights)
        )
        self._keys = np.insert(self._keys, indices[is_new], keys[is_new])
        return indices + np.cumsum(is_new) - is_new


def logits(
    vectors: SparseVectors, keys: np.ndarray, weights: np.ndarray, n_labels: int
) -> np.ndarray:
    """Return one row of per-label scores for each vector. Weights are densified for only one label at a time."""
    scores = np.zeros((vectors.n_rows, n_labels))
    dense_weights = np.zeros(N_FEATURES, weights.dtype)
    for label, (start, stop) in enumerate(
        pairwise(np.searchsorted(keys, np.arange(n_labels + 1) << FEATURE_BITS))
    ):
        features = keys[start:stop] & N_FEATURES - 1
        dense_weights[features] = weights[start:stop]
        scores[:, label] = np.bincount(
            vectors.rows,
            vectors.values * dense_weights[vectors.features],
            vectors.n_rows,
        )
        dense_weights[features] = 0
    return scores


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
