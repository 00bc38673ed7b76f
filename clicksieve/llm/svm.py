"""Binary linear support vector machines (SVMs) and one-vs-one multiclass voting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np


def train_binary_svm(
    features: np.ndarray,
    is_positive: np.ndarray,
    cost: float = 10.0,
    tolerance: float = 0.01,
    max_epochs: int = 100,
) -> np.ndarray:
    """Train a linear SVM and return weights whose dot product with a feature vector is the positive-class log-odds.

    Minimises hinge loss by dual coordinate descent (Hsieh et al., 2008) with balanced class weights.
    There is no intercept, so a vector orthogonal to all training examples gets a probability of 0.5.
    """
    labels = np.where(is_positive, 1.0, -1.0)
    class_sizes = np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    upper_bounds = cost * len(labels) / (2 * class_sizes)
    squared_norms = np.maximum(np.einsum("ij,ij->i", features, features), 1e-12)
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            gradient = labels[row] * (features[row] @ weights) - 1
            if (
                step := min(
                    max(duals[row] - gradient / squared_norms[row], 0.0),
                    upper_bounds[row],
                )
                - duals[row]
            ):
                duals[row] += step
                weights += np.float32(step * labels[row]) * features[row]
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights * np.float32(
        _fit_platt_slope(labels * (features @ weights), class_sizes)
    )


def _fit_platt_slope(margins: np.ndarray, class_sizes: np.ndarray) -> float:
    """Fit the slope that converts margins to log-odds, using the smoothed targets of Platt (1999)."""
    targets = (class_sizes + 1) / (class_sizes + 2)
    slopes = np.geomspace(0.1, 20, 100)
    logits = np.outer(slopes, margins)
    return slopes[(np.logaddexp(0, logits) - targets * logits).sum(axis=1).argmin()]


class OneVsOneClassifier:
    """A multiclass classifier with one binary SVM per pair of classes."""

    def __init__(
        self,
        classes: Sequence[str],
        weights_by_pair: Mapping[tuple[str, str], np.ndarray],
    ) -> None:
        self.classes = sorted(classes)
        self.pairs = np.triu_indices(len(self.classes), 1)
        self.weights = np.array(
            [weights_by_pair[pair] for pair in combinations(self.classes, 2)]
        )

    def choose(self, features: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and its lowest pairwise probability, which also breaks ties."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        logits = np.full((len(self.classes),) * 2, np.inf)
        logits[self.pairs] = self.weights @ features
        logits.T[self.pairs] = -logits[self.pairs]
        min_logits = logits.min(axis=1)
        best_index = np.lexsort((-min_logits, -(logits > 0).sum(axis=1)))[0]
        return self.classes[best_index], float(
            0.5 + 0.5 * np.tanh(min_logits[best_index] / 2)
        )
