"""Fitted classifiers that map features of shape (feature, row) to scores of shape (class, row).

The softmax of the scores gives the class probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from sorthouse.arrays import take_unchecked

LEAF = -1

# Rows whose feature value is less than the threshold go to the left child, at index ``below``.
NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("below", "i4"),
        ("not_below", "i4"),
        ("leaf", "f8"),
    ]
)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier with one intercept per class and weights of shape (class, feature).

    With ``one_vs_rest``, each class has its own binary model and the probabilities are normalized
    to sum to 1.
    """

    intercepts: np.ndarray
    weights: np.ndarray
    one_vs_rest: bool = False

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.weights @ features + self.intercepts[:, None]

    def scores(self, features: np.ndarray) -> np.ndarray:
        margins = self.margins(features)
        return -np.logaddexp(0, -margins) if self.one_vs_rest else margins


@dataclass(frozen=True, eq=False)
class Forest:
    """Boosted trees: each is an array of ``NODE`` and adds a leaf value to one class's score."""

    intercepts: np.ndarray
    tree_classes: Sequence[int]
    trees: Sequence[np.ndarray]

    def first_steps(self, num_rounds: int) -> Forest:
        """Return the forest truncated to ``num_rounds`` boosting rounds of one tree per class."""
        num_trees = num_rounds * len(self.intercepts)
        return Forest(
            self.intercepts, self.tree_classes[:num_trees], self.trees[:num_trees]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Compute class scores, vectorized over rows as per-row traversal is much slower."""
        index_type = np.min_scalar_type(max(map(len, self.trees), default=0)).type

        @cache
        def is_below(feature: int, threshold: float) -> np.ndarray:
            return (features[feature] < threshold).astype(index_type)

        def find_leaves(nodes: list[tuple], index: int) -> np.ndarray:
            feature, threshold, left_child, right_child, _ = nodes[index]
            if feature == LEAF:
                return index_type(index)
            left = find_leaves(nodes, left_child)
            right = find_leaves(nodes, right_child)
            return right ^ (is_below(feature, threshold) * (left ^ right))

        scores = np.repeat(self.intercepts[:, None], features.shape[1], axis=1)
        for class_index, tree in zip(self.tree_classes, self.trees):
            scores[class_index] += take_unchecked(
                tree["leaf"], find_leaves(tree.tolist(), 0)
            )
        return scores
