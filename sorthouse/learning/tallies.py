"""Hyperparameter search metrics, computed from counts that can be summed across tasks.

A tally is a confusion matrix (true classes as rows, predicted classes as columns) with an extra
final column holding the total log loss of each true class.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from sorthouse.arrays import softmax
from sorthouse.functions.probabilities import PROBABILITY_MARGIN

METRICS = (
    "accuracy",
    "balanced_accuracy",
    "neg_log_loss",
    "precision_macro",
    "precision_micro",
    "precision_weighted",
    "recall_macro",
    "recall_micro",
    "recall_weighted",
    "f1_macro",
    "f1_micro",
    "f1_weighted",
)


def compute_tallies(
    scores: np.ndarray, subset_counts: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one tally per row subset. Scores and each subset's counts are (class, profile)."""
    predicted = np.eye(len(scores))[scores.argmax(axis=0)]
    losses = -np.log(softmax(scores).clip(PROBABILITY_MARGIN, 1 - PROBABILITY_MARGIN))
    return np.stack(
        [
            np.column_stack([counts @ predicted, (counts * losses).sum(axis=1)])
            for counts in subset_counts
        ]
    )


def count_tallied_rows(tally: np.ndarray) -> int:
    return int(tally[:, :-1].sum())


def score(tally: np.ndarray, metric: str) -> float:
    """Compute one of ``METRICS`` from a tally. Higher is better."""
    confusion, loss = tally[:, :-1], tally[:, -1]
    correct = confusion.diagonal()
    support = confusion.sum(axis=1)
    predicted = confusion.sum(axis=0)
    if not support.any():
        raise ValueError("A fold has no rows; use fewer folds or more data.")
    # In single-label classification, every micro average equals the accuracy.
    if metric == "accuracy" or metric.endswith("_micro"):
        return float(correct.sum() / support.sum())
    if metric == "neg_log_loss":
        return float(-loss.sum() / support.sum())

    recall = correct / np.maximum(support, 1)
    if metric == "balanced_accuracy":
        return float(recall[support > 0].mean())
    base_metric, average = metric.split("_")
    class_scores = {
        "precision": correct / np.maximum(predicted, 1),
        "recall": recall,
        "f1": 2 * correct / np.maximum(support + predicted, 1),
    }[base_metric]
    weights = support if average == "weighted" else support + predicted > 0
    return float(np.average(class_scores, weights=weights))
