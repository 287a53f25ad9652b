"""Batched Newton solver for L2-regularised logistic regression.

Each iteration is one Spark job that sums the loss, gradient and Hessian of every unconverged model,
so a search over 12 penalties and 5 folds scans the data as often as a single fit does.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from sorthouse.learning.examples import Examples, split_counts
from sorthouse.learning.models import LinearModel

# A fit has converged when the predicted decrease is below this fraction of the objective.
_TOLERANCE = 1e-9

# Profiles are processed in slices to cap temporary matrices at roughly this many entries.
_SLICE_ENTRIES = 2**20


def fit_newton_models(
    examples: Examples,
    fits: Sequence[tuple[float, int | None]],
    one_vs_rest: bool,
    max_iterations: int,
) -> list[LinearModel]:
    """Fit one model per (regularisation strength, held-out fold) pair."""
    shape = (len(examples.labels), len(examples.state.feature_columns) + 1)
    states = [
        _NewtonState(shape, reg_strength, held_out) for reg_strength, held_out in fits
    ]
    for _ in range(max_iterations + 1):
        active = [state for state in states if not state.finished]
        if not active:
            break
        trial_coefs = np.stack([state.trial for state in active])
        held_out = [state.held_out for state in active]
        derivatives = _aggregate_derivatives(
            examples, trial_coefs, held_out, one_vs_rest
        )
        for state, packed in zip(active, derivatives):
            state.advance(*_unpack_derivatives(packed, *shape))

    models = []
    for state in states:
        weights = state.best[:, :-1]
        intercepts = state.best[:, -1]
        shift = 0.0 if one_vs_rest else intercepts.mean()
        models.append(LinearModel(intercepts - shift, weights, one_vs_rest))
    return models


class _NewtonState:
    """Optimiser state for one model. The last coefficient column is the intercept."""

    def __init__(
        self, shape: tuple[int, int], reg_strength: float, held_out: int | None
    ) -> None:
        self.held_out = held_out
        self.penalty = np.full(shape, reg_strength)
        self.penalty[:, -1] = 0
        self.best = self.trial = np.zeros(shape)
        self.objective = self.promised = np.inf
        self.finished = False

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step from the trial point, or backtrack by half if the objective rose."""
        objective = loss + (self.penalty * self.trial**2).sum() / 2
        if objective <= self.objective:
            gradient = (gradient + self.penalty * self.trial).ravel()
            # Light damping keeps the system non-singular along directions where the loss is flat,
            # such as shifting every intercept by the same amount.
            diagonal = self.penalty.ravel() + 1e-10 * (1 + hessian.diagonal())
            step = np.linalg.solve(hessian + np.diag(diagonal), -gradient)
            self.best, self.objective, self.promised = (
                self.trial,
                objective,
                -gradient @ step / 2,
            )
            self.trial = self.best + step.reshape(self.best.shape)
        else:
            self.trial, self.promised = (self.best + self.trial) / 2, self.promised / 2
        self.finished = self.promised <= _TOLERANCE * max(self.objective, 1)


def class_losses(
    margins: np.ndarray, counts: np.ndarray, one_vs_rest: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-class total loss and the probabilities. Inputs are (..., class, profile)."""
    if one_vs_rest:
        normalizer = np.logaddexp(0, margins)
        losses = counts.sum(axis=-2, keepdims=True) * normalizer - counts * margins
    else:
        max_margin = margins.max(axis=-2, keepdims=True)
        normalizer = max_margin + np.log(
            np.exp(margins - max_margin).sum(axis=-2, keepdims=True)
        )
        losses = counts * (normalizer - margins)
    return losses.sum(axis=-1), np.exp(margins - normalizer)


def _aggregate_derivatives(
    examples: Examples,
    trial_coefs: np.ndarray,
    held_out: Sequence[int | None],
    one_vs_rest: bool,
) -> np.ndarray:
    """Return one row per model: loss, gradient, and Hessian by class pair and feature pair."""
    n_models, n_classes, width = trial_coefs.shape
    class_a, class_b = np.triu_indices(n_classes)
    feature_a, feature_b = np.triu_indices(width)
    same_class = (class_a == class_b)[:, None]

    def compute_derivatives(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        inputs = np.vstack([features, np.ones(features.shape[1])])
        counts_by_fold = {fold: split_counts(counts, fold)[0] for fold in set(held_out)}
        train_counts = np.stack([counts_by_fold[fold] for fold in held_out])
        losses, probabilities = class_losses(
            trial_coefs @ inputs, train_counts, one_vs_rest
        )
        expected_counts = probabilities * train_counts.sum(axis=1, keepdims=True)
        gradient = (expected_counts - train_counts) @ inputs.T
        curvature = expected_counts[:, class_a] * (
            same_class - probabilities[:, class_b]
        )
        if one_vs_rest:
            curvature *= same_class
        products = inputs[feature_a] * inputs[feature_b]
        hessian = curvature.reshape(-1, inputs.shape[1]) @ products.T
        parts = [
            losses.sum(axis=1),
            gradient.reshape(n_models, -1),
            hessian.reshape(n_models, -1),
        ]
        return np.column_stack(parts)

    def sum_slices(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        size = max(_SLICE_ENTRIES // max(len(feature_a), n_models * len(class_a)), 128)
        slices = [
            slice(start, start + size) for start in range(0, features.shape[1], size)
        ]
        return sum(
            compute_derivatives(features[..., part], counts[..., part])
            for part in slices
        )

    return examples.sum(
        (n_models, 1 + n_classes * width + len(class_a) * len(feature_a)), sum_slices
    )


def _unpack_derivatives(
    packed: np.ndarray, n_classes: int, width: int
) -> tuple[float, np.ndarray, np.ndarray]:
    size = n_classes * width
    by_pair = packed[1 + size :].reshape(n_classes * (n_classes + 1) // 2, -1)
    hessian = by_pair[
        _upper_triangle_indexes(n_classes)[:, None, :, None],
        _upper_triangle_indexes(width)[:, None, :],
    ]
    return (
        packed[0],
        packed[1 : 1 + size].reshape(n_classes, width),
        hessian.reshape(size, size),
    )


def _upper_triangle_indexes(size: int) -> np.ndarray:
    """Map each entry of a symmetric matrix to its index in the flattened upper triangle."""
    rows, cols = np.triu_indices(size)
    indexes = np.empty((size, size), dtype=np.intp)
    indexes[rows, cols] = indexes[cols, rows] = np.arange(len(rows))
    return indexes
