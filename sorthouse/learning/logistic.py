"""Regularized logistic regression.

The objective is ``c`` times the summed log loss plus a penalty on the weights: half the squared L2
norm for ``l2``, or the L1 norm for ``l1``. Intercepts are not regularized and features are not
rescaled.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sorthouse.learning import newton
from sorthouse.learning.examples import Examples
from sorthouse.learning.models import LinearModel

PENALTIES = ("l2", "l1", "none")
SOLVERS = ("auto", "newton", "mllib")

_CONCURRENT_FITS = 8

# Below this many rows, the overhead of launching a task in every iteration dominates.
_MIN_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class LogisticOptions:
    """Options shared by all fits in a hyperparameter search.

    Binary problems use a binomial model with the first class as the reference, unless
    ``multinomial`` is set. Both solvers converge to the same optimum. MLlib takes on the order of a
    hundred scans per model; Newton's method fits all models in about ten shared scans, but does not
    support ``l1`` and its aggregates grow quadratically with the number of coefficients. ``auto``
    selects it, where supported, for up to ``max_newton_coefficients`` coefficients.
    """

    penalty: str = "l2"
    one_vs_rest: bool = False
    multinomial: bool = False
    max_iterations: int = 1000
    solver: str = "auto"
    max_newton_coefficients: int = 600

    def __post_init__(self) -> None:
        if self.penalty not in PENALTIES:
            raise ValueError(
                f"Unknown penalty {self.penalty!r}; choose one of {PENALTIES}."
            )
        if self.solver not in SOLVERS or (self.solver, self.penalty) == (
            "newton",
            "l1",
        ):
            raise ValueError(
                f"The solver must be one of {SOLVERS}, and not newton for l1."
            )
        if self.one_vs_rest and self.multinomial:
            raise ValueError("A model cannot be both one_vs_rest and multinomial.")

    def uses_newton(self, examples: Examples) -> bool:
        if self.solver != "auto":
            return self.solver == "newton"
        num_coefficients = len(examples.labels) * (
            len(examples.state.feature_columns) + 1
        )
        return self.penalty != "l1" and num_coefficients <= self.max_newton_coefficients

    def strength(self, c: float) -> float:
        """Return the regularization strength relative to the summed loss."""
        if not c > 0:
            raise ValueError("The inverse penalty strength c must be positive.")
        return 0.0 if self.penalty == "none" else 1 / c


def fit_logistic(
    examples: Examples, c: float = 1.0, options: LogisticOptions = LogisticOptions()
) -> LinearModel:
    """Fit one model on all the examples."""
    return fit_logistic_models(examples, [(c, None)], options)[0]


def fit_logistic_models(
    examples: Examples,
    fits: Sequence[tuple[float, int | None]],
    options: LogisticOptions,
) -> list[LinearModel]:
    """Fit one model for each pair of ``c`` and held-out fold."""
    if len(examples.labels) == 2 and not (options.multinomial or options.one_vs_rest):
        # The binomial model is the second class's one-vs-rest fit, with the first class zeroed.
        mask = np.array([0.0, 1.0])
        ovr_models = fit_logistic_models(
            examples, fits, replace(options, one_vs_rest=True)
        )
        return [
            LinearModel(m.intercepts * mask, m.weights * mask[:, None])
            for m in ovr_models
        ]

    fits = [(options.strength(c), held_out) for c, held_out in fits]
    if options.uses_newton(examples):
        return newton.fit_newton_models(
            examples, fits, options.one_vs_rest, options.max_iterations
        )

    @inheritable_thread_target(examples.profiles.sparkSession)
    def fit_model(fit: tuple[float, int | None]) -> LinearModel:
        return _fit_with_mllib(examples, *fit, options)

    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        return list(pool.map(fit_model, fits))


def _fit_with_mllib(
    examples: Examples,
    reg_strength: float,
    held_out: int | None,
    options: LogisticOptions,
) -> LinearModel:
    train_df = examples.weighted_rows().withColumn(
        "features", array_to_vector("features")
    )
    if held_out is not None:
        train_df = train_df.filter(F.col("fold") != held_out)
    total_weight, num_rows = train_df.agg(F.sum("weight"), F.count("*")).first()
    train_df = train_df.coalesce(1 + num_rows // _MIN_ROWS_PER_TASK)
    # MLlib applies regParam relative to the mean loss rather than the summed loss.
    estimator = LogisticRegression(
        weightCol="weight",
        family="binomial" if options.one_vs_rest else "multinomial",
        regParam=reg_strength / total_weight,
        elasticNetParam=float(options.penalty == "l1"),
        standardization=False,
        maxIter=options.max_iterations,
    )
    num_classes = len(examples.labels)
    if options.one_vs_rest:
        models = [
            estimator.fit(
                train_df.withColumn("label", F.expr(f"double(label_index = {index})"))
            )
            for index in range(num_classes)
        ]
        weights = np.stack([model.coefficients.toArray() for model in models])
        return LinearModel(
            np.array([model.intercept for model in models]), weights, True
        )

    # Declare the class count in the metadata so classes absent from these rows stay in the model.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    label = F.col("label_index").cast("double").alias("label", metadata=label_metadata)
    model = estimator.fit(train_df.select("features", "weight", label))
    intercepts = model.interceptVector.toArray()
    return LinearModel(
        intercepts - intercepts.mean(), model.coefficientMatrix.toArray()
    )


def compute_objectives(
    examples: Examples, model: LinearModel, c: float, options: LogisticOptions
) -> np.ndarray:
    """Compute the objective value per class. All classes of a multinomial model share one value."""

    def compute_losses(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        margins = model.margins(features)
        row_counts = counts.sum(axis=0)
        return newton.class_losses(margins, row_counts, model.one_vs_rest)[0]

    penalties = (
        np.abs(model.weights) if options.penalty == "l1" else model.weights**2 / 2
    )
    objectives = c * (
        examples.sum(model.intercepts.shape, compute_losses)
        + options.strength(c) * penalties.sum(axis=1)
    )
    return (
        objectives if model.one_vs_rest else np.full_like(objectives, objectives.sum())
    )
