"""Cross-validated hyperparameter search."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import batched, count, product
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sorthouse.learning.artifact import Artifact
from sorthouse.learning.boosting import Booster, BoostingParams, FitSpec, FitResult
from sorthouse.learning.examples import Examples
from sorthouse.learning.fold_scores import (
    FoldScore,
    Metric,
    check_metric,
    is_tally_metric,
    metric_name,
    score_models,
)
from sorthouse.learning.logistic import LogisticOptions, fit_logistic_models
from sorthouse.learning.models import Forest, LinearModel
from sorthouse.sources.tables import create_small_dataframe

# Twelve log-spaced values from 0.001 to 100.
C_GRID = tuple(np.logspace(-3, 2, 12).tolist())


@dataclass(frozen=True)
class BoostingGrids:
    """Candidate values for each boosted-tree hyperparameter."""

    max_depth: Sequence[int] = (3, 4, 5, 6)
    min_child_weight: Sequence[float] = (1.0, 3.0, 5.0)
    learning_rate: Sequence[float] = (0.03, 0.05, 0.1)
    n_estimators: Sequence[int] = (200, 400, 600)
    reg_alpha: Sequence[float] = (0.0, 0.5)
    reg_lambda: Sequence[float] = (1.0, 2.0)

    def __post_init__(self) -> None:
        # Fail fast on an invalid value instead of waiting for its search stage.
        BoostingParams(**{name: min(values) for name, values in asdict(self).items()})


# Parameters tuned together in each stage: tree shape, learning rate, then leaf regularisation.
BOOSTING_STAGES = (
    ("max_depth", "min_child_weight"),
    ("learning_rate", "n_estimators"),
    ("reg_alpha", "reg_lambda"),
)


@dataclass(frozen=True)
class Candidate:
    """A parameter set and its per-fold results."""

    params: Mapping[str, float]
    train_scores: Sequence[float]
    scores: Sequence[float]
    held_out_counts: Sequence[int]

    @classmethod
    def of(
        cls, params: Mapping[str, float], fold_scores: Sequence[FoldScore]
    ) -> Candidate:
        return cls(params, *map(list, zip(*fold_scores)))

    @property
    def mean_score(self) -> float:
        """Unweighted mean over folds, rounded to 12 places so float error cannot break ties."""
        return round(fmean(self.scores), 12)


def select_best_candidate(candidates: Sequence[Candidate]) -> Candidate:
    """Return the first candidate with the highest mean score."""
    return max(candidates, key=lambda candidate: candidate.mean_score)


@dataclass(frozen=True)
class Search:
    """Search results: each stage's candidates in grid order and the optional refitted best model."""

    stages: Sequence[Sequence[Candidate]]
    metric: str
    model: LinearModel | Forest | None

    @property
    def best(self) -> Candidate:
        return select_best_candidate(self.stages[-1])

    def to_artifact(self, examples: Examples, **metadata: object) -> Artifact:
        """Package the refitted model, preprocessing state and CV result for publishing."""
        return Artifact(
            file_name="",
            class_labels=examples.labels,
            state=examples.state,
            model=self.model,
            cv_params=self.best.params,
            cv_score=self.best.mean_score,
            scoring=self.metric,
            metadata=metadata,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per stage (1-based), candidate and fold."""
        rows = [
            (
                stage,
                index,
                list(cand.params.items()),
                cand.mean_score,
                cand is select_best_candidate(grid),
                *result,
            )
            for stage, grid in enumerate(self.stages, start=1)
            for index, cand in enumerate(grid)
            for result in zip(
                count(), cand.held_out_counts, cand.train_scores, cand.scores
            )
        ]
        schema = (
            "stage int, candidate int, params map<string,double>, mean_score double,"
            " is_best boolean, fold int, held_out_count bigint, train_score double, score double"
        )
        return create_small_dataframe(spark, rows, schema)


def search_logistic(
    examples: Examples,
    c_grid: Sequence[float] = C_GRID,
    *,
    metric: Metric = "balanced_accuracy",
    options: LogisticOptions = LogisticOptions(),
    refit: bool = True,
) -> Search:
    """Cross-validate each value of the regularisation parameter C on the examples' folds."""
    check_metric(metric)
    fits = list(product(c_grid, range(examples.folds)))
    models = fit_logistic_models(examples, fits, options)
    scores = score_models(examples, models, [fold for _, fold in fits], metric)
    scores_by_c = zip(c_grid, batched(scores, examples.folds))
    candidates = [
        Candidate.of({"C": float(c)}, fold_scores) for c, fold_scores in scores_by_c
    ]
    final_fits = [(select_best_candidate(candidates).params["C"], None)]
    model = fit_logistic_models(examples, final_fits, options)[0] if refit else None
    return Search([candidates], metric_name(metric), model)


def search_boosted(
    examples: Examples,
    grids: BoostingGrids = BoostingGrids(),
    *,
    metric: Metric = "accuracy",
    start: BoostingParams = BoostingParams(),
    refit: bool = True,
) -> Search:
    """Tune two parameters per stage, fixing the rest at their tuned or ``start`` values."""
    check_metric(metric)
    booster, score_cache, stages, best_params = Booster(examples), {}, [], start
    for names in BOOSTING_STAGES:
        combinations = product(*(getattr(grids, name) for name in names))
        grid = [
            replace(best_params, **dict(zip(names, values))) for values in combinations
        ]
        score_cache |= _cross_validate(
            booster, [p for p in grid if p not in score_cache], metric
        )
        stages.append(
            [Candidate.of(asdict(params), score_cache[params]) for params in grid]
        )
        best_params = BoostingParams(**select_best_candidate(stages[-1]).params)
    return Search(
        stages, metric_name(metric), booster.fit(best_params) if refit else None
    )


def _cross_validate(
    booster: Booster, grid: Sequence[BoostingParams], metric: Metric
) -> dict[BoostingParams, list[FoldScore]]:
    """Score each parameter set on each fold.

    Sets differing only in ``n_estimators`` share fits: a smaller ensemble is a prefix of a larger one.
    """
    step_counts: dict[BoostingParams, set[int]] = {}
    for params in grid:
        step_counts.setdefault(replace(params, n_estimators=1), set()).add(
            params.n_estimators
        )
    fits = [
        FitSpec(
            replace(params, n_estimators=max(counts)),
            fold,
            sorted(counts),
            not is_tally_metric(metric),
        )
        for params, counts in step_counts.items()
        for fold in range(booster.examples.folds)
    ]
    return _score_fits(booster.examples, fits, booster.fit_all(fits), metric)


def _score_fits(
    examples: Examples,
    fits: Sequence[FitSpec],
    results: Sequence[FitResult],
    metric: Metric,
) -> dict[BoostingParams, list[FoldScore]]:
    eval_points = [
        (fit, result, steps)
        for fit, result in zip(fits, results)
        for steps in fit.tally_at
    ]
    if is_tally_metric(metric):
        scores = [
            FoldScore.from_tallies(result.tallies[steps], metric)
            for _, result, steps in eval_points
        ]
    else:
        models = [result.forest.first_steps(steps) for _, result, steps in eval_points]
        scores = score_models(
            examples, models, [fit.held_out for fit, _, _ in eval_points], metric
        )
    scores_by_params = {}
    for (fit, _, steps), score in zip(eval_points, scores):
        scores_by_params.setdefault(replace(fit.params, n_estimators=steps), []).append(
            score
        )
    return scores_by_params


def cross_validate_boosted(
    examples: Examples,
    params: BoostingParams = BoostingParams(),
    *,
    metric: Metric = "accuracy",
) -> tuple[Candidate, list[Forest]]:
    """Score one parameter set and return, for each fold, the model trained with it held out."""
    check_metric(metric)
    fits = [
        FitSpec(params, fold, [params.n_estimators]) for fold in range(examples.folds)
    ]
    results = Booster(examples).fit_all(fits)
    scores = _score_fits(examples, fits, results, metric)[params]
    return Candidate.of(asdict(params), scores), [result.forest for result in results]


def boosting_curve(
    examples: Examples,
    step_counts: Sequence[int],
    params: BoostingParams = BoostingParams(),
    *,
    metric: Metric = "accuracy",
) -> list[Candidate]:
    """Cross-validate one parameter set at several ``n_estimators`` values, with one fit per fold."""
    check_metric(metric)
    grid = [replace(params, n_estimators=steps) for steps in step_counts]
    scores_by_params = _cross_validate(Booster(examples), grid, metric)
    return [Candidate.of(asdict(p), scores_by_params[p]) for p in grid]
