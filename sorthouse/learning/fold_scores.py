"""Evaluate cross-validation models on their training rows and held-out folds.

A metric is one of ``tallies.METRICS``, one of ``AUC_METRICS``, or any ``pyspark.ml`` evaluator that
reads the columns ``label``, ``prediction``, ``probability`` or ``rawPrediction``. Named metrics
score all models in one scan; an evaluator takes two scans per model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse.arrays import softmax, matrix_to_list_array
from sorthouse.functions.probabilities import argmax
from sorthouse.learning import tallies
from sorthouse.learning.examples import Examples, split_counts
from sorthouse.learning.models import Forest, LinearModel
from sorthouse.operators.metrics import pairwise_rank_counts, ranking_tasks
from sorthouse.session import ship_package

# One-vs-rest ROC AUC metrics, mapped to the SQL expression that weights each class in the mean.
# With two classes, both reduce to the standard binary AUC.
AUC_METRICS = {"roc_auc": "1", "roc_auc_weighted": "positives"}

Metric = str | Evaluator
Models = Sequence[LinearModel | Forest]


class FoldScore(NamedTuple):
    """Scores for one fold. Higher is better, so lower-is-better evaluator scores are negated."""

    train_score: float
    score: float
    held_out_count: int

    @classmethod
    def from_tallies(cls, pair: np.ndarray, metric: str) -> FoldScore:
        return cls(
            *(tallies.score(tally, metric) for tally in pair),
            tallies.count_tallied_rows(pair[1]),
        )


def check_metric(metric: Metric) -> None:
    supported = (*tallies.METRICS, *AUC_METRICS)
    if not isinstance(metric, Evaluator) and metric not in supported:
        raise ValueError(
            f"Unknown metric {metric!r}; pass an evaluator or one of {supported}."
        )


def is_tally_metric(metric: Metric) -> bool:
    return metric in tallies.METRICS


def metric_name(metric: Metric) -> str:
    return metric if isinstance(metric, str) else type(metric).__name__


def score_models(
    examples: Examples, models: Models, held_out: Sequence[int], metric: Metric
) -> list[FoldScore]:
    """Score each model on its training rows and its held-out fold."""
    if not models:
        return []

    def tally_batch(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        splits = (split_counts(counts, fold) for fold in held_out)
        return np.stack(
            [
                tallies.compute_tallies(m.scores(features), s)
                for m, s in zip(models, splits)
            ]
        )

    num_classes = len(examples.labels)
    tally_pairs = examples.sum(
        (len(models), 2, num_classes, num_classes + 1), tally_batch
    )
    if is_tally_metric(metric):
        return [FoldScore.from_tallies(pair, metric) for pair in tally_pairs]
    if isinstance(metric, Evaluator):
        per_model_dfs = (
            _predict_profiles(examples, [m], [fold])
            for m, fold in zip(models, held_out)
        )
        scores = [
            _run_evaluator(predictions_df, metric) for predictions_df in per_model_dfs
        ]
    else:
        (num_entries,) = examples.profiles.selectExpr(
            "zeroifnull(sum(size(counts)))"
        ).first()
        num_scores = (
            num_entries * len(models) * (1 if num_classes == 2 else num_classes)
        )
        num_tasks = ranking_tasks(examples.profiles.sparkSession, num_scores)
        profiles_df = (
            examples.profiles.repartition(num_tasks) if num_tasks else examples.profiles
        )
        predictions_df = _predict_profiles(
            replace(examples, profiles=profiles_df), models, held_out
        )
        scores = _compute_auc_scores(
            predictions_df, len(models), num_classes, metric, num_tasks
        )
    return [
        FoldScore(*model_scores, tallies.count_tallied_rows(pair[1]))
        for model_scores, pair in zip(scores, tally_pairs)
    ]


def _predict_profiles(
    examples: Examples, models: Models, held_out: Sequence[int]
) -> DataFrame:
    """Predict class probabilities (``chances``) for each model and profile.

    Each prediction is emitted once per observed combination of ``label`` and ``is_held_out``, with
    the row count in ``rows``.
    """
    unpack = examples.unpacker()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for features, counts in map(unpack, batches):
            for model_index, (model, fold) in enumerate(zip(models, held_out)):
                row_counts = np.array(split_counts(counts, fold), np.int64)
                split, label, profile = np.nonzero(row_counts)
                yield pa.record_batch(
                    {
                        "model": np.full(len(split), model_index),
                        "is_held_out": split == 1,
                        "label": label,
                        "rows": row_counts[split, label, profile],
                        "chances": matrix_to_list_array(
                            softmax(model.scores(features)).T[profile]
                        ),
                    }
                )

    ship_package(examples.profiles.sparkSession)
    schema = (
        "model long, is_held_out boolean, label long, rows long, chances array<double>"
    )
    return examples.profiles.mapInArrow(predict, schema)


def _compute_auc_scores(
    predictions_df: DataFrame,
    num_models: int,
    num_classes: int,
    metric: str,
    num_tasks: int | None,
) -> list[tuple]:
    group_columns = ["model", "is_held_out"]
    scored_df = (
        predictions_df.select("*", F.posexplode("chances").alias("class", "score"))
        # In the binary case both classes have the same AUC, so compute only one.
        .filter(F.col("class") >= int(num_classes == 2))
        .withColumn("positives", F.expr("IF(class = label, rows, 0)"))
        .withColumn("negatives", F.expr("rows - positives"))
    )
    weight = AUC_METRICS[metric]
    mean_auc_df = (
        pairwise_rank_counts(scored_df, [*group_columns, "class"], num_tasks)
        .filter("positives > 0 AND negatives > 0")
        .groupBy(*group_columns)
        .agg(F.expr(f"sum({weight} * wins / positives / negatives) / sum({weight})"))
    )
    auc_scores = {
        (model, is_held_out): auc for model, is_held_out, auc in mean_auc_df.collect()
    }
    if len(auc_scores) < 2 * num_models:
        raise ValueError(
            "A fold has fewer than two classes; use fewer folds or more data."
        )
    return [
        (auc_scores[model, False], auc_scores[model, True])
        for model in range(num_models)
    ]


def _run_evaluator(
    predictions_df: DataFrame, evaluator: Evaluator
) -> tuple[float, float]:
    exploded_df = predictions_df.select(
        "is_held_out",
        F.col("label").cast("double"),
        argmax(F.col("chances")).cast("double").alias("prediction"),
        array_to_vector("chances").alias("probability"),
        array_to_vector("chances").alias("rawPrediction"),
        F.expr("explode(sequence(1, rows)) AS copy"),
    )
    sign = 1 if evaluator.isLargerBetter() else -1
    split_dfs = exploded_df.filter("NOT is_held_out"), exploded_df.filter("is_held_out")
    return tuple(sign * evaluator.evaluate(split_df) for split_df in split_dfs)
