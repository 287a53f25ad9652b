"""Queries over the hyperparameter search log, which has one row per fit.

A *candidate* is a distinct ``params`` value within a search and stage. Spark compares these arrays
element-wise, by name and then setting, which defines the grid order used to break ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorthouse.operators.ordering import number_rows

# Mean scores within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-9

_STAGE_KEYS = ["search_id", "stage"]


def _aggregate_candidates(trials: DataFrame, *score_columns: str) -> DataFrame:
    """Count distinct trials per candidate and average the given scores, ignoring null and NaN."""
    return (
        trials.select("trial_id", *_STAGE_KEYS, "params", *score_columns)
        .distinct()
        .groupBy(*_STAGE_KEYS, "params")
        .agg(
            F.count("*").alias("trial_count"),
            F.expr("count(*) - count(nanvl(score, NULL)) AS failed_count"),
            *(
                F.expr(f"avg(nanvl({name}, NULL)) AS mean_{name}")
                for name in score_columns
            ),
        )
    )


def best_candidates(trials: DataFrame) -> DataFrame:
    """Return the best candidate per search and stage, excluding candidates with a failed fit."""
    candidates = _aggregate_candidates(trials, "score")
    stage_stats = candidates.groupBy(*_STAGE_KEYS).agg(
        F.expr("max(IF(failed_count = 0, mean_score, NULL)) AS highest"),
        F.count("*").alias("candidate_count"),
        F.expr("count_if(failed_count > 0) AS failed_candidates"),
    )
    # Grouping by a struct avoids reusing the join's partitioning, so Spark can split skewed keys.
    stage_key = F.struct(*_STAGE_KEYS).alias("key")
    return (
        candidates.join(stage_stats, _STAGE_KEYS)
        .filter(f"failed_count = 0 AND mean_score >= highest - {TIE_TOLERANCE}")
        .groupBy(stage_key, "candidate_count", "failed_candidates")
        .agg(F.min(F.struct("params", "mean_score", "trial_count")).alias("first"))
        .selectExpr(
            "key.*", "first.*", "candidate_count", "failed_candidates AS failed_count"
        )
    )


def staged_best_params(trials: DataFrame) -> DataFrame:
    """Return each search's final parameter values, with later stages overriding earlier ones."""
    # explode_outer keeps a best candidate with no params, which may still provide the final score.
    param_entries = best_candidates(trials).select(
        *_STAGE_KEYS, "mean_score", F.explode_outer("params").alias("entry")
    )
    latest_params = param_entries.groupBy("search_id", "entry.param").agg(
        F.max_by("entry", "stage").alias("entry"),
        F.max_by("mean_score", "stage").alias("mean_score"),
        F.max("stage").alias("stage"),
    )
    final_score = F.max_by("mean_score", "stage").over(Window.partitionBy("search_id"))
    return (
        latest_params.withColumn("final_score", final_score)
        .filter("entry IS NOT NULL")
        .select("search_id", "param", "entry.setting", "stage", "final_score")
    )


def tuning_surface(trials: DataFrame) -> DataFrame:
    """Return each candidate's mean train and held-out scores with its first two parameters."""
    return number_rows(
        _aggregate_candidates(trials, "score", "train_score"), _STAGE_KEYS, ["params"]
    ).selectExpr(
        *_STAGE_KEYS,
        "CAST(position AS INT) AS candidate",
        "get(params, 0).param AS param_a",
        "get(params, 0).setting AS setting_a",
        "get(params, 1).param AS param_b",
        "get(params, 1).setting AS setting_b",
        "trial_count",
        "failed_count",
        "mean_score",
        "mean_train_score",
        "mean_train_score - mean_score AS gap",
    )
