"""Reports on the hyperparameter searches logged in ``tuning_trials``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sorthouse.operators import trials
from sorthouse.sources.tables import load_table


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters for each search and stage."""
    return trials.best_candidates(load_table(spark, data_dir, "tuning_trials"))


def staged_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's final score and its best hyperparameters, merged across stages."""
    return trials.staged_best_params(load_table(spark, data_dir, "tuning_trials"))


def tuning_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train score, validation score and their gap per grid point, for a heat map."""
    return trials.tuning_surface(load_table(spark, data_dir, "tuning_trials"))
