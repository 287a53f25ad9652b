"""Fitting and tuning segment models on the labelled rows of ``segment_customers``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse.jobs import segment_training
from sorthouse.jobs.segment_training import BOOSTED_SEED, LOGISTIC_SEED
from sorthouse.learning import boosting, logistic, search
from sorthouse.learning.artifact import Artifact
from sorthouse.learning.binning import find_root_splits
from sorthouse.learning.examples import Examples, training_examples
from sorthouse.operators import splits
from sorthouse.operators.features import fit_feature_state
from sorthouse.operators.fields import TARGET
from sorthouse.operators.labels import class_labels
from sorthouse.operators.scoring import score, score_routed
from sorthouse.plans.features import load_training_rows
from sorthouse.session import scratch_path
from sorthouse.sources import registry
from sorthouse.sources.tables import create_small_dataframe

NUM_FOLDS = 5


@contextmanager
def _prepare_examples(
    rows: DataFrame, standardize: bool, folds: int = 1
) -> Iterator[Examples]:
    state = fit_feature_state(rows, standardize=standardize)
    with training_examples(
        rows, state, TARGET, class_labels(rows, TARGET), folds
    ) as examples:
        yield examples


def _load_rows_with_folds(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    rows = load_training_rows(spark, data_dir)
    return splits.stratified_folds(rows, TARGET, ["row_id"], seed=seed, folds=NUM_FOLDS)


def _fit_coefficients(
    spark: SparkSession, data_dir: str, c: float, options: logistic.LogisticOptions
) -> DataFrame:
    with _prepare_examples(
        load_training_rows(spark, data_dir), standardize=True
    ) as examples:
        model = logistic.fit_logistic(examples, c, options)
        objectives = logistic.compute_objectives(examples, model, c, options)
    feature_names = [*examples.state.feature_columns, "(intercept)"]
    rows = [
        (label, name, coefficient, objectives[index])
        for index, label in enumerate(examples.labels)
        for name, coefficient in zip(
            feature_names, [*model.weights[index], model.intercepts[index]]
        )
    ]
    schema = (
        "class_label string, feature_name string, coefficient double, objective double"
    )
    return create_small_dataframe(spark, rows, schema)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial logistic regression (L2 penalty, C = 1) and return its coefficients."""
    return _fit_coefficients(spark, data_dir, 1.0, logistic.LogisticOptions())


def fit_logistic_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients fitted with an L1 penalty (C = 0.01), which zeroes out weak ones."""
    return _fit_coefficients(
        spark, data_dir, 0.01, logistic.LogisticOptions(penalty="l1")
    )


def fit_logistic_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a binary logistic model per segment and return each one's coefficients and objective."""
    return _fit_coefficients(
        spark, data_dir, 1.0, logistic.LogisticOptions(one_vs_rest=True)
    )


def search_logistic(
    spark: SparkSession, data_dir: str, registry_path: str | None = None
) -> DataFrame:
    """Compare twelve regularization strengths by five-fold cross-validated balanced accuracy.

    The best candidate is refitted on all rows and published, by default to a scratch registry.
    """
    rows = _load_rows_with_folds(spark, data_dir, LOGISTIC_SEED)
    with _prepare_examples(rows, standardize=True, folds=NUM_FOLDS) as examples:
        search_result = search.search_logistic(examples)
    output_path = registry_path or scratch_path(spark, "registry")
    registry.publish(
        spark, search_result.to_artifact(examples), output_path, registry.LOGISTIC_KEY
    )
    return search_result.to_frame(spark).selectExpr(
        "candidate",
        "fold",
        "params['C'] AS c",
        "held_out_count",
        "train_score",
        "score",
        "mean_score",
        "is_best",
    )


def train_two_class_model(
    spark: SparkSession, data_dir: str, pos_label: str = "A"
) -> DataFrame:
    """Tune a binary model by ROC AUC and return each customer's probability of ``pos_label``."""
    paths = scratch_path(spark, "registry"), scratch_path(spark, "run")
    run = segment_training.train_two_class_model(
        load_training_rows(spark, data_dir), pos_label, *paths
    )
    probability = F.col("probabilities")["1"]
    return run.predictions.select(
        "row_id",
        F.col(TARGET).cast("int").alias("target"),
        "split_name",
        "fold",
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("prediction"),
        F.lit(run.artifact.cv_params["C"]).alias("best_c"),
        F.lit(run.artifact.cv_score).alias("cv_score"),
    )


def boosted_root_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best root split per feature and segment, as a quick feature ranking."""
    rows = load_training_rows(spark, data_dir)
    return find_root_splits(rows, fit_feature_state(rows, standardize=False), TARGET)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the train split and score every labelled customer."""
    rows = load_training_rows(spark, data_dir)
    split_rows = splits.stratified_split(rows, TARGET, ["row_id"], seed=BOOSTED_SEED)
    train_rows = splits.filter_splits(split_rows, splits.TRAIN)
    labels = class_labels(rows, TARGET)
    state = fit_feature_state(train_rows, standardize=False)
    with training_examples(train_rows, state, TARGET, labels) as examples:
        artifact = Artifact(
            "train", labels, state, boosting.fit_boosted_trees(examples)
        )
    scored = score(split_rows, artifact)
    return scored.select("row_id", TARGET, "split_name", "prediction", "probabilities")


def cross_validate_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold boosted-tree predictions, with per-fold and mean accuracy."""
    rows = _load_rows_with_folds(spark, data_dir, BOOSTED_SEED)
    with _prepare_examples(rows, standardize=False, folds=NUM_FOLDS) as examples:
        cv_result, models = search.cross_validate_boosted(examples)
    fold_artifacts = [
        Artifact(f"fold {fold}", examples.labels, examples.state, model)
        for fold, model in enumerate(models)
    ]
    return score_routed(rows, fold_artifacts, F.col("fold")).select(
        "row_id",
        TARGET,
        "fold",
        "prediction",
        F.get(F.lit(cv_result.scores), "fold").alias("fold_score"),
        F.lit(cv_result.mean_score).alias("cv_score"),
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and validation accuracy every five boosting rounds, to detect overfitting."""
    rows = _load_rows_with_folds(spark, data_dir, BOOSTED_SEED)
    with _prepare_examples(rows, standardize=False, folds=NUM_FOLDS) as examples:
        curve = search.boosting_curve(examples, range(5, 101, 5))
    points = [
        (result.params["n_estimators"], fmean(result.train_scores), result.mean_score)
        for result in curve
    ]
    curve_df = create_small_dataframe(
        spark, points, "n_estimators int, train_accuracy double, accuracy double"
    )
    return curve_df.withColumn("gap", F.expr("train_accuracy - accuracy"))


def search_boosted_staged(
    spark: SparkSession, data_dir: str, registry_path: str | None = None
) -> DataFrame:
    """Compare 25 boosted-tree candidates by accuracy in a three-stage greedy search.

    The best candidate is refitted on all rows and published, by default to a scratch registry.
    """
    rows = _load_rows_with_folds(spark, data_dir, BOOSTED_SEED)
    with _prepare_examples(rows, standardize=False, folds=NUM_FOLDS) as examples:
        search_result = search.search_boosted(examples)
    output_path = registry_path or scratch_path(spark, "registry")
    registry.publish(
        spark, search_result.to_artifact(examples), output_path, registry.BOOSTED_KEY
    )
    candidates = search_result.to_frame(spark).filter("fold = 0")
    return candidates.selectExpr(
        "stage",
        "candidate",
        "int(params.max_depth) AS max_depth",
        "params.min_child_weight",
        "params.learning_rate",
        "int(params.n_estimators) AS n_estimators",
        "params.reg_alpha",
        "params.reg_lambda",
        "mean_score",
        "is_best",
    )
