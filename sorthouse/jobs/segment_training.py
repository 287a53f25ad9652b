"""Train segment models and publish them to a model registry.

Each job splits the labelled records, fits the feature preprocessing on the train split, tunes
hyperparameters by cross-validation within that split, and refits the best model on train and
validation with the same preprocessing. All folds share feature statistics computed on the whole
train split. Test rows do not affect training and are used only for evaluation.

Jobs write ``search``, ``predictions`` and ``metrics`` under ``output_path``. Jobs that read CSV
exports also write ``records/accepted`` and ``records/rejected``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sorthouse.learning import search
from sorthouse.learning.artifact import Artifact
from sorthouse.learning.boosting import BoostingParams, fit_boosted_trees
from sorthouse.learning.examples import Examples, training_examples
from sorthouse.learning.fold_scores import Metric, check_metric
from sorthouse.learning.logistic import LogisticOptions, fit_logistic
from sorthouse.learning.models import Forest, LinearModel
from sorthouse.operators import metrics, splits
from sorthouse.operators.features import fit_feature_state
from sorthouse.operators.fields import CUSTOMER_HEADERS, TARGET, TARGET_HEADER
from sorthouse.operators.labels import class_labels, class_sizes, filter_labelled
from sorthouse.operators.scoring import score
from sorthouse.sources import csv_exports, registry
from sorthouse.sources.storage import join_path
from sorthouse.sources.tables import write_validated, write_table

LOGISTIC_SEED, BOOSTED_SEED = 45, 23

_ID_COLUMNS = ("file_path", "record_index")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SplitSettings:
    """Data split and fold settings; see ``stratified_split`` and ``stratified_folds``."""

    seed: int
    held_out_fraction: float = 0.2
    validation_fraction: float = 0.5
    folds: int = 5


@dataclass(frozen=True)
class TrainingRun:
    """The artifact reloaded from the registry, with its predictions and per-split metrics."""

    artifact: Artifact
    predictions: DataFrame
    metrics: DataFrame


def train_logistic_model(
    spark: SparkSession,
    csv_path: str,
    registry_folder: str,
    output_path: str,
    *,
    model_key: str = registry.LOGISTIC_KEY,
    settings: SplitSettings = SplitSettings(LOGISTIC_SEED),
    metric: Metric = "balanced_accuracy",
    c_grid: Sequence[float] = search.C_GRID,
    options: LogisticOptions = LogisticOptions(),
) -> TrainingRun:
    """Tune the regularization strength of a logistic regression, then refit and publish it."""
    job = _TrainingJob(
        _build_logistic_spec(metric, c_grid, options),
        settings,
        registry_folder,
        model_key,
        output_path,
    )
    return job.run(
        _ingest_labelled_records(spark, csv_path, join_path(output_path, "records")),
        _ID_COLUMNS,
    )


def train_two_class_model(
    customers_df: DataFrame,
    positive_segment: str,
    registry_folder: str,
    output_path: str,
    *,
    model_key: str = "two_class",
    id_columns: Sequence[str] = ("row_id",),
    settings: SplitSettings = SplitSettings(LOGISTIC_SEED),
    metric: Metric = "roc_auc",
    c_grid: Sequence[float] = search.C_GRID,
    options: LogisticOptions = LogisticOptions(),
) -> TrainingRun:
    """Train and publish a binary logistic model: one segment (class 1) vs. the rest (class 0)."""
    spec = _build_logistic_spec(
        metric, c_grid, options, positive_segment=positive_segment
    )
    job = _TrainingJob(spec, settings, registry_folder, model_key, output_path)
    binary_target = (F.col(TARGET) == positive_segment).cast("int").cast("string")
    labelled_df = filter_labelled(customers_df, TARGET).withColumn(
        TARGET, binary_target
    )
    if len(class_sizes(labelled_df, TARGET)) < 2:
        raise ValueError(
            f"Training needs rows of the segment {positive_segment!r} and of other segments."
        )
    return job.run(labelled_df, id_columns)


def train_boosted_model(
    spark: SparkSession,
    csv_path: str,
    registry_folder: str,
    output_path: str,
    *,
    model_key: str = registry.BOOSTED_KEY,
    settings: SplitSettings = SplitSettings(BOOSTED_SEED),
    metric: Metric = "accuracy",
    grids: search.BoostingGrids = search.BoostingGrids(),
) -> TrainingRun:
    """Tune gradient-boosted trees in three stages, then refit and publish the best model."""
    check_metric(metric)
    spec = _ModelSpec(
        standardize=False,
        search=lambda examples: search.search_boosted(
            examples, grids, metric=metric, refit=False
        ),
        refit=lambda examples, params: fit_boosted_trees(
            examples, BoostingParams(**params)
        ),
        metadata={"algorithm": "gradient-boosted trees"},
    )
    job = _TrainingJob(spec, settings, registry_folder, model_key, output_path)
    return job.run(
        _ingest_labelled_records(spark, csv_path, join_path(output_path, "records")),
        _ID_COLUMNS,
    )


@dataclass(frozen=True)
class _ModelSpec:
    """Algorithm-specific configuration for a training job."""

    standardize: bool
    search: Callable[[Examples], search.Search]
    refit: Callable[[Examples, Mapping[str, float]], LinearModel | Forest]
    metadata: Mapping[str, object]


def _build_logistic_spec(
    metric: Metric,
    c_grid: Sequence[float],
    options: LogisticOptions,
    **metadata: object,
) -> _ModelSpec:
    check_metric(metric)
    return _ModelSpec(
        standardize=True,
        search=lambda examples: search.search_logistic(
            examples, c_grid, metric=metric, options=options, refit=False
        ),
        refit=lambda examples, params: fit_logistic(examples, params["C"], options),
        metadata={"algorithm": "logistic regression", **asdict(options), **metadata},
    )


@dataclass(frozen=True)
class _TrainingJob:
    recipe: _ModelSpec
    settings: SplitSettings
    registry_folder: str
    model_key: str
    output: str

    def __post_init__(self) -> None:
        registry.check_model_key(self.model_key)

    def run(self, df: DataFrame, id_columns: Sequence[str]) -> TrainingRun:
        spark = df.sparkSession
        split_df = self._split_and_fold(df, id_columns)
        fitted, search_result = self._search_and_refit(split_df)
        write_table(search_result.to_frame(spark), join_path(self.output, "search"))

        name = registry.publish(spark, fitted, self.registry_folder, self.model_key)
        registry_df = registry.read_registry(spark, self.registry_folder)
        (artifact,) = registry.load_artifacts(registry_df, [name])
        scored_df = score(split_df, artifact).drop(*artifact.state.roles.fields)
        predictions_df = write_table(scored_df, join_path(self.output, "predictions"))
        metrics_df = _metrics_by_split(predictions_df, artifact.class_labels)
        logger.info(
            "Published %s with %s, CV score %.4f",
            name,
            fitted.cv_params,
            fitted.cv_score,
        )
        saved_metrics_df = write_table(metrics_df, join_path(self.output, "metrics"))
        return TrainingRun(artifact, predictions_df, saved_metrics_df)

    def _split_and_fold(self, df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Add the ``split_name`` and ``fold`` columns; ``fold`` is null outside the train split."""
        settings = self.settings
        split_df = splits.stratified_split(
            df,
            TARGET,
            id_columns,
            seed=settings.seed,
            held_out_fraction=settings.held_out_fraction,
            validation_fraction=settings.validation_fraction,
        )
        is_train = F.col("split_name") == splits.TRAIN
        train_df = split_df.filter(is_train)
        fold = splits.fold_column(
            train_df, TARGET, id_columns, seed=settings.seed, folds=settings.folds
        )
        return split_df.withColumn("fold", F.when(is_train, fold))

    def _search_and_refit(self, split_df: DataFrame) -> tuple[Artifact, search.Search]:
        spec = self.recipe
        labels = class_labels(split_df, TARGET)
        train_df = splits.filter_splits(split_df, splits.TRAIN)
        state = fit_feature_state(train_df, standardize=spec.standardize)
        with training_examples(
            train_df, state, TARGET, labels, self.settings.folds
        ) as examples:
            search_result = spec.search(examples)
        with training_examples(
            splits.refit_rows(split_df), state, TARGET, labels
        ) as examples:
            search_result = replace(
                search_result, model=spec.refit(examples, search_result.best.params)
            )
        metadata = {"target": TARGET, **asdict(self.settings), **spec.metadata}
        return search_result.to_artifact(examples, **metadata), search_result


def _metrics_by_split(predictions_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    metrics_df = metrics.summarize(
        metrics.evaluate_predictions(predictions_df, TARGET), ["split_name"]
    )
    if len(labels) != 2:
        return metrics_df
    is_positive = (F.col(TARGET) == labels[1]).cast("int")
    indicators = {"positives": is_positive, "negatives": 1 - is_positive}
    scored_df = predictions_df.withColumns(
        {"score": F.col("probabilities")[labels[1]], **indicators}
    )
    auc_df = metrics.pairwise_rank_counts(scored_df, ["split_name"]).selectExpr(
        "split_name", "try_divide(wins, double(positives) * negatives) AS roc_auc"
    )
    return metrics_df.join(auc_df, "split_name")


def _ingest_labelled_records(
    spark: SparkSession, csv_path: str, output_path: str
) -> DataFrame:
    """Write the valid records and quarantine malformed or unlabelled ones.

    Return the valid records, dropping columns that are missing from every input file.
    """
    header_observation = Observation()
    header_checks = [
        F.bool_or(F.array_contains("header", name)).alias(name.lower())
        for name in (*CUSTOMER_HEADERS, TARGET_HEADER)
    ]
    reason = F.when(F.col("is_malformed"), "malformed").when(
        F.isnull(TARGET), "unlabelled"
    )
    raw_df = csv_exports.read_records(spark, csv_path).observe(
        header_observation, *header_checks
    )
    parsed_df = (
        csv_exports.parse_records(raw_df.filter("record IS NOT NULL"))
        .withColumns(
            {"reason": reason, "record": F.when(reason.isNotNull(), F.col("record"))}
        )
        .drop("header", "is_malformed")
    )
    accepted_df = write_validated(parsed_df, output_path, F.isnull("reason")).accepted
    missing_columns = [
        name for name, present in header_observation.get.items() if not present
    ]
    if TARGET in missing_columns:
        raise ValueError(
            f"No file at {csv_path} has the target column {TARGET_HEADER!r}."
        )
    return accepted_df.drop("reason", "record", *missing_columns)
