"""Registry queries over the segment models in ``model_artifacts``, and ``prospects`` scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sorthouse.jobs import segment_scoring
from sorthouse.operators import metrics, monitoring
from sorthouse.operators.fields import TARGET
from sorthouse.operators.sizing import spread
from sorthouse.plans.features import load_training_rows
from sorthouse.session import scratch_path
from sorthouse.sources import registry
from sorthouse.sources.registry import BOOSTED_KEY, LOGISTIC_KEY
from sorthouse.sources.tables import load_table


def latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently served artifact for each model key."""
    return registry.current_versions(load_table(spark, data_dir, "model_artifacts"))


def publish_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the artifacts to a new registry and read back their metadata.

    Publishing runs twice to simulate a restart; it is idempotent, so the second run is a no-op.
    """
    artifacts = load_table(spark, data_dir, "model_artifacts")
    registry_path = scratch_path(spark, "registry")
    registry.publish_rows(artifacts, registry_path)
    registry.publish_rows(artifacts, registry_path)
    return registry.with_sizes(
        registry.parse_versions(registry.read_registry(spark, registry_path))
    ).select(
        "file_name",
        "model_key",
        "stamp",
        "model_kind",
        "class_labels",
        "feature_columns",
        "cv_score",
        "scoring",
        "weight_count",
        "tree_count",
        "node_count",
    )


def _score_prospects(spark: SparkSession, data_dir: str, model_key: str) -> DataFrame:
    return segment_scoring.score_table(
        load_table(spark, data_dir, "prospects").drop("customer_id", "updated_at"),
        load_table(spark, data_dir, "model_artifacts"),
        model_key,
        scratch_path(spark, "predictions"),
    )


def score_prospects_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each prospect's segment and probabilities with the latest logistic model."""
    return _score_prospects(spark, data_dir, LOGISTIC_KEY)


def score_prospects_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each prospect's segment and probabilities with the latest boosted-tree model."""
    return _score_prospects(spark, data_dir, BOOSTED_KEY)


def compare_registry_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every published model, served or not, on the labelled customers."""
    customers = load_table(spark, data_dir, "segment_customers")
    artifacts = load_table(spark, data_dir, "model_artifacts")
    return segment_scoring.compare_models(customers, artifacts, TARGET)


def served_model_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-segment precision, recall, F1 and loss for each served model."""
    models = registry.load_current(load_table(spark, data_dir, "model_artifacts"))
    customers = spread(load_training_rows(spark, data_dir), "row_id")
    evaluated = monitoring.evaluate_artifacts(customers, list(models.values()), TARGET)
    return metrics.class_scores(evaluated, ["artifact"]).withColumnRenamed(
        "label", TARGET
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the served logistic and boosted models' predictions for the prospects."""
    artifacts = load_table(spark, data_dir, "model_artifacts")
    models = registry.load_current(artifacts, [LOGISTIC_KEY, BOOSTED_KEY])
    models_by_name = {"logistic": models[LOGISTIC_KEY], "boosted": models[BOOSTED_KEY]}
    return monitoring.agreement(
        load_table(spark, data_dir, "prospects"), models_by_name
    )
