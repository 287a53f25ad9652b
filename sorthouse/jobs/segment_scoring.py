"""Score customers and requests with published segment models.

``artifacts`` is always a registry table, as returned by ``read_registry``.
"""

from __future__ import annotations

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.learning.artifact import Artifact
from sorthouse.operators import metrics
from sorthouse.operators.labels import filter_labelled
from sorthouse.operators.monitoring import evaluate_artifacts
from sorthouse.operators.requests import (
    OK,
    build_responses,
    score_records,
    validate_requests,
)
from sorthouse.operators.scoring import score
from sorthouse.operators.sizing import spread
from sorthouse.session import checkpoint
from sorthouse.sources import registry
from sorthouse.sources.batch_table import KeyedTable
from sorthouse.sources.tables import ValidatedRows, write_validated, write_table

# Number of models evaluated per scan of the input when comparing models.
_MODELS_PER_SCAN = 16


def score_table(
    customers: DataFrame, artifacts: DataFrame, model_key: str, output: str
) -> DataFrame:
    """Score all rows with the current ``model_key`` artifact and write a new prediction table."""
    artifact = registry.load_current(artifacts, [model_key])[model_key]
    return write_table(
        score(customers, artifact).drop(*artifact.state.roles.fields), output
    )


def answer_requests(
    requests: DataFrame, artifacts: DataFrame, output: str
) -> ValidatedRows:
    """Write a JSON ``response`` for valid requests, and the body and reason for rejected ones."""
    input_df = spread(requests.select("request_id", "body"))
    responses = build_responses(
        score_records(input_df, _load_models_for_requests(input_df, artifacts))
    )
    return write_validated(responses, output, F.col("outcome") == OK)


def _load_models_for_requests(
    requests: DataFrame, artifacts: DataFrame
) -> dict[str, Artifact]:
    """Load current models. Over the parameter limit, an extra scan selects only requested ones."""
    artifact_names = registry.current_names(artifacts)
    max_parameters = limits.MODEL_PARAMETERS.value(requests.sparkSession)
    if registry.parameter_count(artifacts, artifact_names.values()) > max_parameters:
        requested_keys_df = (
            validate_requests(requests, artifact_names)
            .select("model_key")
            .dropna()
            .distinct()
        )
        # Load at least one model, or responses would wrongly report an empty registry.
        keys = [key for (key,) in limits.MODELS.collect(requested_keys_df)] or [
            min(artifact_names)
        ]
        artifact_names = {key: artifact_names[key] for key in keys}
    return dict(
        zip(
            artifact_names,
            registry.load_artifacts(artifacts, list(artifact_names.values())),
        )
    )


def refresh_predictions(
    customers: DataFrame, artifact: Artifact, table_path: str, key: str = "row_id"
) -> DataFrame:
    """Upsert an artifact's predictions into a stored table and return the updated table.

    Only rows that are missing or were scored by another artifact are scored and written. Each
    keeps the prediction it replaces as ``previous_prediction``.
    """
    table = KeyedTable(customers.sparkSession, table_path, [key])
    batch_id = table.next_batch_id()
    if batch_id:
        stored_df = table.read().selectExpr(
            key, "artifact AS stored_artifact", "prediction AS previous_prediction"
        )
        is_current = F.col("stored_artifact").eqNullSafe(artifact.file_name)
        stale_df = customers.join(stored_df, key, "left").filter(~is_current)
    else:
        stale_df = customers.withColumn(
            "previous_prediction", F.lit(None).cast("string")
        )
    scored_df = score(stale_df, artifact).select(
        key, "artifact", "prediction", "previous_prediction"
    )
    table.write_batch(scored_df, batch_id)
    return table.read()


def compare_models(
    customers: DataFrame, artifacts: DataFrame, label_col: str
) -> DataFrame:
    """Evaluate every published artifact on labelled rows and flag the currently served versions."""
    versions = registry.parse_versions(artifacts).select("file_name", "model_key")
    version_rows = limits.MODELS.collect(versions)
    labelled_df = spread(filter_labelled(customers, label_col))
    model_batches = list(
        batched([row.file_name for row in version_rows], _MODELS_PER_SCAN)
    ) or [()]

    def evaluate_batch(file_names: tuple[str, ...]) -> DataFrame:
        # Checkpoint the metrics so this batch's models can be freed before the next batch loads.
        evaluated_df = evaluate_artifacts(
            labelled_df, registry.load_artifacts(artifacts, file_names), label_col
        )
        return checkpoint(metrics.summarize(evaluated_df, ["artifact"]))

    summary_df = reduce(DataFrame.union, map(evaluate_batch, model_batches))
    metrics_df = summary_df.withColumnRenamed("artifact", "file_name")
    return versions.join(metrics_df, "file_name", "left").selectExpr(
        "file_name",
        "model_key",
        "file_name = max(file_name) OVER (PARTITION BY model_key) AS is_current",
        "coalesce(row_count, 0) AS row_count",
        "accuracy",
        "balanced_accuracy",
        "log_loss",
    )
