"""Monitoring reports on the scoring service's requests and model behaviour."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sorthouse.functions.literals import nested_literal
from sorthouse.functions.text import finite_or_null
from sorthouse.learning.artifact import Artifact
from sorthouse.operators import metrics
from sorthouse.operators.fields import CUSTOMER_ROLES, FieldRoles
from sorthouse.operators.requests import OK
from sorthouse.operators.scoring import confidence, score, score_routed


def outcomes_by_caller(validated_df: DataFrame) -> DataFrame:
    """Summarize requests, rejections, records, top rejection reason and last outcome per caller."""
    by_outcome_df = validated_df.groupBy("caller_id", "outcome").agg(
        F.count("*").alias("requests"),
        F.sum("record_count").alias("records"),
        F.max("record_count").alias("largest"),
        F.max(F.struct("received_at", "request_id")).alias("latest"),
    )
    rejected_filter = f"FILTER (WHERE outcome != '{OK}')"
    return by_outcome_df.groupBy("caller_id").agg(
        F.expr("sum(requests) AS request_count"),
        F.expr(f"coalesce(sum(requests) {rejected_filter}, 0) AS rejected_count"),
        F.expr("coalesce(sum(records), 0) AS record_count"),
        F.expr("coalesce(max(largest), 0) AS largest_request"),
        F.expr(
            f"min_by(outcome, (-requests, outcome)) {rejected_filter} AS main_reason"
        ),
        F.expr("max_by(outcome, latest) AS last_outcome"),
    )


def hourly_outcomes(validated_df: DataFrame) -> DataFrame:
    """Count requests and records by ``received_at`` hour and ``outcome``. Supports streaming."""
    return validated_df.groupBy(
        F.col("received_at").cast("date").alias("received_date"),
        F.hour("received_at").alias("received_hour"),
        "outcome",
    ).agg(
        F.count("*").alias("request_count"),
        F.expr("coalesce(sum(record_count), 0) AS record_count"),
    )


def fallback_rates(
    records_df: DataFrame,
    artifacts: Mapping[str, Artifact],
    roles: FieldRoles = CUSTOMER_ROLES,
) -> DataFrame:
    """Compute how often preprocessing imputes or ignores a value, per ``model_key`` and field."""

    def is_unusable(field: str) -> Column:
        if field in roles.categories:
            levels = {
                key: list(a.state.cat_levels.get(field, []))
                for key, a in artifacts.items()
            }
            known_levels = nested_literal(levels, "map<string,array<string>>")[
                F.col("model_key")
            ]
            return ~F.array_contains(known_levels, F.col(field))
        return F.isnotnull(field) & F.isnull(finite_or_null(roles.parsed(field)))

    field_stats = [
        F.struct(
            F.lit(field).alias("field"),
            F.count_if(F.isnull(field)).alias("null_count"),
            F.count_if(is_unusable(field)).alias("unusable_count"),
        )
        for field in roles.fields
    ]
    return (
        records_df.groupBy("model_key")
        .agg(F.count("*").alias("record_count"), F.array(*field_stats).alias("fields"))
        .select("model_key", "record_count", F.inline("fields"))
        .selectExpr(
            "model_key",
            "field",
            "record_count",
            "null_count",
            "unusable_count",
            "(null_count + unusable_count) / record_count AS fallback_share",
        )
    )


def evaluate_artifacts(
    df: DataFrame, artifacts: Sequence[Artifact], label_col: str
) -> DataFrame:
    """Evaluate every artifact on every labelled row in one scan, as input for ``metrics``."""
    indexes = nested_literal(list(range(len(artifacts))), "array<int>")
    exploded_df = df.withColumn("_model", F.explode(indexes))
    return metrics.evaluate_predictions(
        score_routed(exploded_df, artifacts, F.col("_model")), label_col
    )


def agreement(df: DataFrame, artifacts: Mapping[str, Artifact]) -> DataFrame:
    """Cross-tabulate the predictions of several named models on the same rows.

    Each combination gets its ``row_count`` and ``share``, and each model's mean confidence.
    """
    for name, artifact in artifacts.items():
        df = score(df, artifact).withColumns(
            {
                f"{name}_prediction": F.col("prediction"),
                f"{name}_confidence": confidence(),
            }
        )
    prediction_cols = [f"{name}_prediction" for name in artifacts]
    confidence_cols = [f"{name}_confidence" for name in artifacts]
    crosstab_df = df.groupBy(*prediction_cols).agg(
        F.count("*").alias("row_count"),
        *(F.avg(name).alias(name) for name in confidence_cols),
    )
    # The unpartitioned window holds only one row per combination of classes.
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy())
    return crosstab_df.select(
        *prediction_cols, "row_count", share.alias("share"), *confidence_cols
    )
