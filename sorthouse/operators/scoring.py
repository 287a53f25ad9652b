"""Score rows with segmentation models. Rows are scored independently, without a shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorthouse.arrays import softmax, matrix_to_list_array
from sorthouse.functions.literals import double_sql, name_sql, nested_literal
from sorthouse.functions.probabilities import argmax
from sorthouse.learning.artifact import LOGISTIC, Artifact
from sorthouse.operators.features import IndicatorFeature
from sorthouse.operators.fields import FieldRoles, parse_fields
from sorthouse.session import ship_package

_RESULT_COLUMNS = ("artifact", "prediction", "probabilities")
_PREDICTION_TYPE = "struct<class_index:int,chances:array<double>>"


def score(df: DataFrame, artifact: Artifact) -> DataFrame:
    """Add or replace the ``artifact`` name, ``prediction`` and per-label ``probabilities`` columns.

    Ties resolve to the lowest class index. Logistic models are evaluated entirely in the JVM.
    """
    if artifact.model_kind != LOGISTIC:
        return score_routed(df, [artifact], F.lit(0))

    input_df = df.drop(*_RESULT_COLUMNS).withColumn("_input", F.struct("*"))
    scored_df = _with_linear_scores(input_df, artifact)
    # Unrolling the softmax per class would make the generated method too large to compile.
    exp_scores = F.expr("transform(_scores, score -> exp(score - array_max(_scores)))")
    probabilities = F.expr("""aggregate(_odds, 0D, (total, odds) -> total + odds,
        total -> transform(_odds, odds -> odds / total))""")
    result_columns = _build_result_columns(
        [artifact], F.lit(0), argmax(F.col("_scores")), probabilities
    )
    return scored_df.withColumn("_odds", exp_scores).select("_input.*", *result_columns)


def _with_linear_scores(df: DataFrame, artifact: Artifact) -> DataFrame:
    """Add ``_scores``, using one weight lookup per categorical field regardless of cardinality."""
    model = artifact.model
    terms = [[double_sql(intercept)] for intercept in model.intercepts]
    input_columns = {}
    weights_by_field = defaultdict(dict)
    features = artifact.state.listed_features(df.columns)
    for feature, weights in zip(features, model.weights.T, strict=True):
        if isinstance(feature, IndicatorFeature):
            level_weights = weights_by_field[feature.field]
            level_weights[feature.level] = (
                weights + level_weights.get(feature.level, 0)
            ).tolist()
        elif feature:
            name = f"_value{len(input_columns)}"
            input_columns[name] = F.expr(feature.sql())
            for class_terms, weight in zip(terms, weights):
                class_terms.append(f"{double_sql(weight)} * {name}")
    for field, level_weights in weights_by_field.items():
        weight_map = nested_literal(level_weights, "map<string,array<double>>")
        name = f"_weights{len(input_columns)}"
        input_columns[name] = F.try_element_at(weight_map, name_sql(field))
        for index, class_terms in enumerate(terms):
            class_terms.append(f"coalesce(get({name}, {index}), 0D)")
    scores = F.expr(f"array({', '.join(map(' + '.join, terms))})")
    parsed_df = parse_fields(df, artifact.state.roles)
    return parsed_df.withColumns(input_columns).withColumn("_scores", scores)


def score_routed(
    df: DataFrame, artifacts: Sequence[Artifact], artifact_index: Column
) -> DataFrame:
    """Like ``score``, but route each row to the artifact at ``artifact_index``.

    The input is scanned once regardless of the number of models. A null index gives null results.
    """
    ship_package(df.sparkSession)
    roles = FieldRoles.union([artifact.state.roles for artifact in artifacts]).among(
        df.columns
    )
    for artifact in artifacts:
        artifact.state.check_columns(df.columns)
    fields = roles.fields

    @F.arrow_udf(_PREDICTION_TYPE)
    def predict(artifact_indices: pa.Array, *parsed_columns: pa.Array) -> pa.Array:
        return _predict_batch(
            artifacts,
            artifact_indices,
            pa.record_batch(list(parsed_columns), names=fields),
        )

    routed_df = df.withColumn("_choice", artifact_index.cast("int")).drop(
        *_RESULT_COLUMNS
    )
    scored_df = routed_df.withColumn(
        "_scored", predict("_choice", *map(roles.parsed, fields))
    )
    result_columns = _build_result_columns(
        artifacts, *map(F.col, ["_choice", "_scored.class_index", "_scored.chances"])
    )
    return scored_df.select("*", *result_columns).drop("_choice", "_scored")


def confidence(probabilities: str = "probabilities") -> Column:
    """Return the probability of the predicted label."""
    return F.array_max(F.map_values(probabilities))


def _predict_batch(
    artifacts: Sequence[Artifact], artifact_indices: pa.Array, batch: pa.RecordBatch
) -> pa.Array:
    """Score the rows grouped by model, then restore the original row order of the batch."""
    indices = artifact_indices.fill_null(-1).to_numpy()
    fields = [
        pa.field("class_index", pa.int32()),
        pa.field("chances", pa.list_(pa.float64())),
    ]
    chunks = [pa.nulls(1, pa.struct(fields))]
    result_positions = np.zeros(len(indices), dtype=np.int64)
    for index in np.unique(indices[indices >= 0]):
        row_indices = np.flatnonzero(indices == index)
        artifact = artifacts[index]
        scores = artifact.model.scores(
            artifact.state.feature_matrix(batch.take(row_indices))
        )
        columns = [
            pa.array(scores.argmax(axis=0), pa.int32()),
            matrix_to_list_array(softmax(scores).T),
        ]
        result_positions[row_indices] = sum(map(len, chunks)) + np.arange(
            len(row_indices)
        )
        chunks.append(pa.StructArray.from_arrays(columns, fields=fields))
    return pa.concat_arrays(chunks).take(result_positions)


def _build_result_columns(
    artifacts: Sequence[Artifact],
    artifact_index: Column,
    class_index: Column,
    probabilities: Column,
) -> list[Column]:
    names = nested_literal(
        [artifact.file_name for artifact in artifacts], "array<string>"
    )
    all_labels = [list(artifact.class_labels) for artifact in artifacts]
    labels = F.get(nested_literal(all_labels, "array<array<string>>"), artifact_index)
    return [
        F.get(names, artifact_index).alias("artifact"),
        F.get(labels, class_index).alias("prediction"),
        F.map_from_arrays(labels, probabilities).alias("probabilities"),
    ]
