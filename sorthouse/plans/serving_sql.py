"""DuckDB reference SQL for the registry and scoring queries."""

from sorthouse.plans.shared_sql import (
    CURRENT_ARTIFACTS,
    LABELLED_CUSTOMERS,
    ARTIFACT_VERSIONS,
    with_current_artifact_sql,
    loss,
    predictions_sql,
)

LATEST_MODELS = f"""
SELECT model_key, file_name AS artifact, stamp, model_kind, cv_score, scoring,
    CAST(len(feature_columns) AS INTEGER) AS feature_count, count(*) OVER same_key AS version_count
FROM {ARTIFACT_VERSIONS} WINDOW same_key AS (PARTITION BY model_key)
QUALIFY file_name = max(file_name) OVER same_key
"""

PUBLISH_MODELS = f"""
SELECT file_name, model_key, stamp, model_kind, class_labels, feature_columns, cv_score, scoring,
    CAST(len(flatten(weights)) AS INTEGER) AS weight_count,
    CAST(len(trees) AS INTEGER) AS tree_count,
    CAST(len(flatten([tree.nodes FOR tree IN trees])) AS INTEGER) AS node_count
FROM {ARTIFACT_VERSIONS}
"""

_LOGISTIC_PREDICTIONS = predictions_sql(
    with_current_artifact_sql("prospects", "logreg")
)
_BOOSTED_PREDICTIONS = predictions_sql(with_current_artifact_sql("prospects", "xgb"))

SCORE_PROSPECTS_LOGISTIC = (
    f"SELECT row_id, artifact, prediction, probabilities FROM {_LOGISTIC_PREDICTIONS}"
)

SCORE_PROSPECTS_BOOSTED = (
    f"SELECT row_id, artifact, prediction, probabilities FROM {_BOOSTED_PREDICTIONS}"
)

MODEL_AGREEMENT = f"""
SELECT a.prediction AS logistic_prediction, b.prediction AS boosted_prediction,
    count(*) AS row_count, count(*) / (SELECT count(*) FROM prospects) AS share,
    avg(a.confidence) AS logistic_confidence, avg(b.confidence) AS boosted_confidence
FROM {_LOGISTIC_PREDICTIONS} a JOIN {_BOOSTED_PREDICTIONS} b USING (row_id) GROUP BY a.prediction, b.prediction
"""

_LABELLED_FOR_ALL_MODELS = f"""(
    SELECT *, unnest((SELECT list(file_name) FROM {ARTIFACT_VERSIONS})) AS file_name FROM {LABELLED_CUSTOMERS})"""

COMPARE_REGISTRY_MODELS = f"""
WITH classes AS (
    SELECT artifact AS file_name, segmentation, count(*) AS n,
        count(*) FILTER (prediction = segmentation) AS hits,
        sum({loss("probabilities[segmentation]")}) AS loss
    FROM {predictions_sql(_LABELLED_FOR_ALL_MODELS)} JOIN {LABELLED_CUSTOMERS} USING (row_id) GROUP BY ALL)
SELECT file_name, model_key, file_name IN (SELECT file_name FROM {CURRENT_ARTIFACTS}) AS is_current,
    CAST(sum(n) AS BIGINT) AS row_count, sum(hits) / sum(n) AS accuracy,
    avg(hits / n) AS balanced_accuracy, sum(loss) / sum(n) AS log_loss
FROM classes JOIN {ARTIFACT_VERSIONS} USING (file_name) GROUP BY file_name, model_key
"""

_LABELLED_FOR_SERVED_MODELS = (
    f"(FROM {_LABELLED_FOR_ALL_MODELS} SEMI JOIN {CURRENT_ARTIFACTS} USING (file_name))"
)

SERVED_MODEL_CLASS_SCORES = f"""
WITH graded AS MATERIALIZED (FROM {predictions_sql(_LABELLED_FOR_SERVED_MODELS)} JOIN {LABELLED_CUSTOMERS} USING (row_id)),
truly AS (
    SELECT artifact, segmentation, count(*) AS n,
        count(*) FILTER (prediction = segmentation) AS hits,
        avg({loss("probabilities[segmentation]")}) AS log_loss
    FROM graded GROUP BY ALL),
predicted AS (SELECT artifact, prediction AS segmentation, count(*) AS m FROM graded GROUP BY ALL)
SELECT artifact, segmentation, coalesce(n, 0) AS support, coalesce(m, 0) AS predicted_count,
    coalesce(n - hits, 0) AS wrong_count, coalesce(hits / m, 0) AS "precision",
    coalesce(hits / n, 0) AS recall, coalesce(2 * hits / (n + m), 0) AS f1, log_loss
FROM truly FULL JOIN predicted USING (artifact, segmentation)
"""
