"""DuckDB reference SQL for the evaluation queries."""

from sorthouse.plans.shared_sql import loss

CLASS_NAMES = """
SELECT model_version,
    CAST(row_number() OVER (PARTITION BY model_version ORDER BY CAST(key AS BIGINT)) - 1 AS INTEGER)
        AS label_index,
    value ->> '$' AS class_name
FROM image_models, json_each(class_names_json)
"""

_OUTPUTS = f"""(
    SELECT *, len(probabilities) > 0 AND len(probabilities)
            = len(list_filter(probabilities, lambda p: p BETWEEN 0 AND 1)) AS valid,
        if(valid, list_position(probabilities, list_max(probabilities)) - 1, NULL) AS predicted,
        coalesce(valid AND label_index >= 0 AND label_index < len(probabilities), false) AS graded,
        {loss("probabilities[label_index + 1]")} AS loss
    FROM eval_outputs LEFT JOIN (
        SELECT model_version, list(class_name ORDER BY label_index) AS names
        FROM ({CLASS_NAMES}) GROUP BY model_version) USING (model_version))"""

EVALUATED_OUTPUTS = f"(FROM {_OUTPUTS} WHERE graded)"
_TEST_OUTPUTS = f"(FROM {EVALUATED_OUTPUTS} WHERE split_name = 'test')"


def _class_name_sql(index: str) -> str:
    return f"coalesce(names[{index} + 1], CAST({index} AS VARCHAR))"


ACCURACY_AND_LOSS = f"""
SELECT run_id, split_name, count(*) FILTER (graded) AS graded_count,
    count(*) FILTER (NOT graded) AS skipped_count,
    count(*) FILTER (graded AND predicted = label_index) AS correct_count,
    correct_count / nullif(graded_count, 0) AS accuracy, avg(loss) FILTER (graded) AS log_loss
FROM {_OUTPUTS} GROUP BY run_id, split_name
"""

BALANCED_ACCURACY = f"""
SELECT run_id, split_name, CAST(count(*) AS INTEGER) AS class_count,
    avg(recall) AS balanced_accuracy
FROM (
    SELECT run_id, split_name, label_index, avg(CAST(predicted = label_index AS INTEGER)) AS recall
    FROM {EVALUATED_OUTPUTS} GROUP BY ALL)
GROUP BY ALL
"""

CLASSIFICATION_REPORT = f"""
WITH sides AS (
    SELECT run_id, label_index AS class, 1 AS is_true, CAST(predicted = label_index AS INT) AS hit
    FROM {_TEST_OUTPUTS}
    UNION ALL SELECT run_id, predicted, 0, 0 FROM {_TEST_OUTPUTS}),
classes AS (
    SELECT run_id, class, CAST(sum(is_true) AS BIGINT) AS n,
        coalesce(sum(hit) / nullif(sum(1 - is_true), 0), 0) AS p,
        coalesce(sum(hit) / nullif(sum(is_true), 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM sides GROUP BY run_id, class)
SELECT run_id, CAST(class AS VARCHAR) AS entry, p AS "precision", r AS recall, f AS f1, n AS support
FROM classes
UNION ALL SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT
FROM classes GROUP BY run_id
UNION ALL SELECT run_id, 'weighted avg', sum(n * p) / sum(n), sum(n * r) / sum(n),
    sum(n * f) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY run_id
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, sum(hit) / sum(is_true), sum(is_true)::BIGINT
FROM sides GROUP BY run_id
"""

CLASS_ERRORS = f"""
SELECT run_id, model_version, CAST(class AS INTEGER) AS label_index, {_class_name_sql("class")} AS class_name,
    count(wrong) AS total_count, count(*) FILTER (wrong) AS wrong_count
FROM (
    SELECT run_id, model_version, names, label_index AS class, predicted != label_index AS wrong
    FROM {_TEST_OUTPUTS}
    UNION ALL SELECT run_id, model_version, names, unnest(range(len(names))), NULL FROM {_TEST_OUTPUTS})
GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
SELECT run_id, split_name, label_index, predicted AS predicted_index, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, split_name, label_index) AS share
FROM {EVALUATED_OUTPUTS} GROUP BY run_id, split_name, label_index, predicted
"""

EXAMPLE_PREDICTIONS = f"""
SELECT run_id, predicted = label_index AS is_correct,
    CAST(row_number() OVER (PARTITION BY run_id, is_correct ORDER BY output_id) AS INT) AS place,
    output_id, {_class_name_sql("label_index")} AS true_class, {_class_name_sql("predicted")} AS predicted_class,
    CAST(list_max(probabilities) AS DOUBLE) AS confidence
FROM {_TEST_OUTPUTS} QUALIFY place <= 5
"""

DECODE_PREDICTIONS = f"""
SELECT output_id, predicted AS predicted_index, {_class_name_sql("predicted")} AS class_name,
    CAST(probabilities[predicted + 1] AS DOUBLE) AS confidence
FROM {_OUTPUTS}
"""

_RANKED = f"""(
    SELECT output_id,
        CAST(row_number() OVER (PARTITION BY output_id ORDER BY p DESC, i) AS INTEGER) AS place,
        CAST(i AS INTEGER) AS class_index, {_class_name_sql("i")} AS class_name,
        CAST(p AS DOUBLE) AS probability
    FROM (
        SELECT *, unnest(probabilities) AS p, generate_subscripts(probabilities, 1) - 1 AS i
        FROM {_OUTPUTS} WHERE valid))"""

TOP_K_CLASSES = f"SELECT * FROM {_RANKED} WHERE place <= 3"

FORMAT_PROBABILITIES = f"""
SELECT output_id,
    arg_min('Top prediction: ' || class_name || ' (' || shown || ')', place) AS headline,
    string_agg(class_name || ' - ' || shown, '; ' ORDER BY place) AS listing
FROM (
    SELECT *, CAST(floor(probability * 1000 + 0.5) AS INTEGER) AS tenths,
        (tenths // 10) || '.' || (tenths % 10) || '%' AS shown
    FROM {_RANKED})
GROUP BY output_id
"""

ROC_AUC_REPORT = f"""
WITH graded AS {EVALUATED_OUTPUTS}, scored AS (
    SELECT run_id, split_name, CAST(class AS VARCHAR) AS entry,
        coalesce(probabilities[class + 1], 0) AS score, class = label_index AS positive
    FROM graded JOIN (SELECT DISTINCT run_id, split_name, label_index AS class FROM graded)
        USING (run_id, split_name)
    UNION ALL
    SELECT run_id, split_name, 'micro avg', unnest(probabilities),
        generate_subscripts(probabilities, 1) = label_index + 1
    FROM graded
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS middle_rank
    FROM scored WINDOW by_score AS (PARTITION BY run_id, split_name, entry ORDER BY score)
), areas AS (
    SELECT run_id, split_name, entry, count(*) FILTER (positive) AS support,
        (sum(middle_rank) FILTER (positive) - support * (support + 1) / 2)
            / nullif(support * (count(*) - support), 0) AS auc
    FROM ranked GROUP BY run_id, split_name, entry
)
FROM areas
UNION ALL
SELECT run_id, split_name, unnest(['macro avg', 'weighted avg']), CAST(sum(support) AS BIGINT),
    unnest([avg(auc), sum(auc * support) / sum(support) FILTER (auc IS NOT NULL)])
FROM areas WHERE entry != 'micro avg' GROUP BY run_id, split_name
"""
