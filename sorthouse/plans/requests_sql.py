"""DuckDB reference SQL for the request queries."""

from sorthouse.operators.fields import CUSTOMER_HEADERS
from sorthouse.plans.shared_sql import (
    CATEGORICAL_FIELDS,
    CURRENT_ARTIFACTS,
    NUMERIC_FIELDS,
    unpivot_fields_sql,
    number,
    predictions_sql,
    normalize_token_sql,
)

REQUEST_OUTCOMES = f"""(
    SELECT *, json_type(doc, '$.data') AS shape,
        if(shape = 'OBJECT', [json_extract(doc, '$.data')], json_extract(doc, '$.data[*]'))
            AS items,
        shape IN ('OBJECT', 'ARRAY')
            AND len(items) = len(list_filter(items, lambda item: json_type(item) = 'OBJECT'))
            AS has_records,
        CASE coalesce(json_type(doc, '$.model'), 'absent') WHEN 'absent' THEN 'xgb'
            WHEN 'VARCHAR' THEN {normalize_token_sql("json_extract_string(doc, '$.model')")} END AS wanted,
        CASE WHEN coalesce(json_type(doc), 'NULL') = 'NULL' THEN 'invalid_json'
            WHEN json_type(doc) != 'OBJECT' THEN 'not_object'
            WHEN coalesce(shape, 'NULL') = 'NULL' THEN 'missing_data'
            WHEN served IS NULL THEN 'no_models'
            WHEN list_contains(served, wanted) IS NOT TRUE THEN 'unknown_model'
            WHEN NOT has_records THEN 'bad_payload'
            WHEN len(items) = 0 THEN 'empty_data' ELSE 'ok' END AS outcome,
        if(outcome = 'ok', wanted, NULL) AS model_key,
        if(outcome = 'ok', CAST(len(items) AS INTEGER), NULL) AS record_count
    FROM (
        SELECT DISTINCT *, if(json_valid(body), body, NULL) AS doc,
            (SELECT list(model_key) FROM {CURRENT_ARTIFACTS}) AS served
        FROM score_requests))"""

VALIDATE_REQUESTS = (
    f"SELECT request_id, outcome, model_key, record_count FROM {REQUEST_OUTCOMES}"
)

_RECORD_FIELDS = ", ".join(
    f"item ->> '$.{name}' AS {name.lower()}" for name in CUSTOMER_HEADERS
)
_RECORDS = f"""(
    SELECT request_id, CAST(place - 1 AS INTEGER) AS record_index, {_RECORD_FIELDS}, model_key
    FROM (
        SELECT request_id, model_key, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM {REQUEST_OUTCOMES} WHERE has_records))"""

REQUEST_RECORDS = f"""
SELECT * EXCLUDE (model_key) REPLACE ({", ".join(f"{number(field)} AS {field}" for field in NUMERIC_FIELDS)})
FROM {_RECORDS}
"""

_ROUTED_RECORDS = f"""(
    SELECT records.*, [request_id, record_index] AS row_id, file_name
    FROM {_RECORDS} records JOIN {CURRENT_ARTIFACTS} USING (model_key))"""

SCORED_RECORDS = f"""
SELECT row_id[1] AS request_id, CAST(row_id[2] AS INTEGER) AS record_index,
    artifact[:-21] AS model_key, artifact, prediction, probabilities
FROM {predictions_sql(_ROUTED_RECORDS)}
"""

ANSWER_SCORE_REQUESTS = f"""
SELECT request_id, outcome, model_key, artifact, record_count, predictions, probabilities
FROM ({VALIDATE_REQUESTS}) LEFT JOIN (
    SELECT request_id, artifact, list(prediction ORDER BY record_index) AS predictions,
        list(probabilities ORDER BY record_index) AS probabilities
    FROM ({SCORED_RECORDS}) GROUP BY request_id, artifact) USING (request_id)
"""

REQUEST_OUTCOMES_BY_CALLER = f"""
SELECT caller_id, count(*) AS request_count, count(*) FILTER (outcome != 'ok') AS rejected_count,
    CAST(coalesce(sum(records), 0) AS BIGINT) AS record_count,
    coalesce(max(records), 0) AS largest_request,
    first(outcome ORDER BY alike DESC, outcome) FILTER (outcome != 'ok') AS main_reason,
    last(outcome ORDER BY received_at, request_id) AS last_outcome
FROM (
    SELECT *, record_count AS records, count(*) OVER (PARTITION BY caller_id, outcome) AS alike
    FROM {REQUEST_OUTCOMES})
GROUP BY caller_id
"""

SERVING_FALLBACK_RATES = f"""
SELECT model_key, field, count(*) AS record_count, count(*) - count(raw) AS null_count,
    count(raw) FILTER (
        CASE WHEN field IN {NUMERIC_FIELDS} THEN isfinite(num) IS NOT TRUE
            WHEN field IN {CATEGORICAL_FIELDS} THEN list_contains(levels, raw) IS NOT TRUE
            ELSE code IS NULL END) AS unusable_count,
    (null_count + unusable_count) / record_count AS fallback_share
FROM {unpivot_fields_sql(_RECORDS)}
    LEFT JOIN (SELECT model_key, unnest(cat_levels, max_depth := 2) FROM {CURRENT_ARTIFACTS})
    USING (model_key, field)
WHERE model_key IS NOT NULL GROUP BY model_key, field
"""
