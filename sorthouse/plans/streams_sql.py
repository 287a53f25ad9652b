"""DuckDB reference SQL for the streaming output tables after all input is processed."""

from sorthouse.plans.evaluation_sql import EVALUATED_OUTPUTS
from sorthouse.plans.requests_sql import REQUEST_OUTCOMES
from sorthouse.plans.shared_sql import with_current_artifact_sql, predictions_sql

HOURLY_REQUEST_OUTCOMES = f"""
SELECT CAST(received_at AS DATE) AS received_date,
    CAST(hour(received_at) AS INTEGER) AS received_hour, outcome, count(*) AS request_count,
    CAST(coalesce(sum(record_count), 0) AS BIGINT) AS record_count
FROM {REQUEST_OUTCOMES} GROUP BY ALL
"""

ERRORS_BY_CLASS = f"""
SELECT run_id, split_name, label_index, count(*) AS total_count,
    count(*) FILTER (predicted != label_index) AS wrong_count, avg(loss) AS log_loss
FROM {EVALUATED_OUTPUTS} GROUP BY ALL
"""

_LATEST_PROFILES = """(
    FROM prospects WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1)"""

CUSTOMER_SEGMENTS = f"""
SELECT customer_id, row_id, artifact, prediction, confidence
FROM {predictions_sql(with_current_artifact_sql(_LATEST_PROFILES, "xgb"))} JOIN prospects USING (row_id)
"""
