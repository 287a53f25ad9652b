"""DuckDB reference SQL for the tuning reports."""

_CANDIDATES = """(
    SELECT search_id, stage, params, count(*) AS trial_count,
        count(*) FILTER (score IS NULL OR isnan(score)) AS failures,
        avg(score) FILTER (NOT isnan(score)) AS mean_score,
        avg(train_score) FILTER (NOT isnan(train_score)) AS mean_train_score
    FROM (SELECT DISTINCT * FROM tuning_trials) GROUP BY ALL)"""

BEST_CANDIDATE = f"""
SELECT search_id, stage, params, mean_score, trial_count, candidate_count, failed_count
FROM (
    SELECT *, count(*) OVER grid AS candidate_count,
        count(*) FILTER (failures > 0) OVER grid AS failed_count,
        max(mean_score) FILTER (failures = 0) OVER grid AS highest
    FROM {_CANDIDATES} WINDOW grid AS (PARTITION BY search_id, stage))
WHERE failures = 0 AND highest - mean_score <= 1e-9
QUALIFY row_number() OVER (PARTITION BY search_id, stage ORDER BY params) = 1
"""

STAGED_BEST_PARAMS = f"""
SELECT search_id, param, arg_max(setting, stage) AS setting, max(stage) AS stage, final_score
FROM (
    SELECT search_id, stage, final_score, unnest(params, max_depth := 2)
    FROM (
        SELECT *, arg_max(mean_score, stage) OVER (PARTITION BY search_id) AS final_score
        FROM ({BEST_CANDIDATE})))
GROUP BY search_id, param, final_score
"""

TUNING_SURFACE = f"""
SELECT search_id, stage,
    CAST(row_number() OVER (PARTITION BY search_id, stage ORDER BY params) - 1 AS INTEGER)
        AS candidate,
    params[1].param AS param_a, params[1].setting AS setting_a,
    params[2].param AS param_b, params[2].setting AS setting_b,
    trial_count, failures AS failed_count, mean_score, mean_train_score,
    mean_train_score - mean_score AS gap
FROM {_CANDIDATES}
"""
