"""DuckDB reference SQL for the preprocessing queries."""

from sorthouse.plans.shared_sql import (
    CATEGORICAL_FIELDS,
    CURRENT_ARTIFACTS,
    FIELD_TOKENS,
    FLAG_TOKENS,
    LABELLED_CUSTOMERS,
    NUMERIC_FIELDS,
    artifact_features_sql,
    unpivot_fields_sql,
    finite_or,
    with_current_artifact_sql,
)

BOOLEAN_MODES = f"""
SELECT field, count(*) FILTER (code = 1) AS one_count, count(*) FILTER (code = 0) AS zero_count,
    count(*) - count(code) AS other_count, CAST(one_count > zero_count AS INTEGER) AS fill_value
FROM {unpivot_fields_sql(LABELLED_CUSTOMERS)} WHERE field IN {list(FLAG_TOKENS)} GROUP BY field
"""

NUMERIC_STATS = f"""
SELECT field, count(*) - count(num) AS missing_count, median, avg(coalesce(num, median)) AS mean,
    coalesce(nullif(stddev_pop(coalesce(num, median)), 0), 1) AS std
FROM (
    SELECT field, num, coalesce(median(num) OVER (PARTITION BY field), 0) AS median
    FROM {unpivot_fields_sql(LABELLED_CUSTOMERS)} WHERE field IN {NUMERIC_FIELDS})
GROUP BY field, median
"""

CATEGORY_LEVELS = f"""
SELECT field,
    CAST(row_number() OVER (PARTITION BY field ORDER BY sum(seen) = 0, level) - 1 AS INTEGER)
        AS level_index,
    level AS level_name, CAST(sum(seen) AS BIGINT) AS row_count
FROM (
    SELECT field, level, 1 AS seen FROM {unpivot_fields_sql(LABELLED_CUSTOMERS)} WHERE field IN {CATEGORICAL_FIELDS}
    UNION ALL SELECT unnest({CATEGORICAL_FIELDS}), 'Missing', 0)
GROUP BY field, level
"""


def encoded_features_sql(relation: str) -> str:
    """Build SQL with one row per input row and feature, with ``plain`` and ``scaled`` values."""
    field_order = [*FIELD_TOKENS, *CATEGORICAL_FIELDS, *NUMERIC_FIELDS]
    imputed = "coalesce(num, median)"
    return f"""(
        SELECT row_id, field, (list_position({field_order}, field), level_index) AS place,
            concat_ws('_', field, if(field = 'spending_score', 'ordinal', level_name)) AS name,
            CASE WHEN field IN {NUMERIC_FIELDS} THEN {finite_or(imputed, "0")}
                WHEN field IN {CATEGORICAL_FIELDS} THEN CAST(level = level_name AS INTEGER)
                ELSE coalesce(code, fill_value, -1) END AS plain,
            if(field IN {NUMERIC_FIELDS}, {finite_or(f"({imputed} - mean) / std", "0")}, plain) AS scaled
        FROM {unpivot_fields_sql(relation)} LEFT JOIN ({BOOLEAN_MODES}) USING (field)
            LEFT JOIN ({NUMERIC_STATS}) USING (field)
            LEFT JOIN ({CATEGORY_LEVELS}) USING (field))"""


_ENCODED_PROSPECTS = encoded_features_sql("prospects")

ENCODE_TOKENS = f"""
SELECT row_id,
    max(plain::INTEGER) FILTER (field = 'gender') AS gender,
    max(plain::INTEGER) FILTER (field = 'ever_married') AS ever_married,
    max(plain::INTEGER) FILTER (field = 'graduated') AS graduated,
    max(plain::INTEGER) FILTER (field = 'spending_score') AS spending_score_ordinal
FROM {_ENCODED_PROSPECTS} GROUP BY row_id
"""

IMPUTE_AND_STANDARDIZE = f"""
SELECT row_id,
    max(plain) FILTER (field = 'age') AS age,
    max(plain) FILTER (field = 'work_experience') AS work_experience,
    max(plain) FILTER (field = 'family_size') AS family_size,
    max(scaled) FILTER (field = 'age') AS age_z,
    max(scaled) FILTER (field = 'work_experience') AS work_experience_z,
    max(scaled) FILTER (field = 'family_size') AS family_size_z
FROM {_ENCODED_PROSPECTS} GROUP BY row_id
"""

ONE_HOT_ENCODE = f"""
SELECT row_id,
    list(plain::INTEGER ORDER BY place) FILTER (field = 'profession') AS profession_onehot,
    list(plain::INTEGER ORDER BY place) FILTER (field = 'var_1') AS var_1_onehot
FROM {_ENCODED_PROSPECTS} GROUP BY row_id
"""

LINEAR_FEATURES = f"""
SELECT row_id, list(scaled ORDER BY place) AS features FROM {_ENCODED_PROSPECTS} GROUP BY row_id
"""

TREE_FEATURES = f"""
SELECT row_id, list(plain ORDER BY place) AS features FROM {_ENCODED_PROSPECTS} GROUP BY row_id
"""

_PROSPECTS_FOR_BOTH_MODELS = f"({with_current_artifact_sql('prospects', 'logreg')} UNION ALL {with_current_artifact_sql('prospects', 'xgb')})"

SAVED_STATE_FEATURES = f"""
SELECT row_id, model_key, features
FROM {artifact_features_sql(_PROSPECTS_FOR_BOTH_MODELS)} JOIN {CURRENT_ARTIFACTS} USING (file_name)
"""

ENCODE_LABELS = f"""
SELECT row_id, segmentation,
    CAST(dense_rank() OVER (ORDER BY segmentation) - 1 AS INTEGER) AS label_index,
    CAST(count(DISTINCT segmentation) OVER () AS INTEGER) AS class_count
FROM {LABELLED_CUSTOMERS}
"""
