"""DuckDB reference SQL for the exploration queries."""

from sorthouse.plans.shared_sql import (
    CATEGORICAL_FIELDS,
    NUMERIC_FIELDS,
    unpivot_fields_sql,
    finite_or,
)

_SCOPED = """(
    SELECT 'all' AS scope, * FROM segment_customers
    UNION ALL SELECT 'segment ' || segmentation, * FROM segment_customers
    WHERE segmentation IS NOT NULL)"""

VALUE_FREQUENCIES = f"""
SELECT scope, field, raw_value, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY scope, field) AS share
FROM {_SCOPED} UNPIVOT INCLUDE NULLS (raw_value FOR field IN (
    gender, ever_married, graduated, profession, spending_score, var_1, segmentation))
GROUP BY scope, field, raw_value
"""

NUMERIC_DISTRIBUTIONS = f"""
SELECT scope, field, count(x) AS number_count, count(*) - count(x) AS missing_count,
    min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median,
    quantile_cont(x, 0.75) AS q3, max(x) AS maximum, avg(x) AS mean, stddev_samp(x) AS std
FROM (SELECT *, {finite_or("num", "NULL")} AS x FROM {unpivot_fields_sql(_SCOPED)} WHERE field IN {NUMERIC_FIELDS})
GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH parsed AS (
    SELECT row_id, field, if(field IN {NUMERIC_FIELDS}, {finite_or("num", "NULL")}, code) AS x
    FROM {unpivot_fields_sql("segment_customers")} WHERE field NOT IN {CATEGORICAL_FIELDS})
SELECT a.field AS field_a, b.field AS field_b, count(a.x + b.x) AS pair_count,
    {finite_or("corr(a.x, b.x)", "NULL")} AS correlation
FROM parsed a JOIN parsed b ON a.row_id = b.row_id AND a.field < b.field
GROUP BY ALL
"""
