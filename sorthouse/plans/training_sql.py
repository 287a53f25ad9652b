"""DuckDB reference SQL for the root splits of the boosted trees."""

from sorthouse.plans.features_sql import encoded_features_sql
from sorthouse.plans.shared_sql import LABELLED_CUSTOMERS

BOOSTED_ROOT_SPLITS = f"""
WITH by_class AS (
    SELECT *, unnest(labels) AS class_label, 1 / len(labels) AS p
    FROM {encoded_features_sql(LABELLED_CUSTOMERS)}
    JOIN (
        SELECT row_id, segmentation, list(DISTINCT segmentation) OVER () AS labels FROM {LABELLED_CUSTOMERS}
    ) USING (row_id)),
by_value AS (
    SELECT class_label, place, name, plain AS threshold, p, count(*) AS n,
        count(*) FILTER (segmentation = class_label) AS own
    FROM by_class GROUP BY ALL),
sides AS (
    SELECT *, 2 * p * (1 - p) AS h,
        sum(n) OVER up_to - n AS n_below, sum(own) OVER up_to - own AS own_below,
        sum(n) OVER whole AS n_all, sum(own) OVER whole AS own_all
    FROM by_value
    WINDOW whole AS (PARTITION BY class_label, place),
        up_to AS (PARTITION BY class_label, place ORDER BY threshold)),
best AS (
    SELECT *, pow(p * n_below - own_below, 2) / (h * n_below + 1)
        + pow(p * (n_all - n_below) - (own_all - own_below), 2) / (h * (n_all - n_below) + 1)
        - pow(p * n_all - own_all, 2) / (h * n_all + 1) AS gain
    FROM sides WHERE h * least(n_below, n_all - n_below) >= 1
    QUALIFY row_number() OVER (PARTITION BY class_label, place ORDER BY gain DESC, threshold) = 1)
SELECT class_label, name AS feature_name, threshold, CAST(n_below AS BIGINT) AS below_count, gain,
    row_number() OVER (PARTITION BY class_label ORDER BY gain DESC, place) = 1 AS is_root
FROM best WHERE gain > 1e-6
"""
