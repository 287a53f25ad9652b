"""Building blocks for the DuckDB statements that the tests compare the queries with.

The statements say plainly what a query returns and make no attempt to scale. They read the
standard tables as views of the same names.
"""

from __future__ import annotations

FLAG_TOKENS = {
    "gender": ["female", "male"],
    "ever_married": ["no", "yes"],
    "graduated": ["no", "yes"],
}
FIELD_TOKENS = {**FLAG_TOKENS, "spending_score": ["low", "average", "high"]}
NUMERIC_FIELDS = ["age", "work_experience", "family_size"]
CATEGORICAL_FIELDS = ["profession", "var_1"]

LABELLED_CUSTOMERS = "(SELECT * FROM segment_customers WHERE segmentation IS NOT NULL)"

ARTIFACT_VERSIONS = r"""(
    SELECT *, file_name[:-21] AS model_key, file_name[-19:-5] AS stamp
    FROM model_artifacts WHERE regexp_full_match(file_name, '.+_\d{8}_\d{6}\.pkl'))"""

CURRENT_ARTIFACTS = f"(FROM {ARTIFACT_VERSIONS} QUALIFY file_name = max(file_name) OVER (PARTITION BY model_key))"


def normalize_token_sql(text: str) -> str:
    space = r"[\s\v\x{85}\pZ]+"
    return f"lower(regexp_replace({text}, '^{space}|{space}$', '', 'g'))"


def number(text: str) -> str:
    pattern = r"(?i)^[\s\v]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[\s\v]*$"
    return f"try_cast(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"


def finite_or(value: str, otherwise: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} ELSE {otherwise} END"


def loss(probability: str) -> str:
    return f"-ln(least(greatest(coalesce(CAST({probability} AS DOUBLE), 0), 1e-7), 1 - 1e-7))"


def unpivot_fields_sql(rows: str) -> str:
    """One row per field, with its ``raw`` text read as a ``code``, a ``num`` and a ``level``."""
    fields = ", ".join([*FIELD_TOKENS, *NUMERIC_FIELDS, *CATEGORICAL_FIELDS])
    tokens = " ".join(
        f"WHEN '{field}' THEN {words}" for field, words in FIELD_TOKENS.items()
    )
    return f"""(
        SELECT *, list_position(CASE field {tokens} END, {normalize_token_sql("raw")}) - 1 AS code,
            {number("raw")} AS num, coalesce(raw, 'Missing') AS level
        FROM {rows} UNPIVOT INCLUDE NULLS (raw FOR field IN ({fields})))"""


def artifact_features_sql(rows: str) -> str:
    """The ``features`` of rows that have a ``row_id`` and the ``file_name`` of an artifact."""
    return f"""(
        WITH cell AS (FROM {unpivot_fields_sql(rows)}),
        fills AS (SELECT file_name, unnest(bool_modes, max_depth := 2) FROM model_artifacts),
        stats AS (SELECT file_name, unnest(num_stats, max_depth := 2) FROM model_artifacts),
        known AS (SELECT file_name, unnest(cat_levels, max_depth := 2) FROM model_artifacts),
        named AS (
            SELECT row_id, file_name, field AS name, coalesce(code, fill) AS x
            FROM cell JOIN fills USING (file_name, field)
            UNION ALL SELECT row_id, file_name, field || '_ordinal', coalesce(code, -1)
            FROM cell WHERE field = 'spending_score'
            UNION ALL SELECT row_id, file_name, field || '_' || level, 1
            FROM cell JOIN known USING (file_name, field) WHERE list_contains(levels, level)
            UNION ALL SELECT row_id, file_name, field, coalesce(num, median)
            FROM cell JOIN stats USING (file_name, field)
            UNION ALL SELECT row_id, file_name, field || '_z', (coalesce(num, median) - mean) / std
            FROM cell JOIN stats USING (file_name, field)),
        listed AS (
            SELECT file_name, unnest(feature_columns) AS name,
                generate_subscripts(feature_columns, 1) AS place
            FROM model_artifacts)
        SELECT row_id, file_name, list({finite_or("x", "0")} ORDER BY place) AS features
        FROM {rows} JOIN listed USING (file_name) LEFT JOIN named USING (row_id, file_name, name)
        GROUP BY ALL)"""


def predictions_sql(rows: str) -> str:
    """``prediction``, ``confidence`` and ``probabilities`` for the same kind of rows."""
    return f"""(
        WITH RECURSIVE vectors AS MATERIALIZED (FROM {artifact_features_sql(rows)}),
        forest AS (
            SELECT file_name, generate_subscripts(trees, 1) AS tree, unnest(trees, max_depth := 2)
            FROM model_artifacts),
        node AS MATERIALIZED (
            SELECT file_name, tree, class_index, generate_subscripts(nodes, 1) - 1 AS place,
                unnest(nodes, max_depth := 2)
            FROM forest),
        entry AS MATERIALIZED (
            SELECT row_id, file_name, generate_subscripts(features, 1) - 1 AS feature,
                unnest(features) AS x
            FROM vectors),
        walk AS (
            SELECT row_id, file_name, tree, 0 AS place FROM vectors JOIN forest USING (file_name)
            UNION ALL
            SELECT row_id, file_name, tree, if(x < threshold, below, not_below)
            FROM walk JOIN node USING (file_name, tree, place)
                JOIN entry USING (row_id, file_name, feature)),
        leaves AS (
            SELECT row_id, file_name, class_index, sum(leaf) AS total
            FROM walk JOIN node USING (file_name, tree, place) WHERE feature = -1 GROUP BY ALL),
        classes AS (
            SELECT file_name, generate_subscripts(class_labels, 1) - 1 AS class_index,
                unnest(class_labels) AS class_label, unnest(intercepts) AS intercept,
                unnest(weights) AS class_weights
            FROM model_artifacts),
        odds AS (
            SELECT row_id, file_name, class_index, class_label,
                exp(intercept + coalesce(total, list_inner_product(features, class_weights))) AS odd
            FROM vectors JOIN classes USING (file_name)
                LEFT JOIN leaves USING (row_id, file_name, class_index)),
        chances AS (SELECT *, odd / sum(odd) OVER (PARTITION BY row_id, file_name) AS p FROM odds)
        SELECT row_id, file_name AS artifact,
            first(class_label ORDER BY odd DESC, class_index) AS prediction, max(p) AS confidence,
            map(list(class_label ORDER BY class_index), list(p ORDER BY class_index))
                AS probabilities
        FROM chances GROUP BY ALL)"""


def with_current_artifact_sql(rows: str, key: str) -> str:
    """The rows with the ``file_name`` of a model key's current artifact."""
    name = f"(SELECT file_name FROM {CURRENT_ARTIFACTS} WHERE model_key = '{key}')"
    return f"(SELECT *, {name} AS file_name FROM {rows})"
