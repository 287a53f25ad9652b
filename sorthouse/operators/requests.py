"""Parse, validate and score JSON requests, and build their responses.

A valid body is ``{"model": KEY, "data": RECORD or [RECORD, ...]}``, where ``model`` is optional.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorthouse.functions.literals import name_sql, nested_literal
from sorthouse.functions.text import normalize_token
from sorthouse.jvm import get_java_steps
from sorthouse.learning.artifact import Artifact
from sorthouse.operators.fields import CUSTOMER_HEADERS
from sorthouse.operators.labels import label_index
from sorthouse.operators.scoring import score_routed
from sorthouse.operators.sizing import with_expensive_column
from sorthouse.sources.registry import BOOSTED_KEY

OK = "ok"


def parse_requests(
    requests_df: DataFrame, headers: Sequence[str] = CUSTOMER_HEADERS
) -> DataFrame:
    """Parse each request's JSON ``body``.

    Adds ``body_error`` (null, or why the body holds no data), ``model_key`` (null if the model is
    not a string) and ``records`` (null unless the data is an object or a list of only objects).
    Record fields are strings named after the lowercased ``headers``: JSON strings are unquoted,
    and other values keep their raw JSON text.
    """
    java_steps = get_java_steps(requests_df.sparkSession)
    parsed_request = Column(
        java_steps.parseRequest(F.col("body")._jc, list(headers), BOOSTED_KEY)
    )
    return with_expensive_column(requests_df, "_request", parsed_request).select(
        *map(name_sql, requests_df.columns),
        "_request.body_error",
        normalize_token(F.col("_request.model")).alias("model_key"),
        "_request.records",
    )


def validate_requests(
    requests_df: DataFrame,
    model_keys: Collection[str],
    headers: Sequence[str] = CUSTOMER_HEADERS,
) -> DataFrame:
    """Add each request's ``outcome``: ``ok`` or the first rejection reason.

    ``model_key``, ``record_count`` and ``records`` are null unless the request is accepted.
    """
    is_known_model = F.array_contains(
        nested_literal(list(model_keys), "array<string>"), F.col("model_key")
    )
    outcome_sql = f"""coalesce(body_error, CASE
        WHEN {not model_keys} THEN 'no_models'
        WHEN _is_known IS NOT TRUE THEN 'unknown_model'
        WHEN records IS NULL THEN 'bad_payload'
        WHEN size(records) = 0 THEN 'empty_data'
        ELSE '{OK}' END)"""
    parsed_df = parse_requests(requests_df, headers).withColumn(
        "_is_known", is_known_model
    )
    return with_expensive_column(parsed_df, "outcome", F.expr(outcome_sql)).selectExpr(
        *map(name_sql, requests_df.columns),
        "outcome",
        f"IF(outcome = '{OK}', model_key, NULL) AS model_key",
        f"IF(outcome = '{OK}', size(records), NULL) AS record_count",
        f"IF(outcome = '{OK}', records, NULL) AS records",
    )


def explode_records(requests_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode requests into one row per record, with its ``record_index`` and fields.

    With ``keep_empty``, a request without records keeps one row in which these are null.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    passthrough_cols = [
        name_sql(name) for name in requests_df.columns if name != "records"
    ]
    exploded_df = requests_df.selectExpr(
        *passthrough_cols, f"{explode_fn}(records) AS (record_index, record)"
    )
    return exploded_df.selectExpr(*passthrough_cols, "record_index", "record.*")


def score_records(
    requests_df: DataFrame,
    artifacts: Mapping[str, Artifact],
    headers: Sequence[str] = CUSTOMER_HEADERS,
) -> DataFrame:
    """Validate requests and score each record with the artifact for its request's model key.

    A rejected request yields one row with its ``outcome`` and ``body``; otherwise ``body`` is null.
    """
    validated_df = validate_requests(requests_df, artifacts, headers).selectExpr(
        "request_id",
        "outcome",
        "model_key",
        f"IF(outcome = '{OK}', NULL, body) AS body",
        "records",
    )
    return score_routed(
        explode_records(validated_df, keep_empty=True),
        list(artifacts.values()),
        label_index("model_key", list(artifacts)),
    ).drop(*(header.lower() for header in headers))


def build_responses(scored_df: DataFrame) -> DataFrame:
    """Aggregate ``score_records`` output into one row per request, with a JSON ``response``.

    The same shuffle deduplicates redelivered requests, so accepted bodies are never shuffled. Each
    group is one request, which arrived as a single value and so is known to fit in a task.
    """
    request_cols = ["request_id", "outcome", "model_key", "artifact", "body"]
    # Maps are not comparable, so split them into key and value arrays.
    result_sql = """IF(record_index IS NULL, NULL, struct(record_index, prediction,
        map_keys(probabilities) AS labels, map_values(probabilities) AS chances))"""
    # Deduplicate by record index: duplicates scored in different batches can differ in the last bit.
    dedup_sql = "filter(answers, (a, i) -> i = 0 OR a.record_index > answers[i - 1].record_index)"
    response_sql = """to_json(struct(model_key AS model, artifact AS version, record_count AS count,
        predictions, probabilities))"""
    return (
        scored_df.groupBy(*request_cols)
        .agg(F.expr(f"sort_array(collect_set({result_sql})) AS answers"))
        .selectExpr(
            *request_cols, f"IF(outcome = '{OK}', {dedup_sql}, NULL) AS answers"
        )
        .selectExpr(
            *request_cols,
            "array_size(answers) AS record_count",
            "answers.prediction AS predictions",
            "transform(answers, a -> map_from_arrays(a.labels, a.chances)) AS probabilities",
        )
        .selectExpr("*", f"IF(outcome = '{OK}', {response_sql}, NULL) AS response")
    )
