"""Queries over the segment scoring requests in ``score_requests``.

Requests delivered more than once are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sorthouse.jobs.ingestion import screen_requests
from sorthouse.jobs.segment_scoring import answer_requests
from sorthouse.operators import monitoring, requests
from sorthouse.operators.fields import CUSTOMER_ROLES, parse_fields
from sorthouse.operators.sizing import deduplicate_by_key, spread
from sorthouse.session import scratch_path
from sorthouse.sources import registry
from sorthouse.sources.tables import load_table


def _load_deduplicated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_requests = load_table(spark, data_dir, "score_requests").select(
        "request_id", "body"
    )
    return deduplicate_by_key(raw_requests, "request_id")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request: ``ok`` with its model and size, or the first rejection reason."""
    result = screen_requests(
        load_table(spark, data_dir, "score_requests"),
        load_table(spark, data_dir, "model_artifacts"),
        scratch_path(spark, "requests"),
    )
    return result.all_rows().select(
        "request_id", "outcome", "model_key", "record_count"
    )


def request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode requests for any model into customer records and parse their numeric fields."""
    parsed = requests.parse_requests(_load_deduplicated_requests(spark, data_dir))
    records = requests.explode_records(parsed.select("request_id", "records"))
    return parse_fields(records, CUSTOMER_ROLES.among(CUSTOMER_ROLES.numerics))


def answer_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per request, with the requested model's predictions in record order."""
    result = answer_requests(
        load_table(spark, data_dir, "score_requests"),
        load_table(spark, data_dir, "model_artifacts"),
        scratch_path(spark, "responses"),
    )
    return result.all_rows().drop("body", "response")


def request_outcomes_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejections and request sizes per caller. Anonymous requests share one row."""
    model_keys = registry.current_names(load_table(spark, data_dir, "model_artifacts"))
    raw_requests = spread(load_table(spark, data_dir, "score_requests"))
    # Validate first to keep the request bodies out of the deduplication shuffle.
    outcomes = requests.validate_requests(raw_requests, model_keys).drop(
        "body", "model_key", "records"
    )
    return monitoring.outcomes_by_caller(outcomes.distinct())


def serving_fallback_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the served model has to impute or ignore values in live records."""
    models = registry.load_current(load_table(spark, data_dir, "model_artifacts"))
    validated = requests.validate_requests(
        _load_deduplicated_requests(spark, data_dir), models
    )
    records = requests.explode_records(validated.select("model_key", "records"))
    return monitoring.fallback_rates(records, models)
