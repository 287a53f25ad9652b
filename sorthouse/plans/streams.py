"""Streaming jobs that run over the standard tables until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sorthouse.plans.picture_models import load_current_model
from sorthouse.session import scratch_path
from sorthouse.sources.tables import load_table, stream_table
from sorthouse.streaming import jobs


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record of every accepted request once, as it arrives."""
    job = jobs.score_requests(
        stream_table(spark, data_dir, "score_requests"),
        load_table(spark, data_dir, "model_artifacts"),
        scratch_path(spark, "scored-requests"),
    )
    return job.result().select(
        "request_id",
        "record_index",
        "model_key",
        "artifact",
        "prediction",
        "probabilities",
    )


def score_image_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each accepted upload once, as it arrives, and return its top three classes."""
    job = jobs.score_uploads(
        stream_table(spark, data_dir, "image_uploads"),
        load_current_model(spark, data_dir),
        scratch_path(spark, "scored-uploads"),
    )
    return job.result().select("upload_id", "place", "class_name", "probability")


def request_outcomes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running request and record counts per hour and outcome, including all late data."""
    job = jobs.count_request_outcomes(
        stream_table(spark, data_dir, "score_requests"),
        load_table(spark, data_dir, "model_artifacts"),
        scratch_path(spark, "request-outcomes"),
    )
    return job.result()


def evaluation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running error counts and loss per evaluation run, split and true class."""
    outputs = stream_table(spark, data_dir, "eval_outputs")
    return jobs.count_class_errors(
        outputs, scratch_path(spark, "class-errors")
    ).result()


def customer_segments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's current segment, predicted from their latest profile."""
    job = jobs.track_customer_segments(
        stream_table(spark, data_dir, "prospects"),
        load_table(spark, data_dir, "model_artifacts"),
        scratch_path(spark, "customer-segments"),
    )
    return job.result().drop("updated_at", "profile")
