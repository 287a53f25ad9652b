"""Streaming scoring and monitoring jobs.

Each job stores its tables and checkpoint under ``output``. When restarted with the same directory,
it resumes from the checkpoint with exactly-once semantics. Models are loaded once at startup.
``interval`` is the trigger interval; if omitted, the job processes all available input and stops.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sorthouse.learning.picture_model import ImageModel
from sorthouse.operators import metrics, ranking
from sorthouse.operators.monitoring import hourly_outcomes
from sorthouse.operators.requests import OK, score_records, validate_requests
from sorthouse.operators.scoring import confidence, score
from sorthouse.sources import registry
from sorthouse.sources.batch_table import (
    BATCHES_PER_COMPACTION,
    BatchTable,
    KeyedTable,
    ValidatedTables,
)
from sorthouse.sources.storage import join_path
from sorthouse.streaming.queries import first_deliveries, start_query


@dataclass(frozen=True)
class StreamingJob:
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: BatchTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.table.read()


def _append_by_outcome(
    rows: DataFrame, output: str, interval: str | None
) -> StreamingJob:
    tables = ValidatedTables(rows.sparkSession, output)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(batch, F.col("outcome") == OK, batch_id)

    return StreamingJob(
        start_query(rows, write_batch, output, interval), tables.accepted
    )


def _upsert_counts(
    counts: DataFrame, key: list[str], output: str, interval: str | None
) -> StreamingJob:
    path = join_path(output, "counts")
    table = KeyedTable(
        counts.sparkSession, path, key, compact_after=BATCHES_PER_COMPACTION
    )
    return StreamingJob(start_query(counts, table.write_batch, output, interval), table)


def score_requests(
    requests: DataFrame, artifacts: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Append scored records to ``accepted`` and invalid requests to ``rejected``."""
    # Score before deduplicating to avoid shuffling the bodies of accepted requests.
    scored = score_records(
        requests.select("request_id", "body"), registry.load_current(artifacts)
    )
    deduplicated = first_deliveries(scored, "request_id", "record_index")
    return _append_by_outcome(deduplicated, output, interval)


def score_uploads(
    uploads: DataFrame,
    model: ImageModel,
    output: str,
    k: int = 3,
    interval: str | None = None,
) -> StreamingJob:
    """Append each image's top ``k`` classes to ``accepted`` and invalid uploads to ``rejected``."""
    # Classify before deduplicating to avoid shuffling the images.
    classified = model.classify_uploads(uploads).drop("class_names")
    deduplicated = model.with_class_names(first_deliveries(classified, "upload_id"))
    return _append_by_outcome(ranking.top_classes(deduplicated, k), output, interval)


def count_request_outcomes(
    requests: DataFrame, artifacts: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Upsert request and record counts per hour and outcome into ``counts``."""
    validated = validate_requests(requests, registry.current_names(artifacts))
    # Validate before deduplicating to avoid shuffling the request bodies.
    outcomes = validated.select("request_id", "received_at", "outcome", "record_count")
    counts = hourly_outcomes(first_deliveries(outcomes, "request_id"))
    return _upsert_counts(
        counts, ["received_date", "received_hour", "outcome"], output, interval
    )


def count_class_errors(
    outputs: DataFrame, output: str, interval: str | None = None
) -> StreamingJob:
    """Upsert error counts and loss per run, split and true class into ``counts``."""
    group_cols = ["run_id", "split_name"]
    counts = metrics.class_errors(metrics.evaluate_outputs(outputs), group_cols)
    renamed = counts.withColumnRenamed("label", "label_index")
    return _upsert_counts(renamed, [*group_cols, "label_index"], output, interval)


def track_customer_segments(
    profiles: DataFrame,
    artifacts: DataFrame,
    output: str,
    model_key: str = registry.BOOSTED_KEY,
    interval: str | None = None,
    compact_after: int = BATCHES_PER_COMPACTION,
) -> StreamingJob:
    """Upsert the predicted segment for each customer's latest profile into ``accepted``.

    The table orders each customer's rows by ``updated_at`` and ``row_id``, so a late-arriving
    profile never overwrites a newer one and the query is stateless. Profiles with a null
    ``customer_id`` are written to ``rejected``, with the full record in the ``profile`` column.
    The table is compacted every ``compact_after`` batches.
    """
    spark = profiles.sparkSession
    artifact = registry.load_current(artifacts, [model_key])[model_key]
    order_cols = ["updated_at", "row_id"]
    is_anonymous = F.isnull("customer_id")
    table_factory = partial(
        KeyedTable, key=["customer_id"], newest=order_cols, compact_after=compact_after
    )
    tables = ValidatedTables(spark, output, table_factory)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Group anonymous profiles by row_id to keep them separate and avoid skew on the null key.
        latest = batch.groupBy(
            "customer_id", F.when(is_anonymous, F.col("row_id"))
        ).agg(F.max_by(F.struct(*batch.columns), F.struct(*order_cols)).alias("newest"))
        rejected_profile = F.when(is_anonymous, F.col("newest")).alias("profile")
        scored = score(latest.select("newest.*", rejected_profile), artifact)
        segments = scored.withColumn("confidence", confidence()).select(
            "customer_id",
            *order_cols,
            "artifact",
            "prediction",
            "confidence",
            "profile",
        )
        tables.write_batch(segments, ~is_anonymous, batch_id)

    return StreamingJob(
        start_query(profiles, write_batch, output, interval), tables.accepted
    )
