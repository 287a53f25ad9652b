"""Tests that streaming results are the same regardless of arrival order, restarts and crashes."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from sorthouse.plans import requests_sql, streams_sql
from sorthouse.plans.picture_models import load_current_model
from sorthouse.sources.tables import load_table, stream_table
from sorthouse.streaming import jobs
from tests.support import assert_matches_sql, collect_rows_by_key, column, table


def run_stream_with_restart(
    spark, data_dir, work_dir, table_name, start_job, redeliver=False
):
    """Stream shuffled rows in two runs, simulating a crash between the first write and commit."""
    source_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    first_indices, second_indices = np.array_split(
        np.random.default_rng(0).permutation(len(source_table)), 2
    )
    input_dir = work_dir / f"{table_name}.parquet"
    output_dir = work_dir / "output"
    input_dir.mkdir()

    pq.write_table(source_table.take(first_indices), input_dir / "first.parquet")
    start_job(stream_table(spark, str(work_dir), table_name), str(output_dir)).result()
    for commit_file in (output_dir / "checkpoint/commits").iterdir():
        commit_file.unlink()

    restart_indices = (
        np.concatenate([second_indices, first_indices[:5].repeat(20)])
        if redeliver
        else second_indices
    )
    pq.write_table(source_table.take(restart_indices), input_dir / "second.parquet")
    return start_job(
        stream_table(spark, str(work_dir), table_name), str(output_dir)
    ).result()


@pytest.fixture
def artifacts(spark, small_data):
    return load_table(spark, small_data, "model_artifacts")


def test_request_scoring_resumes(spark, small_data, tmp_path, artifacts):
    def start_job(stream_df, output_dir):
        return jobs.score_requests(stream_df, artifacts, output_dir)

    result_df = run_stream_with_restart(
        spark, small_data, tmp_path, "score_requests", start_job, redeliver=True
    )
    records_df = result_df.select(
        "request_id",
        "record_index",
        "model_key",
        "artifact",
        "prediction",
        "probabilities",
    )
    assert_matches_sql(records_df, requests_sql.SCORED_RECORDS, small_data)


def test_outcome_counts_resume(spark, small_data, tmp_path, artifacts):
    def start_job(stream_df, output_dir):
        return jobs.count_request_outcomes(stream_df, artifacts, output_dir)

    result_df = run_stream_with_restart(
        spark, small_data, tmp_path, "score_requests", start_job, redeliver=True
    )
    assert_matches_sql(result_df, streams_sql.HOURLY_REQUEST_OUTCOMES, small_data)


def test_customer_segments_resume(spark, small_data, tmp_path, artifacts):
    def start_job(stream_df, output_dir):
        return jobs.track_customer_segments(
            stream_df, artifacts, output_dir, compact_after=2
        )

    result_df = run_stream_with_restart(
        spark, small_data, tmp_path, "prospects", start_job
    )
    segments_df = result_df.drop("updated_at", "profile")
    assert_matches_sql(segments_df, streams_sql.CUSTOMER_SEGMENTS, small_data)
    assert all("snapshots" in path for path in result_df.inputFiles())


def test_class_error_counts_resume_and_are_compacted(
    spark, small_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "BATCHES_PER_COMPACTION", 2)
    result_df = run_stream_with_restart(
        spark, small_data, tmp_path, "eval_outputs", jobs.count_class_errors
    )
    assert_matches_sql(result_df, streams_sql.ERRORS_BY_CLASS, small_data)
    assert all("snapshots" in path for path in result_df.inputFiles())


def test_every_upload_is_processed_exactly_once(spark, medium_data, tmp_path):
    def start_job(stream_df, output_dir):
        return jobs.score_uploads(
            stream_df, load_current_model(spark, medium_data), output_dir, k=1
        )

    accepted_df = run_stream_with_restart(
        spark, medium_data, tmp_path, "image_uploads", start_job, redeliver=True
    )
    rejected_df = spark.read.parquet(str(tmp_path / "output/rejected")).drop("batch")
    upload_ids_df = (
        load_table(spark, medium_data, "image_uploads").select("upload_id").distinct()
    )
    assert rejected_df.count() > 0
    assert (
        collect_rows_by_key(accepted_df.union(rejected_df), "upload_id").keys()
        == collect_rows_by_key(upload_ids_df, "upload_id").keys()
    )


def test_payloads_are_dropped_before_deduplication(
    spark, small_data, artifacts, monkeypatch
):
    dedup_inputs = []
    monkeypatch.setattr(
        jobs, "first_deliveries", lambda df, *_: dedup_inputs.append(df) or df
    )
    monkeypatch.setattr(jobs, "start_query", lambda *_: None)
    jobs.score_requests(
        load_table(spark, small_data, "score_requests"), artifacts, "unused"
    )
    uploads_df = load_table(spark, small_data, "image_uploads")
    jobs.score_uploads(uploads_df, load_current_model(spark, small_data), "unused")

    records_df, scored_uploads_df = dedup_inputs
    assert {row.body for row in records_df.filter("outcome = 'ok'").collect()} == {None}
    assert not {"file_bytes", "picture"} & set(scored_uploads_df.columns)


def test_running_stream_ignores_late_arriving_stale_profile(spark, tmp_path, artifacts):
    def append_profiles(*profiles):
        rows = [dict(zip(("row_id", "customer_id", "updated_at"), p)) for p in profiles]
        table(spark, "prospects", rows).write.parquet(
            str(tmp_path / "prospects.parquet"), "append"
        )

    monday = datetime(2026, 3, 2)
    tuesday = datetime(2026, 3, 3)
    append_profiles(
        (1, 10, tuesday),
        (2, 20, None),
        (3, 30, monday),
        (4, None, monday),
        (5, None, None),
    )
    stream_df = stream_table(spark, str(tmp_path), "prospects")
    output_dir = tmp_path / "output"
    job = jobs.track_customer_segments(
        stream_df, artifacts, str(output_dir), interval="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        append_profiles(
            (6, 10, monday), (7, 10, None), (0, 20, monday), (8, 30, monday)
        )
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert column(job.result(), "row_id", "customer_id") == [1, 0, 8]
    rejected_df = spark.read.parquet(str(output_dir / "rejected")).select("profile.*")
    assert rejected_df.columns == stream_df.columns
    assert column(rejected_df, "row_id") == [4, 5]
