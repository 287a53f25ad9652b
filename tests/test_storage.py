"""Tests for scratch storage and job output tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sorthouse.cli import main
from sorthouse.session import CHECKPOINT_DIR_KEY, scratch_path, get_shared_dir
from sorthouse.sources.batch_table import KeyedTable
from sorthouse.sources.scratch import scratch_tables
from sorthouse.sources.storage import Storage
from sorthouse.sources.tables import create_small_dataframe, write_validated
from tests.support import column


def make_mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    assert scratch_path(session, "rows").startswith("hdfs:///shared/rows-")
    assert scratch_path(session, "rows") != scratch_path(session, "rows")


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_mock_cluster_session({}))


def test_write_validated_creates_both_tables_and_never_overwrites(spark, tmp_path):
    write_validated(spark.range(3), str(tmp_path), F.lit(True))
    assert spark.read.parquet(str(tmp_path / "rejected")).columns == ["id"]
    with pytest.raises(FileExistsError):
        write_validated(spark.range(9), str(tmp_path), F.lit(True))
    assert spark.read.parquet(str(tmp_path / "accepted")).count() == 3


def test_upserts_handle_replays_failures_and_compaction(spark, tmp_path):
    def make_df(*rows):
        return create_small_dataframe(spark, rows, "row_id int, value string")

    table = KeyedTable(spark, str(tmp_path), ["row_id"])
    assert table.write_batch(make_df((1, "a"), (2, "b")), 0)
    assert table.write_batch(make_df((2, "c"), (3, None)), 1)
    assert not table.write_batch(make_df((1, "repeated")), 1)
    with pytest.raises(Exception, match="lost"):
        failing_df = make_df((1, "x")).withColumn(
            "value", F.raise_error("lost").cast("string")
        )
        table.write_batch(failing_df, 2)
    assert column(table.read(), "value") == ["a", "c", None]

    table.compact()
    assert column(table.read(), "value") == ["a", "c", None]
    table.write_batch(make_df((1, "d")), table.next_batch_id())
    assert column(table.read(), "value") == ["d", "c", None]
    assert not any("batch=0" in path for path in table.read().inputFiles())


def upsert(spark, table, batch_id):
    batch_df = create_small_dataframe(
        spark, [(batch_id % 4, batch_id)], "row_id int, value int"
    )
    return table.write_batch(batch_df, batch_id)


def test_auto_compaction_keeps_reads_and_storage_bounded(spark, tmp_path):
    upsert(spark, KeyedTable(spark, str(tmp_path), ["row_id"]), 0)
    table = KeyedTable(spark, str(tmp_path), ["row_id"], compact_after=3)
    assert all(upsert(spark, table, batch_id) for batch_id in range(1, 10))
    assert not upsert(spark, table, 2)
    assert column(table.read(), "value") == [8, 9, 6, 7]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=8",
        "batch=9",
    }
    # Cleanup retains the earlier writer's batch and files that readers of the previous snapshot need.
    assert table.batch_ids() == [0, 6, 7, 8, 9]
    assert {path.name for path in tmp_path.glob(".snapshots/*")} == {
        "batch=5",
        "batch=8",
    }


def test_crash_during_compaction_causes_no_data_loss(spark, tmp_path, monkeypatch):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["row_id"], compact_after=2)

    def fail_on_snapshot_move(
        storage, source, target, original_move=Storage.move_if_absent
    ):
        if ".snapshots" in target:
            raise OSError("crashed")
        return original_move(storage, source, target)

    upsert(spark, open_table(), 0)
    with monkeypatch.context() as patches, pytest.raises(OSError, match="crashed"):
        patches.setattr(Storage, "move_if_absent", fail_on_snapshot_move)
        upsert(spark, open_table(), 1)
    assert column(open_table().read(), "value") == [0, 1]
    assert not upsert(spark, open_table(), 1)
    assert all(".snapshots" in path for path in open_table().read().inputFiles())


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        (path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert Storage(spark).exists(path)
    assert not Storage(spark).exists(path)


def test_cli_runs_named_query(spark, small_data, tmp_path):
    main(
        ["query", "features.boolean_modes", small_data, str(tmp_path / "modes")], spark
    )
    assert spark.read.parquet(str(tmp_path / "modes")).count() == 3
