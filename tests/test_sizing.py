"""Tests that small-input query plans are used only when the input is known to be small."""

import math
import os

import numpy as np
import pytest

from sorthouse import limits
from sorthouse.operators import sizing
from sorthouse.session import checkpoint
from sorthouse.sources.tables import load_table, stream_table
from tests.picture_support import encode_png
from tests.support import collect_rows_by_key, get_physical_plan, collect_rows, table


def test_input_bytes_sums_all_scans_regardless_of_result_size(spark, small_data):
    prospects_df = load_table(spark, small_data, "prospects")
    file_size = os.path.getsize(f"{small_data}/prospects.parquet")
    assert (
        sizing.input_bytes(prospects_df.join(prospects_df, "row_id").groupBy().count())
        == 2 * file_size
    )


def test_inputs_of_unknown_size_count_as_large(spark, small_data):
    checkpointed_df = checkpoint(spark.range(1))
    assert sizing.input_bytes(stream_table(spark, small_data, "prospects")) == math.inf
    assert not sizing.is_small(checkpointed_df)
    assert sizing.spread(checkpointed_df) is checkpointed_df


def make_requests_df(spark):
    ids = [1, 2, 2, 3, *[4] * 20, None, None]
    return table(
        spark, "score_requests", [{"request_id": n, "body": f"body {n}"} for n in ids]
    )


def test_large_table_deduplication_shuffles_only_duplicate_rows(spark, large_plans):
    deduplicated_df = sizing.deduplicate_by_key(
        make_requests_df(spark).repartition(2), "request_id"
    )
    assert collect_rows_by_key(deduplicated_df, "request_id").keys() == {
        1,
        2,
        3,
        4,
        None,
    }
    assert get_physical_plan(deduplicated_df).count("BroadcastHashJoin") >= 2


@pytest.mark.parametrize("max_keys", [0, 1000])
def test_deduplication_partially_aggregates_before_the_shuffle(
    spark, small_data, large_plans, set_limit, max_keys
):
    set_limit(limits.BROADCAST_KEYS, max_keys)
    requests_df = load_table(spark, small_data, "score_requests")
    deduplicated_df = sizing.deduplicate_by_key(requests_df, "request_id")
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(deduplicated_df).split(
        "Exchange hashpartitioning"
    )
    assert "partial_first" in pre_shuffle_plan
    assert (
        ("LeftAnti" in post_shuffle_plan)
        == ("LeftSemi" in pre_shuffle_plan)
        == (max_keys > 0)
    )
    assert collect_rows_by_key(deduplicated_df, "request_id") == {
        row["request_id"]: row for row in collect_rows(requests_df)
    }


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(limits.Limit("maxRows", 3, "rows").collect(spark.range(3))) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        limits.Limit("maxRows", 2, "rows").collect(spark.range(3))


@pytest.fixture
def one_row_group(spark, tmp_path, monkeypatch):
    """Return a directory with a single-row-group ``image_files`` table treated as fairly large."""
    rows = [
        (f"train/Leek/{n}.png", encode_png(np.full((2, 2, 3), n))) for n in range(24)
    ]
    table(spark, "image_files", rows).write.parquet(
        str(tmp_path / "image_files.parquet")
    )
    size_bytes = sizing.input_bytes(load_table(spark, str(tmp_path), "image_files"))
    monkeypatch.setattr(
        sizing, "SMALL_BYTES", size_bytes // spark.sparkContext.defaultParallelism
    )
    return str(tmp_path)
