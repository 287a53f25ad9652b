"""Shared streaming helpers for deduplicating rows and starting checkpointed queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sorthouse.sources.storage import join_path

# Defaults for settings the session has not configured: parallelize even small batches across
# cores, and keep state on disk in RocksDB with changelog checkpointing.
_DEFAULT_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def first_deliveries(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how late duplicates arrive.

    No watermark is set because duplicates can arrive weeks later and late rows must still be
    processed. Only the keys are kept in the state store.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    # Streaming dropDuplicates only runs after the shuffle. Deduplicate each Arrow batch first so
    # that a hot key does not overload a single task.
    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def start_query(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output: str,
    interval: str | None,
) -> StreamingQuery:
    """Stream new and updated rows to ``write_batch``, resuming from ``output/checkpoint``.

    The query triggers every ``interval``; without one, it processes all available input and stops.
    Batches are replayed after a failure, so ``write_batch`` must be idempotent.
    """
    conf = stream.sparkSession.conf
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = {
        key: value
        for key, value in _DEFAULT_SETTINGS.items()
        if not conf.get(key, None)
    }
    # The query copies the session config at startup, so the defaults can be unset afterwards.
    for key, value in defaults.items():
        conf.set(key, value)
    try:
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", join_path(output, "checkpoint"))
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in defaults:
            conf.unset(key)
