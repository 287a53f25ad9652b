"""Parquet tables partitioned by batch, for incremental and streaming jobs.

Each batch is an immutable ``batch=N`` partition, committed by a rename once fully written. An
interrupted job therefore leaves the table readable, and batch writes are idempotent.
Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse.sources.storage import Storage, join_path
from sorthouse.sources.tables import ACCEPTED, REJECTED, staged_by_verdict, write_table

BATCHES_PER_COMPACTION = 16

# The leading dot makes Spark skip this directory when reading the whole table.
_SNAPSHOTS_DIR = ".snapshots"


class BatchTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._storage = Storage(spark)

    def _batch_ids_in(self, directory: str) -> list[int]:
        name_parts = [
            name.partition("=") for name in self._storage.child_names(directory)
        ]
        return sorted(
            int(value) for column, _, value in name_parts if column == "batch"
        )

    def batch_ids(self) -> list[int]:
        return self._batch_ids_in(self.path)

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def batch_path(self, batch_id: int) -> str:
        return join_path(self.path, f"batch={batch_id}")

    def commit(self, staged_path: str, batch_id: int) -> bool:
        """Commit a staged directory as the given batch. Return False if the batch exists."""
        return self._storage.move_if_absent(staged_path, self.batch_path(batch_id))

    def write_batch(self, df: DataFrame, batch_id: int) -> bool:
        """Write the batch unless it already exists, and return whether it was committed.

        Empty batches are skipped, except for a first batch, which establishes the table schema.
        """
        with self._storage.staging(self.path) as staging_dir:
            staged_path = join_path(staging_dir, "rows")
            staged_df = write_table(df, staged_path)
            if staged_df.isEmpty() and self.batch_ids():
                return False
            return self.commit(staged_path, batch_id)

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self.path).drop("batch")


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, where each batch write is an upsert.

    A batch contains only changed rows, so write cost scales with the change, not the table size.
    Reads deduplicate by key, keeping the latest row ordered by the ``newest`` columns (nulls sort
    as oldest) and breaking ties by highest batch ID.

    Every ``compact_after`` batches, the writer compacts the table into a snapshot, so a read scans
    one snapshot and fewer than ``compact_after`` batches. It then deletes the data superseded by
    the previous snapshot; this delay gives in-flight reads time to finish. A writer only deletes
    batches and snapshots that it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        newest: Sequence[str] = (),
        compact_after: int = BATCHES_PER_COMPACTION,
    ) -> None:
        super().__init__(spark, path)
        self._key = key
        self._newest = newest
        self._compact_after = compact_after
        self._own_batches: set[int] = set()
        self._own_snapshots: set[int] = set()

    def _snapshot_path(self, batch_id: int) -> str:
        return join_path(self.path, _SNAPSHOTS_DIR, f"batch={batch_id}")

    def _merged_up_to(self) -> int:
        """Return the last batch ID included in the latest snapshot, or -1 if there is none."""
        return max(self._batch_ids_in(join_path(self.path, _SNAPSHOTS_DIR)), default=-1)

    def _batches_after(self, snapshot_id: int) -> list[int]:
        return [batch_id for batch_id in self.batch_ids() if batch_id > snapshot_id]

    def commit(self, staged_path: str, batch_id: int) -> bool:
        snapshot_id = self._merged_up_to()
        is_new = batch_id > snapshot_id and super().commit(staged_path, batch_id)
        if is_new:
            self._own_batches.add(batch_id)
        if len(self._batches_after(snapshot_id)) >= self._compact_after:
            self.compact()
        return is_new

    def read(self) -> DataFrame:
        snapshot_id = self._merged_up_to()
        return self._read(snapshot_id, self._batches_after(snapshot_id))

    def _read(self, snapshot_id: int, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            if snapshot_id < 0:
                raise FileNotFoundError(
                    f"Nothing has been written to the table {self.path}."
                )
            return self._spark.read.parquet(self._snapshot_path(snapshot_id))
        reader = self._spark.read.option("basePath", self.path)
        df = reader.parquet(*map(self.batch_path, batch_ids))
        if snapshot_id >= 0:
            snapshot_df = self._spark.read.parquet(self._snapshot_path(snapshot_id))
            df = df.unionByName(snapshot_df.withColumn("batch", F.lit(snapshot_id)))
        row_struct = F.struct(*df.drop("batch").columns)
        latest_row = F.max_by(row_struct, F.struct(*self._newest, "batch")).alias("row")
        return df.groupBy(*self._key).agg(latest_row).select("row.*")

    def compact(self) -> None:
        """Compact the committed batches into a snapshot that replaces them in later reads."""
        snapshot_id = self._merged_up_to()
        if not (batch_ids := self._batches_after(snapshot_id)):
            return
        with self._storage.staging(self.path) as staging_dir:
            self._read(snapshot_id, batch_ids).write.parquet(staging_dir)
            if self._storage.move_if_absent(
                staging_dir, self._snapshot_path(batch_ids[-1])
            ):
                self._own_snapshots.add(batch_ids[-1])
        self._retire(self._own_batches, snapshot_id + 1, self.batch_path)
        self._retire(self._own_snapshots, snapshot_id, self._snapshot_path)

    def _retire(
        self, owned_ids: set[int], cutoff_id: int, get_path: Callable[[int], str]
    ) -> None:
        for batch_id in [batch_id for batch_id in owned_ids if batch_id < cutoff_id]:
            self._storage.remove(get_path(batch_id))
            owned_ids.remove(batch_id)


class ValidatedTables:
    """The batch tables ``base_dir/accepted`` and ``base_dir/rejected``, written together.

    ``accepted_factory`` constructs the accepted table, for example as a ``KeyedTable``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        accepted_factory: Callable[[SparkSession, str], BatchTable] = BatchTable,
    ) -> None:
        self._folder = base_dir
        self.accepted = accepted_factory(spark, join_path(base_dir, ACCEPTED))
        self.rejected = BatchTable(spark, join_path(base_dir, REJECTED))

    def write_batch(self, df: DataFrame, is_accepted: Column, batch_id: int) -> None:
        """Split a batch between the two tables. A retry completes a partially committed batch."""
        with staged_by_verdict(df, self._folder, is_accepted) as (
            accepted_path,
            rejected_path,
        ):
            self.accepted.commit(accepted_path, batch_id)
            self.rejected.commit(rejected_path, batch_id)

    def read_all(self) -> DataFrame:
        """Return the union of the accepted and rejected tables."""
        dfs = [
            table.read()
            for table in (self.accepted, self.rejected)
            if table.batch_ids()
        ]
        return reduce(DataFrame.unionByName, dfs)
