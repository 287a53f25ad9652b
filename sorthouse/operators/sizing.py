"""Input size estimates that drive partitioning and broadcast decisions."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.session import checkpoint

# Spark reads an input of this size in a single task anyway.
SMALL_BYTES = 4 * 2**20

_BYTES_PER_PARTITION = 64 * 2**20

# At or above this multiple of SMALL_BYTES per core, a scan has enough tasks to balance the load.
_MAX_WAVES = 128

# Logical plan leaf nodes whose size is known rather than estimated.
_KNOWN_SIZE_NODES = {"LogicalRelation", "LocalRelation", "OneRowRelation", "Range"}


def input_bytes(frame: DataFrame) -> float:
    """Return the total stored size of a DataFrame's sources, or infinity if any is unknown."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(index) for index in range(leaves.size())]
    if any(source.nodeName() not in _KNOWN_SIZE_NODES for source in sources):
        return math.inf
    return sum(int(str(source.computeStats().sizeInBytes())) for source in sources)


def is_small(frame: DataFrame) -> bool:
    """Return whether the input is so small that distributing the work would only add stages."""
    return input_bytes(frame) <= SMALL_BYTES


def estimate_partition_count(frame: DataFrame) -> int:
    """Return a partition count targeting 64 MB of input each, with at least one per core.

    Falls back to the session's shuffle partition count if the input size is unknown.
    """
    spark = frame.sparkSession
    size_bytes = input_bytes(frame)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = (
        math.ceil(size_bytes / _BYTES_PER_PARTITION)
        if math.isfinite(size_bytes)
        else shuffle_partitions
    )
    return max(spark.sparkContext.defaultParallelism, num_partitions)


def single_partition_if_small(summary_df: DataFrame) -> DataFrame:
    """Coalesce an aggregate to one partition if its input is small, to avoid later shuffles."""
    return summary_df.coalesce(1) if is_small(summary_df) else summary_df


def spread(frame: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the scan would leave some idle.

    The key, if given, must be unique. A larger input has enough partitions and is not shuffled.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, *key)
        if input_bytes(frame) < cores * SMALL_BYTES
        else frame
    )


def repartition_evenly(frame: DataFrame, *key: str) -> DataFrame:
    """Like ``spread``, for rows that cost far more to process than to shuffle, e.g. encoded images.

    A scan cannot split a row group, so a table with a few large row groups uses only a few cores.
    This gives every core the same number of small tasks. Inputs that are very large or of unknown
    size are returned unchanged.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(frame)
    if size_bytes >= _MAX_WAVES * cores * SMALL_BYTES:
        return frame
    return frame.repartition(cores * (1 + size_bytes // (cores * SMALL_BYTES)), *key)


def with_expensive_column(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator so Catalyst cannot inline its expression into filters."""
    return frame.select("*", F.explode(F.array(value)).alias(name))


def deduplicate_by_key(frame: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates.

    Duplicate keys are found from the key column alone, and only their rows are shuffled, unless
    there are too many keys to broadcast. Duplicates are reduced map-side before the shuffle, so a
    hot key does not overload one task.
    """
    if is_small(frame):
        return spread(frame, key).dropDuplicates([key])
    key_counts = frame.groupBy(F.col(key).alias("_repeated")).count()
    duplicate_keys = checkpoint(key_counts.filter("count > 1").drop("count"))
    if duplicate_keys.count() > limits.BROADCAST_KEYS.value(frame.sparkSession):
        return frame.dropDuplicates([key])
    join_condition = F.col(key).eqNullSafe(F.col("_repeated"))
    unique_df = frame.join(F.broadcast(duplicate_keys), join_condition, "left_anti")
    duplicates_df = frame.join(F.broadcast(duplicate_keys), join_condition, "left_semi")
    return unique_df.union(duplicates_df.dropDuplicates([key]))


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
