"""Tree aggregation of per-partition NumPy array sums."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse.arrays import raise_mmap_threshold
from sorthouse.session import ship_package

# Executors merge partial sums in groups of _FAN_IN until they fit in MAX_COLLECTED_BYTES.
_FAN_IN = 16
MAX_COLLECTED_BYTES = 64 * 2**20

# Each partial sum is serialised as the raw bytes of a float64 array.
SUM_SCHEMA = "part bigint, total binary"


def sum_partials(
    df: DataFrame,
    partitions: int,
    shape: tuple[int, ...],
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn(batch)``, an array of the given shape, over all batches of a DataFrame.

    ``partitions`` is an upper bound on the DataFrame's partition count.
    """
    ship_package(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise_mmap_threshold()
        total = sum(map(batch_fn, batches), np.zeros(shape))
        yield pa.record_batch({"total": [total.tobytes()]})

    partials = df.mapInArrow(sum_partition, "total binary")
    return merge_sums(
        partials.selectExpr("spark_partition_id() AS part", "total"), partitions, shape
    )


def merge_sums(partials: DataFrame, n_parts: int, shape: tuple[int, ...]) -> np.ndarray:
    """Merge ``SUM_SCHEMA`` partial sums into one array. ``part`` must be in ``[0, n_parts)``."""

    def sum_rows(rows: pa.Table) -> np.ndarray:
        totals = (
            np.frombuffer(total.as_buffer()) for total in rows.sort_by("part")["total"]
        )
        return sum((total.reshape(shape) for total in totals), np.zeros(shape))

    def merge_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {"part": group["part"][:1], "total": [sum_rows(group).tobytes()]}
        )

    while n_parts > 1 and n_parts * math.prod(shape) * 8 > MAX_COLLECTED_BYTES:
        regrouped = partials.withColumn("part", F.expr(f"part DIV {_FAN_IN}"))
        partials = regrouped.groupBy("part").applyInArrow(merge_group, SUM_SCHEMA)
        n_parts = math.ceil(n_parts / _FAN_IN)
    return sum_rows(partials.toArrow())
