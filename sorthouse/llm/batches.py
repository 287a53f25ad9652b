"""Helpers for operators that process Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from sorthouse.arrays import release_freed_memory


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 4 * 2**20, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size and row count. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes, max_rows):
            yield batch[row_slice]
        release_freed_memory()


def text_slices(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[slice]:
    """Yield consecutive slices within both limits. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        n_rows = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right")
            - 1
            - start
        )
        end = start + int(np.clip(n_rows, 1, max_rows))
        yield slice(start, end)
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``range(length)`` for each run length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def tokenizer_path(file_name: str) -> Path:
    """Resolve a vocabulary file against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], file_name)


def broadcast_file(
    spark: SparkSession, path: str | Path, max_bytes: int
) -> Broadcast[bytes]:
    """Broadcast a driver-local file to the executors after checking its size."""
    if Path(path).stat().st_size > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes:,} bytes.")
    return spark.sparkContext.broadcast(Path(path).read_bytes())
