"""Intermediate tables stored in the shared directory so they survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from sorthouse.session import scratch_path, get_shared_dir
from sorthouse.sources.storage import Storage, join_path
from sorthouse.sources.tables import write_table

Materializer = Callable[[DataFrame], DataFrame]


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table that remains readable after the job returns."""
    return write_table(df, scratch_path(df.sparkSession, prefix))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with Storage(spark).staging(get_shared_dir(spark)) as scratch_dir:
        yield lambda df: write_table(
            df, join_path(scratch_dir, f"table-{next(table_ids)}")
        )
