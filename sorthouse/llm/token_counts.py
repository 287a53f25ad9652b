"""Exact token counts for texts and all their prefixes, computed in one pass without a shuffle.

Truncating a text can change the tokens before the truncation point, so a prefix's token count
cannot be derived from the full text's token offsets. A lookup table of exact counts for every
prefix supports truncation and token budget queries without re-encoding the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sorthouse.arrays import raise_mmap_threshold
from sorthouse.llm.batches import broadcast_file, chunk_text_batches
from sorthouse.llm.documents import sanitize_text
from sorthouse.llm.prefix_bpe import PrefixTokenCounter
from sorthouse.operators.sizing import spread
from sorthouse.session import ship_package

MAX_MODEL_BYTES = 64 * 2**20


def count_tokens(
    docs: DataFrame,
    model_path: str | Path,
    limit: int,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens, fit_chars, fit_tokens and over_limit for each input row.

    The model is a SentencePiece BPE file; no special tokens are added. ``fit_chars`` is the length
    in code points of the longest prefix with at most ``limit`` tokens, and ``fit_tokens`` is that
    prefix's token count. A null or empty text has no tokens. IDs may be null or duplicated.
    """
    if limit < 0:
        raise ValueError("The limit must not be negative.")

    def build_columns(tables: list[np.ndarray]) -> dict[str, pa.Array]:
        fit_chars = [np.flatnonzero(table <= limit)[-1] for table in tables]
        return {
            "n_tokens": pa.array([table[-1] for table in tables], pa.int64()),
            "fit_chars": pa.array(fit_chars, pa.int64()),
            "fit_tokens": pa.array(
                [table[n] for table, n in zip(tables, fit_chars)], pa.int64()
            ),
        }

    columns_ddl = "n_tokens long, fit_chars long, fit_tokens long"
    counts = _map_prefix_counts(
        docs, model_path, max_model_bytes, build_columns, columns_ddl
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def prefix_token_counts(
    docs: DataFrame, model_path: str | Path, max_model_bytes: int = MAX_MODEL_BYTES
) -> DataFrame:
    """Return doc_id, n_bytes and a reusable ``prefix_tokens`` lookup table for each input row.

    Entry n is the token count of the first n code points, so a null or empty text gives [0].
    """

    def build_columns(tables: list[np.ndarray]) -> dict[str, pa.Array]:
        return {"prefix_tokens": pa.array(tables, pa.list_(pa.int32()))}

    return _map_prefix_counts(
        docs, model_path, max_model_bytes, build_columns, "prefix_tokens array<int>"
    )


def longest_prefix_within(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Look up the length in code points of the longest prefix within a token budget."""
    return F.array_max(
        F.transform(prefix_tokens, lambda count, n: F.when(count <= budget, n))
    )


@lru_cache(maxsize=1)
def _load_counter(model: bytes) -> PrefixTokenCounter:
    return PrefixTokenCounter(model)


def _map_prefix_counts(
    docs: DataFrame,
    model_path: str | Path,
    max_model_bytes: int,
    build_columns: Callable[[list[np.ndarray]], dict[str, pa.Array]],
    columns_ddl: str,
) -> DataFrame:
    ship_package(docs.sparkSession)
    model = broadcast_file(docs.sparkSession, model_path, max_model_bytes)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        raise_mmap_threshold()
        for chunk in chunk_text_batches(batches):
            tables = _load_counter(model.value).tables(chunk["text"].to_pylist())
            passthrough_columns = {name: chunk[name] for name in ("doc_id", "n_bytes")}
            yield pa.record_batch(passthrough_columns | build_columns(tables))

    texts = spread(docs.select("doc_id", sanitize_text().alias("text")))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(columns_ddl)])
    return texts.mapInArrow(count_partition_tokens, schema)
