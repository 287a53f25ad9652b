"""Shared operator helpers: word matching, row keys and skew-tolerant joins."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

# Together these cap the broadcast in ``skew_aware_join`` at about 10 MB.
_HOT_KEYS = 10_000
_HOT_ENTRY_BYTES = 1024


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as text, with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if array lambdas use it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def row_key(text: Column) -> Column:
    """Build a document key that tolerates duplicate or null ids and sorts by id, nulls last."""
    # Make every field nullable to match a materialised key. Otherwise joining the two would add a
    # cast and reshuffle texts that are already partitioned by this key.
    is_id_null = F.nullif(F.isnull("doc_id"), F.lit(None))
    text_hash = F.nullif(F.xxhash64(text), F.lit(None))
    return F.struct(
        is_id_null.alias("unnumbered"), "doc_id", text_hash.alias("text_hash")
    )


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join against a lookup table with one row per key.

    The join keys are packed into a new column to force a fresh shuffle on both sides, even if they
    were just grouped by those keys. Adaptive query execution (AQE) needs that shuffle to split a
    hot key across tasks. If Spark finds the lookup table small enough, it is broadcast instead.
    """
    key_col = temp_column_name()
    packed_key = F.struct(*keys)
    keyed_lookup = lookup.withColumn(key_col, packed_key).drop(*keys)
    return (
        df.withColumn(key_col, packed_key)
        .join(keyed_lookup, key_col, how)
        .drop(key_col)
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    max_hot_keys: int = _HOT_KEYS,
) -> DataFrame:
    """Inner join to a lookup table with one row per key and that key's row count in ``count_col``.

    A key is hot if it has over ``1 / max_hot_keys`` of the rows, so fewer than ``max_hot_keys``
    qualify. Hot keys use a broadcast join unless their lookup rows are unusually wide. Only the
    rest are shuffled, which avoids skew even without AQE. Null keys never match.
    Both inputs are scanned more than once and should be materialised.
    """
    (total,) = lookup.agg(F.zeroifnull(F.sum(count_col))).first()
    is_narrow = F.octet_length(F.struct("*").cast("string")) <= _HOT_ENTRY_BYTES
    hot_lookup = lookup.filter(
        (F.col(count_col) > max(total // max_hot_keys, 1)) & is_narrow
    )
    remaining = df.join(F.broadcast(hot_lookup.select(key)), key, "left_anti")
    return df.join(F.broadcast(hot_lookup), key).unionByName(
        remaining.join(lookup, key)
    )


def select_one_row_per_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` per ``key`` value in the single-column ``selected_keys``.

    Rows that share a key are deduplicated before the shuffle, with a row hash as the tie-breaker.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    return (
        docs.withColumns({key_col: key, rank_col: row_hash})
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        )
        .filter(F.col(rank_col) == 1)
        .join(selected_keys.toDF(key_col), key_col, "left_semi")
        .drop(key_col, rank_col)
    )
