"""Deterministic pseudo-random values derived by hashing a row's key columns.

Unlike ``rand()``, the values are stable across task retries and repartitioning.
Different salts produce independent values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def draw(seed: int, salt: str, key_cols: Sequence[Column | str]) -> Column:
    """Hash the seed, salt and key columns to a pseudo-random 64-bit integer."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols)


def uniform(
    seed: int, salt: str, key_cols: Sequence[Column | str], low: float, high: float
) -> Column:
    """Return a pseudo-random double uniformly distributed over ``[low, high)``."""
    bits = F.shiftrightunsigned(draw(seed, salt, key_cols), 64 - _DOUBLE_BITS)
    return bits * ((high - low) / 2.0**_DOUBLE_BITS) + low
