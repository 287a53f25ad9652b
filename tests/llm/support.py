"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse.sources.tables import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that collide with the operators' internal columns.
CONFLICTING_NAMES = (
    "key content digest kept size rate plan weight copies node first runs row count trial a.b"
).split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text[, lang, source]) rows."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_small_dataframe(spark, rows_with_defaults, SCHEMA).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_cols = [
        F.create_map(F.lit(name), F.lit(1)).alias(name) for name in CONFLICTING_NAMES
    ]
    return docs.select("*", *extra_cols)


def read_documents(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random, mostly unique words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 7))) for _ in range(num_words)
    )


def count_combinations(df: DataFrame, *columns: str) -> Counter:
    """Count the rows for each combination of values in ``columns``."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
