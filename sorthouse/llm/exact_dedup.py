"""Exact deduplication that tolerates heavy skew, such as one text making up a third of the corpus.

Duplicates are aggregated in three stages, each keyed by the full text rather than the digest alone:

1. Each task combines its duplicates map-side, before the shuffle.
2. The partial results are merged per digest and salt. Hot digests, found by an initial scan that
   retains no text, are salted by input partition id so that no reducer receives all their rows.
3. The per-salt results of each hot digest are merged. Unsalted digests are already fully
   aggregated, so their texts skip the second shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorthouse.llm.documents import (
    lookup_join,
    select_one_row_per_key,
    row_key,
    skew_aware_join,
    sanitize_text,
)
from sorthouse.sources.scratch import materialize

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


@dataclass(frozen=True)
class SaltingSettings:
    """Digests with over ``1 / salted_digests`` of the rows are salted into ``salts`` buckets.

    Fewer than ``salted_digests`` digests qualify, and they are broadcast. These settings never
    affect which rows count as duplicates, even if the digest function has collisions.
    """

    salts: int = 64
    salted_digests: int = 1000
    digest: Callable[[Column], Column] = sha256


def find_exact_duplicates(
    docs: DataFrame, settings: SaltingSettings = SaltingSettings()
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and digest for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated
    as empty. Each group keeps its smallest id; a null id is kept only if the group has no other.
    Repeated rows are counted individually, and all are marked as kept if they have the kept id.
    """
    return _assign_duplicate_groups(docs, settings).drop("key")


def drop_exact_duplicates(
    docs: DataFrame, settings: SaltingSettings = SaltingSettings()
) -> DataFrame:
    """Return exactly one row, with all its columns, per ``find_exact_duplicates`` group."""
    kept_keys = (
        _assign_duplicate_groups(docs, settings).filter("kept").select("key").distinct()
    )
    return select_one_row_per_key(docs, row_key(_content()), kept_keys)


def _content() -> Column:
    return F.regexp_replace(sanitize_text(), _IRREGULAR_WHITESPACE, " ")


def _assign_duplicate_groups(docs: DataFrame, settings: SaltingSettings) -> DataFrame:
    content = F.col("content")
    texts = docs.select("doc_id", _content().alias("content")).withColumns(
        {"digest": settings.digest(content), "key": row_key(content)}
    )
    digests = materialize(texts.drop("content"), "digests")
    groups = materialize(
        _aggregate_by_digest(
            texts, _find_hot_digests(digests, settings), settings.salts
        ),
        "copies",
    )
    members = skew_aware_join(digests, groups, "digest", "group_size")

    # Only rows affected by a hash collision need the full text to resolve their group.
    collisions = groups.groupBy("digest").count().filter("count > 1").select("digest")
    if not collisions.isEmpty():
        colliding_texts = lookup_join(texts, collisions, ["digest"], "left_semi")
        content_groups = colliding_texts.groupBy("content").agg(*_group_aggregates())
        members = lookup_join(members, collisions, ["digest"], "left_anti").unionByName(
            lookup_join(colliding_texts, content_groups, ["content"]).drop("content")
        )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest", "key"
    )


def _group_aggregates() -> list[Column]:
    return [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]


def _find_hot_digests(digests: DataFrame, settings: SaltingSettings) -> DataFrame:
    threshold = max(digests.count() // settings.salted_digests, 1)
    hot_digests = digests.groupBy("digest").count().filter(F.col("count") > threshold)
    return hot_digests.select("digest", F.lit(True).alias("salted"))


def _aggregate_by_digest(
    texts: DataFrame, hot_digests: DataFrame, n_salts: int
) -> DataFrame:
    """Return one (digest, keep_id, group_size) row per distinct text."""
    salt = F.when(F.col("salted"), F.spark_partition_id() % n_salts)
    # Spark's partial aggregate is the map-side stage, and its final aggregate is the salted stage.
    salted_groups = (
        texts.join(F.broadcast(hot_digests), "digest", "left")
        .withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(*_group_aggregates())
    )
    # Unsalted groups are final, so replace their text with a key that is stable across task retries.
    is_salted = F.col("salt").isNotNull()
    rekeyed_groups = salted_groups.withColumns(
        {
            "content": F.when(is_salted, F.col("content")),
            "sole_winner": F.when(~is_salted, F.xxhash64("keep_id", "content")),
        }
    )
    return (
        rekeyed_groups.groupBy("digest", "content", "sole_winner")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("digest", "keep_id", "group_size")
    )
