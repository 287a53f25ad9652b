"""Near-duplicate detection with ProbMinHash, LSH banding and exact verification.

1. Compute all signatures in a single scan. Texts with identical weighted shingles become one node.
2. Assign nodes to the same bucket if their signatures match in a band.
3. Group nodes by the smallest node id they share a bucket with, and verify each group. This takes
   linear time and connects most of any near-duplicate cluster, regardless of its size.
4. Prune oversized buckets, which occur when otherwise unrelated texts share a common passage.
   Shingle counts identify, in linear time, the texts with too much unique content to match there.
5. Compare all remaining unconnected pairs in each bucket, first by signature and then by exact
   similarity. Bucket sizes are not capped.
6. Compute clusters as the connected components of the verified edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sorthouse.arrays import raise_mmap_threshold
from sorthouse.llm import probminhash
from sorthouse.llm.batches import chunk_text_batches
from sorthouse.llm.components import connected_components
from sorthouse.llm.documents import (
    lookup_join,
    select_one_row_per_key,
    row_key,
    skew_aware_join,
    sanitize_text,
)
from sorthouse.llm.tiles import (
    covering_tiles,
    exhaustive_tiles,
    link_tiles,
    spanning_roots,
)
from sorthouse.operators.sizing import spread
from sorthouse.session import ship_package
from sorthouse.sources.scratch import Materializer, scratch_tables, materialize

# Discard a pair if its estimated similarity is this many standard deviations below the threshold.
_ESTIMATE_DEVIATIONS = 4.5
# Rounding tolerances for double and single precision, respectively.
_EXACT_SLACK, _BOUND_SLACK = 1e-9, 1e-3


@dataclass(frozen=True)
class SimilaritySettings:
    """Configuration for near-duplicate detection.

    Two texts match if the probability Jaccard similarity of their shingles is at least
    ``threshold``. With the default bands, recall is 99.99% at the threshold and higher above it.
    Each task compares about ``tile_rows`` texts, or ``tile_bytes`` of text, at a time; neither
    setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    tile_rows: int = 1024
    tile_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, class_id, class_size and kept per input row.

    A cluster contains all transitively matching texts. Its ``class_id`` is its smallest doc_id,
    which identifies the document to keep; a null id is chosen only if there is no other. Matching
    ignores case and spacing. Texts shorter than a shingle match only exact duplicates, and null,
    empty and blank texts form one cluster. Duplicate rows are each counted and share the same
    ``kept`` flag.
    """
    is_representative = F.col("key") == F.col("first")
    return _assign_clusters(docs, similarity).select(
        "key.doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, preserving all columns."""
    representative_keys = _assign_clusters(docs, similarity).select("first").distinct()
    return select_one_row_per_key(docs, row_key(sanitize_text()), representative_keys)


def _assign_clusters(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's ``key``, its cluster's smallest key (``first``) and ``class_size``."""
    ship_package(docs.sparkSession)
    texts = docs.select(
        row_key(sanitize_text()).alias("key"), sanitize_text().alias("text")
    )
    with scratch_tables(docs.sparkSession) as store:
        signatures = store(_compute_signatures(texts, similarity))
        representative = F.min(F.struct("key", "load", "signature")).alias("chosen")
        nodes = store(
            signatures.groupBy("digest")
            .agg(representative, F.count("*").alias("rows"))
            .select(
                F.monotonically_increasing_id().alias("node"),
                "digest",
                "rows",
                "chosen.*",
            )
        )
        roots = connected_components(
            _find_verified_edges(nodes, texts, similarity, store), store
        )
        clustered = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        clusters = clustered.groupBy("root").agg(
            F.min("key").alias("first"), F.sum("rows").alias("class_size")
        )
        clusters_by_digest = store(
            lookup_join(clustered.select("digest", "rows", "root"), clusters, ["root"])
        )
        assignments = skew_aware_join(signatures, clusters_by_digest, "digest", "rows")
        return materialize(
            assignments.select("key", "first", "class_size"), "near-copies"
        )


def _compute_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise_mmap_threshold()
        for chunk in chunk_text_batches(batches, max_bytes=2**20):
            shingles = probminhash.weighted_shingles(
                chunk["text"], similarity.shingle_words
            )
            digests = [
                xxh3_128_digest(b"".join(shingles.of(row))) for row in range(len(chunk))
            ]
            signatures = list(
                map(bytes, probminhash.minhash_signatures(shingles, similarity.slots))
            )
            passthrough_cols = {name: chunk[name] for name in ("key", "load")}
            yield pa.record_batch(
                passthrough_cols | {"digest": digests, "signature": signatures}
            )

    min_load = math.ceil(similarity.tile_bytes / similarity.tile_rows)
    with_load = spread(texts).withColumn(
        "load", F.greatest(F.octet_length("text"), F.lit(min_load))
    )
    schema = (
        with_load.drop("text").schema.add("digest", "binary").add("signature", "binary")
    )
    return with_load.mapInArrow(hash_batches, schema)


def _find_bucket_collisions(
    nodes: DataFrame, similarity: SimilaritySettings, store: Materializer
) -> DataFrame:
    """Return (bucket, node, smallest, n) rows for LSH buckets containing n > 1 nodes."""
    width = similarity.band_slots
    buckets = [
        F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width))
        for band in range(similarity.bands)
    ]
    entries = nodes.select("node", F.explode(F.array(*buckets)).alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("node").alias("smallest"), F.count("*").alias("n")
    )
    return store(
        skew_aware_join(entries, store(bucket_stats.filter("n > 1")), "bucket", "n")
    )


def _find_verified_edges(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    store: Materializer,
) -> DataFrame:
    collisions = _find_bucket_collisions(nodes, similarity, store)
    candidates = store(
        collisions.groupBy("node")
        .agg(F.min("smallest").alias("group"))
        .join(nodes, "node")
        .join(texts.dropDuplicates(["key"]), "key")
        .select("node", "group", "load", "signature", "text")
    )

    def verify(tiles: DataFrame) -> DataFrame:
        linker = partial(_link_by_exact_similarity, similarity)
        return store(link_tiles(tiles, candidates.select("node", "text"), linker))

    singletons = candidates.select(
        "group", "node", F.col("node").alias("label"), "load"
    )
    initial_edges = verify(covering_tiles(singletons, similarity.tile_bytes))
    labels = store(
        singletons.join(initial_edges, "node", "left")
        .groupBy("node", "load")
        .agg(F.coalesce(F.min("root"), "node").alias("label"))
    )

    pruned = _prune_oversized_buckets(
        collisions.join(labels, "node"), candidates, similarity, store
    ).select(F.col("bucket").alias("group"), "node", "label", F.lit(1).alias("load"))
    candidate_edges = link_tiles(
        exhaustive_tiles(pruned, similarity.tile_rows),
        candidates.select("node", "signature"),
        partial(_link_by_signature, similarity),
    )
    components = connected_components(store(candidate_edges), store).toDF(
        "node", "group"
    )
    members = components.union(components.select("group", "group").distinct()).join(
        labels, "node"
    )
    return initial_edges.union(verify(exhaustive_tiles(members, similarity.tile_bytes)))


def _prune_oversized_buckets(
    collisions: DataFrame,
    candidates: DataFrame,
    similarity: SimilaritySettings,
    store: Materializer,
) -> DataFrame:
    """Remove nodes from buckets larger than a tile if they cannot form a new edge there."""
    oversized_buckets = store(
        collisions.filter(F.col("n") > similarity.tile_rows)
        .groupBy("bucket")
        .agg(F.count_distinct("label").alias("labels"))
        .filter(F.col("labels") > similarity.tile_rows)
    )
    if oversized_buckets.isEmpty():
        return collisions
    oversized_entries = lookup_join(
        collisions, oversized_buckets, ["bucket"], "left_semi"
    )
    members = store(oversized_entries.select("node", "label").distinct())
    isolated_labels = store(
        _find_isolated_labels(members, candidates.select("node", "text"), similarity)
    )
    remaining = lookup_join(oversized_entries, isolated_labels, ["label"], "left_anti")
    return store(
        lookup_join(collisions, oversized_buckets, ["bucket"], "left_anti").unionByName(
            remaining
        )
    )


def _find_isolated_labels(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the labels whose texts cannot match any text with a different label in ``members``.

    A text's similarity to another is bounded by the fraction of its weight in shared shingles. A
    label is therefore isolated if the shingles found in all of its texts, and in no others, account
    for more than ``1 - threshold`` of the weight.
    """

    def emit_shingle_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, max_bytes=2**20):
            shingles = probminhash.weighted_shingles(
                chunk["text"], similarity.shingle_words
            )
            labels = chunk["label"].take(shingles.owners())
            hashes = shingles.hashes.view(np.int64)
            yield pa.record_batch(
                {"label": labels, "shingle": hashes, "share": shingles.shares()}
            )

    node_count = F.count("*").alias("holders")
    is_unique_to_label = (F.min("label") == F.max("label")).alias("is_private")
    return (
        members.join(texts, "node")
        .mapInArrow(emit_shingle_weights, "label long, shingle long, share double")
        .groupBy("shingle")
        .agg(
            F.min("label").alias("label"),
            F.min("share").alias("share"),
            node_count,
            is_unique_to_label,
        )
        .filter("is_private")
        .groupBy("label", "holders")
        .agg(F.sum("share").alias("share"))
        .filter(F.col("share") > 1 - similarity.threshold + _BOUND_SLACK)
        .join(members.groupBy("label").agg(node_count), ["label", "holders"])
        .select("label")
    )


def _link_by_signature(
    similarity: SimilaritySettings,
    nodes: np.ndarray,
    labels: np.ndarray,
    payloads: tuple[bytes, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Connect nodes with different labels whose signatures indicate a possible match."""
    threshold = similarity.threshold
    slots = similarity.slots
    stddev = math.sqrt(slots * threshold * (1 - threshold))
    min_matching_slots = slots * threshold - _ESTIMATE_DEVIATIONS * stddev
    signatures = np.frombuffer(b"".join(payloads), np.uint8).reshape(-1, slots)

    def filter_candidates(row: int, others: np.ndarray) -> np.ndarray:
        others = others[labels[others] != labels[row]]
        return others[
            (signatures[others] == signatures[row]).sum(axis=1) >= min_matching_slots
        ]

    roots = nodes[spanning_roots(nodes, filter_candidates, lambda row, other: True)]
    return nodes[roots != nodes], roots[roots != nodes]


def _link_by_exact_similarity(
    similarity: SimilaritySettings,
    nodes: np.ndarray,
    labels: np.ndarray,
    texts: tuple[str, ...],
) -> tuple[np.ndarray, np.ndarray]:
    """Connect the labels of texts whose exact similarity meets the threshold."""
    threshold = similarity.threshold
    shingles = probminhash.weighted_shingles(pa.array(texts), similarity.shingle_words)
    is_candidate = probminhash.similarity_bounds(shingles) >= threshold - _BOUND_SLACK

    def is_match(row: int, other: int) -> bool:
        return (
            probminhash.probability_jaccard(shingles, row, other)
            >= threshold - _EXACT_SLACK
        )

    root_indices = spanning_roots(
        labels, lambda row, others: others[is_candidate[row, others]], is_match
    )
    unique_labels, first_indices = np.unique(labels, return_index=True)
    roots = labels[root_indices[first_indices]]
    return unique_labels[roots != unique_labels], roots[roots != unique_labels]
