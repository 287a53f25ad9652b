"""Compare the members of arbitrarily large groups by splitting them into bounded-size tiles.

Members are rows of (group, node, label, load). Nodes with the same label are already connected,
and ``load`` is a node's processing cost. Each tile is processed in a single task that emits only
a spanning forest of its edges, so no stage materializes all pairs of a group.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorthouse.arrays import release_freed_memory
from sorthouse.llm.documents import lookup_join

# Maps a tile's nodes, labels and payloads to the two endpoints of each edge.
Linker = Callable[[np.ndarray, np.ndarray, tuple], tuple[np.ndarray, np.ndarray]]

# Approximate number of members replicated to every tile of a large group.
_REPRESENTATIVES_PER_GROUP = 16
_ROWS_PER_READ = 256
_TILES_PER_BATCH = 1000


def covering_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Split each group into tiles that share a few representatives, at a cost linear in its size.

    This connects a group whose members are all similar, but does not cover every pair.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(F.sum("load") / tile_load).alias("tiles")
    )
    is_representative = (
        F.pmod(F.xxhash64("node", "size"), F.col("size")) < _REPRESENTATIVES_PER_GROUP
    )
    tile_indexes = F.when(is_representative, _range(F.col("tiles"))).otherwise(
        F.array(_hash_bucket(F.col("tiles")))
    )
    return (
        lookup_join(members, group_stats.filter("size > 1"), ["group"], "inner")
        .select(
            "*",
            is_representative.alias("leads"),
            F.explode(tile_indexes).alias("number"),
        )
        .select(F.xxhash64("group", "number").alias("tile"), "node", "label", "leads")
    )


def exhaustive_tiles(members: DataFrame, tile_load: int) -> DataFrame:
    """Build tiles that cover every pair of group members with different labels.

    A large group is split into half-tile blocks: main blocks for its dominant label and outer
    blocks for the rest. Each outer block is paired with every other block, but main blocks are
    not paired with each other.
    """
    total_load = F.sum("load")
    main_load = F.max("load")

    def block_count(load: Column, small_group_blocks: int) -> Column:
        return F.when(total_load > tile_load, F.ceil(2 * load / tile_load)).otherwise(
            small_group_blocks
        )

    group_stats = (
        members.groupBy("group", "label")
        .agg(total_load.alias("load"))
        .groupBy("group")
        .agg(
            F.count("*").alias("labels"),
            F.max(F.struct("load", "label"))["label"].alias("main_label"),
            block_count(total_load - main_load, 1).alias("outer_blocks"),
            block_count(main_load, 0).alias("main_blocks"),
        )
    )
    n_outer = F.col("outer_blocks")
    n_main = F.col("main_blocks")
    is_outer = (F.col("label") != F.col("main_label")) | (n_main == 0)
    block = F.when(is_outer, _hash_bucket(n_outer)).otherwise(
        n_outer + _hash_bucket(n_main)
    )
    paired_blocks = _range(F.when(is_outer, n_outer + n_main).otherwise(n_outer))
    tile_id = F.xxhash64(
        "group", F.least(block, "partner"), F.greatest(block, "partner")
    )
    return (
        lookup_join(members, group_stats.filter("labels > 1"), ["group"], "inner")
        .withColumn("partner", F.explode(paired_blocks))
        .filter((block != F.col("partner")) | (n_outer + n_main == 1))
        .select(tile_id.alias("tile"), "node", "label", F.lit(False).alias("leads"))
    )


def _hash_bucket(n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_buckets)


def _range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def link_tiles(tiles: DataFrame, payloads: DataFrame, linker: Linker) -> DataFrame:
    """Join tiles to (node, payload) rows, run ``linker`` on each and return (node, root) edges."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_columns = (
            zip(*rows) for _, rows in itertools.groupby(_rows(batches), itemgetter(0))
        )
        tile_edges = (
            linker(np.array(ids), np.array(labels), data)
            for _, ids, labels, data in tile_columns
        )
        for edges in itertools.batched(tile_edges, _TILES_PER_BATCH):
            yield pa.record_batch(
                list(map(np.concatenate, zip(*edges))), ["node", "root"]
            )
        release_freed_memory()

    return (
        tiles.join(payloads.toDF("node", "payload"), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("leads"), "node")
        .select("tile", "node", "label", "payload")
        .mapInArrow(link_partition, "node long, root long")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting in slices to avoid copying a whole batch at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_READ):
            yield from zip(*batch.slice(start, _ROWS_PER_READ).to_pydict().values())


def spanning_roots(
    labels: np.ndarray,
    filter_candidates: Callable[[int, np.ndarray], Iterable[int]],
    is_linked: Callable[[int, int], bool],
) -> np.ndarray:
    """Map each row of a tile to the lowest row index in its connected component.

    Rows with equal labels start in the same component. ``filter_candidates(row, others)``
    prefilters the later rows of other components, and ``is_linked`` checks the remaining pairs.
    Rows that are already connected are not compared.
    """
    _, first_rows, label_codes = np.unique(
        labels, return_index=True, return_inverse=True
    )
    roots = first_rows[label_codes]
    for row in range(len(roots) - 1):
        merged_roots = {roots[row]}
        others = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
        for candidate in filter_candidates(row, others):
            if roots[candidate] not in merged_roots and is_linked(row, candidate):
                merged_roots.add(roots[candidate])
        if len(merged_roots) > 1:
            root_mapping = np.arange(len(roots))
            root_mapping[list(merged_roots)] = min(merged_roots)
            roots = root_mapping[roots]
    return roots
