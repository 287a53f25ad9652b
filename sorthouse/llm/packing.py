"""Pack tokenised documents into training sequences with minimal padding.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Piece lengths, without their tokens, are hash-partitioned into bounded shards, so
every shard has the same length distribution regardless of sources or duplicates. One task packs
each shard using best-fit decreasing and swap-based local search. The search concentrates unused
capacity in the least-filled bins, so these are pooled across shards and repacked until a single
pool remains.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sorthouse.llm.batches import broadcast_file, positions_in_runs, chunk_text_batches
from sorthouse.llm.bin_search import Bin, best_fit_decreasing, improve_by_swaps
from sorthouse.llm.documents import temp_column_name, sanitize_text
from sorthouse.llm.token_ids import ID_TYPE, TextEncoder
from sorthouse.operators.sizing import spread
from sorthouse.session import ship_package
from sorthouse.sources.scratch import materialize

_PLACEMENT_SCHEMA = (
    "shard long, first long, pooled boolean, item long, length long, offset long"
)

# Each shard contributes an equal fraction of the shard size, so a pool is no larger than a shard.
_SHARDS_PER_POOL = 8


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int,
    eos_token_id: int = 0,
    max_tokenizer_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Tokenise documents and split them into (doc_id, piece, start, length, ids) rows.

    ``ids`` holds little-endian uint32 token IDs. ``eos_token_id`` is appended to every document, so
    a null or empty text has one token. Every piece but a document's last has ``capacity`` tokens.
    Each input row produces its own pieces, including duplicate rows and rows with a null ID.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    ship_package(docs.sparkSession)
    definition = broadcast_file(docs.sparkSession, tokenizer_path, max_tokenizer_bytes)
    eos_bytes = np.array(eos_token_id, ID_TYPE).tobytes()
    piece_bytes = capacity * ID_TYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            encoded = [
                ids + eos_bytes
                for ids in _load_encoder(definition.value).encode(batch["text"])
            ]
            piece_counts = np.array(
                [math.ceil(len(ids) / piece_bytes) for ids in encoded]
            )
            rows, piece_indices = np.repeat(
                np.arange(len(piece_counts)), piece_counts
            ), positions_in_runs(piece_counts)
            starts = piece_indices * piece_bytes
            ids = [
                encoded[row][start : start + piece_bytes]
                for row, start in zip(rows, starts)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": pa.array(piece_indices, pa.int32()),
                    "start": pa.array(piece_indices * capacity),
                    "length": pa.array(
                        [len(piece) // ID_TYPE.itemsize for piece in ids]
                    ),
                    "ids": pa.array(ids, pa.binary()),
                }
            )

    texts = spread(docs.select("doc_id", sanitize_text().alias("text")))
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")
    return texts.mapInArrow(
        tokenize_batches, StructType([texts.schema[0], *piece_schema])
    )


@lru_cache(maxsize=1)
def _load_encoder(definition: bytes) -> TextEncoder:
    return TextEncoder(definition)


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_shard: int = 10_000
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with those two names are replaced; all others are preserved. Duplicate rows are
    packed separately, and pieces of equal length are packed in read order. Raises ``ValueError`` if
    a length is null or outside [1, ``capacity``]. ``pieces_per_shard`` controls the work per task.
    """
    id_col = temp_column_name()
    length = F.col("length")
    unassigned = pieces.drop("sequence_id", "offset")
    items = materialize(
        unassigned.withColumn(id_col, F.monotonically_increasing_id()), "pieces"
    )
    total_count, valid_count, partial_count = items.agg(
        F.count("*"),
        F.count_if(length.between(1, capacity)),
        F.count_if(length < capacity),
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count:,} pieces do not have from 1 to {capacity:,} tokens."
        )

    lengths = items.filter(length < capacity).select(
        F.col(id_col).alias("item"), "length"
    )
    placements = _place(lengths, partial_count, capacity, pieces_per_shard).toDF(
        id_col, "sequence_id", "offset"
    )
    # A sequence uses its first item's ID, and a full-length piece forms its own sequence.
    defaults = {
        "sequence_id": F.coalesce("sequence_id", id_col),
        "offset": F.zeroifnull("offset"),
    }
    return items.join(placements, id_col, "left").withColumns(defaults).drop(id_col)


def _place(
    lengths: DataFrame, piece_count: int, capacity: int, pieces_per_shard: int
) -> DataFrame:
    """Return (item, first, offset) rows, repacking pooled bins until a single shard remains."""

    def pack_group(table: pa.Table) -> pa.Table:
        return _pack_shard(table, capacity, pieces_per_shard // _SHARDS_PER_POOL)

    def pack_shards(df: DataFrame, shard_key: Column, num_shards: int) -> DataFrame:
        sharded = df.withColumn("shard", F.pmod(shard_key, F.lit(num_shards)))
        return sharded.groupBy("shard").applyInArrow(pack_group, _PLACEMENT_SCHEMA)

    num_shards = max(1, math.ceil(piece_count / pieces_per_shard))
    placements = pack_shards(lengths, F.xxhash64("item"), num_shards)
    finalized = []
    while num_shards > 1:
        placements, num_shards = materialize(placements, "places"), math.ceil(
            num_shards / _SHARDS_PER_POOL
        )
        finalized.append(placements.filter("NOT pooled"))
        placements = pack_shards(
            placements.filter("pooled"), F.col("shard"), num_shards
        )
    return reduce(DataFrame.union, finalized, placements).select(
        "item", "first", "offset"
    )


def _pack_shard(table: pa.Table, capacity: int, max_pooled_pieces: int) -> pa.Table:
    """Pack new pieces, or improve the existing bins of pooled pieces without adding bins.

    Underfilled bins are marked ``pooled``, least-filled first, up to ``max_pooled_pieces`` pieces
    in total. The first of them is pooled even if it exceeds that limit.
    """
    table = table.sort_by("item")
    items = table["item"].to_pylist()
    lengths = table["length"].to_pylist()
    if "first" in table.column_names:
        bins_by_id = defaultdict(list)
        for index, bin_id in enumerate(table["first"].to_pylist()):
            bins_by_id[bin_id].append(index)
        bins = list(bins_by_id.values())
    else:
        bins = best_fit_decreasing(lengths, capacity)

    def count_bin_tokens(members: Bin) -> int:
        return sum(map(lengths.__getitem__, members))

    shard, placements = table["shard"][0].as_py(), []
    for members in sorted(
        improve_by_swaps(bins, lengths, capacity), key=count_bin_tokens
    ):
        fits_in_pool = (
            not placements or len(placements) + len(members) <= max_pooled_pieces
        )
        is_pooled = fits_in_pool and count_bin_tokens(members) < capacity
        bin_fields = {"shard": shard, "first": items[members[0]], "pooled": is_pooled}
        offset = 0
        for index in members:
            item_fields = {
                "item": items[index],
                "length": lengths[index],
                "offset": offset,
            }
            placements.append(bin_fields | item_fields)
            offset += lengths[index]
    return pa.Table.from_pylist(placements)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its ordered ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )
