import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sorthouse.llm import queries
from sorthouse.llm.batches import tokenizer_path
from sorthouse.llm.bin_search import best_fit_decreasing, improve_by_swaps
from sorthouse.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from sorthouse.llm.token_ids import TextEncoder
from sorthouse.sources.tables import create_small_dataframe
from tests.llm.support import (
    documents,
    random_text,
    read_documents,
    with_conflicting_columns,
)
from tests.support import collect_rows

EDGE_CASE_TEXTS = ["x ^ y^2 ^^", "b" * 9000]
EDGE_CASE_TEXTS += [
    "",
    " \n",
    "It's ΣΑΣ İ e \u0301 e\u0301\xa0x\x1cy",
    "a<|endoftext|>b 😀 12",
]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(texts, name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def brute_force_chunks(rows, capacity):
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        for index, chunk in enumerate(itertools.batched([*ids, 0], capacity)):
            yield doc_id, index, index * capacity, len(chunk), as_bytes(chunk)


def collect_contiguous_sequences(rows, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = {}
    for row in sorted(rows, key=lambda row: row["offset"]):
        chunks = sequences.setdefault(row["sequence_id"], [])
        assert (
            row["offset"]
            == sum(chunk["length"] for chunk in chunks)
            <= capacity - row["length"]
        )
        chunks.append(row)
    return sequences


def test_swaps_reduce_best_fit_bin_count():
    lengths = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    initial_bins = best_fit_decreasing(lengths, 100)
    assert (
        len(initial_bins) == 11
        and len(improve_by_swaps(initial_bins, lengths, 100)) < 11
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25), st.booleans())
def test_swap_search_converges_to_local_optimum(lengths, from_best_fit):
    singleton_bins = [[item] for item in range(len(lengths))]
    initial_bins = best_fit_decreasing(lengths, 30) if from_best_fit else singleton_bins
    bins = improve_by_swaps(initial_bins, lengths, 30)
    assert sorted(itertools.chain(*bins)) == list(range(len(lengths)))
    loads = [[lengths[item] for item in items] for items in bins]
    assert all(0 < sum(load) <= 30 for load in loads)

    def subset_sums(load):
        return {
            sum(subset)
            for size in range(3)
            for subset in itertools.combinations(load, size)
        }

    for source, target in itertools.combinations(sorted(loads, key=sum), 2):
        for source_sum, target_sum in itertools.product(
            subset_sums(source), subset_sums(target)
        ):
            assert not 0 < source_sum - target_sum <= 30 - sum(target)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    encoder = TextEncoder(tokenizer_path(name).read_bytes(), remembered_words=50)
    for texts in (
        [""],
        [*EDGE_CASE_TEXTS, random_text(1, 200)],
        [random_text(1, 300)],
        EDGE_CASE_TEXTS,
    ):
        sliced = pa.array(["left out", *texts])[1:]
        assert encoder.encode(sliced) == list(
            map(as_bytes, reference_token_ids(texts, name))
        )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [None, *EDGE_CASE_TEXTS, "a " * 63, "a " * 64, random_text(0, 20_000)]
    rows = [
        *enumerate(texts + [random_text(n, n % 40) for n in range(150)]),
        (None, "no id"),
        (1, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    chunks = tokenize_and_chunk(docs, tokenizer_path(queries.PACKING_TOKENIZER), 64)
    packed = pack_pieces(
        chunks.withColumn("offset", F.lit("old")), 64, pieces_per_shard=40
    )

    packed_rows = collect_rows(packed)
    assert Counter(tuple(row.values())[:5] for row in packed_rows) == Counter(
        brute_force_chunks(rows, 64)
    )
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed))
    } == {
        sequence_id: b"".join(chunk["ids"] for chunk in sequence_chunks)
        for sequence_id, sequence_chunks in collect_contiguous_sequences(
            packed_rows, 64
        ).items()
    }
    assert pack_pieces(queries.checksummed_pieces(docs.limit(0)), 64).count() == 0


@pytest.mark.parametrize("count", [200, 1200])
def test_merges_underfilled_sequences_across_shards(spark, count):
    chunks = spark.range(count, numPartitions=3).withColumn("length", F.lit(16))
    rows = collect_rows(pack_pieces(chunks, 64, pieces_per_shard=40))
    assert sorted(row["id"] for row in rows) == list(range(count))
    assert len(collect_contiguous_sequences(rows, 64)) == count // 4


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_small_dataframe(spark, [(None,), (0,), (5,), (9,)], "length long"), 8
        )


def test_query_sequence_count_is_near_optimal(spark, medium_data):
    docs = [(doc["doc_id"], doc["text"]) for doc in read_documents(medium_data)]
    rows = collect_rows(queries.packed_sequences(spark, medium_data))
    expected = {
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in brute_force_chunks(docs, 2048)
    }
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(expected)
    min_sequences = math.ceil(sum(row["length"] for row in rows) / 2048)
    assert len(collect_contiguous_sequences(rows, 2048)) <= min_sequences + 1
