import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sorthouse.llm import probminhash, queries
from sorthouse.llm.components import connected_components
from sorthouse.llm.near_dedup import (
    SimilaritySettings,
    _find_isolated_labels,
    drop_near_duplicates,
    find_near_duplicates,
)
from sorthouse.llm.tiles import exhaustive_tiles
from sorthouse.sources.scratch import scratch_tables
from sorthouse.sources.tables import create_small_dataframe
from tests.llm.support import (
    count_combinations,
    documents,
    random_text,
    read_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows


def brute_force_weights(text, width=5):
    words = split_words((text or "").lower())
    counts = Counter(
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def brute_force_similarity(x, y):
    pairs = Counter((x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y)
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in pairs.items())
        for (xi, yi), count in pairs.items()
        if xi and yi
    )


def brute_force_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[endpoint] for endpoint in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_clusters(texts):
    weights = {doc_id: brute_force_weights(text) for doc_id, text in texts.items()}
    edges = (
        (a, b)
        for (a, x), (b, y) in itertools.combinations(weights.items(), 2)
        if not x.keys().isdisjoint(y) and brute_force_similarity(x, y) >= 0.8 - 1e-9
    )
    return brute_force_component_roots(texts, edges)


def collect_clusters(df):
    return {row["doc_id"]: row["class_id"] for row in collect_rows(df)}


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@settings(deadline=None)
@given(st.lists(st.text("aB \n", max_size=40), min_size=2, max_size=2))
def test_similarity_matches_brute_force_and_respects_upper_bound(texts):
    shingles = probminhash.weighted_shingles(pa.array(texts), 2)
    expected = brute_force_similarity(*(brute_force_weights(text, 2) for text in texts))
    assert probminhash.probability_jaccard(shingles, 0, 1) == pytest.approx(expected)
    assert probminhash.similarity_bounds(shingles)[0, 1] >= expected - 1e-5


def test_signatures_estimate_weighted_similarity_regardless_of_batching():
    texts = [
        "a " * 500 + "b c",
        "a " + "b " * 500 + "c",
        random_text(1, 20_000),
        random_text(1, 12_000),
    ]

    def compute_signatures(batch):
        return probminhash.minhash_signatures(
            probminhash.weighted_shingles(pa.array(batch), 1), 4096
        )

    signatures = compute_signatures(texts)
    assert np.array_equal(
        signatures, np.concatenate([compute_signatures([text]) for text in texts])
    )
    for a, b in ((0, 1), (2, 3), (0, 2)):
        expected = brute_force_similarity(
            brute_force_weights(texts[a], 1), brute_force_weights(texts[b], 1)
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(path),
        *((999, n) for n in range(300, 400)),
        (500, 500),
    ]
    with scratch_tables(spark) as store:
        result = connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), store
        ).collect()
    roots = brute_force_component_roots(set(itertools.chain(*edges)), edges)
    assert sorted(map(tuple, result)) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_tiles_are_bounded_and_cover_all_unconnected_pairs(spark):
    labels = [0] * 300 + list(range(1, 31))
    rows = [(7, node, label, 1) for node, label in enumerate(labels)]
    members = create_small_dataframe(
        spark, rows, "group long, node long, label long, load int"
    )
    tiles = {}
    for row in collect_rows(exhaustive_tiles(members, 20)):
        tiles.setdefault(row["tile"], []).append(row["node"])
    covered_pairs = {
        pair
        for nodes in tiles.values()
        for pair in itertools.combinations(sorted(nodes), 2)
    }
    assert covered_pairs >= {
        (a, b) for a, b in itertools.combinations(range(330), 2) if labels[b]
    }
    assert max(map(len, tiles.values())) <= 40 and len(tiles) < 100


def test_candidates_sharing_only_a_passage_are_isolated(spark):
    passage = random_text(0, 100)
    texts = {n: f"{passage} {random_text(n, 40)}" for n in range(1, 30)}
    texts |= {
        30: f"{texts[1]} too",
        31: f"{texts[2]} too",
        32: f"{passage} {random_text(32, 24)}",
    }
    # Of the two near-duplicates (30 and 31), only 30 is already connected to its original.
    rows = [(node, 1 if node == 30 else node, text) for node, text in texts.items()]
    candidates = create_small_dataframe(
        spark, rows, "node long, label long, text string"
    )
    isolated_labels = _find_isolated_labels(
        candidates.drop("text"), candidates.drop("label"), SimilaritySettings()
    )
    assert sorted(row["label"] for row in collect_rows(isolated_labels)) == [
        1,
        *range(3, 30),
    ]


@pytest.mark.parametrize("tile_rows", [6, 24])
def test_clusters_match_brute_force_with_small_tiles(spark, tile_rows):
    rng = random.Random(3)
    base = random_text(1, 150)
    passage = random_text(2, 100)
    chain = [random_text(3, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    texts = chain + [
        apply_random_edits(base, rng.randint(1, 5), rng) for _ in range(120)
    ]
    texts += [f"{passage} {random_text(n, rng.randint(5, 60))}" for n in range(10, 90)]
    # The next two texts share 80 of 100 shingles, exactly at the similarity threshold.
    texts += [
        random_text(4, 84),
        random_text(4, 104),
        *(random_text(n, 30) for n in range(100, 130)),
    ]
    rng.shuffle(texts)
    similarity_settings = SimilaritySettings(tile_rows=tile_rows)
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), similarity_settings
    )
    assert collect_clusters(result) == brute_force_clusters(dict(enumerate(texts)))


def test_keeps_one_row_per_cluster_and_preserves_columns_for_edge_cases(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "two words"),
        (5, "Two\twords "),
        (6, "two"),
    ]
    rows += [
        (8, long_text),
        (7, f"new start {long_text}"),
        (9, f"{long_text[:400_000]} {random_text(2, 130_000)}"),
    ]
    rows += [
        (None, "two"),
        (None, "alone"),
        (4, "two words", None, None),
        (4, "same id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert count_combinations(deduplicated, "doc_id") == Counter(
        [(1,), (4,), (4,), (6,), (7,), (9,), (None,)]
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_query_matches_brute_force(spark, small_data):
    expected = brute_force_clusters(
        {doc["doc_id"]: doc["text"] for doc in read_documents(small_data)}
    )
    cluster_sizes = Counter(expected.values())
    result = queries.near_duplicates(spark, small_data)
    assert count_combinations(result, *result.columns) == Counter(
        (doc_id, root, cluster_sizes[root], doc_id == root)
        for doc_id, root in expected.items()
    )


def test_shingle_counting_limits_batch_bytes(monkeypatch):
    texts = pa.array([f"{random_text(seed, 200)} " * 300 for seed in range(6)])
    count_shingles = probminhash._count_shingles
    batch_bytes = []

    def count_shingles_spy(batch, width):
        batch_bytes.append(sum(len(text.encode()) for text in batch.to_pylist()))
        return count_shingles(batch, width)

    monkeypatch.setattr(probminhash, "_count_shingles", count_shingles_spy)
    assert np.array_equal(
        probminhash.weighted_shingles(texts, 5).hashes, count_shingles(texts, 5)[0]
    )
    assert max(batch_bytes) <= 2**20 < sum(batch_bytes)
