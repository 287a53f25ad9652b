import math
from collections import Counter
from dataclasses import replace

import pytest

from sorthouse.llm import queries
from sorthouse.llm.mixing import (
    MixSettings,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.llm.support import (
    count_combinations,
    documents,
    read_documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows

CYCLIC_MIX = MixSettings(cyclic_weights(1, 2, 3))


def brute_force_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_redistributes_excess_budget_and_meets_targets(spark, either_size):
    counts = {"Z": 4000, "a": 20, "é": 600, "\uffff": 2000, "😀": 500, None: 3, "": 700}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "one\ttwo", "en", source) for n, source in enumerate(sources)]
    plan = collect_rows(
        plan_mix(documents(spark, [*rows, (-1, None, None, "mute")]), CYCLIC_MIX)
    )

    targets = brute_force_targets(
        {source: 2 * count for source, count in counts.items()} | {"mute": 0}
    )
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    sampled_sizes = Counter()
    for row in plan:
        assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
        sampled_sizes[row["source"]] += row["copies"] * row["size"]
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.08)


def test_copy_counts_match_plan_regardless_of_partitioning(spark):
    rows = [(n, "w " * (1 + n % 7), "en", "ab"[n % 5 == 0]) for n in range(200)]
    rows += [
        (None, "no id", None, None),
        (1, "w w ", "en", "a"),
        (300, "w " * 50_000, "en", "c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    settings = MixSettings(
        named_weights({"a": 1, "b": 1, None: 1}), budget=0.02, seed=5
    )
    mixed = mix_sources(docs, settings)
    planned_copies = Counter()
    for row in collect_rows(plan_mix(docs.repartition(5), settings)):
        planned_copies[(row["doc_id"],)] += row["copies"]
    assert mixed.columns == docs.columns
    assert count_combinations(mixed, "doc_id") == +planned_copies
    assert (
        planned_copies[(None,)] == 3
        and planned_copies[(300,)] == 0
        and planned_copies[(1,)] % 2 == 0
    )


def test_multiple_trials_reduce_sampling_error_for_skewed_document_sizes(spark):
    rows = [
        (n, "w " * (10 + 400 * (n % 23 == 0)), "en", f"s{n % 6}") for n in range(900)
    ]

    def compute_errors(settings):
        sampled_sizes, targets = Counter(), {}
        for row in collect_rows(plan_mix(documents(spark, rows), settings)):
            sampled_sizes[row["source"]] += row["copies"] * row["size"]
            targets[row["source"]] = row["target"]
        return {
            source: abs(sampled_sizes[source] - target)
            for source, target in targets.items()
        }

    single_trial_errors = compute_errors(replace(CYCLIC_MIX, trials=1))
    multi_trial_errors = compute_errors(CYCLIC_MIX)
    assert all(
        multi_trial_errors[source] <= single_trial_errors[source]
        for source in single_trial_errors
    )
    # Documents are sampled whole, so rounding error alone can reach half a long document's size.
    assert (
        max(multi_trial_errors.values()) < 410 / 2 < max(single_trial_errors.values())
    )


def test_upsampling_rate_is_independent_of_document_length(spark):
    rows = [(n, "w " * (1 + 30 * (n % 2))) for n in range(6000)]
    plan = plan_mix(
        documents(spark, rows), MixSettings(named_weights({"web": 1}), budget=1.3)
    )
    counts = count_combinations(plan, "size", "copies")
    assert [counts[size, 2] / 3000 for size in (1, 31)] == pytest.approx(
        [0.3, 0.3], abs=0.03
    )


def test_empty_and_blank_corpora_return_no_rows(spark):
    assert mix_sources(documents(spark, []), CYCLIC_MIX).count() == 0
    assert mix_sources(documents(spark, [(1, None), (2, " ")]), CYCLIC_MIX).count() == 0


def test_query_reports_sizes_and_targets(spark, small_data):
    docs = {doc["doc_id"]: doc for doc in read_documents(small_data)}
    sizes = Counter()
    for doc in docs.values():
        sizes[doc["source"]] += len(split_words(doc["text"]))
    rows = collect_rows(queries.source_mix(spark, small_data))
    targets = brute_force_targets(sizes)
    assert len(rows) == len(docs)
    for row in rows:
        assert row["size"] == len(split_words(docs[row["doc_id"]]["text"]))
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] == row["copies"] * row["size"]
