import random

import pytest

from sorthouse.llm import queries
from sorthouse.llm.line_dedup import remove_repeated_runs
from tests.llm.support import (
    count_combinations,
    documents,
    read_documents,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows


def brute_force_line_dedup(texts, min_run):
    """Deduplicate lines by comparing all line windows directly, without fingerprinting."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        trimmed = [line.strip(" \t\r\v\f") for line in lines]
        nonblank_indices = [index for index, line in enumerate(trimmed) if line]
        removed = set()
        for window_size in range(1, min_run + 1):
            for start in range(len(nonblank_indices) - window_size + 1):
                indices = nonblank_indices[start : start + window_size]
                window = tuple(trimmed[index] for index in indices)
                if window in seen and (
                    window_size == min_run or sum(map(len, window)) >= 200
                ):
                    removed.update(range(indices[0], indices[-1] + 1))
                seen.add(window)
        cleaned[doc_id] = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return cleaned


def collect_texts(df):
    return {row["doc_id"]: row["text"] for row in collect_rows(df)}


@pytest.mark.parametrize(("min_run", "gram"), [(3, 2), (5, 1), (1, 1)])
def test_removes_all_repeated_runs(spark, min_run, gram):
    rng = random.Random(min_run)
    lines = ["a", " a\r", "b", "c", "d", "e", "f" * 199, "g" * 200, "", " "]
    texts = [None, "", "\n\n", "x\n" * 9]
    texts += ["\n".join(rng.choices(lines, k=rng.randint(1, 30))) for _ in range(80)]
    cleaned = remove_repeated_runs(documents(spark, enumerate(texts)), min_run, gram)
    assert collect_texts(cleaned) == brute_force_line_dedup(
        dict(enumerate(texts)), min_run
    )


def test_removes_two_line_duplicates_that_meet_length_threshold(spark):
    passage = "\n".join(
        " ".join(f"{letter}{n:03}" for n in range(30)) for letter in "ab"
    )
    at_threshold = "c" * 100 + "\n" + "d" * 100
    below_threshold = "e" * 100 + "\n" + "f" * 99
    texts = [
        passage,
        passage,
        f"own\n{passage}\nend",
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
    ]
    expected = [
        passage,
        "",
        "own\nend",
        at_threshold,
        "",
        below_threshold,
        below_threshold,
    ]
    cleaned = remove_repeated_runs(documents(spark, enumerate(texts)))
    assert collect_texts(cleaned) == dict(enumerate(expected))


@pytest.mark.parametrize(("min_run", "gram"), [(3, 2), (5, 4)])
def test_short_runs_use_total_length_threshold(spark, min_run, gram):
    rng = random.Random(gram)
    lines = [
        letter * size for letter in "ab" for size in (1, 40, 60, 99, 100, 140, 200)
    ] + [""]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(150)]
    cleaned = remove_repeated_runs(documents(spark, enumerate(texts)), min_run, gram)
    assert collect_texts(cleaned) == brute_force_line_dedup(
        dict(enumerate(texts)), min_run
    )


def test_keeps_first_of_consecutive_duplicate_paragraphs(spark):
    paragraph = "word " * 50 + "end"
    docs = documents(
        spark, [(1, f"a\n{paragraph}\n{paragraph}\n{paragraph}\nb"), (2, paragraph)]
    )
    assert collect_texts(remove_repeated_runs(docs)) == {1: f"a\n{paragraph}\nb", 2: ""}


def test_handles_long_runs_null_ids_and_duplicate_rows(spark):
    passage = "\n".join(f"line {n}" for n in range(20_000))
    rows = [
        (2, passage),
        (2, passage),
        (None, f"own\n{passage}\nend"),
        (3, "line 5\nline 6\nnew"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = {(2, passage): 2, (None, "own\nend"): 1, (3, "line 5\nline 6\nnew"): 1}
    assert count_combinations(remove_repeated_runs(docs), "doc_id", "text") == expected
    assert remove_repeated_runs(docs.limit(0)).count() == 0


def test_query_matches_brute_force_and_preserves_distinct_lines(spark, medium_data):
    def distinct_lines(texts):
        return {
            line.strip() for text in texts.values() for line in (text or "").split("\n")
        } - {""}

    texts = {doc["doc_id"]: doc["text"] for doc in read_documents(medium_data)}
    cleaned = collect_texts(queries.deduplicated_lines(spark, medium_data))
    assert cleaned == brute_force_line_dedup(texts, 3)
    assert distinct_lines(cleaned) == distinct_lines(texts)


def test_unchanged_texts_are_not_shuffled(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc\nd"), (None, "e")]
    cleaned = remove_repeated_runs(documents(spark, rows))
    plan = get_physical_plan(cleaned)
    assert (
        "LeftAnti" in plan and "LeftSemi" in plan and plan.count("SortMergeJoin") == 1
    )
    assert count_combinations(cleaned, "doc_id", "text") == {
        (1, "a\nb\nc"): 1,
        (2, "d"): 1,
        (None, "e"): 1,
    }
