import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from sorthouse.llm import quality, queries
from sorthouse.sources.tables import create_small_dataframe
from tests.llm.support import (
    count_combinations,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows


def brute_force_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_counts_match_brute_force_on_edge_cases_and_long_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a\n", "#😀 ", "\n", "\r\n", "\t", "\xa0"]
    texts = [
        None,
        "",
        " \n \n",
        "a a a a a a",
        "ab c d e f x a bc d e f",
        random_text(1, 60_000) * 2,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(150)
    ]
    rows = collect_rows(quality.evaluate_quality(documents(spark, enumerate(texts))))
    assert len(rows) == len(texts)
    for row in rows:
        assert brute_force_counts(texts[row["doc_id"]]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def make_code_text(seed):
        return random_text(seed, 80).replace(" ", "$ ")

    rows = [(n, random_text(n, 80), "en", None) for n in range(300)]
    rows += [(n, make_code_text(n), "en", "code") for n in range(300, 360)]
    rows += [
        (400, make_code_text(400), "en", None),
        (401, make_code_text(401), "en", "tiny"),
    ]
    rows += [(402, make_code_text(402), None, "tiny")]
    verdicts = collect_rows(quality.evaluate_quality(documents(spark, rows)))
    rejected = {
        row["doc_id"]: row["failed_rules"] for row in verdicts if not row["kept"]
    }
    assert rejected.keys() == {400, 401}
    assert all("symbols" in rules for rules in rejected.values())


def test_merged_sketches_estimate_quartiles_within_tolerance(spark):
    word_counts = np.random.default_rng(0).integers(10, 5000, 1001)
    settings = quality.QualitySettings(rules=())
    schema = "lang string, source string, n_words long"
    splits = np.split(word_counts, [300])
    split_dfs = [
        create_small_dataframe(spark, [("en", "web", count) for count in split], schema)
        for split in splits
    ]
    first, second = (quality.quantile_sketches(df, settings) for df in split_dfs)
    quartiles = quality.group_quartiles(first.union(second), 1).first()["quartiles"][
        "words"
    ]
    assert list(quartiles) == pytest.approx(
        np.quantile(word_counts, [0.25, 0.5, 0.75]), rel=0.01
    )


def test_filter_preserves_full_rows_with_null_and_duplicate_ids(spark):
    valid_text = random_text(1, 50)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, "short"),
        (None, valid_text, None, None),
        (None, None),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = quality.drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert count_combinations(filtered_df, "doc_id", "text") == {
        (1, valid_text): 2,
        (None, valid_text): 1,
    }
    assert quality.drop_low_quality(docs_df.limit(0)).count() == 0


def test_verdicts_agree_with_held_out_labels(spark, medium_data):
    verdicts = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_verdicts(spark, medium_data))
    }
    kept_by_label = {0: [], 1: []}
    for label in pq.read_table(f"{medium_data}/labels.parquet").to_pylist():
        if not verdicts[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(verdicts[label["doc_id"]]["kept"])
    assert np.mean(kept_by_label[1]) >= 0.99 and np.mean(kept_by_label[0]) <= 0.05
