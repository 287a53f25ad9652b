import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sorthouse.llm import queries, queries_sql
from sorthouse.llm.exact_dedup import (
    SaltingSettings,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    count_combinations,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

LONG_TEXT = random_text(1, 100_000)
TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "a b",
    "a\x0b\r\nb",
    "a\nb",
    " a b",
    "a\xa0b",
    "A b",
    "b a",
]
ROWS = [
    *enumerate([*TEXTS, LONG_TEXT, LONG_TEXT, f"{LONG_TEXT}!", *["hot"] * 40]),
    *[
        (None, "hot"),
        (None, "only"),
        (None, "only"),
        (4, "a b"),
        (4, "a  b"),
        (4, "other"),
    ],
]


def brute_force_groups():
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [(ids, min(set(ids) - {None}, default=None)) for ids in groups.values()]


@pytest.mark.parametrize(
    "settings",
    [
        SaltingSettings(),
        SaltingSettings(salts=2, salted_digests=1),
        SaltingSettings(salted_digests=1, digest=lambda content: F.length(content) % 3),
    ],
    ids=["default", "few salted", "colliding digests"],
)
def test_groups_match_brute_force(spark, settings):
    result = find_exact_duplicates(documents(spark, ROWS), settings)
    assert count_combinations(
        result, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids, keep_id in brute_force_groups()
        for doc_id in ids
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert count_combinations(deduplicated, "doc_id") == Counter(
        (keep_id,) for _, keep_id in brute_force_groups()
    )
    assert drop_exact_duplicates(docs.limit(0)).count() == 0


def test_query_matches_sql(spark, medium_data):
    result = queries.exact_duplicates(spark, medium_data)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, medium_data)
