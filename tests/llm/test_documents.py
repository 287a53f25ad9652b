from collections import Counter

import pytest

from sorthouse.llm.documents import skew_aware_join
from sorthouse.sources.tables import create_small_dataframe
from tests.llm.support import count_combinations

LONG_KEY = "w" * 5000
KEYS = (
    ["hot"] * 60 + [LONG_KEY] * 30 + ["pair"] * 2 + ["single", "unlisted", None, None]
)


@pytest.mark.parametrize("hot_keys", [1, 4, 1000])
def test_skew_aware_join_matches_inner_join_for_any_hot_key_limit(spark, hot_keys):
    counts = {key: count for key, count in Counter(KEYS).items() if key != "unlisted"}
    df = create_small_dataframe(spark, list(enumerate(KEYS)), "row long, key string")
    lookup = create_small_dataframe(
        spark, list(counts.items()), "key string, rows long"
    )
    joined = skew_aware_join(df, lookup, "key", "rows", hot_keys)
    assert count_combinations(joined, "row", "rows") == Counter(
        (row_id, counts[key])
        for row_id, key in enumerate(KEYS)
        if key and key in counts
    )
    assert skew_aware_join(df, lookup.limit(0), "key", "rows", hot_keys).count() == 0
