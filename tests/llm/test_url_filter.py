from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sorthouse.llm import queries, queries_sql
from sorthouse.llm.url_filter import ALLOW, BLOCK, RuleTrie, UrlRule, apply_url_rules
from sorthouse.sources.tables import create_small_dataframe
from tests.llm.support import count_combinations
from tests.support import assert_matches_sql

PATHS = st.just("") | st.text("ab/", max_size=5).map("/".__add__)
HOSTS = st.text("ab.", min_size=1, max_size=4)
RULES = st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS)


@given(st.lists(RULES, max_size=40), HOSTS, PATHS)
def test_trie_matches_linear_scan(rules, host, path):
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    expected = max(matching_rules, key=UrlRule.precedence, default=None)
    assert RuleTrie(rules).best_rule(host, path) == expected


def test_url_rules_handle_edge_cases(spark):
    cases = {
        None: ("", "", None, ALLOW),
        "example.net/x": ("", "", None, ALLOW),
        "http://a.net": ("a.net", "", None, ALLOW),
        "http://a.net?x=/y": ("a.net", "", None, ALLOW),
        "HTTP://É.Example.NET/en/a?b#c": (
            "É.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/en": ("example.net", "/en", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, ALLOW),
        "a://org/fr/http://x.net/\n": ("org", "/fr/http://x.net/\n", "org/fr/", ALLOW),
        "://net" + "/x" * 50_000: ("net", "/x" * 50_000, "net/", BLOCK),
    }
    rows = [(None, url, "clash", "clash") for url in cases] * 2
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, host string, verdict string"
    )
    verdicts_df = apply_url_rules(pages_df, queries.URL_RULES)
    assert count_combinations(
        verdicts_df, "host", "path", "rule", "verdict"
    ) == Counter([*cases.values()] * 2)
    assert apply_url_rules(pages_df.limit(0), []).count() == 0
    assert count_combinations(
        apply_url_rules(pages_df, [], default=BLOCK), "verdict"
    ) == {(BLOCK,): len(rows)}
    with pytest.raises(ValueError, match="more than 10 bytes"):
        apply_url_rules(pages_df, queries.URL_RULES, max_trie_bytes=10)


def test_query_matches_sql(spark, medium_data):
    result_df = queries.url_verdicts(spark, medium_data)
    assert_matches_sql(result_df, queries_sql.URL_VERDICTS, medium_data)
