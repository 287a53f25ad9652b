"""Tests for HTML article extraction. The pages here are synthetic."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sorthouse.llm import queries
from sorthouse.llm.html_extraction import extract_article_text, extract_articles
from sorthouse.sources.tables import create_small_dataframe
from tests.llm.support import count_combinations
from tests.support import collect_rows

FIRST_PARAGRAPH = (
    "The harvest came early, and the barns, already half full, could not hold it."
)
SECOND_PARAGRAPH = (
    "Prices fell, as they always do, before the first frost had touched the fields."
)
COMMENTS_HTML = (
    "<p>Well, I think, and always have, that this is, frankly, quite wrong.</p>" * 8
)
ARTICLE_HTML = f"<h1>Harvest</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A long link, number {n}, elsewhere</a>' for n in range(9)
)


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<main><div>{ARTICLE_HTML}</div><div>This site, like most, remembers you.</div></main>",
        f"<article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML[:216]}</div><p>Printed on recycled paper.</p>",
        f"<div class=post><div><h1>Harvest</h1></div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><p>Top</div>",
        f"<header>{COMMENTS_HTML}</header><main>{ARTICLE_HTML}</main><aside>{COMMENTS_HTML}</aside>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div>",
        f'<div id="x">{ARTICLE_HTML}</div><div class="readerComments">{COMMENTS_HTML}</div>',
        f'<div class="part"><h1>Harvest</h1><p>{FIRST_PARAGRAPH}</div><hr><div class="part">{SECOND_PARAGRAPH}</div>',
        f"<h1>Harvest</h1><div><div><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div><p><a>Next page</a>",
        f"<article><header><h1>Harvest</h1></header><section><p>{FIRST_PARAGRAPH}</section><ul>{LINKS_HTML}</ul>"
        f'<p class="ad">Buy, buy, buy!</p><form>Sign up</form><ol><li>{SECOND_PARAGRAPH}</ol></article>',
        f'<form><div class="sidebar-layout"><article>{ARTICLE_HTML}</article></div></form>',
        f'<body class="comments"><div class="has-sidebar">{ARTICLE_HTML}<p hidden>{FIRST_PARAGRAPH}</div>',
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}</table><![bogus]><script>'</p>'</script>",
        f'<article>{ARTICLE_HTML}</article><section id="comments"><article>{COMMENTS_HTML}</article></section>',
    ],
)
def test_extracts_article_across_layouts(page):
    assert (
        extract_article_text(page) == f"Harvest\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    )


def test_selects_first_article_on_tie():
    articles = (
        f"<div><article><p>{FIRST_PARAGRAPH} {n}</article></div>" for n in (1, 2)
    )
    assert extract_article_text("".join(articles)) == f"{FIRST_PARAGRAPH} 1"


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> Fish &amp;\n<b>chi</b>ps&nbsp;&#x263A; &lt;p&gt; <a>here</a><br>1 < 2<!-- x -->"
    assert extract_article_text(page) == "Fish & chips ☺ <p> here\n1 < 2"


@given(
    st.lists(
        st.sampled_from(
            "<p> <li> <td> </p> </div> <div> <a> <h1> x & < ! [ - >".split()
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(parts):
    assert all(
        line == line.strip() != ""
        for line in extract_article_text("".join(parts)).splitlines()
    )


def test_handles_edge_case_rows_and_large_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Home</nav>": "",
        "<div>" * 20_000 + FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n".join([FIRST_PARAGRAPH] * 20_000),
    }
    rows = [(None, None, page, "clash") for page in cases] * 2
    pages = create_small_dataframe(
        spark, rows, "page_id long, url string, html string, text string"
    )
    assert count_combinations(extract_articles(pages), "text") == Counter(
        [(t,) for t in cases.values()] * 2
    )
    assert extract_articles(pages.limit(0)).count() == 0


def test_query_returns_article_text_for_each_page(spark, medium_data):
    expected = {}
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected[page["page_id"]] = (page["url"], text, len(text))
    rows = collect_rows(queries.article_texts(spark, medium_data))
    assert {
        row["page_id"]: (row["url"], row["text"], row["n_chars"]) for row in rows
    } == expected
