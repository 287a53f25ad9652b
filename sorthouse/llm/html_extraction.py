"""Extract the main article text from a web page by scoring its DOM tree.

Each text block is scored by length and comma count, and the score propagates to its ancestors with
decaying weights. Container scores are penalized by link density. The article consists of the
highest-scoring container and any siblings that also look like article content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse.llm.documents import sanitize_text
from sorthouse.operators.sizing import spread
from sorthouse.session import ship_package


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags grouped by role.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_PARAGRAPH_TAGS = _HEADING_TAGS | _word_set(
    "address caption dd dt figcaption li p pre summary"
)
_ARTICLE_TAGS = _word_set("article main")
_CONTAINER_TAGS = _ARTICLE_TAGS | _word_set(
    "aside blockquote body center details dialog div dl fieldset figure footer form header hgroup"
    " menu nav ol section table td th tr ul"
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
_TEXT_CONTENT_TAGS = _PARAGRAPH_TAGS | _word_set("blockquote dl figure ol ul")
_BOILERPLATE_TAGS = _word_set(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object script"
    " select style svg template textarea title video"
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = _word_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu"
    " modal nav navbar navigation newsletter notice pagination popup promo related replies reply"
    " share sidebar social sponsor sponsored subscribe toolbar widget"
)
_ARTICLE_KEYWORDS = _word_set("article content entry main post story")
_LAYOUT_FLAG = re.compile(r"\b(?:has|no|with)[-_]\S+")
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMA = re.compile("[,،、，]")

# Fraction of a block's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score bonuses for containers inside an element marked as content, or inside an <article>.
_NAMED_BONUS, _ARTICLE_BONUS = 10, 25
_MIN_SENTENCE_CHARS, _MIN_PARAGRAPH_CHARS = 25, 80
_MIN_SIBLING_POINTS, _MIN_SIBLING_SHARE = 10, 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return page_id, url and the article ``text`` for each input row, including duplicates.

    The text has one line per block, in document order, with character references decoded and
    whitespace collapsed. It is empty if the HTML is null or contains only boilerplate. Malformed
    HTML is parsed on a best-effort basis, with no nesting limit. Ties go to the first container.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html.as_py()) for html in html_batch], pa.string()
        )

    partitioned = spread(pages.select("page_id", "url", "html"))
    return partitioned.select(
        "page_id", "url", extract(sanitize_text("html")).alias("text")
    )


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    names: frozenset[str] = frozenset()
    is_furniture: bool = False
    bonus: int = 0
    headline_chars: int = 0
    ends_sentence: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return (self.points + self.bonus) * (1 - self.link_density)


@dataclass(slots=True)
class _Block:
    element: _Element
    text: str
    link_chars: int


class _PageParser(HTMLParser):
    """Collects a page's block-level elements, parents first, and their text blocks."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("html")]
        self.blocks = []
        # Stack of open tags: (tag name, nearest block element, whether to skip its text).
        self._open = [("", self.elements[0], False)]
        self._open_counts: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS or tag == "html":
            return
        if tag == "a" or tag in _BLOCK_TAGS:
            self.handle_endtag("a" if tag == "a" else "p")
        while self._open[-1][1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1][1].tag)

        _, element, skip_text = self._open[-1]
        in_article = self._open_counts["article"] + self._open_counts["main"] > 0
        names, is_boilerplate = _classify_element(tag, dict(attrs), in_article)
        if tag in _BLOCK_TAGS:
            element = _Element(tag, element, names, is_boilerplate)
            self.elements.append(element)
            if tag == "main" or (tag == "h1" and in_article):
                _unflag_article_wrappers(element)
        self._open.append(
            (tag, element, skip_text or (is_boilerplate and tag not in _BLOCK_TAGS))
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_counts[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1][0] in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            if self._open_counts["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises an error on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                _Block(self._open[-1][1], text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0


def _classify_element(
    tag: str, attrs: dict, in_article: bool
) -> tuple[frozenset[str], bool]:
    """Return an element's class, id and role tokens, and whether it is boilerplate."""
    label = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
    names = frozenset(
        map(str.lower, _NAME_TOKEN.findall(_LAYOUT_FLAG.sub("", label)))
        if label
        else ()
    )
    boilerplate_signals = (names & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_TAGS)
    if in_article:
        boilerplate_signals -= {"header"}
    is_hidden = "hidden" in attrs or bool(
        _HIDING_STYLE.search(attrs.get("style") or "")
    )
    return names, tag != "body" and (is_hidden or bool(boilerplate_signals))


def _unflag_article_wrappers(content_element: _Element) -> None:
    """Clear the boilerplate flag on layout wrappers around the article, regardless of class or id."""
    wraps_article = False
    for element in content_element.lineage():
        wraps_article |= element.tag in _ARTICLE_TAGS
        if wraps_article and element.tag in ("article", "div", "form", "main"):
            element.is_furniture = False


def extract_article_text(html: str) -> str:
    """Return the text blocks of a page's article, joined by newlines."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    elements = parser.elements
    for element in elements[1:]:
        has_content_hint = element.tag == "main" or not element.names.isdisjoint(
            _ARTICLE_KEYWORDS
        )
        own_bonus = (
            _ARTICLE_BONUS
            if element.tag == "article"
            else _NAMED_BONUS * has_content_hint
        )
        element.bonus = max(own_bonus, element.parent.bonus)
        element.is_furniture |= element.parent.is_furniture
    blocks = [block for block in parser.blocks if not block.element.is_furniture]
    if not blocks:
        return ""

    _score_elements(elements, blocks)
    root = _find_article_root(
        max((e for e in elements if e.points), key=lambda e: e.score)
    )
    article_elements = {root} if root.link_density <= _MENU_LINK_DENSITY else set()
    for element in elements[1:]:
        is_menu = (
            element.tag in _CONTAINER_TAGS and element.link_density > _MENU_LINK_DENSITY
        )
        is_content_sibling = element.parent is root.parent and _is_article_sibling(
            element, root
        )
        if (element.parent in article_elements or is_content_sibling) and not is_menu:
            article_elements.add(element)
    return "\n".join(
        block.text for block in blocks if block.element in article_elements
    )


def _score_elements(elements: list[_Element], blocks: list[_Block]) -> None:
    for block in blocks:
        element, length = block.element, len(block.text)
        element.chars += length
        element.link_chars += block.link_chars
        element.headline_chars += length * (element.tag == "h1")
        element.ends_sentence = block.text.endswith((".", "!", "?", "。"))
        points = min(length / 100, 3)
        if length >= _MIN_SENTENCE_CHARS:
            points += 1 + len(_COMMA.findall(block.text))
        container = element.parent if element.tag in _PARAGRAPH_TAGS else element
        for weight, ancestor in zip(_ANCESTOR_WEIGHTS, container.lineage()):
            ancestor.points += weight * points
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.headline_chars += element.headline_chars


def _find_article_root(candidate: _Element) -> _Element:
    """Walk up from an article fragment, such as a section or list, to the article's container."""
    candidate = next(
        (element for element in candidate.lineage() if element.tag == "article"),
        candidate,
    )
    while candidate.parent and (
        candidate.tag in _TEXT_CONTENT_TAGS or candidate.parent.chars == candidate.chars
    ):
        if candidate.tag in _ARTICLE_TAGS:
            break
        candidate = candidate.parent
    return candidate


def _is_article_sibling(sibling: _Element, root: _Element) -> bool:
    """Return whether a sibling is the headline, a standalone paragraph or other article content."""
    is_headline = sibling.bonus > 0 and sibling.headline_chars > sibling.chars / 2
    if is_headline or sibling.tag in _TEXT_CONTENT_TAGS:
        is_prose = sibling.ends_sentence or sibling.chars >= _MIN_PARAGRAPH_CHARS
        is_content = is_prose or is_headline or sibling.tag in _HEADING_TAGS
        return (
            is_content
            and root.tag not in _ARTICLE_TAGS
            and sibling.link_density < _PROSE_LINK_DENSITY
        )
    has_same_markup = (sibling.tag, sibling.names) == (root.tag, root.names)
    if has_same_markup and (root.names or root.tag == "section"):
        return True
    min_points = max(_MIN_SIBLING_POINTS, _MIN_SIBLING_SHARE * root.points)
    return (
        sibling.bonus >= root.bonus
        and sibling.points * (1 - sibling.link_density) >= min_points
    )
