"""Allow or block pages by URL using a broadcast trie of rules.

The trie is keyed on host labels from right to left and then on path segments, so a lookup takes
one step per label and segment regardless of the number of rules. Pages are not shuffled.
"""

from __future__ import annotations

import pickle
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse.llm.documents import sanitize_text
from sorthouse.session import ship_package

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching on the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"A rule needs a host and the verdict {ALLOW} or {BLOCK}: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def precedence(self) -> tuple[int, int, bool]:
        """Return a sort key that prefers longer rules, then longer hosts, then block rules."""
        return len(self.name), len(self.host), self.verdict == BLOCK


@dataclass(slots=True)
class _TrieNode:
    """A trie node whose edges are host labels or path segments with a trailing slash.

    ``rules`` holds the rules that end at this node, keyed by the path suffix after the last slash.
    """

    edges: dict[str, _TrieNode] = field(default_factory=dict)
    rules: dict[str, UrlRule] = field(default_factory=dict)
    longest_ending: int = -1


class RuleTrie:
    """Finds the highest-precedence rule that matches a URL."""

    def __init__(self, rules: Iterable[UrlRule]) -> None:
        self._root = _TrieNode()
        for rule in sorted(rules, key=UrlRule.precedence):
            *segments, suffix = rule.path.split("/")
            labels = rule.host.translate(_LOWER_CASE).split(".")
            node = self._root
            for edge in [*reversed(labels), *(f"{segment}/" for segment in segments)]:
                node = node.edges.setdefault(edge, _TrieNode())
            node.rules[suffix] = rule
            node.longest_ending = max(node.longest_ending, len(suffix))

    def best_rule(self, host: str, path: str) -> UrlRule | None:
        matches = []
        node = self._root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            if (node := node.edges.get(label)) is None:
                break
            matches.extend(_iter_matching_rules(node, segments))
        return max(matches, key=UrlRule.precedence, default=None)


def _iter_matching_rules(node: _TrieNode, segments: list[str]) -> Iterator[UrlRule]:
    for segment in segments:
        for length in range(min(len(segment), node.longest_ending) + 1):
            if rule := node.rules.get(segment[:length]):
                yield rule
        if (node := node.edges.get(f"{segment}/")) is None:
            return


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    max_trie_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Return page_id, host, path, rule and verdict for each input row, including duplicates.

    The host follows the first ``://`` and is ASCII-lowercased; the path runs from the host to the
    query or fragment. A URL that is null or has no ``://`` has an empty host and path. If no rule
    matches, ``rule`` is null and the verdict is ``default``; multiple matches are resolved by
    ``UrlRule.precedence``. Raises ``ValueError`` if the serialized trie exceeds ``max_trie_bytes``.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}.")
    trie = RuleTrie(rules)
    if len(pickle.dumps(trie)) > max_trie_bytes:
        raise ValueError(f"The rules take more than {max_trie_bytes:,} bytes.")
    ship_package(pages.sparkSession)
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(
            map(broadcast_trie.value.best_rule, hosts.to_pylist(), paths.to_pylist())
        )
        names = pa.array([rule and rule.name for rule in matches], pa.string())
        verdicts = pa.array(
            [rule.verdict if rule else default for rule in matches], pa.string()
        )
        return pa.StructArray.from_arrays([names, verdicts], ["rule", "verdict"])

    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return (
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("decision", match_rules("host", "path"))
        .select("page_id", "host", "path", "decision.*")
    )
