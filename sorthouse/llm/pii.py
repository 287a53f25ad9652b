"""Detect PII using regular expressions and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers that pass strict validation are the
seeds. The words around each seed, and around every other identifier-like token, form lexical
patterns, and patterns and values form a bipartite graph. As in Snowball (Agichtein and Gravano,
2000), a pattern is trusted if most of its distinct values are known to be of one kind. That label
then propagates to its other values, which provide evidence for further patterns. Texts are scanned
once and never shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sorthouse.llm.documents import let, lookup_join, sanitize_text
from sorthouse.operators.sizing import spread
from sorthouse.sources.scratch import Materializer, scratch_tables, materialize

# Characters of context on each side of a value that are used to build its patterns.
_CONTEXT_CHARS = 64


class _PiiPattern(NamedTuple):
    """A regex and its validator. ``hint`` is a prefilter that skips texts that cannot match."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.length(_extract_digits(value)).between(14, 19) & passes_luhn


# Lookbehinds and possessive quantifiers ensure linear time and constant stack depth on any input.
_SEED_PATTERNS = {
    "email": _PiiPattern(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _PiiPattern(
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
        ),
    ),
    "card": _PiiPattern("[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _PiiPattern(
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}
PII_KINDS = list(_SEED_PATTERNS)

# Matches digit groups, or a token containing a digit, an at sign, an underscore or a bracket.
_IDENTIFIER_PATTERN = _PiiPattern(
    r"[0-9@_\[(]",
    r"(?<![\p{L}0-9.+-])"
    r"(?:[+(]?[0-9](?:[ ().-]{0,2}[0-9]){4,}+|(?=[\p{L}.+-]*+[0-9@_\[(])@?[\p{L}0-9])"
    r"[\p{L}0-9]*+(?:[@._+/\[\]()-]{1,2}[\p{L}0-9]++)*+",
    lambda value: F.length(value) >= 5,
)
_UNKNOWN_KIND = "unknown"
_PII_PATTERNS = _SEED_PATTERNS | {_UNKNOWN_KIND: _IDENTIFIER_PATTERN}


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for pattern bootstrapping, which runs to convergence unless capped by ``steps``.

    A pattern's confidence for a kind is the summed confidence of its distinct values of that kind,
    divided by its distinct value count plus the smoothing term ``doubt``. This prevents a pattern
    from reaching ``min_confidence`` with only a few values or through duplicates of one document.
    """

    min_confidence: float = 0.6
    doubt: float = 2.0
    steps: int | None = None


def detect_pii(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each input row, even if its ID is null or duplicated.

    Spans are (start, end, kind, value, is_seed, confidence) structs sorted by start, then kind.
    Offsets are zero-based code points with an exclusive end. Seeds are the leftmost non-overlapping
    matches of each kind that pass validation. A discovered value is tagged wherever it occurs,
    unless it overlaps a seed; ties between kinds go to the alphabetically last one. A null or empty
    text has no spans.
    """
    matches = let(
        sanitize_text(),
        lambda text: F.concat(*(_find_matches(text, k) for k in _PII_PATTERNS)),
    )
    scan = spread(docs.select("doc_id", "text")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", matches.alias("matches")
    )
    with scratch_tables(docs.sparkSession) as store:
        scanned = store(scan)
        mentions = store(_extract_mentions(scanned))
        discovered = _discover_values(
            _build_pattern_graph(mentions, store), settings, store
        )
        spans = _spans_by_row(_filter_known_values(mentions, discovered))
        joined = scanned.join(spans, "row", "left")
        return materialize(
            joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans")),
            "spans",
        )


def _find_matches(text: Column, kind: str) -> Column:
    """Return matches of ``kind`` with their context and end offset relative to the previous end."""
    spec = _PII_PATTERNS[kind]

    def build_matches(gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                index.alias("number"),
                value.alias("value"),
                (F.length(F.get(gaps, index)) + F.length(value)).alias("advance"),
                F.right(F.get(gaps, index), F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(F.get(gaps, index + 1), F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(
            F.regexp_extract_all(text, F.lit(spec.pattern), 0), build_match
        )

    matches = let(F.split(text, spec.pattern), build_matches)
    return F.when(text.rlike(spec.hint), matches).otherwise(F.array())


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return the seeds and any identifiers that do not overlap a seed, with their offsets."""
    is_seed = F.col("is_seed")
    start = F.col("start")
    end = F.col("end")
    match_window = Window.partitionBy("row", "kind").orderBy("number")
    doc_window = Window.partitionBy("row")
    last_seed_end = F.max(F.when(is_seed, end)).over(doc_window.orderBy(start))
    next_seed_start = F.min(F.when(is_seed, start)).over(
        doc_window.orderBy(start.desc())
    )
    overlaps = F.coalesce(
        (last_seed_end > start) | (next_seed_start < end), F.lit(False)
    )
    checks = [
        F.when(F.col("kind") == kind, spec.is_valid(F.col("value")))
        for kind, spec in _PII_PATTERNS.items()
    ]
    return (
        scanned.select("row", F.inline("matches"))
        .repartition("row")
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumns(
            {
                "start": end - F.length("value"),
                "is_seed": F.col("kind") != _UNKNOWN_KIND,
            }
        )
        .filter(F.coalesce(*checks))
        .withColumn("overlaps", overlaps)
        .filter(is_seed | ~F.col("overlaps"))
        .select("row", "start", "end", "kind", "value", "is_seed", "before", "after")
    )


def _build_pattern_graph(mentions: DataFrame, store: Materializer) -> DataFrame:
    """Return distinct (pattern, value, kind, is_seed) edges with each pattern's ``degree``.

    A mention's patterns are the preceding word, the two preceding words, and one word on each
    side, including any punctuation between those words and the value.
    """

    def extract_context(context_col: str, pattern: str) -> Column:
        normalized = F.regexp_replace(
            F.regexp_replace(F.lower(context_col), r"\s+", " "), "[0-9]+", "0"
        )
        return F.nullif(F.regexp_extract(normalized, pattern, 0), F.lit(""))

    placeholder = F.lit("\t")
    left_unigram = F.concat(
        extract_context("before", r"(?<!\p{L})\p{L}++\P{L}*+\z"), placeholder
    )
    left_bigram = F.concat(
        extract_context("before", r"(?<!\p{L})\p{L}++\P{L}++\p{L}++\P{L}*+\z"),
        placeholder,
    )
    both_sides = F.concat(left_unigram, extract_context("after", r"^\P{L}*+\p{L}++"))
    patterns = F.explode(
        F.array_compact(F.array(left_unigram, left_bigram, both_sides))
    )
    edges = store(
        mentions.select(
            patterns.alias("pattern"), "value", "kind", "is_seed"
        ).distinct()
    )
    degrees = edges.groupBy("pattern").agg(
        F.count("*").alias("degree"), F.bool_and("is_seed").alias("exhausted")
    )
    candidate_patterns = degrees.filter("degree > 1 AND NOT exhausted").drop(
        "exhausted"
    )
    return store(lookup_join(edges, candidate_patterns, ["pattern"], "inner"))


def _filter_known_values(df: DataFrame, discovered: DataFrame | None) -> DataFrame:
    """Return rows with a seed or discovered value, along with its kind and confidence."""
    seeds = df.filter("is_seed").withColumn("confidence", F.lit(1.0))
    if discovered is None:
        return seeds
    return seeds.unionByName(
        df.filter("NOT is_seed").drop("kind").join(discovered, "value")
    )


def _discover_values(
    edges: DataFrame, settings: BootstrapSettings, store: Materializer
) -> DataFrame | None:
    """Return (value, kind, confidence) rows, scoring each value by its most confident pattern.

    Iteration stops when the values, kinds and confidences all match an earlier result, indicating
    a fixed point or a cycle. Sums have nine decimal places, so the number of possible results is
    finite and the loop terminates even if a value oscillates between two kinds.
    """
    # Sum as decimals so that the result does not depend on row order.
    support = F.sum(F.col("confidence").cast("decimal(10, 9)")).cast("double")
    digest = F.bit_xor(F.xxhash64("value", "kind", "confidence"))
    discovered, seen = None, {(0, None)}
    for _ in itertools.islice(itertools.count(), settings.steps):
        trusted_patterns = (
            _filter_known_values(edges, discovered)
            .groupBy("pattern", "degree", "kind")
            .agg((support / (F.col("degree") + settings.doubt)).alias("confidence"))
            .filter(F.col("confidence") >= settings.min_confidence)
        )
        candidates = edges.filter("NOT is_seed").select("pattern", "value")
        discovered = store(
            lookup_join(candidates, trusted_patterns, ["pattern"], "inner")
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .select("value", "best.*")
        )
        fingerprint = tuple(discovered.agg(F.count("*"), digest).first())
        if fingerprint in seen:
            break
        seen.add(fingerprint)
    return discovered


def _spans_by_row(mentions: DataFrame) -> DataFrame:
    span = F.struct("start", "end", "kind", "value", "is_seed", "confidence").alias(
        "span"
    )
    sortable = F.struct(
        "start", F.array_position(F.lit(PII_KINDS), F.col("kind")), span
    )
    return mentions.groupBy("row").agg(
        F.sort_array(F.collect_list(sortable))["span"].alias("spans")
    )
