"""Remove runs of lines that occurred earlier in the corpus.

Runs are detected by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Consecutive line
hashes form an n-gram, and the minimum n-gram hash in each window is a fingerprint, so two copies of
a run that spans a window always share one. A window is the shortest run from a given line that
meets the removal threshold, so windows and n-grams span fewer lines where lines are long.

Each occurrence of a fingerprint is joined only to the first occurrence, avoiding an all-pairs join.
The match is extended in both directions using the context lines stored with each occurrence, then
checked against the size threshold. Matches of successive fingerprints overlap, so together they
cover a run of any length.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.llm.documents import (
    index_range,
    let,
    row_key,
    skew_aware_join,
    sanitize_text,
)
from sorthouse.sources.scratch import Materializer, scratch_tables, materialize

_PADDING = " \t\x0b\x0c\r"


class _SizeThreshold(NamedTuple):
    """Minimum run size, met by reaching either ``lines`` lines or ``chars`` characters."""

    lines: int
    chars: int

    def lines_from(self, start: Column, lengths: Column) -> Column:
        """Count the lines from ``start`` needed to meet the threshold; null if the text ends first."""
        totals = itertools.accumulate(
            F.get(lengths, start + offset) for offset in range(self.lines)
        )
        min_chars = [self.chars] * (self.lines - 1) + [0]
        return F.coalesce(
            *(F.when(total >= min_chars[n], n + 1) for n, total in enumerate(totals))
        )

    def reached_by_run(self) -> Column:
        """Check whether an n-gram, extended ``backwards`` and ``forwards``, meets the threshold."""
        line_count = F.col("backwards") + F.col("width") + F.col("forwards")
        lengths = F.slice(
            "lengths", F.size("before") - F.col("backwards") + 1, line_count
        )
        char_count = F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)
        return (line_count >= self.lines) | (char_count >= self.chars)


def remove_repeated_runs(
    docs: DataFrame, min_run: int = 3, ngram_lines: int = 2, paragraph_chars: int = 200
) -> DataFrame:
    """Remove duplicate runs of lines across the corpus, keeping the first occurrence.

    Returns one row per input row: doc_id, the remaining text, n_lines and ``removed_lines``
    (zero-based line numbers).

    A line is removed if it is part of a run that also starts earlier, either in a document with a
    smaller id (nulls last, ties broken by text hash) or in the same document. The run must have at
    least ``min_run`` lines or ``paragraph_chars`` characters in total. Blank lines are not counted
    and are removed only inside a run. Lines are trimmed before being measured and compared by
    64-bit hash. Null text becomes an empty string. Rows with the same id and text are treated as
    one document and get the same result. ``ngram_lines`` affects only performance.
    """
    if not 1 <= ngram_lines <= min_run:
        raise ValueError("A gram must have from 1 to min_run lines.")

    def index_nonblank_lines(lines: Column) -> Column:
        def build_line_struct(line: Column, line_number: Column) -> Column:
            fields = {
                "number": line_number,
                "hash": F.xxhash64(line),
                "length": F.length(line),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(_PADDING)))
        return F.filter(
            F.transform(trimmed, build_line_struct), lambda line: line["length"] > 0
        )

    run_size = _SizeThreshold(min_run, paragraph_chars)
    ngram_size = _SizeThreshold(ngram_lines, paragraph_chars)
    texts = docs.select(
        row_key(sanitize_text()).alias("key"), sanitize_text().alias("text")
    )
    lines = F.split("text", "\n")
    with scratch_tables(docs.sparkSession) as store:
        fingerprints = _fingerprints(index_nonblank_lines(lines), run_size, ngram_size)
        occurrences = store(texts.select(F.inline(fingerprints)))
        matches = store(
            _extend_matches(
                _join_first_occurrence(occurrences, store, "before", "after")
            )
        )
        matched_runs = matches.filter(run_size.reached_by_run()).select(_run_columns())
        runs = matched_runs.union(_find_diverging_runs(matches, run_size, store))
        all_runs = F.collect_set(F.struct("first", "last")).alias("runs")
        removal_ranges = materialize(runs.groupBy("key").agg(all_runs), "repeated-runs")
    cleaned = let(
        lines,
        lambda arr: _remove_runs(
            arr, index_nonblank_lines(arr)["number"], F.col("runs")
        ),
    )
    return _join_removal_ranges(texts, removal_ranges).select(
        "key.doc_id", F.inline(F.array(cleaned))
    )


def _join_removal_ranges(texts: DataFrame, removal_ranges: DataFrame) -> DataFrame:
    """Left join on ``key``, shuffling only the texts that may have lines to remove.

    Keys are hashed into a bounded number of buckets, and the ids of buckets with removals are
    broadcast as a prefilter.
    """
    bucket = F.pmod(
        F.xxhash64("key"), F.lit(limits.BROADCAST_KEYS.value(texts.sparkSession))
    )
    affected_buckets = F.broadcast(
        removal_ranges.select(bucket.alias("slot")).distinct()
    )
    candidates, unaffected = (
        texts.join(affected_buckets, bucket == F.col("slot"), how)
        for how in ("left_semi", "left_anti")
    )
    # Force a sort-merge join: run arrays are far larger in memory than on disk, so avoid a broadcast.
    joined = candidates.join(removal_ranges.hint("merge"), "key", "left")
    return joined.unionByName(unaffected, allowMissingColumns=True)


def _fingerprints(
    lines: Column, run_size: _SizeThreshold, ngram_size: _SizeThreshold
) -> Column:
    """Return a (place, fingerprint, width, before, after, lengths) struct per winnowed n-gram.

    ``width`` is the n-gram's line count. ``before`` and ``after`` hold the context line hashes,
    nearest first. ``lengths`` covers both the context and the n-gram, in document order.
    """

    def winnow(hashes: Column, lengths: Column) -> Column:
        def build_ngram(pos: Column) -> Column:
            width = ngram_size.lines_from(pos, lengths)
            digest = F.xxhash64(F.slice(hashes, pos + 1, width))
            return F.struct(
                digest.alias("hash"), pos.alias("at"), (pos + width).alias("end")
            )

        def select_fingerprints(ngrams: Column) -> Column:
            def find_window_minimum(width: Column, start: Column) -> Column:
                candidates = F.slice(ngrams, start + 1, width)
                return F.array_min(
                    F.filter(candidates, lambda ngram: ngram["end"] <= start + width)
                )["at"]

            def build_fingerprint(pos: Column) -> Column:
                ngram = F.get(ngrams, pos)
                width = ngram["end"] - pos
                context_size = run_size.lines - width
                n_before = F.least(pos, context_size)
                return F.struct(
                    F.struct("key", pos.alias("line")).alias("place"),
                    ngram["hash"].alias("fingerprint"),
                    width.alias("width"),
                    F.reverse(F.slice(hashes, pos - n_before + 1, n_before)).alias(
                        "before"
                    ),
                    F.slice(hashes, ngram["end"] + 1, context_size).alias("after"),
                    F.slice(
                        lengths, pos - n_before + 1, n_before + run_size.lines
                    ).alias("lengths"),
                )

            window_sizes = F.transform(
                starts, lambda start: run_size.lines_from(start, lengths)
            )
            minima = F.array_distinct(F.transform(window_sizes, find_window_minimum))
            return F.transform(
                F.filter(minima, lambda pos: pos.isNotNull()), build_fingerprint
            )

        starts = index_range(F.size(hashes))
        return let(F.transform(starts, build_ngram), select_fingerprints)

    return let(
        lines, lambda arr: F.zip_with(F.array(arr.hash), F.array(arr.length), winnow)[0]
    )


def _join_first_occurrence(
    occurrences: DataFrame, store: Materializer, *extra_cols: str
) -> DataFrame:
    """Join each repeat of a fingerprint to its ``earliest`` occurrence, including ``extra_cols``."""
    first_occurrences = occurrences.groupBy("fingerprint").agg(
        F.min(F.struct("place", *extra_cols)).alias("earliest"),
        F.count("*").alias("count"),
    )
    joined = skew_aware_join(
        occurrences,
        store(first_occurrences.filter("count > 1")),
        "fingerprint",
        "count",
    )
    return joined.filter(F.col("place") != F.col("earliest.place")).drop("count")


def _extend_matches(pairs: DataFrame) -> DataFrame:
    """Add the number of matching lines before (``backwards``) and after (``forwards``) each n-gram."""

    def count_matching_lines(side: str) -> Column:
        is_equal = F.zip_with(
            side, f"earliest.{side}", lambda left, right: left.eqNullSafe(right)
        )
        return F.array_position(F.array_append(is_equal, False), False).cast("int") - 1

    match_lengths = {
        "backwards": count_matching_lines("before"),
        "forwards": count_matching_lines("after"),
    }
    return pairs.withColumns(match_lengths).drop("earliest")


def _run_columns() -> list[Column]:
    line = F.col("place.line")
    first = line - F.col("backwards")
    last = line + F.col("width") - 1 + F.col("forwards")
    return [F.col("place.key"), first.alias("first"), last.alias("last")]


def _find_diverging_runs(
    matches: DataFrame, run_size: _SizeThreshold, store: Materializer
) -> DataFrame:
    """Find runs that later occurrences share with each other but not with the first occurrence.

    Each run around a fingerprint that meets the threshold and is not covered by the existing match
    is keyed by the fingerprint and a hash of its context, then joined to the first run with that key.
    """
    n_before, n_after = F.col("back"), F.col("ahead")
    max_after = F.least(F.size("after"), run_size.lines - F.col("width") - n_before)
    is_covered = (n_before <= F.col("backwards")) & (n_after <= F.col("forwards"))
    context_hash = F.xxhash64(
        n_before, F.slice("before", 1, n_before), F.slice("after", 1, n_after)
    )
    composite_key = F.struct("fingerprint", context_hash.alias("neighbours"))
    windows = (
        matches.withColumn("back", F.explode(index_range(F.size("before") + 1)))
        .withColumn("ahead", F.explode(index_range(max_after + 1)))
        .filter(~is_covered)
        .withColumns(
            {"fingerprint": composite_key, "backwards": n_before, "forwards": n_after}
        )
        .filter(run_size.reached_by_run())
        .select("place", "fingerprint", "width", "backwards", "forwards")
    )
    return _join_first_occurrence(windows, store).select(_run_columns())


def _remove_runs(lines: Column, line_map: Column, runs: Column) -> Column:
    """Remove runs from a text; ``line_map`` maps their non-blank line indices to line numbers."""
    line_numbers = index_range(F.size(lines))

    def expand_runs(mapping: Column) -> Column:
        spans = F.transform(
            runs,
            lambda run: F.sequence(
                F.get(mapping, run["first"]), F.get(mapping, run["last"])
            ),
        )
        return F.sort_array(F.array_distinct(F.flatten(spans)))

    def build_result(removed: Column) -> Column:
        remaining = F.transform(
            F.array_except(line_numbers, removed), lambda pos: F.get(lines, pos)
        )
        return F.struct(
            F.array_join(remaining, "\n").alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            removed.alias("removed_lines"),
        )

    return let(
        F.when(runs.isNotNull(), let(line_map, expand_runs)).otherwise(F.array()),
        build_result,
    )
