"""Quality rules with adaptive thresholds per language and source.

Text metrics are computed in a single scan and aggregated into logarithmic histograms, the quantile
sketch of Masson, Rim and Lee ("DDSketch", VLDB 2019). Sketches merge by adding counts, so they are
independent of partitioning, skewed sources are aggregated per bucket, and a language's sketch is
the sum of its sources' sketches. A document is rejected if a metric is far outside its group's
interquartile range, so a group without outliers has no rejections.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sorthouse.llm.documents import (
    WORD,
    index_range,
    let,
    lookup_join,
    temp_column_name,
    row_key,
    sanitize_text,
)
from sorthouse.operators.sizing import spread
from sorthouse.sources.scratch import materialize

GROUP = ["lang", "source"]
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5


@dataclass(frozen=True)
class QualityRule:
    """A per-group outlier check on the ratio of two counts.

    High values are rejected, as are low values if ``two_sided`` is set. ``least_margin`` is the
    minimum margin beyond a quartile, which matters for low-variance groups.
    """

    name: str
    count: str
    per: str
    least_margin: float
    two_sided: bool = False

    def measure(self) -> Column:
        return F.try_divide(self.count, self.per)


@dataclass(frozen=True)
class QualitySettings:
    """Settings for deriving thresholds from the quantile sketches.

    A threshold is ``spreads`` interquartile ranges beyond the quartile. A source with fewer than
    ``min_group_size`` documents in a language falls back to that language's thresholds. Approximate
    quartiles are within ``relative_error`` of the exact values.
    """

    rules: Sequence[QualityRule] = (
        QualityRule("word_length", "word_chars", "n_words", 1.0, two_sided=True),
        QualityRule("symbols", "n_symbols", "n_words", 0.05),
        QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.4),
        QualityRule("echoed_words", "n_echo_words", "n_words", 0.08),
        QualityRule("capitals", "n_capitals", "word_chars", 0.15),
    )
    spreads: float = 3.0
    min_group_size: int = 50
    relative_error: float = 0.01


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return text counts, ``base_failed``, ``failed_rules`` and ``kept`` for each input row.

    A text fails the base rules if it has fewer than 10 words (including null or empty text), or if
    over 20% of its words are in repeated five-word windows. Thresholds are computed from and applied
    to the remaining texts; a metric equal to its threshold passes. A null language or source forms
    its own group. Duplicate rows are counted separately and get the same result.
    """
    return _apply_quality_rules(docs, settings).drop("key")


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    key_col = temp_column_name()
    rejected = (
        _apply_quality_rules(docs, settings)
        .filter(~F.col("kept"))
        .select(F.col("key").alias(key_col))
    )
    return docs.join(rejected, _key() == F.col(key_col), "left_anti")


def _key() -> Column:
    return F.struct(row_key(sanitize_text()).alias("row"), *GROUP)


def _apply_quality_rules(docs: DataFrame, settings: QualitySettings) -> DataFrame:
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    counts = materialize(
        spread(docs.select("doc_id", "text", *GROUP))
        .select(
            _key().alias("key"),
            "doc_id",
            *GROUP,
            F.inline(F.array(text_counts(sanitize_text()))),
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive),
        "text-counts",
    )
    sketches = quantile_sketches(counts.filter(~F.col("base_failed")), settings)
    quartiles = materialize(
        group_quartiles(sketches, settings.min_group_size), "quartiles"
    )
    failures = [
        F.when(_violates_rule(rule, settings.spreads), rule.name)
        for rule in settings.rules
    ]
    return (
        lookup_join(counts, quartiles, GROUP)
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("quartiles")
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the text counts used by the quality rules."""

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        consecutive_repeats = F.filter(
            words, lambda word, i: word == F.get(words, i + 1)
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_echo_words": F.size(consecutive_repeats),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(WORD), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return F.zip_with(
            F.array(words), F.array(lines), lambda w, ln: build_counts(text, w, ln)
        )[0]

    return let(text, split_and_count)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count words covered by duplicate n-grams, skipping the sort if all hashes are distinct."""
    starts = index_range(F.size(words) - WINDOW_WORDS + 1)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(sorted_ngrams, i + step)["words"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        lengths = F.transform(
            dup_starts, lambda s, i: F.least(F.get(dup_starts, i + 1) - s, width)
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, x: acc + x)

    width = F.lit(WINDOW_WORDS)
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda s: F.struct(
            F.concat_ws(" ", *get_ngram(s)).alias("words"), s.alias("start")
        ),
    )
    exact_count = let(
        let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(starts), exact_count
    ).otherwise(0)


def quantile_sketches(counts: DataFrame, settings: QualitySettings) -> DataFrame:
    """Build sketches as (lang, source, measure, value, documents) rows, mergeable by union."""
    gamma = (1 + settings.relative_error) / (1 - settings.relative_error)
    metrics = {rule.name: rule.measure() for rule in settings.rules} | {
        "words": F.col("n_words")
    }
    bucket = F.ceil(F.log("value") / math.log(gamma))
    bucket_value = F.coalesce(F.pow(gamma, bucket) * (2 / (gamma + 1)), F.lit(0.0))
    return (
        counts.unpivot(
            GROUP, [m.alias(name) for name, m in metrics.items()], "measure", "value"
        )
        .groupBy(*GROUP, "measure", bucket_value.alias("value"))
        .agg(F.count("*").alias("documents"))
    )


def group_quartiles(sketches: DataFrame, min_group_size: int) -> DataFrame:
    """Return a ``quartiles`` map from each metric to its three quartiles, per language and source."""
    by_source = _quartiles(sketches, GROUP)
    by_language = _quartiles(sketches, ["lang"]).select(
        "lang", F.col("quartiles").alias("wider")
    )
    resolved = F.when(F.col("size") >= min_group_size, F.col("quartiles")).otherwise(
        F.col("wider")
    )
    return lookup_join(by_source, by_language, ["lang"]).select(
        *GROUP, resolved.alias("quartiles")
    )


def _quartiles(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    sketch_window = Window.partitionBy(*group_cols, "measure")
    quartiles = [
        F.min(
            F.when(F.col("so_far") >= quantile * F.col("size"), F.col("value"))
        ).alias(name)
        for name, quantile in {"lower": 0.25, "median": 0.5, "upper": 0.75}.items()
    ]
    quartile_map = F.map_from_entries(F.collect_list(F.struct("measure", "quartiles")))
    return (
        sketches.groupBy(*group_cols, "measure", "value")
        .agg(F.sum("documents").alias("documents"))
        .withColumn("so_far", F.sum("documents").over(sketch_window.orderBy("value")))
        .withColumn("size", F.sum("documents").over(sketch_window))
        .groupBy(*group_cols, "measure", "size")
        .agg(F.struct(*quartiles).alias("quartiles"))
        .groupBy(*group_cols)
        .agg(quartile_map.alias("quartiles"), F.max("size").alias("size"))
    )


def _violates_rule(rule: QualityRule, iqr_multiplier: float) -> Column:
    lower, upper = (F.col("quartiles")[rule.name][side] for side in ("lower", "upper"))
    # A ratio's standard error scales with 1 / sqrt(length), so widen the margin for short texts.
    length_ratio = F.try_divide(F.col("quartiles")["words"]["median"], "n_words")
    margin = F.greatest(iqr_multiplier * (upper - lower), F.lit(rule.least_margin))
    margin = margin * F.sqrt(F.greatest(length_ratio, F.lit(1.0)))
    too_high = rule.measure() > upper + margin
    return too_high | (rule.measure() < lower - margin) if rule.two_sided else too_high
