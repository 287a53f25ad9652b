"""Upsample or downsample each source's documents to match target mixture weights.

Word counts are aggregated per source to derive a target size and a sampling rate. Each document is
emitted floor(rate) times, plus once more if its hash falls below the fractional part of the rate.

Sampling a single long document can push a source far from its target. To limit this error, several
hash seeds are evaluated per source, using only the word counts, and the closest one is selected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorthouse.functions.draws import draw, uniform
from sorthouse.llm.documents import (
    WORD,
    index_range,
    lookup_join,
    temp_column_name,
    sanitize_text,
)
from sorthouse.operators.ordering import number_rows
from sorthouse.sources.scratch import scratch_tables, materialize
from sorthouse.sources.tables import create_small_dataframe

Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSettings:
    """Configuration for mixing sources.

    ``weighting`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. A total
    of ``budget`` times the corpus word count is allocated to sources by weight. Each source is
    capped at ``max_rate`` times its size, and the excess is redistributed to the others by weight.
    Each source uses the best of ``trials`` seeds derived from ``seed``; with a single trial, a
    document's hash is independent of other documents.
    """

    weighting: Weighting
    budget: float = 1.0
    max_rate: float = 3.0
    seed: int = 0
    trials: int = 32

    def __post_init__(self) -> None:
        if min(self.budget, self.max_rate) < 0 or self.trials < 1:
            raise ValueError(
                "trials must be positive, and budget and max_rate not negative."
            )


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name; the ``None`` key matches documents with a null source."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative.")

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weight_lookup = create_small_dataframe(
            sources.sparkSession, rows, "source string, weight double"
        )
        return lookup_join(sources, weight_lookup, ["source"]).fillna(
            {"weight": default_weight}
        )

    return add_weights


def cyclic_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        with_sort_keys = sources.withColumns(
            {"corpus": F.lit(0), "unnamed": F.isnull("source")}
        )
        weight_index = (F.col("position") % len(weights)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
        ranked = number_rows(with_sort_keys, ["corpus"], ["unnamed", "source"])
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Resample the corpus using the same copy counts as ``plan_mix``, preserving all columns."""
    plan_col = temp_column_name()
    copy_col = temp_column_name()
    with scratch_tables(docs.sparkSession) as store:
        rates = _compute_source_rates(store(_measure(docs, settings)), settings)
    plans = rates.select("source", F.struct("rate", "trial").alias(plan_col))
    copies = _copy_count(
        _sampling_draw(settings), F.col(plan_col)["rate"], F.col(plan_col)["trial"]
    )
    with_rates = lookup_join(docs, plans, ["source"], "inner")
    return with_rates.withColumn(copy_col, F.explode(index_range(copies))).drop(
        plan_col, copy_col
    )


def plan_mix(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return doc_id, size, source, source_size, weight, target, rate and ``copies`` per input row.

    Sizes are word counts, so null or empty text has size 0. Documents with a null source are
    grouped as one source. A source with no words has rate 0. Sampling depends only on the source's
    seed, the nullable id and the text, so it is deterministic across runs. Duplicate rows are each
    counted and get the same number of copies. Ties between seeds go to the first.
    """
    doc_sizes = materialize(_measure(docs, settings), "sizes")
    copies = _copy_count(F.col("ticket"), F.col("rate"), F.col("trial")).alias("copies")
    with_rates = lookup_join(
        doc_sizes, _compute_source_rates(doc_sizes, settings), ["source"], "inner"
    )
    stat_cols = "source_size", "weight", "target", "rate"
    return with_rates.select("doc_id", "size", "source", *stat_cols, copies)


def _measure(docs: DataFrame, settings: MixSettings) -> DataFrame:
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD)).cast("long")
    return docs.select(
        "doc_id",
        "source",
        word_count.alias("size"),
        _sampling_draw(settings).alias("ticket"),
    )


def _sampling_draw(settings: MixSettings) -> Column:
    return draw(settings.seed, "mix", ["doc_id", "text"])


def _copy_count(sampling_hash: Column, rate: Column, trial: Column) -> Column:
    has_extra_copy = (
        uniform(0, "extra copy", [sampling_hash, trial], 0.0, 1.0) < rate % 1
    )
    return F.floor(rate).cast("int") + has_extra_copy.cast("int")


def _compute_source_rates(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return ``source_size``, ``weight``, ``target``, ``rate`` and the best ``trial`` per source.

    The result is materialized so that Spark can broadcast it if it is small, and otherwise split a
    skewed source across tasks.
    """
    with scratch_tables(doc_sizes.sparkSession) as store:
        source_sizes = store(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = store(settings.weighting(source_sizes))
        cap = F.col("source_size") * float(settings.max_rate)
        target = F.least(
            cap,
            F.col("weight") * _solve_words_per_weight(sources, cap, settings.budget),
        )
        rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
        rates = sources.withColumns({"target": target, "rate": rate})
        return materialize(
            _with_closest_trial(rates, doc_sizes, settings.trials), "source-rates"
        )


def _with_closest_trial(
    rates: DataFrame, doc_sizes: DataFrame, trials: int
) -> DataFrame:
    sampled_words = F.sum(
        F.col("size") * _copy_count(F.col("ticket"), F.col("rate"), F.col("trial"))
    )
    return (
        lookup_join(doc_sizes, rates, ["source"], "inner")
        .withColumn("trial", F.explode(index_range(F.lit(trials))))
        .groupBy(*rates.columns, "trial")
        .agg(F.abs(sampled_words - F.col("target")).alias("miss"))
        .groupBy(*rates.columns)
        .agg(F.min(F.struct("miss", "trial"))["trial"].alias("trial"))
    )


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Compute words per unit of weight, redistributing excess until no more sources are capped."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < words_per_weight * F.col("weight")
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_n_capped = n_capped
