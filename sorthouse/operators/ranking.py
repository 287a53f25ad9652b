"""Decode probability arrays into ranked, named classes.

Input rows must have ``probabilities`` and the corresponding ``class_names``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorthouse.functions.probabilities import (
    class_name,
    argmax,
    is_valid,
    format_percent,
    argsort_descending,
)


def check_top_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")


def ranked_classes(k: int | None = None) -> Column:
    """Return the top ``k`` classes, or all, as (class_index, class_name, probability) structs."""
    probabilities = F.col("probabilities")
    indexes = argsort_descending(probabilities)
    if k is not None:
        check_top_k(k)
        indexes = F.slice(indexes, 1, k)
    return F.transform(
        indexes,
        lambda index: F.struct(
            index.alias("class_index"),
            class_name(F.col("class_names"), index).alias("class_name"),
            F.get(probabilities, index).cast("double").alias("probability"),
        ),
    )


def decode_predictions(outputs_df: DataFrame) -> DataFrame:
    """Add ``predicted_index``, ``class_name`` and ``confidence``; null for an invalid array."""
    probabilities = F.col("probabilities")
    index = F.col("predicted_index")
    predicted_index = F.when(is_valid(probabilities), argmax(probabilities))
    return outputs_df.withColumn("predicted_index", predicted_index).withColumns(
        {
            "class_name": class_name(F.col("class_names"), index),
            "confidence": F.get(probabilities, index).cast("double"),
        }
    )


def top_classes(outputs_df: DataFrame, k: int = 3) -> DataFrame:
    """Explode to one row per rank (``place``, 1 to ``k``); a null array gives one null-rank row."""
    passthrough_cols = outputs_df.drop("probabilities", "class_names").columns
    exploded_df = outputs_df.select(
        *passthrough_cols, F.posexplode_outer(ranked_classes(k)).alias("place", "entry")
    )
    return exploded_df.select(
        *passthrough_cols, (F.col("place") + 1).alias("place"), "entry.*"
    )


def format_probabilities(outputs_df: DataFrame) -> DataFrame:
    """Add a ``headline`` with the top class and a ``listing`` of all classes as percentages."""
    top = F.get("_ranked", 0)
    formatted_entries = F.transform(
        "_ranked",
        lambda entry: F.concat_ws(
            " - ", entry.class_name, format_percent(entry.probability)
        ),
    )
    headline = F.concat(
        F.lit("Top prediction: "),
        top.class_name,
        F.lit(" ("),
        format_percent(top.probability),
        F.lit(")"),
    )
    return outputs_df.withColumn("_ranked", ranked_classes()).select(
        *outputs_df.columns,
        headline.alias("headline"),
        F.array_join(formatted_entries, "; ").alias("listing"),
    )


def build_top_k_responses(outputs_df: DataFrame, k: int = 3) -> DataFrame:
    """Keep the top ``k`` ``classes`` and their ``probabilities``, and add a JSON ``response``."""
    passthrough_cols = outputs_df.drop("probabilities", "class_names").columns
    entries_sql = "transform(_ranked, e -> struct(e.class_name AS class, e.probability AS probability))"
    response_sql = "to_json(named_struct('top_prediction', get(_entries, 0), 'predictions', _entries))"
    return (
        outputs_df.withColumn("_ranked", ranked_classes(k))
        .withColumn("_entries", F.expr(entries_sql))
        .select(
            *passthrough_cols,
            F.expr("get(_ranked, 0).class_name AS top_class"),
            F.expr("get(_ranked, 0).probability AS top_probability"),
            F.expr("_ranked.class_name AS classes"),
            F.expr("_ranked.probability AS probabilities"),
            F.expr(f"IF(_ranked IS NULL, NULL, {response_sql}) AS response"),
        )
    )
