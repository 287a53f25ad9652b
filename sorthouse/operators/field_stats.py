"""Preprocessing statistics computed from the training data, with one table per field type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse.functions.literals import nested_literal
from sorthouse.functions.text import number, normalize_token
from sorthouse.operators.fields import FieldRoles, unpivot_fields, value_counts
from sorthouse.operators.ordering import number_rows, quantile, running_totals
from sorthouse.operators.sizing import single_partition_if_small


def _add_null_placeholders(counts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a zero-count null row per field, so every field appears even if the input is empty."""
    placeholders = counts.sparkSession.range(0, 1, 1, 1).select(
        F.explode(nested_literal(list(fields), "array<string>")).alias("field"),
        F.lit(0).alias("row_count"),
    )
    return single_partition_if_small(
        counts.unionByName(placeholders, allowMissingColumns=True)
    )


def _counts_with_null(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return _add_null_placeholders(value_counts(df, fields), fields)


def flag_modes(df: DataFrame, roles: FieldRoles) -> DataFrame:
    """Count each flag's ones, zeros and other values.

    ``fill_value`` is 1 if ones outnumber zeros, otherwise 0.
    """
    tokens = nested_literal(roles.flags, "map<string,array<string>>")[F.col("field")]
    encoded = _counts_with_null(df, list(roles.flags)).withColumn(
        "code", F.array_position(tokens, normalize_token(F.col("raw_value"))) - 1
    )
    counts = encoded.groupBy("field").agg(
        F.expr("sum(IF(code = 1, row_count, 0)) AS one_count"),
        F.expr("sum(IF(code = 0, row_count, 0)) AS zero_count"),
        F.expr("sum(IF(code >= 0, 0, row_count)) AS other_count"),
    )
    return counts.selectExpr("*", "IF(one_count > zero_count, 1, 0) AS fill_value")


def category_levels(df: DataFrame, roles: FieldRoles) -> DataFrame:
    """Index the levels of each categorical field in code point order.

    The missing-value level is always included: in sort order if observed, otherwise last.
    """
    level = F.coalesce("raw_value", F.lit(roles.missing_level)).alias("level_name")
    levels = (
        _counts_with_null(df, roles.categories)
        .groupBy("field", level)
        .agg(F.sum("row_count").alias("row_count"))
        .selectExpr("*", "row_count = 0 AS is_unseen")
    )
    return number_rows(levels, ["field"], ["is_unseen", "level_name"]).selectExpr(
        "field", "CAST(position AS INT) AS level_index", "level_name", "row_count"
    )


def numeric_stats(
    df: DataFrame, roles: FieldRoles, median_accuracy: int | None = None
) -> DataFrame:
    """Compute each numeric field's median, and its median-imputed mean and population ``std``.

    A field with no numeric values gets 0, 0 and 1. A zero or non-finite standard deviation becomes
    1, so it is always safe to divide by. The median is exact unless ``median_accuracy`` is given,
    in which case it is approximated with a relative rank error of ``1 / median_accuracy``.
    """
    if median_accuracy is None:
        moments = _imputed_moments(_with_exact_medians(df, roles.numerics))
    else:
        moments = _approx_imputed_moments(df, roles.numerics, median_accuracy)
    return moments.selectExpr(
        "field",
        "missing_count",
        "median",
        "coalesce(mean, 0D) AS mean",
        "IF(spread > 0 AND spread < double('inf'), spread, 1D) AS std",
    )


def _with_exact_medians(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    values = _counts_with_null(df, fields).withColumn(
        "value", number(F.col("raw_value"))
    )
    counts = values.drop("raw_value").selectExpr(
        "*", "IF(value IS NULL, 0, row_count) AS numbers"
    )
    cumulative_counts = running_totals(counts, ["field"], ["value"], ["numbers"])
    medians = cumulative_counts.groupBy("field").agg(quantile("value", "numbers", 0.5))
    # Broadcast one row per field. A null-safe join adds no filter, so both sides share a scan.
    join_condition = F.col("field").eqNullSafe(F.col("median_of"))
    return cumulative_counts.join(
        F.broadcast(medians.toDF("median_of", "median")), join_condition
    )


def _approx_imputed_moments(
    df: DataFrame, fields: Sequence[str], accuracy: int
) -> DataFrame:
    """Derive imputed moments from the approximate median and non-null moments in a single scan."""
    values = unpivot_fields(df, fields).select(
        "field", number(F.col("raw_value")).alias("value")
    )
    grouped = _add_null_placeholders(
        values.withColumn("row_count", F.lit(1)), fields
    ).groupBy("field")
    return grouped.agg(
        F.expr("sum(row_count) - count(value) AS missing_count"),
        F.coalesce(F.percentile_approx("value", 0.5, accuracy), F.lit(0.0)).alias(
            "median"
        ),
        F.expr("try_divide(count(value), sum(row_count)) AS share"),
        F.avg("value").alias("average"),
        F.var_pop("value").alias("variance"),
    ).selectExpr(
        "*",
        "IF(share = 1, average, share * average + (1 - share) * median) AS mean",
        # With zero variance the mean equals the median, so ignore any rounding error in the mean.
        "IF(variance = 0, 0, average - median) AS gap",
        "sqrt(share * variance + share * (1 - share) * gap * gap) AS spread",
    )


def _imputed_moments(values: DataFrame) -> DataFrame:
    imputed = values.selectExpr(
        "field",
        "row_count",
        "value IS NULL AS is_missing",
        "coalesce(median, 0D) AS median",
        "IF(row_count > 0, coalesce(value, median, 0D), NULL) AS filled",
    )
    # Center on the median to keep the variance numerically stable for large, similar values.
    moments = imputed.groupBy("field").agg(
        F.expr("sum(IF(is_missing, row_count, 0)) AS missing_count"),
        F.expr("max(median) AS median"),
        F.expr("try_divide(sum(row_count * filled), sum(row_count)) AS mean"),
        F.expr(
            "try_divide(sum(row_count * (filled - median)), sum(row_count)) AS offset"
        ),
        F.expr(
            "try_divide(sum(row_count * pow(filled - median, 2)), sum(row_count)) AS square"
        ),
    )
    return moments.withColumn("spread", F.expr("sqrt(square - offset * offset)"))
