"""Exploratory data profiling for training tables."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse.functions.literals import name_sql, text_sql
from sorthouse.functions.text import finite_or_null, number
from sorthouse.operators.fields import FieldRoles, value_counts
from sorthouse.operators.ordering import quantile, running_totals
from sorthouse.operators.sizing import single_partition_if_small

QUARTILES = {"minimum": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "maximum": 1.0}

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def _scoped_counts(df: DataFrame, fields: Sequence[str], label_col: str) -> DataFrame:
    """Count values by class, emitting each count under both the ``all`` and the class scope."""
    counts_df = value_counts(
        df.withColumn("_label", F.col(label_col)), fields, by=["_label"]
    )
    scope = F.expr(
        "explode(array_compact(array('all', 'segment ' || _label))) AS scope"
    )
    return single_partition_if_small(counts_df).select(
        scope, "field", "raw_value", "row_count"
    )


def value_frequencies(
    df: DataFrame, fields: Sequence[str], label_col: str
) -> DataFrame:
    """Compute the count and share of every raw value, including null, overall and per class."""
    scoped_df = _scoped_counts(df, fields, label_col)
    counts_df = scoped_df.groupBy("scope", "field", "raw_value").agg(
        F.sum("row_count").alias("row_count")
    )
    totals_df = counts_df.groupBy("scope", "field").agg(
        F.sum("row_count").alias("scope_rows")
    )
    return counts_df.join(totals_df, ["scope", "field"]).selectExpr(
        *counts_df.columns, "row_count / scope_rows AS share"
    )


def numeric_distributions(
    df: DataFrame, fields: Sequence[str], label_col: str
) -> DataFrame:
    """Compute exact quartiles, mean and sample stddev of finite values, overall and per class."""
    group_cols = ["scope", "field"]
    values_df = (
        _scoped_counts(df, fields, label_col)
        .select(
            *group_cols,
            finite_or_null(number(F.col("raw_value"))).alias("value"),
            "row_count",
        )
        .selectExpr("*", "IF(value IS NULL, 0, row_count) AS numbers")
    )
    ranked_df = running_totals(values_df, group_cols, ["value"], ["numbers"])
    quartiles_df = ranked_df.groupBy(*group_cols).agg(
        *(
            quantile("value", "numbers", fraction).alias(name)
            for name, fraction in QUARTILES.items()
        )
    )
    # Centering on the median keeps the variance numerically stable for large, close values.
    centered_sum = "sum(numbers * (value - median))"
    sum_of_squares = f"sum(numbers * pow(value - median, 2)) - try_divide(pow({centered_sum}, 2), sum(numbers))"
    return (
        ranked_df.join(quartiles_df, group_cols)
        .groupBy(*group_cols, *QUARTILES)
        .agg(
            F.expr("sum(numbers) AS number_count"),
            F.expr("sum(row_count - numbers) AS missing_count"),
            F.expr("try_divide(sum(numbers * value), sum(numbers)) AS mean"),
            F.expr(f"sqrt(try_divide({sum_of_squares}, sum(numbers) - 1)) AS std"),
        )
        .select(*group_cols, "number_count", "missing_count", *QUARTILES, "mean", "std")
    )


def feature_correlations(df: DataFrame, roles: FieldRoles) -> DataFrame:
    """Compute Pearson correlations between non-categorical fields, using pairwise-complete rows."""
    fields = sorted(set(roles.fields) - set(roles.categories))
    pairs = list(combinations(fields, 2))
    numeric_df = df.select(
        *(finite_or_null(roles.parsed(f)).cast("double").alias(f) for f in fields)
    )
    # An all-null row affects no statistic, but ensures every pair appears even for empty input.
    numeric_df = numeric_df.union(
        df.sparkSession.sql(f"SELECT {', '.join(['NULL'] * len(fields))}")
    )
    stack_args = ", ".join(
        f"{i}, {name_sql(a)}, {name_sql(b)}" for i, (a, b) in enumerate(pairs)
    )
    pair_names = ", ".join(f"array({text_sql(a)}, {text_sql(b)})" for a, b in pairs)
    pairs_df = numeric_df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    ).selectExpr("pair", "IF(b IS NULL, NULL, a) AS a", "IF(a IS NULL, NULL, b) AS b")
    pearson_sql = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return (
        pairs_df.groupBy("pair")
        .agg(
            F.count("a").alias("pair_count"),
            F.expr(
                f"IF(min(a) < max(a) AND min(b) < max(b), {pearson_sql}, NULL) AS correlation"
            ),
        )
        .withColumn("names", F.expr(f"array({pair_names})[pair]"))
        .selectExpr(
            "names[0] AS field_a", "names[1] AS field_b", "pair_count", "correlation"
        )
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for every column in one scan."""

    def build_profile_sql(field: str) -> str:
        column = name_sql(field)
        # The sketch ignores empty strings, so hash the values first.
        hash_sql = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return f"""struct({text_sql(field)} AS field, count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            hll_sketch_estimate(hll_sketch_agg({hash_sql}, {_SKETCH_BITS})) AS distinct_estimate)"""

    profiles_df = df.selectExpr(
        f"array({', '.join(map(build_profile_sql, df.columns))}) AS profiles"
    )
    return profiles_df.select(F.inline("profiles"))
