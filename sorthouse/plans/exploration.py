"""Exploratory analysis of the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sorthouse.operators import profiling
from sorthouse.operators.fields import CUSTOMER_ROLES, TARGET
from sorthouse.operators.sizing import spread
from sorthouse.sources import csv_exports
from sorthouse.sources.tables import load_table


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values overall and per segment to reveal imbalance, nulls and misspellings."""
    fields = [
        name for name in CUSTOMER_ROLES.fields if name not in CUSTOMER_ROLES.numerics
    ]
    customers = load_table(spark, data_dir, "segment_customers")
    return profiling.value_frequencies(customers, [*fields, TARGET], TARGET)


def numeric_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric fields overall and per segment: missing counts, exact quartiles, moments."""
    customers = load_table(spark, data_dir, "segment_customers")
    return profiling.numeric_distributions(customers, CUSTOMER_ROLES.numerics, TARGET)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric, binary and ordinal fields."""
    customers = load_table(spark, data_dir, "segment_customers")
    return profiling.feature_correlations(customers, CUSTOMER_ROLES)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and estimate cardinality to find columns with too many values to encode."""
    return profiling.column_profile(load_table(spark, data_dir, "segment_customers"))


def check_csv_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each CSV export has the columns and usable records required for training."""
    exports = load_table(spark, data_dir, "customer_exports").select(
        "file_id", "csv_text"
    )
    records = csv_exports.split_records(spread(exports, "file_id"), "csv_text")
    return csv_exports.check_roles(records, "file_id")
