"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from sorthouse.sources.tables import TABLE_SCHEMAS, create_small_dataframe


def table(spark: SparkSession, name: str, rows: Sequence[tuple | dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema; columns omitted from dict rows are null."""
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS[name])


def customers(spark: SparkSession, **columns: Sequence[str | None]) -> DataFrame:
    """Create a customer DataFrame with row IDs starting at 0; unspecified columns are null."""
    rows = [
        dict(zip(columns, values)) for values in zip(*columns.values(), strict=True)
    ]
    rows_with_ids = [{"row_id": index, **row} for index, row in enumerate(rows)]
    return table(spark, "segment_customers", rows_with_ids)


def generate_random_customers(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate dirty customer data with noisy segment labels based on age and profession."""
    rng = np.random.default_rng(seed)

    def sample_values(*values: str | None) -> list[str | None]:
        return [values[index] for index in rng.integers(len(values), size=count)]

    ages = rng.integers(18, 70, count)
    professions = sample_values("Baker", "Notary", "baker", None)
    clean_labels = [
        "A" if a < 35 else "B" if p == "Baker" else "C"
        for a, p in zip(ages, professions)
    ]
    noisy_labels = np.where(
        rng.random(count) < 0.2, sample_values("A", "B", "C"), clean_labels
    )
    return customers(
        spark,
        gender=sample_values("Male", "Female", " MALE ", "other", None),
        graduated=sample_values("Yes", "No"),
        age=[str(age) if age % 17 else "?" for age in ages],
        family_size=sample_values("1", "2", "3.5", None),
        spending_score=sample_values("Low", "Average", "High", "medium"),
        profession=professions,
        segmentation=noisy_labels.tolist(),
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_rows_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = collect_rows(df)
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(df: DataFrame, name: str, order: str = "row_id") -> list:
    return [row[name] for row in sorted(collect_rows(df), key=lambda row: row[order])]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_pairwise_auc(
    scores: Sequence[float], is_positive: Sequence[bool]
) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive, bool)
    signs = np.sign(scores[is_positive][:, None] - scores[~is_positive])
    return float(signs.mean() + 1) / 2 if signs.size else None


def is_close(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float | int):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-10)
    if isinstance(first, dict) and isinstance(second, dict):
        return first.keys() == second.keys() and all(
            is_close(first[k], second[k]) for k in first
        )
    if isinstance(first, list) and isinstance(second, list):
        return len(first) == len(second) and all(map(is_close, first, second))
    return first == second


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match within floating-point tolerance, ignoring row order."""

    def sort_key(row: dict) -> str:
        return repr(
            [
                value
                for value in row.values()
                if not isinstance(value, float | list | dict)
            ]
        )

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert is_close(
            actual_row, expected_row
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        result = conn.execute(sql)
        column_names = [entry[0] for entry in result.description]
        expected = [dict(zip(column_names, values)) for values in result.fetchall()]
    assert expected
    assert df.columns == column_names
    assert_same_rows(collect_rows(df), expected)
