from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import SparkSession

from sorthouse.learning.examples import Examples, training_examples
from sorthouse.limits import Limit
from sorthouse.operators import sizing
from sorthouse.operators.features import fit_feature_state
from sorthouse.operators.fields import TARGET
from sorthouse.operators.splits import stratified_folds
from sorthouse.session import local_session
from tests.support import generate_random_customers, collect_rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    # Retry failed tasks, as a cluster would.
    settings = {
        "spark.driver.extraJavaOptions": java_options,
        "spark.master": "local[4,2]",
    }
    session = local_session(4, "4g", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_data_dir("sf0.1")


@pytest.fixture
def set_limit(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[Limit, int], None]:
    """Return a function that overrides a library limit for the duration of a test."""

    def override_limit(limit: Limit, value: int) -> None:
        spark.conf.set(limit.setting, value)
        request.addfinalizer(lambda: spark.conf.unset(limit.setting))

    return override_limit


@pytest.fixture
def large_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table query plans and disable AQE partition coalescing."""
    monkeypatch.setattr(sizing, "SMALL_BYTES", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["small plans", "large plans"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both small-table and large-table query plans."""
    if request.param == "large plans":
        request.getfixturevalue("large_plans")


class TrainingData(NamedTuple):
    """Training examples split into three folds, and the same rows as NumPy arrays."""

    examples: Examples
    features: np.ndarray
    labels: np.ndarray
    folds: np.ndarray


@pytest.fixture(scope="session")
def training_data(spark: SparkSession) -> Iterator[TrainingData]:
    customers = stratified_folds(
        generate_random_customers(spark, 900), TARGET, ["row_id"], seed=1, folds=3
    )
    state = fit_feature_state(customers, standardize=True)
    labels = ["A", "B", "C"]
    feature_rows = collect_rows(state.transform(customers))
    with training_examples(customers, state, TARGET, labels, folds=3) as examples:
        yield TrainingData(
            examples,
            np.array([row["features"] for row in feature_rows]).T,
            np.array([labels.index(row[TARGET]) for row in feature_rows]),
            np.array([row["fold"] for row in feature_rows]),
        )
