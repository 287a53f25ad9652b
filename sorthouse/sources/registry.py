"""Model registry for segmentation models.

A registry is a Parquet table with one row per artifact, partitioned by ``file_name``. Names have
the form ``KEY_yyyyMMdd_HHmmss.pkl``, so the name that sorts last for a key is its current version.
Each artifact is staged and then committed with an atomic rename, so readers never see a partial
write. Published versions are immutable.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.learning.artifact import Artifact
from sorthouse.sources.storage import Storage, join_path
from sorthouse.sources.tables import TABLE_SCHEMAS, create_small_dataframe

LOGISTIC_KEY, BOOSTED_KEY = "logreg", "xgb"

REGISTRY_SCHEMA = (
    TABLE_SCHEMAS["model_artifacts"] + ", roles_json string, metadata_json string"
)

_NAME_PATTERN = r"(?s)\A(.+)_(\d{8}_\d{6})\.pkl\z"
_WEIGHT_COUNT = "size(flatten(weights))"
_NODE_COUNT = "aggregate(trees, 0, (total, tree) -> total + size(tree.nodes))"


def read_registry(spark: SparkSession, registry_dir: str) -> DataFrame:
    """Read the published artifacts. Return an empty DataFrame if the registry does not exist."""
    if not Storage(spark).exists(registry_dir):
        return create_small_dataframe(spark, [], REGISTRY_SCHEMA)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(registry_dir)


def parse_versions(artifacts_df: DataFrame) -> DataFrame:
    """Extract ``model_key`` and ``stamp`` from each file name, dropping rows with invalid names."""
    return artifacts_df.filter(F.col("file_name").rlike(_NAME_PATTERN)).withColumns(
        {
            "model_key": F.regexp_extract("file_name", _NAME_PATTERN, 1),
            "stamp": F.regexp_extract("file_name", _NAME_PATTERN, 2),
        }
    )


def with_sizes(artifacts_df: DataFrame) -> DataFrame:
    """Add each artifact's ``weight_count``, ``tree_count`` and ``node_count``."""
    return artifacts_df.selectExpr(
        "*",
        f"{_WEIGHT_COUNT} AS weight_count",
        "size(trees) AS tree_count",
        f"{_NODE_COUNT} AS node_count",
    )


def current_versions(artifacts_df: DataFrame) -> DataFrame:
    """Return the latest ``artifact``, its metadata and the version count per ``model_key``."""
    metadata_sql = (
        "struct(file_name AS artifact, stamp, model_kind, cv_score, scoring,"
        " size(feature_columns) AS feature_count)"
    )
    return (
        parse_versions(artifacts_df)
        .groupBy("model_key")
        .agg(
            F.expr(f"max_by({metadata_sql}, file_name) AS newest"),
            F.count("*").alias("version_count"),
        )
        .select("model_key", "newest.*", "version_count")
    )


def current_names(
    artifacts_df: DataFrame, keys: Sequence[str] | None = None
) -> dict[str, str]:
    """Return the latest file name for each of the given model keys (all keys by default).

    Raise ``LookupError`` if a requested key has no artifact.
    """
    versions_df = parse_versions(artifacts_df)
    if keys is not None:
        versions_df = versions_df.filter(F.col("model_key").isin(list(keys)))
    latest_df = versions_df.groupBy("model_key").agg(F.max("file_name"))
    names_by_key = dict(sorted(limits.MODELS.collect(latest_df)))
    if missing_keys := [key for key in keys or () if key not in names_by_key]:
        raise LookupError(
            f"The registry has no artifact for the model keys {missing_keys}."
        )
    return names_by_key


def parameter_count(artifacts_df: DataFrame, file_names: Collection[str]) -> int:
    """Return the total number of weights and tree nodes across the named artifacts."""
    selected_df = artifacts_df.filter(F.col("file_name").isin(list(file_names)))
    return selected_df.selectExpr(
        f"coalesce(sum({_WEIGHT_COUNT} + {_NODE_COUNT}), 0)"
    ).first()[0]


def load_artifacts(
    artifacts_df: DataFrame, file_names: Sequence[str]
) -> list[Artifact]:
    """Load artifacts in ``file_names`` order after checking their total size against the limit."""
    if not file_names:
        return []
    limits.MODEL_PARAMETERS.check(
        artifacts_df.sparkSession, parameter_count(artifacts_df, file_names)
    )
    table = artifacts_df.filter(F.col("file_name").isin(list(file_names))).toArrow()
    index_by_name = {
        name: index for index, name in enumerate(table["file_name"].to_pylist())
    }
    if missing_names := [name for name in file_names if name not in index_by_name]:
        raise LookupError(f"The registry has no artifacts named {missing_names}.")
    return [
        Artifact.from_row(table.slice(index_by_name[name], 1)) for name in file_names
    ]


def load_current(
    artifacts_df: DataFrame, keys: Sequence[str] | None = None
) -> dict[str, Artifact]:
    """Load the latest artifact for each of the given model keys (all keys by default)."""
    names_by_key = current_names(artifacts_df, keys)
    return dict(
        zip(names_by_key, load_artifacts(artifacts_df, list(names_by_key.values())))
    )


def publish_rows(artifacts_df: DataFrame, registry_dir: str) -> int:
    """Publish artifacts that are not yet in the registry and return the number added.

    Rows with an invalid versioned file name are skipped. This operation is idempotent.
    """
    spark = artifacts_df.sparkSession
    storage = Storage(spark)
    new_df = parse_versions(artifacts_df).select(*artifacts_df.columns)
    if storage.exists(registry_dir):
        new_df = new_df.join(
            read_registry(spark, registry_dir), "file_name", "left_anti"
        )
    with storage.staging(registry_dir) as staging_dir:
        new_df.write.partitionBy("file_name").parquet(staging_dir)
        return sum(
            storage.move_if_absent(
                join_path(staging_dir, name), join_path(registry_dir, name)
            )
            for name in storage.child_names(staging_dir)
            if name.startswith("file_name=")
        )


def publish(
    spark: SparkSession,
    artifact: Artifact,
    registry_dir: str,
    key: str,
    now: datetime | None = None,
) -> str:
    """Publish an artifact as a new version of a model key and return its file name.

    The version is a UTC timestamp, incremented by one second on each name collision.
    """
    check_model_key(key)
    timestamp = (now or datetime.now(UTC)).astimezone(UTC)
    while True:
        file_name = f"{key}_{timestamp:%Y%m%d_%H%M%S}.pkl"
        row = replace(artifact, file_name=file_name).to_row()
        if publish_rows(
            create_small_dataframe(spark, [row], REGISTRY_SCHEMA), registry_dir
        ):
            return file_name
        timestamp += timedelta(seconds=1)


def check_model_key(key: str) -> None:
    """Validate that a model key is non-empty, lowercase and trimmed.

    Requests use lowercase, trimmed model names, so any other key could never be served.
    """
    if not key or key != key.strip().lower():
        raise ValueError(
            f"The model key {key!r} must be lower case, unpadded and not empty."
        )
