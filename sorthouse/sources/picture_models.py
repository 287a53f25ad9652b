"""Load and export image classifiers.

An export directory is a Parquet table partitioned by ``model_version``. Each partition also stores
its ordered class names in a JSON file. The highest version is the current one.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.arrays import list_array_to_matrix
from sorthouse.imaging.networks import OnnxNetwork, PatchLayer, PatchNetwork
from sorthouse.learning.models import LinearModel
from sorthouse.learning.picture_model import ImageModel
from sorthouse.operators.pictures import InputFormat
from sorthouse.sources.class_names import (
    CLASS_NAMES_FILE,
    parse_class_names,
    write_class_names,
)
from sorthouse.sources.file_tree import FileTree
from sorthouse.sources.storage import Storage, join_path
from sorthouse.sources.tables import TABLE_SCHEMAS, create_small_dataframe

EXPORT_SCHEMA = (
    f"{TABLE_SCHEMAS['image_models']}, onnx_network binary, input_name string, output_name string,"
    " image_size int, resize_filter string, pixel_divisor double"
)

_VERSION_FOLDER = "model_version="
_NETWORK_BYTES = {
    "backbone": "aggregate(backbone, 0L, (total, own) -> total + 4L * size(flatten(own.weights)))",
    "onnx_network": "length(onnx_network)",
}


def read_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(
        export_dir, pathGlobFilter="*.parquet"
    )


def as_exports(model_files_df: DataFrame, version_col: str) -> DataFrame:
    """Rename the version and ONNX ``model_bytes`` columns for use with ``load_image_model``."""
    return model_files_df.withColumnsRenamed(
        {version_col: "model_version", "model_bytes": "onnx_network"}
    )


def load_image_model(models_df: DataFrame, version: int | None = None) -> ImageModel:
    """Load the given model version, defaulting to the latest.

    Only ``model_version`` and one network column are required; the other ``EXPORT_SCHEMA`` columns
    are optional.
    """
    size = " + ".join(
        f"coalesce({sql}, 0)"
        for name, sql in _NETWORK_BYTES.items()
        if name in models_df.columns
    )
    candidates_df = (
        models_df
        if version is None
        else models_df.filter(F.col("model_version") == version)
    )
    latest_df = candidates_df.agg(
        F.max("model_version"), F.max_by(F.expr(size), "model_version")
    )
    version, size = latest_df.first()
    if version is None:
        raise LookupError("There is no such exported picture model.")
    limits.NETWORK_BYTES.check(models_df.sparkSession, size)
    selected_df = models_df.filter(F.col("model_version") == version)
    if "class_names_json" in models_df.columns:
        selected_df = selected_df.withColumn(
            "class_names", parse_class_names("class_names_json")
        )
    table = selected_df.toArrow()
    row = {name: table[name][0] for name in table.column_names}
    return _model_from_row(
        {name: value for name, value in row.items() if value.is_valid}
    )


def _model_from_row(row: dict[str, pa.Scalar]) -> ImageModel:
    def extract_kwargs(*names: str) -> dict:
        return {name: row[name].as_py() for name in names if name in row}

    if "onnx_network" in row:
        network = OnnxNetwork(
            row["onnx_network"].as_py(), **extract_kwargs("input_name", "output_name")
        )
    else:
        network = PatchNetwork(
            [
                PatchLayer(
                    patch.as_py(),
                    list_array_to_matrix(weights.values),
                    bias.values.to_numpy(),
                )
                for patch, weights, bias in (
                    layer.values() for layer in row["backbone"]
                )
            ]
        )
    head = None
    if "head_weights" in row:
        weights = list_array_to_matrix(row["head_weights"].values)
        head = LinearModel(row["head_bias"].values.to_numpy(), weights)
    class_names = row["class_names"].as_py() if "class_names" in row else []
    input_format = InputFormat(**extract_kwargs(*asdict(InputFormat())))
    return ImageModel(
        row["model_version"].as_py(), class_names, network, head, input_format
    )


def load_onnx_network(
    spark: SparkSession,
    path: str,
    input_name: str | None = None,
    output_name: str | None = None,
) -> OnnxNetwork:
    """Load a pretrained network or a complete classifier from an ONNX file."""
    storage = Storage(spark)
    if not storage.exists(path) or not storage.is_file(path):
        raise FileNotFoundError(f"There is no model file at {path}.")
    limits.NETWORK_BYTES.check(spark, storage.size(path))
    content = FileTree.walk(spark, path).read().toArrow()["file_bytes"][0]
    return OnnxNetwork(content.as_py(), input_name, output_name)


def export_image_model(spark: SparkSession, model: ImageModel, export_dir: str) -> int:
    """Atomically export a model as the next available version and return that version."""
    row = asdict(model.input_format) | {
        "class_names_json": json.dumps(list(model.class_names))
    }
    if head := model.head:
        row |= {
            "head_weights": head.weights.tolist(),
            "head_bias": head.intercepts.tolist(),
        }
    if isinstance(model.network, OnnxNetwork):
        tensor_names = {
            "input_name": model.network.input_name,
            "output_name": model.network.output_name,
        }
        row |= {"backbone": [], "onnx_network": model.network.content, **tensor_names}
    elif isinstance(model.network, PatchNetwork):
        row["backbone"] = [
            (p, w.tolist(), b.tolist()) for p, w, b in model.network.layers
        ]
    else:
        raise TypeError("Only patch networks and ONNX networks can be exported.")

    storage = Storage(spark)
    with storage.staging(export_dir) as staging_dir:
        create_small_dataframe(spark, [row], EXPORT_SCHEMA).drop(
            "model_version"
        ).write.parquet(staging_dir)
        write_class_names(
            spark, model.class_names, join_path(staging_dir, CLASS_NAMES_FILE)
        )
        partitions = [
            name
            for name in storage.child_names(export_dir)
            if name.startswith(_VERSION_FOLDER)
        ]
        version = (
            max(
                (int(name.removeprefix(_VERSION_FOLDER)) for name in partitions),
                default=0,
            )
            + 1
        )
        while not storage.move_if_absent(
            staging_dir, join_path(export_dir, f"{_VERSION_FOLDER}{version}")
        ):
            version += 1
    return version
