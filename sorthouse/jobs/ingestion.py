"""Ingest external data into tables, quarantining invalid records alongside them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse.operators import pictures
from sorthouse.operators.labels import label_index
from sorthouse.operators.picture_dataset import (
    dataset_files,
    is_dataset_file,
    train_classes,
)
from sorthouse.operators.requests import OK, validate_requests
from sorthouse.operators.sizing import deduplicate_by_key, spread
from sorthouse.operators.uploads import map_uploads
from sorthouse.sources import csv_exports, registry
from sorthouse.sources.file_tree import FileTree
from sorthouse.sources.tables import ValidatedRows, write_validated, write_table


def import_csv_exports(spark: SparkSession, path: str, output: str) -> ValidatedRows:
    """Load customer CSV exports. Records with too many fields are rejected with their raw text."""
    records = csv_exports.parse_records(csv_exports.read_records(spark, path))
    is_malformed = F.col("is_malformed")
    rejected_text = F.when(is_malformed, F.col("record"))
    output_df = records.filter("record IS NOT NULL").withColumn("record", rejected_text)
    return write_validated(output_df.drop("header"), output, ~is_malformed)


def import_file_tree(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Compact a directory tree's non-empty files into a table for much faster downstream reads."""
    files = FileTree.walk(spark, root).read(F.col("byte_count") > 0)
    output_df = files.select(
        "file_path",
        F.regexp_extract("file_path", r"(?s)\A(.*)/", 1).alias("folder"),
        F.length("file_bytes").cast("bigint").alias("byte_count"),
        F.sha2("file_bytes", 256).alias("sha256"),
        "file_bytes",
    )
    return write_table(output_df, output)


def index_images(
    files: DataFrame, classes: Sequence[str], output: str
) -> ValidatedRows:
    """Write an index of each image's split, class and dimensions, rejecting undecodable files."""
    sizes_df = pictures.map_images(
        spread(dataset_files(files), "file_path"), [], pictures.SIZE_ONLY
    )
    label_index_col = label_index("class_name", classes).alias("label_index")
    metadata_cols = ["file_path", "split_name", "class_name", label_index_col]
    index_df = sizes_df.select(*metadata_cols, "width", "height", "problem")
    return write_validated(index_df, output, pictures.has_output())


def index_image_folder(spark: SparkSession, root: str, output: str) -> ValidatedRows:
    """Run ``index_images`` on a directory tree, inferring classes from its ``train`` directory."""
    tree = FileTree.walk(spark, root)
    return index_images(
        tree.read(is_dataset_file()), list(train_classes(tree.listing)), output
    )


def decode_images(files: DataFrame, output: str) -> ValidatedRows:
    """Store each image as an RGB ``tensor`` at its original size, rejecting undecodable files."""
    decoded_df = pictures.map_images(spread(files, "file_path"), [], pictures.TENSOR)
    return write_validated(decoded_df, output, pictures.has_output())


def screen_requests(
    requests: DataFrame, artifacts: DataFrame, output: str
) -> ValidatedRows:
    """Deduplicate scoring requests and accept or reject them based on the registered models."""
    artifact_names = registry.current_names(artifacts)
    validated_df = validate_requests(
        deduplicate_by_key(requests, "request_id"), artifact_names
    )
    return write_validated(validated_df.drop("records"), output, F.col("outcome") == OK)


def validate_uploads(uploads: DataFrame, output: str) -> ValidatedRows:
    """Deduplicate and validate image uploads. Accepted and rejected rows keep the file bytes."""
    deduped_df = deduplicate_by_key(uploads, "upload_id").withColumn(
        "_content", F.col("file_bytes")
    )
    validated_df = map_uploads(deduped_df, [], pictures.SIZE_ONLY).withColumnRenamed(
        "_content", "file_bytes"
    )
    return write_validated(validated_df, output, F.col("outcome") == OK)
