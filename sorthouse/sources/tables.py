"""Schemas and readers for the standard Parquet tables, and writers that avoid partial output."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sorthouse.functions.literals import name_sql
from sorthouse.sources.storage import Storage, join_path

ACCEPTED, REJECTED = VERDICTS = ("accepted", "rejected")

_CUSTOMER_FIELDS = (
    "gender string, ever_married string, age string, graduated string, profession string,"
    " work_experience string, spending_score string, family_size string, var_1 string"
)
_PARAMS = "array<struct<param:string,setting:double>>"
_MODEL_FILE_FIELDS = (
    "input_name string, output_name string, resize_filter string, pixel_divisor int,"
    " model_bytes binary"
)

TABLE_SCHEMAS = {
    "segment_customers": (
        f"row_id bigint, customer_id bigint, {_CUSTOMER_FIELDS}, segmentation string"
    ),
    "prospects": f"row_id bigint, customer_id bigint, updated_at timestamp_ntz, {_CUSTOMER_FIELDS}",
    "customer_exports": "file_id bigint, file_name string, csv_text string",
    "score_requests": "request_id bigint, received_at timestamp_ntz, caller_id bigint, body string",
    "model_artifacts": (
        "file_name string, model_kind string, class_labels array<string>,"
        " feature_columns array<string>, bool_modes array<struct<field:string,fill:int>>,"
        " num_stats array<struct<field:string,median:double,mean:double,std:double>>,"
        " cat_levels array<struct<field:string,levels:array<string>>>,"
        " intercepts array<double>, weights array<array<double>>,"
        " trees array<struct<class_index:int,nodes:array<"
        "struct<feature:int,threshold:double,below:int,not_below:int,leaf:double>>>>,"
        f" cv_params {_PARAMS}, cv_score double, scoring string"
    ),
    "tuning_trials": (
        f"trial_id bigint, search_id bigint, stage int, params {_PARAMS}, fold int,"
        " train_score double, score double"
    ),
    "image_files": "file_path string, file_bytes binary",
    "image_uploads": (
        "upload_id bigint, received_at timestamp_ntz, caller_id bigint, file_name string,"
        " file_bytes binary"
    ),
    "camera_photos": "photo_id bigint, file_name string, file_bytes binary",
    "field_photos": "photo_id bigint, file_name string, file_bytes binary",
    "pretrained_networks": f"network_version bigint, {_MODEL_FILE_FIELDS}",
    "served_classifiers": f"classifier_version bigint, class_names_json string, {_MODEL_FILE_FIELDS}",
    "image_models": (
        "model_version bigint, class_names_json string,"
        " backbone array<struct<patch:int,weights:array<array<float>>,bias:array<float>>>,"
        " head_weights array<array<float>>, head_bias array<float>"
    ),
    "eval_outputs": (
        "output_id bigint, run_id bigint, model_version bigint, split_name string,"
        " label_index int, probabilities array<float>"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``data_dir/NAME.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_trigger: int = 2**38
) -> DataFrame:
    """Stream ``data_dir/NAME.parquet``, processing any backlog in size-limited micro-batches."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The file stream source only accepts a single file via a glob, which also matches a directory.
    glob_pattern = join_path(data_dir, f"{{{name}}}.parquet")
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(
        glob_pattern
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple | dict], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows, such as model coefficients or scores."""
    row_type = StructType.fromDDL(schema)
    table = pa.Table.from_struct_array(pa.array(rows, to_arrow_type(row_type)))
    return spark.createDataFrame(table, row_type).coalesce(1)


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back, so downstream steps use the written data."""
    _write_parquet(frame, path, partition_by)
    return _read_with_same_schema(frame, path)


class ValidatedRows(NamedTuple):
    """The rows that passed validation and the rows that were rejected."""

    accepted: DataFrame
    rejected: DataFrame

    def all_rows(self) -> DataFrame:
        return self.accepted.union(self.rejected)


def write_validated(
    frame: DataFrame, folder: str, is_accepted: Column, partition_by: Sequence[str] = ()
) -> ValidatedRows:
    """Split rows into the new tables ``folder/accepted`` and ``folder/rejected``."""
    storage = Storage(frame.sparkSession)
    paths = [join_path(folder, name) for name in VERDICTS]
    if not any(map(storage.exists, paths)):
        with staged_by_verdict(
            frame, folder, is_accepted, partition_by
        ) as staged_paths:
            if all(map(storage.move_if_absent, staged_paths, paths)):
                return ValidatedRows(
                    *(_read_with_same_schema(frame, path) for path in paths)
                )
    raise FileExistsError(f"{folder} already holds the results of another run.")


@contextmanager
def staged_by_verdict(
    frame: DataFrame, folder: str, is_accepted: Column, partition_by: Sequence[str] = ()
) -> Iterator[list[str]]:
    """Stage accepted and rejected rows under ``folder`` and yield both paths, ready to commit.

    The DataFrame is evaluated once, without caching.
    """
    storage = Storage(frame.sparkSession)
    with storage.staging(folder) as staging_dir:
        tagged_df = frame.withColumn(
            "verdict", F.when(is_accepted, ACCEPTED).otherwise(REJECTED)
        )
        _write_parquet(tagged_df, staging_dir, ["verdict", *partition_by])
        paths = [join_path(staging_dir, f"verdict={verdict}") for verdict in VERDICTS]
        for path in paths:
            if not storage.exists(path):
                frame.limit(0).write.parquet(path)
        yield paths


def _write_parquet(frame: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    # By default Parquet buffers 100 rows before checking the page size; rows here can be many MB.
    writer = frame.write.option("parquet.page.size.row.check.min", 4)
    writer.partitionBy(*partition_by).parquet(path)


def _read_with_same_schema(frame: DataFrame, path: str) -> DataFrame:
    ordered_cols = list(map(name_sql, frame.columns))
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(ordered_cols)
    )
