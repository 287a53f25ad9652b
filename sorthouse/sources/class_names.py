"""Read and write class name files: a JSON array of names, or an object with integer keys."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse.functions.literals import name_sql
from sorthouse.operators.sizing import is_small
from sorthouse.sources.storage import Storage

CLASS_NAMES_FILE = "class_names.json"


def parse_class_names(column: str) -> Column:
    """Parse a JSON column into an ordered array of names. Gaps between object keys are ignored."""
    column_sql = name_sql(column)
    # For duplicate keys, keep the last occurrence.
    entries_sql = """transform(
        filter(map_entries(names), (entry, i) ->
            NOT array_contains(slice(map_keys(names), i + 2, size(names)), entry.key)),
        (entry, i) -> struct(CAST(entry.key AS DECIMAL(38, 0)) AS key, i, entry.value AS name))"""
    sorted_names_sql = f"""transform(array(from_json({column_sql}, 'map<string,string>')),
        names -> sort_array({entries_sql}).name)[0]"""
    return F.expr(
        f"coalesce(from_json({column_sql}, 'array<string>'), {sorted_names_sql})"
    )


def attach_class_names(outputs_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Add ``class_names`` with a left join on ``model_version``. Unknown versions get null."""
    names_df = models_df.select(
        "model_version", parse_class_names("class_names_json").alias("class_names")
    )
    return outputs_df.join(
        F.broadcast(names_df) if is_small(models_df) else names_df,
        "model_version",
        "left",
    )


def write_class_names(spark: SparkSession, names: Sequence[str], path: str) -> None:
    """Write the ordered class names to a new file as a JSON array."""
    Storage(spark).write_bytes(path, json.dumps(list(names), indent=2).encode())


def read_class_names(spark: SparkSession, path: str) -> DataFrame:
    """Read ``label_index`` and ``class_name`` rows from a JSON file or a directory tree."""
    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    exploded_names = F.posexplode(parse_class_names("value")).alias(
        "label_index", "class_name"
    )
    return files_df.select("_metadata.file_path", exploded_names)
