"""Read CSV exports whose headers and column order vary between files.

Spark's CSV source applies one header to all files by position, and does not distinguish records
with too few fields from those with too many. This module parses each record against its own
file's header, using only SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse.functions.literals import name_sql, nested_literal, text_sql
from sorthouse.operators.fields import CUSTOMER_HEADERS, TARGET_HEADER
from sorthouse.sources.csv_chunks import read_chunks
from sorthouse.sources.file_tree import FileTree

# Expected export schema, mapping header names to Spark SQL types.
EXPORT_SCHEMA = {
    "ID": "bigint",
    **dict.fromkeys([*CUSTOMER_HEADERS, TARGET_HEADER], "string"),
}

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_CELLS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Files up to this size are read by a single task; larger files are split across tasks.
CHUNK_BYTES = 16 * 2**20

# A field is an optional quoted section followed by any text up to a comma or the end of the line.
_CELL = r'(?:"(?:[^"]++|"")*+"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_QUOTED_PART = r'(?s)"((?:[^"]++|"")*+)"?(.*)'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def _cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, _QUOTED_PART, group) for group in (1, 2)
        )
        unescaped = F.concat(F.regexp_replace(quoted_text, '""', '"'), suffix)
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    plain_fields = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        plain_fields
    )


def split_records(files_df: DataFrame, text_col: str) -> DataFrame:
    """Explode CSV file contents into one row per record.

    Each row has its file's ``header`` names, its ``record_index`` and the ``record`` text. A file
    with no records produces one row with a null ``record_index`` and ``record``.
    """
    passthrough_cols = files_df.drop(text_col).columns
    content = F.regexp_replace(text_col, _BYTE_ORDER_MARK, "")
    lines = F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD), 1), "")
    header = F.coalesce(_cells(F.get("_lines", 0)), F.array())
    with_header_df = files_df.select(
        *passthrough_cols, lines.alias("_lines")
    ).withColumn("header", header)
    records = F.expr(
        "posexplode_outer(slice(_lines, 2, size(_lines))) AS (record_index, record)"
    )
    return with_header_df.select(*passthrough_cols, "header", records)


def read_records(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``split_records`` to a CSV file, or to all files under a directory regardless of name.

    Each record's ``file_path`` is relative to ``path``, so it is stable if the directory moves.
    ``record_index`` increases monotonically within a file, with gaps between chunks.
    """
    tree = FileTree.walk(spark, path)
    is_large = F.col("byte_count") > chunk_bytes
    small_files_df = tree.read(~is_large)
    large_files_df = tree.listing.filter(is_large)
    text_df = small_files_df.selectExpr(
        "file_path", "0L AS offset", "string(file_bytes) AS text"
    )
    if large_file_bytes := large_files_df.agg(F.sum("byte_count")).first()[0]:
        num_partitions = large_file_bytes // CHUNK_BYTES + 1
        text_df = text_df.unionByName(
            read_chunks(tree.uri, large_files_df, chunk_bytes, num_partitions)
        )
    record_index = F.expr("offset + record_index")
    return (
        split_records(text_df, "text")
        .withColumn("record_index", record_index)
        .drop("offset")
    )


def parse_records(
    records_df: DataFrame, schema: Mapping[str, str] = EXPORT_SCHEMA
) -> DataFrame:
    """Add a typed column with a lowercase name for each header in ``schema``.

    Missing columns, missing fields and null markers become null. ``is_malformed`` flags records
    with more fields than their header.
    """
    null_markers_sql = ", ".join(map(text_sql, MISSING_CELLS))
    passthrough_cols = [name_sql(name) for name in records_df.columns]
    columns_by_header = {header: name_sql(header.lower()) for header in schema}
    extracted_df = records_df.withColumn("_cells", _cells(F.col("record"))).selectExpr(
        *passthrough_cols,
        "size(_cells) > size(header) AS is_malformed",
        *(
            f"get(_cells, int(array_position(header, {text_sql(header)})) - 1) AS {column}"
            for header, column in columns_by_header.items()
        ),
    )
    return extracted_df.selectExpr(
        *passthrough_cols,
        "is_malformed",
        *(
            f"try_cast(IF({column} IN ({null_markers_sql}), NULL, {column}) AS {schema[header]}) AS {column}"
            for header, column in columns_by_header.items()
        ),
    )


def check_roles(
    records_df: DataFrame,
    file_col: str,
    feature_cols: Sequence[str] = CUSTOMER_HEADERS,
    target_col: str = TARGET_HEADER,
) -> DataFrame:
    """Report target column presence, missing and ignored columns, and record counts per file."""
    expected_cols = nested_literal(list(feature_cols), "array<string>")
    used_cols = nested_literal([*feature_cols, target_col], "array<string>")
    counts_df = (
        parse_records(records_df, {target_col: "string"})
        .groupBy(file_col, "header")
        .agg(
            F.count("record").alias("record_count"),
            F.count_if("is_malformed").alias("malformed_count"),
            F.count(F.when(~F.col("is_malformed"), F.col(target_col.lower()))).alias(
                "labelled_count"
            ),
        )
    )
    ignored_cols = F.filter("header", lambda name: ~F.array_contains(used_cols, name))
    return counts_df.select(
        file_col,
        F.array_contains("header", target_col).alias("has_target"),
        F.sort_array(F.array_except(expected_cols, "header")).alias("missing_fields"),
        F.sort_array(ignored_cols).alias("ignored_columns"),
        "record_count",
        "malformed_count",
        "labelled_count",
    )
