"""Split large CSV files into record-aligned chunks that tasks can read independently.

A newline inside a quoted field does not end a record, and a task starting mid-file cannot tell
whether it is inside quotes. Each byte range is therefore probed for both initial quote states.
Chaining the probe results (one small row per range) resolves the actual state. The file is read
twice, but its content is never shuffled.
"""

from __future__ import annotations

import io
import re
from codecs import BOM_UTF8
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sorthouse.session import ship_package
from sorthouse.sources.file_tree import open_folder

# Matches unquoted text, a literal quote in the middle of a field, or a complete quoted section.
_TOKEN_PATTERN = rb'[^"%b]++|(?<=[^,\n])"|"(?:[^"]++|"")*+"'
_BALANCED_QUOTES = re.compile(rb"(?:%b)*+" % (_TOKEN_PATTERN % b""))
_FIRST_RECORD = re.compile(rb"(?:%b)*+\n" % (_TOKEN_PATTERN % rb"\n"))

_PROBE_SCHEMA = (
    "file_path string, length bigint, offset bigint,"
    " start bigint, start_if_quoted bigint, ends_quoted boolean, ends_quoted_if_quoted boolean"
)
_NO_START = -1


def read_chunks(
    root_uri: str, files_df: DataFrame, chunk_bytes: int, num_partitions: int
) -> DataFrame:
    """Read files in chunks, given their ``file_path`` relative to ``root_uri`` and ``byte_count``.

    Each output row has the chunk's byte ``offset`` and its ``text``, prefixed with the file header.
    """
    ship_package(files_df.sparkSession)

    def probe_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            probes = [
                r | _probe_range(root_uri, r["file_path"], r["offset"], chunk_bytes)
                for r in rows
            ]
            yield pa.RecordBatch.from_pylist(probes)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [row | {"text": _read(root_uri, **row)}]
                )

    offsets_sql = f"explode(sequence(0, byte_count - 1, {chunk_bytes})) AS offset"
    ranges_df = files_df.selectExpr("file_path", "byte_count AS length", offsets_sql)
    repartitioned_df = ranges_df.repartition(num_partitions, "file_path", "offset")
    probes_df = repartitioned_df.mapInArrow(probe_ranges, _PROBE_SCHEMA)
    boundaries_df = _resolve_chunk_boundaries(probes_df).repartition(
        num_partitions, "file_path", "start"
    )
    chunks_df = boundaries_df.mapInArrow(
        read_ranges, "file_path string, start bigint, end bigint, text binary"
    )
    return chunks_df.selectExpr("file_path", "start AS offset", "string(text) AS text")


def _resolve_chunk_boundaries(probes_df: DataFrame) -> DataFrame:
    """Compute the ``start`` and ``end`` byte offsets of each chunk.

    If a range ends in the same quote state for both initial states, that state is known regardless
    of earlier ranges. Every other range either toggles or preserves the preceding state.
    """
    file_window = "OVER (PARTITION BY file_path ORDER BY offset)"
    is_state_known_sql = "ends_quoted = ends_quoted_if_quoted"
    known_state_window = "OVER (PARTITION BY file_path, settled ORDER BY offset)"
    resolved_start_sql = f"IF(lag(quoted_after) {file_window}, start_if_quoted, start)"
    return (
        probes_df.selectExpr(
            "*", f"count_if({is_state_known_sql}) {file_window} AS settled"
        )
        .selectExpr(
            "*", f"count_if(ends_quoted) {known_state_window} % 2 = 1 AS quoted_after"
        )
        .selectExpr("file_path", "length", "offset", f"{resolved_start_sql} AS start")
        .filter(f"start != {_NO_START}")
        .selectExpr(
            "file_path", "start", f"coalesce(lead(start) {file_window}, length) AS end"
        )
    )


def _open(root_uri: str, file_path: str) -> io.BufferedReader:
    """Open a file, skipping the UTF-8 byte order mark if present."""
    file = io.BufferedReader(open_folder(root_uri).open_input_file(file_path))
    if file.read(len(BOM_UTF8)) != BOM_UTF8:
        file.seek(0)
    return file


def _probe_range(
    root_uri: str, file_path: str, offset: int, size: int
) -> dict[str, int | bool]:
    """Return the first record offset and final quote state for both initial quote states.

    Only lines that begin within the byte range are considered.
    """
    with _open(root_uri, file_path) as file:
        if offset:
            file.seek(offset - 1)
            file.readline()
        start = file.tell()
        remaining = offset + size - start
        lines = file.read(remaining - 1) + file.readline() if remaining > 0 else b""
    quoted_lines = b'"' + lines
    record_match = _FIRST_RECORD.match(quoted_lines)
    return {
        "start": start,
        "start_if_quoted": (
            start + record_match.end() - 1 if record_match else _NO_START
        ),
        "ends_quoted": not _BALANCED_QUOTES.fullmatch(lines),
        "ends_quoted_if_quoted": not _BALANCED_QUOTES.fullmatch(quoted_lines),
    }


def _read(root_uri: str, file_path: str, start: int, end: int) -> bytes:
    with _open(root_uri, file_path) as file:
        header = b""
        for line in file:
            header += line
            if header.strip(b"\r\n") and _BALANCED_QUOTES.fullmatch(header):
                break
        start = file.seek(max(start, file.tell()))
        return header + file.read(max(end - start, 0))
