"""Test that CSV export parsing matches Python's csv module."""

import csv
import io

import numpy as np
import pytest

from sorthouse.jobs.ingestion import import_csv_exports
from sorthouse.plans.exploration import check_csv_roles
from sorthouse.sources import csv_exports
from sorthouse.sources.tables import load_table
from tests.support import collect_rows_by_key, collect_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Synthetic exports, intentionally malformed.
EDGE_CASE_FILES = {
    "a b+c%20.csv": f'{BOM}"ID",Age,Segmentation\r\n\r\n1," 4\r\n\r\n2 ",A\n2,NA,"N/A"\r\nx,7',
    "nested/long.csv": '\n\nSegmentation,ID,Profession\nA,1,"a, ""b"""\nB,2,x,\nC,3,"",y\n ,,\n',
    "lower.csv": 'ID,age,Notes,Gender\n1,30,"""",\tMale \n1,30,"""",\tMale \n',
    "_b.csv": "ID\n7\n",
    "_old/.c.csv": "ID\n8\n",
    "header only.csv": "ID,Age\n",
    "empty.csv": "",
    "huge cell.csv": 'ID,Profession\n1,"' + 'x""\n,' * 20_000 + '"\n',
}


def parse_reference_csv(text):
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix(BOM), newline=""))
        if row
    ]
    return (rows[0], rows[1:]) if rows else ([], [])


def build_expected_rows(file_path, text):
    header, records = parse_reference_csv(text)
    for cells in records:
        non_null_cells = {
            key: c
            for key, c in zip(header, cells)
            if c not in csv_exports.MISSING_CELLS
        }
        row = {
            key.lower(): non_null_cells.get(key) for key in csv_exports.EXPORT_SCHEMA
        }
        row["id"] = int(row["id"]) if (row["id"] or "").isdigit() else None
        yield {"file_path": file_path, "is_malformed": len(cells) > len(header), **row}


def write_files(directory, files):
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def generate_random_csv_files(count):
    """Generate CSV fuzz inputs with random delimiters, newlines, and stray or unclosed quotes."""
    rng = np.random.default_rng(0)
    tokens = ["a", "b", ",", ",", '"', '"', "\n", "\r\n"]
    bodies = ("".join(rng.choice(tokens, 150)) for _ in range(count))
    return {
        f"noise {index}.csv": f"Age,Var_1\n{body}" for index, body in enumerate(bodies)
    }


@pytest.mark.parametrize("chunk_bytes", [2**20, 1000, 37, 5])
def test_records_match_reference_parser(spark, small_data, tmp_path, chunk_bytes):
    exports = collect_rows(load_table(spark, small_data, "customer_exports"))
    files = (
        EDGE_CASE_FILES
        | generate_random_csv_files(30)
        | {row["file_name"]: row["csv_text"] for row in exports}
    )
    records_df = csv_exports.read_records(
        spark, write_files(tmp_path / "é x", files), chunk_bytes
    )
    parsed_df = csv_exports.parse_records(records_df.filter("record IS NOT NULL"))
    sorted_df = parsed_df.orderBy("file_path", "record_index").drop(
        "header", "record", "record_index"
    )
    expected = [
        row
        for name, text in sorted(files.items())
        for row in build_expected_rows(name, text)
    ]
    assert collect_rows(sorted_df) == expected


def test_records_with_extra_fields_are_quarantined_with_raw_text(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", EDGE_CASE_FILES)
    accepted_df, rejected_df = import_csv_exports(
        spark, input_dir, str(tmp_path / "out")
    )
    assert accepted_df.count() == 10
    assert {row["record"] for row in collect_rows(rejected_df)} == {
        "B,2,x,",
        'C,3,"",y',
    }


def test_reads_single_file_and_raises_on_missing_path(spark, tmp_path):
    write_files(tmp_path, EDGE_CASE_FILES)
    assert csv_exports.read_records(spark, str(tmp_path / "lower.csv")).count() == 2
    with pytest.raises(FileNotFoundError):
        csv_exports.read_records(spark, str(tmp_path / "absent"))


def test_role_check_report_matches_reference_parser(spark, small_data, tmp_path):
    exports_df = load_table(spark, small_data, "customer_exports")
    edge_case_rows = [
        (-1 - index, *file) for index, file in enumerate(EDGE_CASE_FILES.items())
    ]
    exports_df = exports_df.union(
        spark.createDataFrame(edge_case_rows, exports_df.schema)
    )
    exports_df.write.parquet(str(tmp_path / "customer_exports.parquet"))
    report = collect_rows_by_key(check_csv_roles(spark, str(tmp_path)), "file_id")
    fields = set(csv_exports.EXPORT_SCHEMA) - {"ID", "Segmentation"}
    for export in collect_rows(exports_df):
        header, _ = parse_reference_csv(export["csv_text"])
        rows = list(build_expected_rows("", export["csv_text"]))
        assert report[export["file_id"]] == {
            "file_id": export["file_id"],
            "has_target": "Segmentation" in header,
            "missing_fields": sorted(fields - set(header)),
            "ignored_columns": sorted(set(header) - fields - {"Segmentation"}),
            "record_count": len(rows),
            "malformed_count": sum(row["is_malformed"] for row in rows),
            "labelled_count": sum(
                bool(r["segmentation"]) for r in rows if not r["is_malformed"]
            ),
        }
