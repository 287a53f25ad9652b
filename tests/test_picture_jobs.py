"""Tests for the image jobs: directory ingestion, class indexing and upload validation."""

import hashlib
import json
from dataclasses import replace

import numpy as np
import pytest
from sorthouse.jobs import ingestion
from sorthouse.operators.pictures import InputFormat
from sorthouse.sources.picture_models import (
    export_image_model,
    load_image_model,
    read_exports,
)
from tests.picture_support import make_coloured_dataset, write_file_tree
from tests.support import collect_rows_by_key, column, collect_rows, table

FILES = make_coloured_dataset()
CLASSES = ["Absent", "Leek", "Red Bean", "plum"]
SMALL_INPUT_FORMAT = InputFormat(16)
CORRUPT_FILES = {"train/Absent/empty.png", "train/Leek/cut off.png"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("pictures")


@pytest.fixture(scope="module")
def root(folder):
    return write_file_tree(folder / "données 1+1", FILES)


def test_import_file_tree_preserves_paths_and_bytes(spark, root, tmp_path):
    imported = collect_rows_by_key(
        ingestion.import_file_tree(spark, root, str(tmp_path / "files")), "file_path"
    )
    assert {path: tuple(row.values())[1:] for path, row in imported.items()} == {
        path: (
            path.rpartition("/")[0],
            len(content),
            hashlib.sha256(content).hexdigest(),
            content,
        )
        for path, content in FILES.items()
        if content
    }


def test_label_indices_are_derived_from_train_directories(spark, root, tmp_path):
    accepted_df, rejected_df = ingestion.index_image_folder(spark, root, str(tmp_path))
    label_indices = {
        (row["class_name"], row["label_index"]) for row in collect_rows(accepted_df)
    }
    assert label_indices == {
        ("Leek", 1),
        ("Red Bean", 2),
        ("plum", 3),
        ("Stranger", None),
    }
    assert set(collect_rows_by_key(rejected_df, "file_path")) == CORRUPT_FILES
    ignored = {"train/Leek/notes.txt", "train/loose.png"}
    assert (
        set(collect_rows_by_key(accepted_df, "file_path"))
        == set(FILES) - CORRUPT_FILES - ignored
    )


def test_upload_validation_reports_first_failed_check(spark, tmp_path):
    valid_png = FILES["train/loose.png"]
    uploads = [
        (None, None),
        ("", valid_png),
        (None, b""),
        ("a", b""),
        ("a.png", valid_png[:-1]),
        (" ", valid_png),
    ]
    rows = [(index, None, None, *upload) for index, upload in enumerate(uploads)]
    result = ingestion.validate_uploads(
        table(spark, "image_uploads", rows * 2), str(tmp_path)
    )
    reasons = ["no_file", "no_filename", "no_filename", "empty_file", "undecodable"]
    assert column(result.rejected, "outcome", "upload_id") == reasons
    assert column(result.all_rows(), "width", "upload_id") == [None] * 5 + [5]
    assert column(result.accepted, "file_bytes", "upload_id") == [valid_png]
