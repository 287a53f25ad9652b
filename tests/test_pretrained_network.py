"""Tests for using a pretrained ONNX network in place of the frozen backbone."""

import json
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.cli import main
from sorthouse.imaging import networks
from sorthouse.jobs.picture_scoring import score_uploads, embed_images
from sorthouse.learning.models import LinearModel
from sorthouse.learning.picture_model import ImageModel
from sorthouse.operators import pictures
from sorthouse.operators.pictures import InputFormat
from sorthouse.plans.picture_models import (
    answer_uploads_with_model_file,
    pretrained_network_features,
)
from sorthouse.sources import picture_models
from sorthouse.sources.tables import load_table
from tests import picture_support as plain
from tests.picture_support import make_coloured_dataset, encode_png, write_file_tree
from tests.support import collect_rows_by_key, column, collect_rows, table

onnxruntime = pytest.importorskip("onnxruntime")


def field(field_number: int, *content: bytes | int) -> bytes:
    """Encode an integer or concatenated bytes as a protobuf field (single-byte varints only)."""
    if isinstance(content[0], int):
        return bytes([field_number << 3, content[0]])
    return bytes([field_number << 3 | 2, sum(map(len, content))]) + b"".join(content)


@pytest.fixture
def mean_colour_network(tmp_path):
    """Write a single-layer ONNX model that averages each channel and return its path."""
    shape = field(2, *(field(1, field(1, size)) for size in (1, 3, 8, 8)))
    node = field(1, field(1, b"x"), field(2, b"y"), field(4, b"GlobalAveragePool"))
    input_info = field(11, field(1, b"x"), field(2, field(1, field(1, 1), shape)))
    output_info = field(12, field(1, b"y"), field(2, field(1, field(1, 1))))
    path = tmp_path / "network.onnx"
    path.write_bytes(
        field(1, 8) + field(7, node, input_info, output_info) + field(8, field(2, 13))
    )
    return str(path)


@pytest.fixture
def files(spark):
    png = encode_png(np.full((5, 4, 3), [255, 51, 0]))
    return table(spark, "image_files", [("orange", png), ("text", b"not a picture")])


def test_embed_images_applies_pixel_divisor(
    spark, files, mean_colour_network, tmp_path
):
    network = picture_models.load_onnx_network(spark, mean_colour_network)
    input_format = InputFormat(8, pixel_divisor=255)
    accepted_df, rejected_df = embed_images(
        files, network, str(tmp_path / "out"), input_format
    )
    assert collect_rows_by_key(accepted_df, "file_path")["orange"][
        "features"
    ] == pytest.approx([1, 0.2, 0])
    assert list(collect_rows_by_key(rejected_df, "file_path")) == ["text"]


def test_exported_model_includes_network(spark, files, mean_colour_network, tmp_path):
    network = picture_models.load_onnx_network(spark, mean_colour_network)
    head = LinearModel(np.zeros(3), np.eye(3))
    export_dir = str(tmp_path / "models")
    original_model = ImageModel(0, [], network, head, InputFormat(8))
    picture_models.export_image_model(spark, original_model, export_dir)
    loaded_model = picture_models.load_image_model(
        picture_models.read_exports(spark, export_dir)
    )
    actual = column(loaded_model.classify(files), "probabilities", "file_path")
    assert actual == [pytest.approx([1, 0, 0]), None]


def test_rejects_network_over_size_limit(spark, mean_colour_network, set_limit):
    set_limit(limits.NETWORK_BYTES, 10)
    with pytest.raises(ValueError, match="more than 10 bytes"):
        picture_models.load_onnx_network(spark, mean_colour_network)


def test_batched_inference_isolates_per_image_failures(spark):
    def report_batch_size(batch):
        if any(image[0, 0, 0] == 40 for image in batch):
            raise ValueError("too dull")
        return [(len(batch),)] * len(batch)

    rows = [(i, None, encode_png(np.full((1, 1, 3), i))) for i in range(70)]
    step = pictures.resize(
        1, F.when(F.col("photo_id") == 69, "unknown").otherwise("bilinear")
    )
    output = pictures.OutputSpec(
        "batch_size int", report_batch_size, pictures.INFERENCE_BATCH_SIZE
    )
    result_df = pictures.map_images(table(spark, "camera_photos", rows), [step], output)
    batch_sizes = column(result_df, "batch_size", "photo_id")
    assert batch_sizes == [32] * 32 + [1] * 8 + [None] + [1] * 23 + [5] * 5 + [None]
    errors = column(
        result_df.filter("problem = 'prediction_failed'"), "error", "photo_id"
    )
    assert errors[0] == "ValueError: too dull" and "resize filter" in errors[1]


def test_dynamic_batch_network_splits_large_images_into_small_batches(monkeypatch):
    io_specs = [SimpleNamespace(name="x", shape=["batch", 224, 224, 3])]
    batch_sizes = []
    fake_session = SimpleNamespace(
        get_inputs=lambda: io_specs,
        get_outputs=lambda: io_specs,
        run=lambda output_names, inputs: batch_sizes.append(len(inputs["x"]))
        or [inputs["x"]],
    )
    monkeypatch.setattr(networks, "_onnx_session", lambda content: fake_session)
    batch = np.random.default_rng(0).random((7, 3, 224, 224), np.float32)
    feature_maps = networks.OnnxNetwork(b"").feature_maps(list(batch))
    assert np.array_equal(feature_maps, batch.transpose(0, 2, 3, 1))
    assert batch_sizes == [3, 3, 1]


def newest(data_dir, table_name):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return max(rows, key=lambda row: next(iter(row.values())))


def run_reference_inference(model_row, pixels):
    """Return the model's output for one image by calling ONNX Runtime directly."""
    resize = (
        plain.resized
        if model_row["resize_filter"] == "bilinear"
        else plain.resized_bicubic
    )
    inputs = {
        model_row["input_name"]: np.float32(
            [resize(pixels) / model_row["pixel_divisor"]]
        )
    }
    session = onnxruntime.InferenceSession(model_row["model_bytes"])
    return session.run([model_row["output_name"]], inputs)[0][0]


def test_feature_extraction_uses_latest_pretrained_network(spark, small_data, tmp_path):
    actual = collect_rows_by_key(
        pretrained_network_features(spark, small_data), "picture_key"
    )
    rows = collect_rows(load_table(spark, small_data, "image_files"))
    decoded = plain.decode_with_spark(
        spark, [row["file_bytes"] for row in rows], tmp_path
    )
    for row, pixels in zip(rows, decoded):
        assert (row["file_path"] in actual) == (pixels is not None)
        if pixels is not None:
            expected = run_reference_inference(
                newest(small_data, "pretrained_networks"), pixels
            ).mean((0, 1))
            assert actual[row["file_path"]]["features"] == pytest.approx(
                expected, 1e-3, 1e-4
            )


def test_upload_scoring_uses_latest_served_classifier(spark, medium_data, tmp_path):
    results = collect_rows_by_key(
        answer_uploads_with_model_file(spark, medium_data), "upload_id"
    )
    uploads_df = load_table(spark, medium_data, "image_uploads")
    rows = collect_rows(uploads_df.filter("file_name != '' AND length(file_bytes) > 0"))
    decoded = plain.decode_with_spark(
        spark, [row["file_bytes"] for row in rows], tmp_path
    )
    classifier = newest(medium_data, "served_classifiers")
    for row, pixels in zip(rows, decoded):
        result = results[row["upload_id"]]
        if pixels is None:
            assert result["outcome"] == "undecodable"
        elif result["outcome"] == "prediction_failed":
            with pytest.raises(Exception, match="ONNXRuntimeError"):
                run_reference_inference(classifier, pixels)
        else:
            top_probs = sorted(
                run_reference_inference(classifier, pixels), reverse=True
            )[:3]
            assert result["probabilities"] == pytest.approx(top_probs, 0.01, 1e-6)


def test_inference_failure_on_grey_image_rejects_only_that_upload(
    spark, small_data, tmp_path
):
    classifiers_df = load_table(spark, small_data, "served_classifiers")
    exports = picture_models.as_exports(classifiers_df, "classifier_version")
    contents = [
        encode_png(np.full((4, 4, 3), colour)) for colour in ([9, 9, 9], [200, 30, 0])
    ]
    rows = [
        (upload_id, None, None, "a.png", contents[upload_id > 0])
        for upload_id in range(9)
    ]
    uploads_df = table(spark, "image_uploads", rows)
    model = picture_models.load_image_model(exports)
    accepted_df, rejected_df = score_uploads(uploads_df, model, str(tmp_path))
    (failed,) = collect_rows(rejected_df)
    assert (failed["upload_id"], failed["outcome"]) == (
        0,
        "prediction_failed",
    ) and failed["error"]
    top_classes = [
        json.loads(row["response"])["top_prediction"]["class"]
        for row in collect_rows(accepted_df)
    ]
    assert len(top_classes) == 8 and set(top_classes) <= set(model.class_names)


def test_training_uses_and_exports_network_input_format(spark, small_data, tmp_path):
    dataset = make_coloured_dataset()
    network_row = newest(small_data, "pretrained_networks")
    (tmp_path / "network.onnx").write_bytes(network_row["model_bytes"])
    root = write_file_tree(tmp_path / "pictures", dataset)
    paths = [str(tmp_path / name) for name in ("network.onnx", "models", "run")]
    options = ["--resize-filter", "bicubic", "--pixel-divisor", "255", "--epochs", "3"]
    main(["train-pictures", root, *paths, *options], spark)

    metrics = collect_rows_by_key(
        spark.read.parquet(str(tmp_path / "run/metrics")), "split_name"
    )
    assert metrics["validation"]["accuracy"] == 1
    model = picture_models.load_image_model(
        picture_models.read_exports(spark, paths[1])
    )
    assert model.input_format == InputFormat(224, "bicubic", 255)
    serving_rows = collect_rows_by_key(
        model.classify(table(spark, "image_files", list(dataset.items()))), "file_path"
    )
    for row in collect_rows(spark.read.parquet(str(tmp_path / "run/predictions"))):
        assert row["probabilities"] == pytest.approx(
            serving_rows[row["file_path"]]["probabilities"]
        )
