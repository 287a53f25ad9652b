"""Tests that compare the image queries with Spark's decoder plus reference implementations."""

import numpy as np
import pytest

from sorthouse.operators import pictures as steps
from sorthouse.plans import picture_models, streams
from sorthouse.sources.tables import load_table
from tests import picture_support as plain
from tests.support import collect_rows_by_key, collect_rows


def load_decoded_images(spark, data_dir, tmp_dir, table_name):
    rows = collect_rows(load_table(spark, data_dir, table_name))
    valid_rows = [
        row for row in rows if row["file_bytes"] and row.get("file_name", "named")
    ]
    decoded = plain.decode_with_spark(
        spark, [row["file_bytes"] for row in valid_rows], tmp_dir
    )
    keys = [next(iter(row.values())) for row in valid_rows]
    return {key: pixels for key, pixels in zip(keys, decoded) if pixels is not None}


@pytest.fixture(scope="module")
def files(spark, small_data, tmp_path_factory):
    return load_decoded_images(
        spark, small_data, tmp_path_factory.mktemp("files"), "image_files"
    )


@pytest.fixture(scope="module")
def uploads(spark, small_data, tmp_path_factory):
    return load_decoded_images(
        spark, small_data, tmp_path_factory.mktemp("uploads"), "image_uploads"
    )


@pytest.fixture(scope="module")
def photos(spark, medium_data, tmp_path_factory):
    return load_decoded_images(
        spark, medium_data, tmp_path_factory.mktemp("photos"), "camera_photos"
    )


@pytest.fixture(scope="module")
def model(spark, small_data):
    return picture_models.load_current_model(spark, small_data)


def predict_ranked_probabilities(model, model_input):
    pooled = plain.feature_map(model_input, model.network).mean(axis=(0, 1))
    exp_logits = np.exp(model.head.weights @ pooled + model.head.intercepts)
    return {
        model.class_names[i]: exp_logits[i] / exp_logits.sum()
        for i in np.argsort(-exp_logits)
    }


def assert_summary_matches(row, expected, tolerance):
    diagonal = np.concatenate([expected[i, i] for i in range(224)])
    assert row["channel_means"] == pytest.approx(
        expected.mean(axis=(0, 1)), abs=tolerance
    )
    assert row["diagonal"] == pytest.approx(diagonal, abs=tolerance)


def test_augmentation_samples_are_uniform_and_independent(spark):
    df = spark.range(20_000).selectExpr(
        "'file ' || id DIV 10 AS file_path", "id % 10 AS epoch"
    )
    samples = steps.sample_augmentations(df, ["file_path", "epoch"]).toPandas()
    values = samples[list(steps.AUGMENTATIONS)].astype(float)
    assert values["flipped"].mean() == pytest.approx(0.5, abs=0.02)
    assert values["angle"].quantile([0, 0.25, 1]).tolist() == pytest.approx(
        [-18, -9, 18], abs=0.5
    )
    assert values["zoom"].quantile([0, 0.5, 1]).tolist() == pytest.approx(
        [0.9, 1, 1.1], abs=0.01
    )
    values["previous angle"] = values["angle"].shift()
    assert np.abs(values.corr() - np.eye(5)).max(axis=None) < 0.03


def test_feature_maps_and_pooled_features_match_reference(
    spark, small_data, files, model
):
    maps = collect_rows_by_key(
        picture_models.extract_feature_maps(spark, small_data), "file_path"
    )
    pooled = collect_rows_by_key(
        picture_models.pooled_image_features(spark, small_data), "file_path"
    )
    assert maps.keys() == pooled.keys() == files.keys()
    for path, pixels in files.items():
        expected = plain.feature_map(plain.resized(pixels), model.network)
        assert tuple(maps[path].values())[1:4] == expected.shape
        assert np.allclose(
            maps[path]["feature_map"], expected.ravel(), rtol=2e-4, atol=1e-7
        )
        assert pooled[path]["features"] == pytest.approx(
            expected.mean(axis=(0, 1)), rel=1e-4
        )


def test_batch_and_streaming_upload_predictions_match(
    spark, small_data, uploads, model
):
    batch_rows = collect_rows_by_key(
        picture_models.answer_image_uploads(spark, small_data), "upload_id"
    )
    stream_rows = collect_rows_by_key(
        streams.score_image_stream(spark, small_data), "upload_id", "place"
    )
    assert {key for key, row in batch_rows.items() if row["classes"]} == uploads.keys()
    assert len(stream_rows) == 3 * len(uploads)
    for key, pixels in uploads.items():
        classes, probs = map(
            list,
            zip(*predict_ranked_probabilities(model, plain.resized(pixels)).items()),
        )
        assert batch_rows[key]["classes"] == classes[:3]
        assert batch_rows[key]["probabilities"] == pytest.approx(probs[:3], rel=1e-4)
        assert [stream_rows[key, rank]["class_name"] for rank in (1, 2, 3)] == classes[
            :3
        ]


def test_camera_photo_scores_match_reference(spark, medium_data, photos, model):
    scored = collect_rows_by_key(
        picture_models.score_camera_photos(spark, medium_data), "photo_id"
    )
    assert {key for key, row in scored.items() if row["decoded"]} == photos.keys()
    for key, pixels in photos.items():
        expected = list(
            map(
                predict_ranked_probabilities(model, plain.resized(pixels)).get,
                scored[key]["classes"],
            )
        )
        assert scored[key]["probabilities"] == pytest.approx(expected, abs=0.02)


def test_evaluation_metrics_and_preprocessing_skew_match_reference(
    spark, small_data, files, model
):
    test_images = {
        p: v
        for p, v in files.items()
        if p.startswith("test/") and p.lower().endswith("g")
    }
    y_true = np.array([path.split("/")[1] for path in test_images])

    def predict_labels(resize_filter, divisor):
        resize = plain.resized if resize_filter == "bilinear" else plain.resized_bicubic
        return np.array(
            [
                next(iter(predict_ranked_probabilities(model, resize(v) / divisor)))
                for v in test_images.values()
            ]
        )

    baseline_pred = predict_labels("bilinear", 1)
    skew_df = picture_models.serving_preprocess_gap(spark, small_data)
    for variant, row in collect_rows_by_key(
        skew_df, "resize_filter", "pixel_divisor"
    ).items():
        variant_pred = predict_labels(*variant)
        assert row["image_count"] == len(test_images)
        assert row["accuracy"] == (variant_pred == y_true).mean()
        assert row["agreement"] == (variant_pred == baseline_pred).mean()

    metrics_df = picture_models.evaluate_image_model(spark, small_data).where(
        "split_name = 'test'"
    )
    counts = {
        name: tuple(row.values())[2:5]
        for name, row in collect_rows_by_key(metrics_df, "class_name").items()
    }
    assert counts == {
        name: (
            sum(y_true == name),
            sum(baseline_pred == name),
            sum((y_true == name) & (baseline_pred != name)),
        )
        for name in {*y_true, *baseline_pred}
    }
    rankings = (
        predict_ranked_probabilities(model, plain.resized(pixels))
        for pixels in test_images.values()
    )
    true_class_probs = [ranking.get(name, 0) for name, ranking in zip(y_true, rankings)]
    losses = -np.log(np.clip(true_class_probs, 1e-7, 1 - 1e-7))
    for name, row in collect_rows_by_key(metrics_df, "class_name").items():
        support, predicted_count, false_negatives = counts[name]
        true_positives = support - false_negatives
        assert row["precision"] == true_positives / max(predicted_count, 1)
        assert row["recall"] == true_positives / max(support, 1)
        assert row["f1"] == 2 * true_positives / (support + predicted_count)
        expected_loss = (
            pytest.approx(losses[y_true == name].mean(), 1e-3, 1e-5)
            if support
            else None
        )
        assert row["log_loss"] == expected_loss


def test_baseline_and_augmented_runs_reach_high_validation_accuracy(spark, medium_data):
    curve_df = picture_models.learning_curve(spark, medium_data)
    metrics = collect_rows_by_key(curve_df, "run_name", "epoch", "split_name")
    assert len(metrics) == 40
    train_count = metrics["baseline", 1, "train"]["image_count"]
    for run in ("baseline", "augmented"):
        assert metrics[run, 10, "validation"]["accuracy"] > 0.8
        assert metrics[run, 3, "train"]["image_count"] == train_count
