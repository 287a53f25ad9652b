"""Inference and transfer learning with classifiers from ``image_models`` or ONNX files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse.jobs import picture_scoring
from sorthouse.jobs.picture_training import (
    EPOCHS,
    PictureFeatures,
    store_picture_features,
)
from sorthouse.learning.picture_model import ImageModel
from sorthouse.operators import pictures
from sorthouse.operators.labels import class_sizes
from sorthouse.operators.picture_dataset import is_dataset_file, train_classes
from sorthouse.operators.splits import TRAIN, VALIDATION
from sorthouse.plans.pictures import picture_files
from sorthouse.session import scratch_path
from sorthouse.sources.picture_models import as_exports, load_image_model
from sorthouse.sources.tables import load_table, create_small_dataframe


def load_current_model(spark: SparkSession, data_dir: str) -> ImageModel:
    return load_image_model(load_table(spark, data_dir, "image_models"))


def load_pretrained_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_exports(
        load_table(spark, data_dir, "pretrained_networks"), "network_version"
    )


def pretrained_network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled features for all files and photos with the latest pretrained ONNX network."""
    model = load_image_model(load_pretrained_networks(spark, data_dir))
    files, photos = (
        load_table(spark, data_dir, table_name).selectExpr(
            f"'{table_name}' AS source_table",
            f"string({key_col}) AS picture_key",
            "file_bytes",
        )
        for table_name, key_col in [
            ("image_files", "file_path"),
            ("camera_photos", "photo_id"),
        ]
    )
    images = files.union(photos)
    output_path = scratch_path(spark, "network-features")
    embedded = picture_scoring.embed_images(
        images, model.network, output_path, model.input_format
    )
    return embedded.accepted.drop("problem", "error")


def extract_feature_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the frozen network's feature map for each image."""
    model = load_current_model(spark, data_dir)
    output = pictures.feature_maps(model.network)
    mapped = pictures.map_images(
        picture_files(spark, data_dir), model.input_steps(), output
    )
    return pictures.filter_decodable(mapped).drop("width", "height")


def pooled_image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store image feature vectors incrementally: the train split, then the remaining files."""
    files = load_table(spark, data_dir, "image_files")
    model = load_current_model(spark, data_dir)
    output_path = scratch_path(spark, "pooled-features")
    train_files = files.filter(F.col("file_path").startswith(f"{TRAIN}/"))
    picture_scoring.update_pooled_features(train_files, model, output_path)
    return picture_scoring.update_pooled_features(files, model, output_path)


def evaluate_image_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class counts, precision, recall, F1 and loss on validation and test splits."""
    scores = picture_scoring.evaluate_model(
        load_table(spark, data_dir, "image_files"),
        load_current_model(spark, data_dir),
        scratch_path(spark, "evaluation"),
    )
    return scores.withColumnsRenamed({"label": "class_name", "support": "image_count"})


def _score_photos(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    scored = picture_scoring.score_photos(
        load_table(spark, data_dir, table_name),
        load_current_model(spark, data_dir),
        scratch_path(spark, "scored-photos"),
    )
    return scored.select("photo_id", "decoded", "top_class", "classes", "probabilities")


def score_camera_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three classes for each full-resolution photo."""
    return _score_photos(spark, data_dir, "camera_photos")


def score_field_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three classes for each field photo (large, noisy JPEG files)."""
    return _score_photos(spark, data_dir, "field_photos")


def answer_image_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per upload, with its top three classes or its rejection reason."""
    result = picture_scoring.score_uploads(
        load_table(spark, data_dir, "image_uploads"),
        load_current_model(spark, data_dir),
        scratch_path(spark, "upload-responses"),
    )
    return result.all_rows().select(
        "upload_id",
        "outcome",
        "top_class",
        "top_probability",
        "classes",
        "probabilities",
    )


def answer_uploads_with_model_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per upload from the latest supplied ONNX classifier, even on failure."""
    exports = as_exports(
        load_table(spark, data_dir, "served_classifiers"), "classifier_version"
    )
    result = picture_scoring.score_uploads(
        load_table(spark, data_dir, "image_uploads"),
        load_image_model(exports),
        scratch_path(spark, "upload-responses"),
    )
    responses = result.all_rows()
    return responses.select(
        "upload_id", "outcome", "top_class", "classes", "probabilities"
    )


def serving_preprocess_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the test accuracy lost to training-serving skew in image resizing or scaling."""
    files = load_table(spark, data_dir, "image_files")
    return picture_scoring.compare_preprocessing(
        files, load_current_model(spark, data_dir)
    )


def _materialize_features(
    spark: SparkSession, data_dir: str, splits: list[str], augmented_epochs: int
) -> PictureFeatures:
    files = load_table(spark, data_dir, "image_files")
    return store_picture_features(
        files.filter(is_dataset_file(*splits)),
        list(train_classes(files)),
        load_current_model(spark, data_dir).network,
        scratch_path(spark, "picture-features"),
        augmented_epochs=augmented_epochs,
    )


def fit_softmax_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a softmax head for the training classes on pooled features and return its weights."""
    features = _materialize_features(spark, data_dir, [TRAIN], augmented_epochs=0)
    head = features.fit_head(augment=False)[-1]
    class_counts = class_sizes(features.rows, "class_name")
    rows = [
        (
            index,
            name,
            class_counts.get(name, 0),
            head.weights[index],
            head.intercepts[index],
        )
        for index, name in enumerate(features.classes)
    ]
    schema = "label_index int, class_name string, image_count bigint, weights array<double>, bias double"
    return create_small_dataframe(spark, rows, schema)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and validation accuracy per epoch, with and without augmentation."""
    features = _materialize_features(spark, data_dir, [TRAIN, VALIDATION], EPOCHS)

    def compute_curve(run_name: str, augment: bool) -> DataFrame:
        history = features.history(features.fit_head(augment=augment), augment=augment)
        return history.select(F.lit(run_name).alias("run_name"), "*")

    return compute_curve("baseline", augment=False).union(
        compute_curve("augmented", augment=True)
    )
