"""Batch inference and evaluation for exported image classifiers."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.imaging.geometry import RESIZE_FILTERS
from sorthouse.imaging.networks import Network
from sorthouse.learning.picture_model import ImageModel
from sorthouse.operators import metrics, pictures, ranking
from sorthouse.operators.picture_dataset import dataset_files, grade_by_folder
from sorthouse.operators.requests import OK
from sorthouse.operators.sizing import spread
from sorthouse.operators.splits import TEST, VALIDATION
from sorthouse.sources.batch_table import ValidatedTables
from sorthouse.sources.file_tree import FileTree
from sorthouse.sources.scratch import scratch_tables
from sorthouse.sources.tables import ValidatedRows, write_validated, write_table

PIXEL_DIVISORS = (1, 255)


def score_folder(
    spark: SparkSession, root: str, model: ImageModel, output: str, k: int = 3
) -> ValidatedRows:
    """Write the top ``k`` classes for each file under ``root``, rejecting undecodable files."""
    ranking.check_top_k(k)
    classified_df = model.classify(FileTree.walk(spark, root).read())
    ranked_df = ranking.top_classes(classified_df.drop("width", "height"), k)
    return write_validated(ranked_df, output, F.isnotnull("place"))


def score_photos(
    photos: DataFrame, model: ImageModel, output: str, k: int = 3
) -> DataFrame:
    """Write one row per photo with its top ``k`` classes; ``decoded`` is false if undecodable."""
    classified_df = model.classify(spread(photos)).withColumn(
        "decoded", pictures.is_decoded()
    )
    return write_table(
        ranking.build_top_k_responses(classified_df, k).drop("response"), output
    )


def score_uploads(
    uploads: DataFrame, model: ImageModel, output: str, k: int = 3
) -> ValidatedRows:
    """Write a top-k JSON ``response`` for valid uploads and a rejection reason for invalid ones.

    If preprocessing or inference fails, the upload is rejected with the message in ``error``.
    """
    # Deduplicate after scoring to avoid shuffling the image bytes.
    classified_df = model.classify_uploads(spread(uploads, "upload_id"))
    responses = ranking.build_top_k_responses(classified_df, k).dropDuplicates(
        ["upload_id"]
    )
    return write_validated(responses, output, F.col("outcome") == OK)


def evaluate_model(files: DataFrame, model: ImageModel, output: str) -> DataFrame:
    """Write evaluated validation and test predictions; return metrics per split and class."""
    held_out_df = spread(dataset_files(files, VALIDATION, TEST), "file_path")
    evaluated_df = grade_by_folder(model.classify(held_out_df))
    accepted_df = write_validated(evaluated_df, output, pictures.has_output()).accepted
    return metrics.class_scores(accepted_df, ["split_name"])


def embed_images(
    files: DataFrame,
    network: Network,
    output: str,
    input_format: pictures.InputFormat = pictures.InputFormat(),
) -> ValidatedRows:
    """Extract and write each image's pooled ``features`` using a pretrained backbone."""
    output_spec = pictures.pooled_features(network)
    features_df = pictures.map_images(spread(files), input_format.steps(), output_spec)
    return write_validated(features_df, output, pictures.has_output())


def update_pooled_features(
    files: DataFrame, model: ImageModel, table_path: str
) -> DataFrame:
    """Append features for files new to this model version and return the version's feature rows.

    Files with a ``problem`` are also recorded, so later runs do not retry them.
    """
    tables = ValidatedTables(files.sparkSession, table_path)
    version = F.lit(model.model_version).cast("bigint")
    matches_version = F.col("model_version") == version
    batches = [files]
    if tables.accepted.next_batch_id():
        batches = _iter_new_file_batches(
            files, tables.read_all().filter(matches_version)
        )
    output_spec = pictures.pooled_features(model.network)
    for batch_df in batches:
        features_df = pictures.map_images(
            spread(batch_df, "file_path"), model.input_steps(), output_spec
        )
        output_df = features_df.select(
            "file_path", version.alias("model_version"), "features", "problem"
        )
        tables.write_batch(
            output_df, pictures.has_output(), tables.accepted.next_batch_id()
        )
    return tables.accepted.read().filter(matches_version).drop("problem")


def _iter_new_file_batches(
    files: DataFrame, processed_df: DataFrame
) -> Iterator[DataFrame]:
    """Yield unprocessed files in batches whose paths can be broadcast to avoid shuffling images."""
    spark = files.sparkSession
    with scratch_tables(spark) as materialize:
        new_paths = materialize(
            files.select("file_path").join(processed_df, "file_path", "left_anti")
        )
        num_batches = math.ceil(new_paths.count() / limits.BROADCAST_KEYS.value(spark))
        for batch_index in range(num_batches):
            paths = new_paths.filter(
                F.pmod(F.xxhash64("file_path"), num_batches) == batch_index
            )
            yield files.join(F.broadcast(paths), "file_path", "left_semi")


def compare_preprocessing(files: DataFrame, model: ImageModel) -> DataFrame:
    """Return each resize/scale variant's test accuracy and agreement with the model's default."""
    variants = [
        (name, divisor) for name in RESIZE_FILTERS for divisor in PIXEL_DIVISORS
    ]
    baseline_index = variants.index(
        (model.input_format.resize_filter, model.input_format.pixel_divisor)
    )
    stack_args = ", ".join(
        f"{i}, '{name}', {divisor}" for i, (name, divisor) in enumerate(variants)
    )
    variants_df = pictures.decode_images(
        spread(dataset_files(files, TEST), "file_path")
    ).selectExpr(
        "*",
        f"stack({len(variants)}, {stack_args}) AS (way, resize_filter, pixel_divisor)",
    )
    steps = [
        pictures.resize(model.input_format.image_size, F.col("resize_filter")),
        pictures.divide(F.col("pixel_divisor")),
    ]
    scored_df = pictures.map_images(variants_df, steps, model.probabilities())
    predictions_by_file = (
        grade_by_folder(model.with_class_names(pictures.filter_decodable(scored_df)))
        .groupBy("file_path", "label")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(way, prediction))).prediction AS by_way"
            )
        )
    )
    metrics_sql = ", ".join(
        f"""struct('{name}' AS resize_filter, {divisor} AS pixel_divisor, count(*) AS image_count,
            avg(int(by_way[{i}] = label)) AS accuracy,
            avg(int(by_way[{i}] = by_way[{baseline_index}])) AS agreement)"""
        for i, (name, divisor) in enumerate(variants)
    )
    return predictions_by_file.selectExpr(f"array({metrics_sql}) AS results").select(
        F.inline("results")
    )
