"""Metrics and readable predictions from the raw classifier outputs in ``eval_outputs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse.functions.probabilities import class_name, is_valid
from sorthouse.operators import metrics, ranking
from sorthouse.operators.splits import TEST, filter_splits
from sorthouse.sources.class_names import attach_class_names
from sorthouse.sources.tables import load_table

_RUN_AND_SPLIT = ["run_id", "split_name"]


def _load_evaluated_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluate_outputs(load_table(spark, data_dir, "eval_outputs"))


def _with_class_names(df: DataFrame, data_dir: str) -> DataFrame:
    return attach_class_names(df, load_table(df.sparkSession, data_dir, "image_models"))


def _load_valid_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    outputs = load_table(spark, data_dir, "eval_outputs").filter(
        is_valid(F.col("probabilities"))
    )
    return _with_class_names(outputs, data_dir).select(
        "output_id", "probabilities", "class_names"
    )


def accuracy_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, log loss and the number of skipped rows per run and split."""
    evaluated_df = metrics.evaluate_outputs(
        load_table(spark, data_dir, "eval_outputs"), keep_skipped=True
    )
    return metrics.accuracy_and_loss(evaluated_df, _RUN_AND_SPLIT)


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean recall per run and split, weighting all classes equally."""
    summary_df = metrics.summarize(
        _load_evaluated_outputs(spark, data_dir), _RUN_AND_SPLIT
    )
    return summary_df.select(*_RUN_AND_SPLIT, "class_count", "balanced_accuracy")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and average precision, recall, F1 and support on each run's test split."""
    return metrics.classification_report(
        filter_splits(_load_evaluated_outputs(spark, data_dir), TEST), ["run_id"]
    )


def roc_auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-vs-rest ROC AUC of each class per run and split."""
    return metrics.roc_auc_report(
        _load_evaluated_outputs(spark, data_dir), _RUN_AND_SPLIT
    )


def class_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows and errors per run and true class, including classes with no test rows."""
    run_keys = ["run_id", "model_version"]
    errors = metrics.class_errors(
        filter_splits(_load_evaluated_outputs(spark, data_dir), TEST), run_keys
    )
    # A run's counts fit in one row because there is only one entry per class.
    counts_by_run = errors.groupBy(*run_keys).agg(
        F.expr(
            "map_from_entries(collect_list((label, (total_count, wrong_count)))) AS counts"
        )
    )
    named_indices_sql = (
        "transform(coalesce(class_names, array()), (name, index) -> index)"
    )
    all_class_indices = F.expr(
        f"explode(array_union(map_keys(counts), {named_indices_sql}))"
    )
    return (
        _with_class_names(counts_by_run, data_dir)
        .withColumn("label_index", all_class_indices)
        .select(
            *run_keys,
            "label_index",
            class_name(F.col("class_names"), F.col("label_index")).alias("class_name"),
            F.expr("coalesce(counts[label_index].total_count, 0) AS total_count"),
            F.expr("coalesce(counts[label_index].wrong_count, 0) AS wrong_count"),
        )
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per run and split."""
    cells = metrics.confusion_matrix(
        _load_evaluated_outputs(spark, data_dir), _RUN_AND_SPLIT
    )
    return cells.withColumnsRenamed(
        {"label": "label_index", "prediction": "predicted_index"}
    )


def example_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first five correct and five incorrect test predictions for inspection."""
    test_df = filter_splits(_load_evaluated_outputs(spark, data_dir), TEST)
    examples = metrics.example_predictions(test_df, ["run_id"], "output_id")
    return _with_class_names(examples, data_dir).select(
        "run_id",
        "is_correct",
        "place",
        "output_id",
        class_name(F.col("class_names"), F.col("label")).alias("true_class"),
        class_name(F.col("class_names"), F.col("prediction")).alias("predicted_class"),
        F.array_max("probabilities").cast("double").alias("confidence"),
    )


def decode_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class name and its confidence for each output."""
    outputs = _with_class_names(load_table(spark, data_dir, "eval_outputs"), data_dir)
    decoded_df = ranking.decode_predictions(outputs)
    return decoded_df.select("output_id", "predicted_index", "class_name", "confidence")


def top_k_classes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the ``k`` most probable classes, with their names, for each valid output."""
    return ranking.top_classes(_load_valid_outputs(spark, data_dir), k)


def format_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each valid output's class probabilities as percentages, in descending order."""
    formatted_df = ranking.format_probabilities(_load_valid_outputs(spark, data_dir))
    return formatted_df.select("output_id", "headline", "listing")
