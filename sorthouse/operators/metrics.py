"""Classification metrics.

All metrics take *evaluated* rows, which have a true ``label``, a ``prediction`` and a ``loss``,
and pre-aggregate them to per-class counts. A run that holds most of the rows therefore shuffles
no more data than a small one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.functions.probabilities import argmax, is_valid, log_loss
from sorthouse.operators.ordering import running_totals


def evaluate_outputs(outputs_df: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Evaluate rows that have a ``label_index`` and an array of ``probabilities``.

    Rows with an invalid array or an out-of-range label are dropped. With ``keep_skipped`` they
    are kept, with a null prediction and loss.
    """
    probabilities = F.col("probabilities")
    label_probability = F.get(probabilities, "label_index")
    is_evaluable = is_valid(probabilities) & label_probability.isNotNull()
    eval_cols = {
        "prediction": argmax(probabilities),
        "loss": log_loss(label_probability),
    }
    if keep_skipped:
        eval_cols = {
            name: F.when(is_evaluable, column) for name, column in eval_cols.items()
        }
    else:
        outputs_df = outputs_df.filter(is_evaluable)
    return outputs_df.withColumns({"label": F.col("label_index"), **eval_cols})


def evaluate_predictions(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Evaluate rows that have a ``prediction`` and a map of ``probabilities`` keyed by label."""
    true_label = F.col(label_col).cast("string")
    loss = log_loss(F.try_element_at("probabilities", true_label))
    return scored_df.withColumns({"label": true_label, "loss": loss})


def _correct_count() -> Column:
    return F.expr("count_if(prediction = label) AS correct_count")


def accuracy_and_loss(evaluated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy and mean log loss per group; rows without a prediction count as skipped."""
    return evaluated_df.groupBy(*group_cols).agg(
        F.expr("count(prediction) AS graded_count"),
        F.expr("count(*) - count(prediction) AS skipped_count"),
        _correct_count(),
        F.expr(
            "try_divide(count_if(prediction = label), count(prediction)) AS accuracy"
        ),
        F.expr("avg(loss) AS log_loss"),
    )


def class_errors(evaluated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row count, error count and mean log loss per true class. Supports streaming."""
    return evaluated_df.groupBy(*group_cols, "label").agg(
        F.count("*").alias("total_count"),
        F.expr("count_if(prediction != label) AS wrong_count"),
        F.avg("loss").alias("log_loss"),
    )


def summarize(evaluated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy, log loss and balanced accuracy (mean recall over the true classes)."""
    return (
        class_errors(evaluated_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(total_count) AS row_count"),
            F.expr("CAST(count(*) AS INT) AS class_count"),
            F.expr("sum(total_count - wrong_count) / sum(total_count) AS accuracy"),
            F.expr(
                "avg((total_count - wrong_count) / total_count) AS balanced_accuracy"
            ),
            F.expr("sum(log_loss * total_count) / sum(total_count) AS log_loss"),
        )
    )


def _cells(evaluated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return evaluated_df.groupBy(*group_cols, "label", "prediction").agg(
        F.count("*").alias("row_count"), F.sum("loss").alias("loss")
    )


def confusion_matrix(evaluated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count each (true, predicted) class pair and compute its share of the true class."""
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy(*group_cols, "label")
    )
    return _cells(evaluated_df, group_cols).select(
        *group_cols, "label", "prediction", "row_count", share.alias("share")
    )


def class_scores(evaluated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for every true or predicted class; 0 where undefined."""
    # Each confusion matrix cell contributes to both its true class and its predicted class.
    contributions = F.expr(
        """stack(2,
        label, row_count, 0L, IF(prediction = label, row_count, 0L), loss,
        prediction, 0L, row_count, 0L, 0D) AS (class, support, predicted, correct, class_loss)"""
    )
    return (
        _cells(evaluated_df, group_cols)
        .select(*group_cols, contributions)
        .groupBy(*group_cols, F.col("class").alias("label"))
        .agg(
            F.expr("sum(support) AS support"),
            F.expr("sum(predicted) AS predicted_count"),
            F.expr("sum(support) - sum(correct) AS wrong_count"),
            F.expr("sum(correct) / greatest(sum(predicted), 1) AS precision"),
            F.expr("sum(correct) / greatest(sum(support), 1) AS recall"),
            F.expr("2 * sum(correct) / (sum(support) + sum(predicted)) AS f1"),
            F.expr("try_divide(sum(class_loss), sum(support)) AS log_loss"),
        )
    )


def classification_report(
    evaluated_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one ``entry`` per class, plus ``accuracy``, ``macro avg`` and ``weighted avg``."""
    # Every entry is a weighted mean of class rows; accuracy is the recall weighted by support.
    entries = F.expr("""stack(4,
        CAST(label AS STRING), true, 1L, precision, recall, f1,
        'macro avg', false, 1L, precision, recall, f1,
        'weighted avg', false, support, precision, recall, f1,
        'accuracy', false, support, NULL, NULL, recall
        ) AS (entry, is_class, weight, precision, recall, f1)""")
    weighted_means = [
        F.expr(f"sum(weight * {name}) / sum(weight) AS {name}")
        for name in ("precision", "recall", "f1")
    ]
    return (
        class_scores(evaluated_df, group_cols)
        .select(*group_cols, "support", entries)
        .groupBy(*group_cols, "entry", "is_class")
        .agg(*weighted_means, F.sum("support").alias("support"))
        .drop("is_class")
    )


def ranking_tasks(spark: SparkSession, num_scores: int) -> int | None:
    """Return a task count that caps the scores ranked per task, or None if one task is enough."""
    num_tasks = num_scores / limits.RANKED_SCORES.value(spark)
    parallelism = spark.sparkContext.defaultParallelism
    return math.ceil(num_tasks / parallelism) * parallelism if num_tasks > 1 else None


def pairwise_rank_counts(
    scored_df: DataFrame, group_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Count ``positives``, ``negatives`` and pairwise ``wins`` (Mann-Whitney U) per group.

    Each row has a ``score`` and the number of ``positives`` and ``negatives`` with that score. A
    pair counts 1 if the positive scores higher and 0.5 for a tie. Pairs are counted with running
    totals over score ranges, so they are never materialized and no group is sorted in one task.
    ``num_partitions`` is the number of range partitions; see ``ranking_tasks``.
    """
    # Each positive is emitted before and after its tied negatives, with half weight each time.
    # Ties need not be co-located, so salting by source partition ID spreads out skewed scores.
    stack_sql = (
        "stack(3, -1, bigint(positives), 0, bigint(negatives), 1, bigint(positives))"
    )
    stacked_df = (
        scored_df.selectExpr(*group_cols, "score", f"{stack_sql} AS (side, rows)")
        .filter("rows > 0")
        .selectExpr(
            "*", "spark_partition_id() AS origin", "IF(side = 0, rows, 0) AS negatives"
        )
    )
    ranked_df = running_totals(
        stacked_df,
        group_cols,
        ["score", "side", "origin"],
        ["negatives"],
        num_partitions,
    )
    return ranked_df.groupBy(*group_cols).agg(
        F.expr("sum(IF(side = 1, rows, 0)) AS positives"),
        F.expr("sum(negatives) AS negatives"),
        F.expr("sum(IF(side = 0, 0, rows / 2 * negatives_before)) AS wins"),
    )


def roc_auc_report(evaluated_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per true class, plus its macro, weighted and micro averages.

    Requires a ``probabilities`` array; a class beyond the end of the array gets a score of 0.
    The AUC is null where there is no positive-negative pair.
    """
    # Each score is counted twice: for its class and, under a null class, for the micro average.
    vectors_df = evaluated_df.select(*group_cols, "label", "probabilities")
    (num_scores,) = vectors_df.selectExpr(
        "2 * zeroifnull(sum(array_size(probabilities)))"
    ).first()
    if num_partitions := ranking_tasks(evaluated_df.sparkSession, num_scores):
        vectors_df = vectors_df.repartition(num_partitions)
    exploded_df = vectors_df.select(
        *group_cols, "label", F.posexplode("probabilities").alias("index", "score")
    )
    scored_df = exploded_df.selectExpr(
        *group_cols,
        "explode(array(index, NULL)) AS class",
        "score",
        "int(index = label) AS positives",
        "int(index != label) AS negatives",
    )
    # A missing score counts as 0, so a positive outranks it unless its own score is also 0.
    per_class_df = evaluated_df.groupBy(*group_cols, F.col("label").alias("class")).agg(
        F.expr("sum(IF(probabilities[label] > 0, 1D, 0.5D)) AS wins_against_zero")
    )
    row_count = F.sum(F.when(F.isnotnull("class"), F.col("positives"))).over(
        Window.partitionBy(*group_cols)
    )
    missing_count_sql = "IF(class IS NULL, 0, row_count - positives - negatives)"
    auc_sql = f"""try_divide(wins + {missing_count_sql} * coalesce(wins_against_zero, 0),
        double(positives) * (negatives + {missing_count_sql}))"""
    entries = F.expr("""inline(IF(class IS NULL,
        array(('micro avg' AS entry, 1L AS weight)),
        array((string(class) AS entry, 1L AS weight), ('macro avg' AS entry, 1L AS weight),
            ('weighted avg' AS entry, positives AS weight))))""")
    return (
        pairwise_rank_counts(scored_df, [*group_cols, "class"], num_partitions)
        .filter("positives > 0")
        .join(per_class_df, [*group_cols, "class"], "left")
        .withColumn("row_count", row_count)
        .select(*group_cols, "positives", F.expr(auc_sql).alias("auc"), entries)
        .groupBy(*group_cols, "entry")
        .agg(
            F.sum("positives").alias("support"),
            F.expr(
                "try_divide(sum(weight * auc), sum(IF(auc IS NULL, 0, weight))) AS auc"
            ),
        )
    )


def example_predictions(
    evaluated_df: DataFrame, group_cols: Sequence[str], order_col: str, limit: int = 5
) -> DataFrame:
    """Return the first ``limit`` correct and first ``limit`` incorrect predictions per group.

    Spark applies the limit within each partition before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols, "is_correct").orderBy(order_col)
    )
    flagged_df = evaluated_df.withColumn("is_correct", F.expr("prediction = label"))
    return flagged_df.withColumn("place", row_number).filter(F.col("place") <= limit)
