"""Label encoding: class labels are indexed from 0 in code point order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.functions.literals import index_in_literals
from sorthouse.operators.ordering import number_rows


def filter_labelled(df: DataFrame, label_col: str) -> DataFrame:
    """Return rows with a non-null label. Raises ``ValueError`` if the column is missing."""
    if label_col not in df.columns:
        raise ValueError(
            f"The target column {label_col!r} is missing; found {df.columns}."
        )
    return df.filter(F.isnotnull(label_col))


def encode_labels(df: DataFrame, label_col: str) -> DataFrame:
    """Return the labelled rows with ``label_index`` and ``class_count`` (the number of classes)."""
    labelled_df = filter_labelled(df, label_col)
    distinct_labels = labelled_df.select(label_col).distinct()
    max_classes = limits.CLASSES.value(df.sparkSession)
    labels = sorted(row[0] for row in distinct_labels.take(max_classes + 1))
    if len(labels) <= max_classes:
        index = label_index(label_col, labels)
        return labelled_df.withColumns(
            {"label_index": index, "class_count": F.lit(len(labels))}
        )

    # There are too many labels to inline as a literal, so index and join them on the cluster.
    label_lookup = number_rows(distinct_labels, [], [label_col]).select(
        label_col,
        F.col("position").cast("int").alias("label_index"),
        F.col("group_size").cast("int").alias("class_count"),
    )
    return labelled_df.join(label_lookup, label_col).select(
        *df.columns, "label_index", "class_count"
    )


def class_sizes(df: DataFrame, label_col: str) -> dict[str, int]:
    """Return the row count of each class, sorted by label."""
    counts = (
        filter_labelled(df, label_col).groupBy(F.col(label_col).cast("string")).count()
    )
    return dict(sorted(limits.CLASSES.collect(counts)))


def class_labels(df: DataFrame, label_col: str) -> list[str]:
    """Return the sorted distinct labels, as stored in a model."""
    return list(class_sizes(df, label_col))


def label_index(label_col: str, labels: Sequence[str]) -> Column:
    """Return the index of each row's label in ``labels``, or null if it is not found."""
    return index_in_literals(labels, F.col(label_col).cast("string"))
