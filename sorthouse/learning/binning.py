"""Feature binning and candidate splits for tree training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sorthouse.functions.literals import double_sql, nested_literal
from sorthouse.learning.examples import Examples
from sorthouse.operators.features import FeatureState
from sorthouse.operators.fields import parse_fields
from sorthouse.operators.labels import class_sizes
from sorthouse.operators.ordering import running_totals

MAX_BINS = 256

# A node is split only if the gain exceeds this value.
MIN_GAIN = 1e-6


@dataclass(frozen=True, eq=False)
class Cuts:
    """Candidate cut points, sorted by feature and threshold.

    A value is less than a cut's ``threshold`` if and only if its bin is less than the cut's
    ``bin``.
    """

    feature: np.ndarray
    bin: np.ndarray
    threshold: np.ndarray

    def to_bins(self, features: np.ndarray) -> np.ndarray:
        """Map a feature matrix of shape (feature, row) to bin indices."""
        bins = [
            np.searchsorted(self.threshold[self.feature == index], values, side="right")
            for index, values in enumerate(features)
        ]
        return np.array(bins, dtype=np.uint8)


def find_cuts(examples: Examples) -> Cuts:
    """Compute cut points per feature: one bin per distinct value, or quantile bins above 256."""
    row_count = F.expr("aggregate(counts, 0L, (total, entry) -> total + entry.weight)")
    counts_df = examples.state.value_counts(
        examples.profiles.withColumn("_all", row_count), F.col("_all")
    )
    cumulative_df = running_totals(
        counts_df.withColumn("values", F.lit(1)),
        ["feature"],
        ["value"],
        ["values", "rows"],
    )
    quantile_bin = f"rows_before * {MAX_BINS} DIV rows_total"
    bin_index = F.expr(
        f"IF(values_total <= {MAX_BINS}, values_before, {quantile_bin}) AS bin"
    )
    # Collects at most 255 rows per feature. The first bin needs no cut, as no value is below it.
    cut_table = (
        cumulative_df.groupBy("feature", bin_index)
        .agg(F.min("value").alias("threshold"))
        .filter("bin > 0")
        .select("feature", "threshold")
        .toArrow()
        .sort_by([("feature", "ascending"), ("threshold", "ascending")])
    )
    feature_indices = cut_table["feature"].to_numpy()
    bins = (
        np.arange(len(feature_indices))
        - np.searchsorted(feature_indices, feature_indices)
        + 1
    )
    return Cuts(
        feature_indices, bins.astype(np.uint8), cut_table["threshold"].to_numpy()
    )


def find_root_splits(
    df: DataFrame,
    state: FeatureState,
    label: str,
    *,
    min_child_weight: float = 1.0,
    reg_lambda: float = 1.0,
) -> DataFrame:
    """Find the best root split on each feature for the first tree of each class.

    Every distinct value is evaluated, without binning. ``is_root`` flags the split that the tree
    would select.
    """
    class_counts = class_sizes(df, label)
    parsed_df = parse_fields(df, state.roles).withColumn(
        "label", F.col(label).cast("string")
    )
    counts_df = (
        state.value_counts(parsed_df, F.lit(1), ["label"])
        .groupBy("feature", F.col("value").alias("threshold"))
        .agg(
            F.sum("rows").alias("rows"),
            F.expr("map_from_entries(collect_list(struct(label, rows))) AS by_class"),
        )
    )
    per_class_df = counts_df.withColumn(
        "class_label", F.explode(nested_literal(list(class_counts), "array<string>"))
    ).withColumn("own", F.expr("coalesce(by_class[class_label], 0)"))
    candidates_df = running_totals(
        per_class_df.drop("by_class"),
        ["class_label", "feature"],
        ["threshold"],
        ["rows", "own"],
    )

    # Class probabilities are uniform before the first tree.
    prior = 1 / max(len(class_counts), 1)
    probability = double_sql(prior)
    row_hessian = double_sql(2 * prior * (1 - prior))

    def node_score(rows: str, positives: str) -> str:
        gradient = f"{probability} * ({rows}) - ({positives})"
        hessian = f"{row_hessian} * ({rows})"
        return f"try_divide(pow({gradient}, 2), {hessian} + {double_sql(reg_lambda)})"

    left_score = node_score("rows_before", "own_before")
    right_score = node_score("rows_total - rows_before", "own_total - own_before")
    smaller_child_weight = (
        f"{row_hessian} * least(rows_before, rows_total - rows_before)"
    )
    best_splits_df = (
        candidates_df.filter(
            f"{smaller_child_weight} >= {double_sql(min_child_weight)}"
        )
        .withColumn(
            "gain",
            F.expr(
                f"{left_score} + {right_score} - {node_score('rows_total', 'own_total')}"
            ),
        )
        .filter(F.col("gain") > MIN_GAIN)
        .withColumnRenamed("rows_before", "below_count")
        .groupBy("class_label", "feature")
        .agg(
            F.expr(
                "min_by(struct(threshold, below_count, gain), (-gain, threshold)) AS cut"
            )
        )
    )
    gain_window = Window.partitionBy("class_label").orderBy(
        F.desc("cut.gain"), "feature"
    )
    feature_names = nested_literal(list(state.feature_columns), "array<string>")
    return best_splits_df.select(
        "class_label",
        F.get(feature_names, "feature").alias("feature_name"),
        "cut.*",
        (F.row_number().over(gain_window) == 1).alias("is_root"),
    )
