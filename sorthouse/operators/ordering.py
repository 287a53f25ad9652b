"""Ranks and exact quantiles within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sorthouse.operators.sizing import is_small
from sorthouse.session import checkpoint


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """For each weight column W, add per-group ``W_before`` (sum of preceding rows) and ``W_total``.

    A plain window sorts each group in one task, so it is only used for small DataFrames. Large
    ones are range-partitioned; each partition is summed independently and offset by the total of
    the preceding ones. Set ``num_partitions`` when the DataFrame is far larger than its source.
    """
    if num_partitions is None and is_small(df):
        return _window_totals(df, group_cols, order_cols, weight_cols)

    # Range boundaries are sampled, so checkpoint the partition IDs before using them twice.
    partitioned_df = df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *group_cols, *order_cols
    )
    checkpointed_df = checkpoint(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    keyed_df = checkpointed_df.withColumn("_group", F.struct(*group_cols))
    range_keys = ["_group", "_range"]
    range_totals_df = keyed_df.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )
    offsets_df = _window_totals(
        range_totals_df, ["_group"], ["_range"], weight_cols
    ).drop(*weight_cols)
    prefix_sums = {
        f"{w}_before": F.col(f"{w}_before") + _sum_preceding(range_keys, order_cols, w)
        for w in weight_cols
    }
    repartitioned_df = (
        keyed_df.repartition(num_partitions, *range_keys)
        if num_partitions
        else keyed_df
    )
    return (
        repartitioned_df.join(offsets_df, range_keys)
        .withColumns(prefix_sums)
        .drop(*range_keys)
    )


def _sum_preceding(
    group_cols: Sequence[str], order_cols: Sequence[str], weight_col: str
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight_col).over(window) - F.col(weight_col)


def _window_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
) -> DataFrame:
    prefix_sums = {
        f"{name}_before": _sum_preceding(group_cols, order_cols, name)
        for name in weight_cols
    }
    totals = {
        f"{name}_total": F.sum(name).over(Window.partitionBy(*group_cols))
        for name in weight_cols
    }
    return df.withColumns(prefix_sums | totals)


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    numbered_df = running_totals(
        df.withColumn("_row", F.lit(1)), group_cols, order_cols, ["_row"]
    )
    renames = {"_row_before": "position", "_row_total": "group_size"}
    return numbered_df.withColumnsRenamed(renames).drop("_row")


def quantile(value_col: str, weight_col: str, fraction: float) -> Column:
    """Aggregate a frequency table processed by ``running_totals`` into an exact quantile.

    The quantile lies at position ``fraction * (n - 1)`` of the n sorted values and is interpolated
    linearly. Spark's ``percentile`` is equivalent, but holds all distinct values in one task.
    """
    position = f"({float(fraction)!r}D * ({weight_col}_total - 1))"
    lower = f"min(IF({weight_col}_before + {weight_col} > floor({position}), {value_col}, NULL))"
    upper = f"min(IF({weight_col}_before + {weight_col} > ceil({position}), {value_col}, NULL))"
    upper_weight = f"max({position} - floor({position}))"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, (1 - {upper_weight}) * {lower} + {upper_weight} * {upper})"
    )
