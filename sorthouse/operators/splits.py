"""Stratified splits, folds and batches with exact sizes and deterministic assignment."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sorthouse.functions.draws import draw
from sorthouse.functions.literals import nested_literal
from sorthouse.operators.labels import class_sizes, filter_labelled
from sorthouse.operators.ordering import number_rows

TRAIN, VALIDATION, TEST = SPLIT_NAMES = ("train", "validation", "test")

# The r-th smallest of n uniform samples lies within _MARGIN / sqrt(n) of r/n, except with
# probability at most 3e-14 (the Dvoretzky-Kiefer-Wolfowitz inequality).
_MARGIN = 4

ClassSizes = Mapping[str, int]
Quotas = dict[str, list[int]]


def stratified_split(
    df: DataFrame,
    label: str,
    key_columns: Sequence[str],
    *,
    seed: int,
    held_out_fraction: float = 0.2,
    validation_fraction: float = 0.5,
) -> DataFrame:
    """Return the labelled rows with a ``split_name`` column, preserving class proportions.

    ``held_out_fraction`` of the rows are held out from train, and ``validation_fraction`` of those
    go to validation. ``key_columns`` must uniquely identify each row.
    """
    if not (0 < held_out_fraction < 1 and 0 < validation_fraction < 1):
        raise ValueError("Split fractions must lie strictly between 0 and 1.")

    def compute_quotas(sizes: ClassSizes) -> Quotas:
        train = _allocate_retained_counts(sizes, Fraction(str(held_out_fraction)))
        held_out = {name: size - train[name] for name, size in sizes.items()}
        validation = _allocate_retained_counts(
            held_out, 1 - Fraction(str(validation_fraction))
        )
        return {
            c: [train[c], validation[c], held_out[c] - validation[c]] for c in sizes
        }

    labelled_df = filter_labelled(df, label)
    split_index = _assign_by_quota(
        labelled_df,
        label,
        draw(seed, "split", key_columns),
        len(SPLIT_NAMES),
        compute_quotas,
    )
    return labelled_df.withColumn(
        "split_name", F.get(F.lit(list(SPLIT_NAMES)), split_index)
    )


def _allocate_retained_counts(
    sizes: ClassSizes, held_out_fraction: Fraction
) -> dict[str, int]:
    """Compute each class's row count after the holdout, using the largest remainder method."""
    singleton_classes = sorted(name for name, size in sizes.items() if size == 1)
    if singleton_classes:
        raise ValueError(
            f"Classes {singleton_classes} are too small to split: each has one row at a cut."
        )
    total = sum(sizes.values())
    retained_total = total - math.ceil(held_out_fraction * total)
    counts = {name: size * retained_total // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(sizes[name] * retained_total % total), name)
    )
    for name in by_remainder[: retained_total - sum(counts.values())]:
        counts[name] += 1
    return counts


def stratified_folds(
    df: DataFrame, label: str, key_columns: Sequence[str], *, seed: int, folds: int = 5
) -> DataFrame:
    """Return labelled rows with a ``fold``. Sizes differ by at most 1, per class and overall."""
    labelled_df = filter_labelled(df, label)
    return labelled_df.withColumn(
        "fold", fold_column(labelled_df, label, key_columns, seed=seed, folds=folds)
    )


def fold_column(
    labelled_df: DataFrame,
    label: str,
    key_columns: Sequence[str],
    *,
    seed: int,
    folds: int,
) -> Column:
    """Return the fold index that ``stratified_folds`` assigns to each labelled row."""
    if folds < 2:
        raise ValueError("Cross-validation needs at least 2 folds.")

    def compute_quotas(sizes: ClassSizes) -> Quotas:
        # Assign remainder rows round-robin, continuing from where the previous class stopped.
        offsets = accumulate(sizes.values(), initial=0)
        return {
            name: [
                size // folds + ((fold - offset) % folds < size % folds)
                for fold in range(folds)
            ]
            for (name, size), offset in zip(sizes.items(), offsets)
        }

    return _assign_by_quota(
        labelled_df, label, draw(seed, "fold", key_columns), folds, compute_quotas
    )


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows in the given splits."""
    return df.filter(F.col("split_name").isin(*split_names))


def refit_rows(df: DataFrame) -> DataFrame:
    """Return the train and validation rows, including duplicates, to refit the selected model."""
    return filter_splits(df, TRAIN, VALIDATION)


def _assign_by_quota(
    df: DataFrame,
    label: str,
    row_hash: Column,
    num_splits: int,
    compute_quotas: Callable[[ClassSizes], Quotas],
) -> Column:
    """Return each row's split index, filling each class's quotas in hash order.

    Only the hashes at the split boundaries are collected. Each row's hash is compared with those
    boundaries, so the full rows are never shuffled or sorted.
    """
    label_col = F.col(label).cast("string")
    sizes = class_sizes(df, label)
    # A split that would start past a class's last row is empty and needs no boundary.
    boundary_ranks = {
        name: [rank for rank in accumulate(counts) if rank < sizes[name]]
        for name, counts in compute_quotas(sizes).items()
    }

    def count_boundaries_reached(get_boundary: Callable[[str, int], int]) -> Column:
        by_class = {
            name: [get_boundary(name, r) for r in ranks]
            for name, ranks in boundary_ranks.items()
        }
        boundaries = F.try_element_at(
            nested_literal(by_class, "map<string,array<bigint>>"), label_col
        )
        return sum(
            F.when(row_hash >= F.get(boundaries, i), 1).otherwise(0)
            for i in range(num_splits - 1)
        )

    # Hashes near a boundary each get their own bucket. Every range in between is aggregated to one
    # row before the shuffle, which leaves O(sqrt(n)) rows to sort for a class of n rows.
    lower_bound_count = count_boundaries_reached(
        lambda name, rank: _hash_bound(rank, sizes[name], -_MARGIN)
    )
    upper_bound_count = count_boundaries_reached(
        lambda name, rank: _hash_bound(rank, sizes[name], _MARGIN)
    )
    buckets_df = df.groupBy(
        label_col.alias("label"),
        upper_bound_count,
        F.when(lower_bound_count > upper_bound_count, row_hash),
    ).agg(F.min(row_hash).alias("draw"), F.count("*").alias("rows"))
    boundary_hashes = _hashes_at_ranks(buckets_df, boundary_ranks)
    return count_boundaries_reached(lambda name, rank: boundary_hashes[name, rank])


def _hash_bound(rank: int, size: int, margin: int) -> int:
    quantile = (rank + 0.5) / size + margin / math.sqrt(size)
    return min(max(int(quantile * 2**64), 0), 2**64 - 1) - 2**63


def _hashes_at_ranks(
    buckets_df: DataFrame, ranks_by_class: Quotas
) -> dict[tuple[str, int], int]:
    cumulative_count = F.sum("rows").over(Window.partitionBy("label").orderBy("draw"))
    target_ranks = nested_literal(ranks_by_class, "map<string,array<bigint>>")[
        F.col("label")
    ]
    ranked_df = buckets_df.select(
        "label", "draw", (cumulative_count - F.col("rows")).alias("rank")
    )
    boundary_rows = ranked_df.filter(
        F.array_contains(target_ranks, F.col("rank"))
    ).collect()
    if len(boundary_rows) < sum(len(set(ranks)) for ranks in ranks_by_class.values()):
        raise ValueError("The identity columns do not tell the rows apart.")
    return {(row.label, row.rank): row.draw for row in boundary_rows}


def assign_batches(
    df: DataFrame, order_by: Sequence[str], *, seed: int, batch_size: int = 32
) -> DataFrame:
    """Add a ``batch_index`` and a position in that batch (``slot``) within each ``split_name``.

    Train rows are ordered pseudo-randomly. The other splits are sorted by the ``order_by``
    columns, which must uniquely identify each row.
    """
    if batch_size < 1:
        raise ValueError("The batch size must be at least 1.")
    train_sort_key = F.when(F.col("split_name") == TRAIN, draw(seed, "batch", order_by))
    numbered_df = number_rows(
        df.withColumn("_draw", train_sort_key), ["split_name"], ["_draw", *order_by]
    )
    return numbered_df.select(
        *df.columns,
        F.expr(f"position DIV {batch_size}").alias("batch_index"),
        F.expr(f"CAST(position % {batch_size} AS INT)").alias("slot"),
    )
