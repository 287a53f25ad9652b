"""Training data aggregated to one row per profile (a distinct combination of field values).

Many customers have identical field values, and training only needs each profile's row count per
class and fold. Aggregating once makes every later pass scale with the number of profiles rather
than the number of rows, without changing the results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse.learning.partials import sum_partials
from sorthouse.operators.features import FeatureState
from sorthouse.operators.fields import parse_fields
from sorthouse.operators.labels import label_index
from sorthouse.operators.sizing import estimate_partition_count, persisted

Unpacked = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Examples:
    """Cached profiles with their row counts.

    ``profiles`` has the parsed fields and a ``counts`` array with one struct of ``fold``,
    ``label_index`` and ``weight`` for each observed combination of fold and class.
    """

    profiles: DataFrame
    partitions: int
    state: FeatureState
    labels: Sequence[str]
    folds: int

    def weighted_rows(self) -> DataFrame:
        """Return one weighted row of ``features`` per profile, fold and class."""
        return self.state.vectorize(self.profiles).select(
            "features", F.inline("counts")
        )

    def unpacker(self) -> Callable[[pa.RecordBatch], Unpacked]:
        """Return an executor-side function that unpacks an Arrow batch into NumPy arrays.

        It returns features of shape (feature, profile) and counts of shape (fold, class, profile).
        """
        state = self.state
        shape = (self.folds, len(self.labels))

        def unpack(batch: pa.RecordBatch) -> Unpacked:
            fold, label, weight = (
                col.to_numpy() for col in batch["counts"].flatten().flatten()
            )
            counts = np.zeros((*shape, batch.num_rows))
            counts[fold, label, batch["counts"].value_parent_indices().to_numpy()] = (
                weight
            )
            return state.feature_matrix(batch), counts

        return unpack

    def sum(
        self,
        shape: tuple[int, ...],
        compute: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Sum ``compute(features, counts)`` over all batches of profiles."""
        unpack = self.unpacker()
        return sum_partials(
            self.profiles, self.partitions, shape, lambda b: compute(*unpack(b))
        )


@contextmanager
def training_examples(
    frame: DataFrame,
    state: FeatureState,
    label: str,
    labels: Sequence[str],
    folds: int = 1,
) -> Iterator[Examples]:
    """Aggregate labelled rows into cached profiles. Requires a ``fold`` column if ``folds > 1``."""
    if len(labels) < 2:
        raise ValueError(f"Training needs at least two classes; found {list(labels)}.")
    num_partitions = estimate_partition_count(frame)
    fields = state.roles.fields
    fold = F.col("fold") if folds > 1 else F.lit(0)
    aggregated_df = (
        parse_fields(frame, state.roles)
        .groupBy(
            *fields, fold.alias("fold"), label_index(label, labels).alias("label_index")
        )
        .agg(F.count("*").alias("weight"))
        .repartition(num_partitions, *fields)
        .groupBy(*fields)
        .agg(F.expr("collect_list(struct(fold, label_index, weight)) AS counts"))
    )
    with persisted(aggregated_df) as profiles_df:
        yield Examples(profiles_df, num_partitions, state, labels, folds)


def split_counts(
    counts: np.ndarray, held_out: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Split per-fold counts into training and held-out counts, each of shape (class, profile)."""
    total = counts.sum(axis=0, dtype=np.float64)
    fold_counts = (
        np.zeros_like(total)
        if held_out is None
        else counts[held_out].astype(np.float64)
    )
    return total - fold_counts, fold_counts
