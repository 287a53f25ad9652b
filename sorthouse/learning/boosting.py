"""Train multiclass gradient-boosted trees for many hyperparameter sets and folds at once.

Spark bins the training profiles, which then stay on the executors regardless of table size. All
models grow level by level together, and one job per tree level aggregates the gradient histograms
of every model, class and node. A search takes thousands of these jobs, so they run in the JVM; see
``jvm/Booster.java``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.jvm import get_java_steps
from sorthouse.learning.binning import Cuts, find_cuts
from sorthouse.learning.examples import Examples
from sorthouse.learning.models import LEAF, NODE, Forest
from sorthouse.session import ship_package, use_shared_checkpoints

# Below this many profiles, the overhead of launching a task at every tree level dominates.
_MIN_PROFILES_PER_TASK = 4_000

# A tree level may read only some key ranges, so give each task several scattered ones to limit skew.
_RANGES_PER_TASK = 16

# Fits run in concurrent groups (lanes) if each lane still has at least this many scores per task.
_MIN_SCORES_PER_TASK = 1_000_000
_MAX_LANES = 2

# A running fit caches a score and a probability for each profile and class.
_BYTES_PER_SCORE = 12


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Each of the ``n_estimators`` rounds adds one tree per class.

    ``min_child_weight`` is a lower bound on a child's Hessian sum, not its row count. ``reg_alpha``
    and ``reg_lambda`` are the L1 and L2 penalties on leaf values.
    """

    max_depth: int = 3
    min_child_weight: float = 1.0
    learning_rate: float = 0.3
    n_estimators: int = 100
    reg_alpha: float = 0.0
    reg_lambda: float = 1.0

    def __post_init__(self) -> None:
        if min(self.max_depth, self.n_estimators) < 1 or self.learning_rate <= 0:
            raise ValueError(
                "max_depth, n_estimators and learning_rate must be positive."
            )
        if min(self.min_child_weight, self.reg_alpha, self.reg_lambda) < 0:
            raise ValueError(
                "min_child_weight, reg_alpha and reg_lambda must not be negative."
            )


@dataclass(frozen=True)
class FitSpec:
    """One model to fit: its hyperparameters, held-out fold and the rounds to evaluate it at."""

    params: BoostingParams
    held_out: int | None = None
    tally_at: Sequence[int] = ()
    keep_trees: bool = True


@dataclass
class FitResult:
    """The fitted trees, if retained, and the training and held-out tallies by boosting round."""

    forest: Forest | None = None
    tallies: dict[int, np.ndarray] = field(default_factory=dict)


class Booster:
    """Trainer that computes cut points once and reuses them across fits.

    The fitted trees do not depend on ``partitions``, whose default scales with the profile count.
    """

    def __init__(self, examples: Examples, partitions: int | None = None) -> None:
        num_profiles = examples.profiles.count()
        if not num_profiles:
            raise ValueError("There are no rows to train on.")
        self.examples = examples
        self._cuts = find_cuts(examples)
        num_tasks = partitions or min(
            examples.partitions, max(2, num_profiles // _MIN_PROFILES_PER_TASK)
        )
        self._profiles = _partition_profiles(
            _bin_profiles(examples, self._cuts), num_tasks
        )
        self._scores_per_task = num_profiles * len(examples.labels) // num_tasks
        self._bytes_per_fit = num_profiles * len(examples.labels) * _BYTES_PER_SCORE

    def fit(self, params: BoostingParams) -> Forest:
        """Fit one model on all the examples."""
        return self.fit_all([FitSpec(params)])[0].forest

    def fit_all(self, fits: Sequence[FitSpec]) -> list[FitResult]:
        """Fit the models in batches sized so that their cached scores fit in memory."""
        if not fits:
            return []
        spark = self._profiles.sparkSession
        memory_budget = (
            limits.SCORE_BYTES.value(spark) * spark.sparkContext.defaultParallelism
        )
        num_batches = math.ceil(
            len(fits) / max(1, memory_budget // self._bytes_per_fit)
        )
        batches = batched(fits, math.ceil(len(fits) / num_batches))
        return [result for batch in batches for result in self._fit_together(batch)]

    def _fit_together(self, fits: Sequence[FitSpec]) -> list[FitResult]:
        spark = self._profiles.sparkSession
        folds = self.examples.folds
        use_shared_checkpoints(spark)
        cuts = {"feature": self._cuts.feature.tolist(), "bin": self._cuts.bin.tolist()}
        jvm_specs = [
            replace(fit, held_out=folds) if fit.held_out is None else fit
            for fit in fits
        ]
        target_lanes = len(fits) * self._scores_per_task // _MIN_SCORES_PER_TASK
        results_json = get_java_steps(spark).boost(
            self._profiles._jdf,
            len(self.examples.labels),
            folds,
            json.dumps(cuts),
            json.dumps(list(map(asdict, jvm_specs)), default=np.generic.item),
            max(1, min(_MAX_LANES, len(fits), target_lanes)),
        )
        return [self._fitted(**result) for result in json.loads(results_json)]

    def _fitted(self, trees: list[dict], tallies: dict[str, list[float]]) -> FitResult:
        num_classes = len(self.examples.labels)
        nodes = [self._nodes(**tree) for tree in trees]
        forest = Forest(
            np.zeros(num_classes), [i % num_classes for i in range(len(nodes))], nodes
        )
        by_round = {
            int(n): np.reshape(sums, (2, num_classes, -1))
            for n, sums in tallies.items()
        }
        return FitResult(forest if nodes else None, by_round)

    def _nodes(self, cut: list[int], below: list[int], leaf: list[float]) -> np.ndarray:
        def build_node(cut: int, below: int, leaf: float) -> tuple:
            if cut == LEAF:
                return LEAF, 0.0, LEAF, LEAF, leaf
            return (
                self._cuts.feature[cut],
                self._cuts.threshold[cut],
                below,
                below + 1,
                0.0,
            )

        return np.array(list(map(build_node, cut, below, leaf)), dtype=NODE)


def fit_boosted_trees(
    examples: Examples, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit one model on all the examples."""
    return Booster(examples).fit(params)


def _bin_profiles(examples: Examples, cuts: Cuts) -> DataFrame:
    """Return each profile's ``bins`` (one byte per feature), ``counts`` and sort ``key``.

    The key has the binary features first, followed by the rest in descending order of bin count.
    """
    state = examples.state
    cut_counts = np.bincount(cuts.feature, minlength=len(state.feature_columns))
    order = np.lexsort((-cut_counts, cut_counts > 1))

    def as_bytes(bins: np.ndarray) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in np.ascontiguousarray(bins.T)], pa.binary()
        )

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = cuts.to_bins(state.feature_matrix(batch))
            yield pa.record_batch(
                {
                    "bins": as_bytes(bins),
                    "counts": batch["counts"],
                    "key": as_bytes(bins[order]),
                }
            )

    ship_package(examples.profiles.sparkSession)
    schema_df = examples.profiles.selectExpr(
        "binary(NULL) AS bins", "counts", "binary(NULL) AS key"
    )
    return examples.profiles.mapInArrow(bin_batches, schema_df.schema)


def _partition_profiles(binned_df: DataFrame, num_tasks: int) -> DataFrame:
    """Range-partition the profiles by sort key and assign the ranges to tasks round-robin.

    Similar profiles reach the same leaves, so keeping them adjacent lets them be read or skipped
    together.
    """
    ranges_df = binned_df.repartitionByRange(num_tasks * _RANGES_PER_TASK, "key")
    assigned_df = ranges_df.withColumn("task", F.spark_partition_id() % num_tasks)
    partitioned_df = assigned_df.repartitionById(num_tasks, "task")
    return partitioned_df.sortWithinPartitions("key").select("bins", "counts")
