"""Fitted preprocessing that converts raw input fields to finite, ordered feature vectors."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.functions.literals import double_sql, name_sql, nested_literal, text_sql
from sorthouse.functions.text import one_hot
from sorthouse.operators import field_stats
from sorthouse.operators.fields import CUSTOMER_ROLES, FieldRoles, parse_fields
from sorthouse.operators.sizing import single_partition_if_small
from sorthouse.sources.storage import Storage

UNKNOWN_ORDINAL = -1


class NumericStats(NamedTuple):
    median: float
    mean: float
    std: float


@dataclass(frozen=True)
class IndicatorFeature:
    """A one-hot indicator: 1 if the categorical field equals the given level, else 0."""

    field: str
    level: str

    def sql(self) -> str:
        return f"CAST({name_sql(self.field)} = {text_sql(self.level)} AS DOUBLE)"

    def values(self, parsed: pa.Array) -> np.ndarray:
        return pc.equal(parsed, self.level).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class NumericFeature:
    """An encoded or numeric field, imputed, shifted and scaled. Non-finite results become 0."""

    field: str
    fill: float
    shift: float = 0.0
    scale: float = 1.0

    def sql(self) -> str:
        value = f"coalesce({name_sql(self.field)}, {double_sql(self.fill)})"
        if (self.shift, self.scale) != (0, 1):
            value = f"try_divide({value} - {double_sql(self.shift)}, {double_sql(self.scale)})"
        return f"IF(abs({value}) < {double_sql(np.inf)}, {value}, 0D)"

    def values(self, parsed: pa.Array) -> np.ndarray:
        imputed = parsed.cast(pa.float64()).fill_null(float(self.fill)).to_numpy()
        with np.errstate(all="ignore"):
            scaled = (imputed - self.shift) / self.scale
        return np.where(np.isfinite(scaled), scaled, 0.0)


def _category_of(feature: IndicatorFeature | NumericFeature | None) -> str | None:
    return feature.field if isinstance(feature, IndicatorFeature) else None


def _as_array(features: Sequence[IndicatorFeature | NumericFeature | None]) -> Column:
    """Build an array from features that share one categorical field or are all non-categorical."""
    if _category_of(features[0]) and len(set(features)) == len(features):
        levels = [feature.level for feature in features]
        return one_hot(F.col(name_sql(features[0].field)), levels).cast("array<double>")
    return F.expr(
        f"array({', '.join(feature.sql() if feature else '0D' for feature in features)})"
    )


@dataclass(frozen=True)
class FeatureState:
    """Preprocessing state fitted on the training data, along with the output feature names."""

    bool_modes: Mapping[str, int]
    num_stats: Mapping[str, NumericStats]
    cat_levels: Mapping[str, Sequence[str]]
    feature_columns: Sequence[str]
    roles: FieldRoles = CUSTOMER_ROLES

    def available_features(self) -> dict[str, IndicatorFeature | NumericFeature]:
        """Return every feature this state can compute, keyed by name and in vector order."""
        features: dict[str, IndicatorFeature | NumericFeature] = {}
        for name, fill_value in self.bool_modes.items():
            features[name] = NumericFeature(name, fill_value)
        for name in self.roles.ordinals:
            features[f"{name}_ordinal"] = NumericFeature(name, UNKNOWN_ORDINAL)
        for name, levels in self.cat_levels.items():
            features.update(
                {f"{name}_{level}": IndicatorFeature(name, level) for level in levels}
            )
        for name, stats in self.num_stats.items():
            features[name] = NumericFeature(name, stats.median)
        for name, stats in self.num_stats.items():
            features[f"{name}_z"] = NumericFeature(name, *stats)
        return features

    def check_columns(self, columns: Sequence[str]) -> None:
        """Raise ``ValueError`` if a fitted numeric or categorical column is missing."""
        if missing := [
            name for name in [*self.cat_levels, *self.num_stats] if name not in columns
        ]:
            raise ValueError(f"The input lacks the fitted columns {missing}.")

    def listed_features(
        self, columns: Sequence[str]
    ) -> list[IndicatorFeature | NumericFeature | None]:
        """Resolve each name in ``feature_columns`` to a feature, or None if it is always 0.

        None is returned for names the state cannot compute, and for flags or ordinals that are
        missing from the input ``columns``.
        """
        self.check_columns(columns)
        available = {
            n: f for n, f in self.available_features().items() if f.field in columns
        }
        return [available.get(name) for name in self.feature_columns]

    def feature_matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute the (n_features, n_rows) matrix for a batch of parsed rows inside a task."""
        matrix = np.zeros((len(self.feature_columns), batch.num_rows))
        for index, feature in enumerate(self.listed_features(batch.schema.names)):
            if feature:
                matrix[index] = feature.values(batch[feature.field])
        return matrix

    def vector(self, columns: Sequence[str]) -> Column:
        """Build the feature array expression from the given parsed columns."""
        groups = groupby(self.listed_features(columns), _category_of)
        return F.concat(
            F.array().cast("array<double>"), *(_as_array(list(g)) for _, g in groups)
        )

    def vectorize(self, parsed_df: DataFrame) -> DataFrame:
        """Replace the parsed input fields with a single ``features`` array."""
        return parsed_df.withColumn("features", self.vector(parsed_df.columns)).drop(
            *self.roles.fields
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the raw input fields with a ``features`` array, computed independently per row."""
        return self.vectorize(parse_fields(df, self.roles))

    def value_counts(
        self, parsed_df: DataFrame, weight: Column, by: Sequence[str] = ()
    ) -> DataFrame:
        """Sum ``weight`` into a ``rows`` column for each ``feature`` index and ``value``.

        Each field is aggregated separately and features are computed from its distinct values, so
        no feature vectors are materialized.
        """
        by_field = defaultdict(dict)
        for index, feature in enumerate(self.listed_features(parsed_df.columns)):
            if feature:
                by_field[name_sql(feature.field)][index] = feature
        when_clauses = " ".join(
            f"WHEN grouping({name}) = 0 THEN {i}" for i, name in enumerate(by_field)
        )
        counts = parsed_df.groupingSets(
            [[*by, name] for name in by_field], *by, *by_field
        ).agg(
            F.sum(weight).alias("_rows"), F.expr(f"CASE {when_clauses} END AS _field")
        )
        field_values = [
            F.when(F.col("_field") == field_index, _as_array(list(features.values())))
            for field_index, features in enumerate(by_field.values())
        ]
        values = single_partition_if_small(counts).select(
            *by,
            "_rows",
            "_field",
            F.posexplode(F.coalesce(*field_values)).alias("_place", "value"),
        )
        indexes = nested_literal(
            list(map(list, by_field.values())), "array<array<int>>"
        )
        index = indexes[F.col("_field")][F.col("_place")].alias("feature")
        return values.groupBy(*by, index, "value").agg(F.sum("_rows").alias("rows"))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> FeatureState:
        data = json.loads(text)
        data["num_stats"] = {
            name: NumericStats(*s) for name, s in data["num_stats"].items()
        }
        data["roles"] = FieldRoles(**data["roles"])
        return cls(**data)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state to a new JSON file."""
        Storage(spark).write_bytes(path, self.to_json().encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureState:
        return cls.from_json(spark.read.text(path, wholetext=True).first().value)


def fit_feature_state(
    train_df: DataFrame,
    roles: FieldRoles = CUSTOMER_ROLES,
    *,
    standardize: bool,
    median_accuracy: int | None = None,
) -> FeatureState:
    """Fit imputation values, statistics and levels for the ``roles`` fields in ``train_df``.

    Features are ordered as flags, ordinals, one-hot levels and numerics. Standardize the numerics
    for linear models; tree models use them unscaled.
    """
    roles = roles.among(train_df.columns)
    if not roles.fields:
        raise ValueError(f"None of the columns {train_df.columns} has a feature role.")
    stats_dfs = []
    if roles.flags:
        stats_dfs.append(field_stats.flag_modes(train_df, roles))
    if roles.categories:
        stats_dfs.append(field_stats.category_levels(train_df, roles))
    if roles.numerics:
        stats_dfs.append(field_stats.numeric_stats(train_df, roles, median_accuracy))

    stats_by_field = {name: [] for name in roles.fields}
    if stats_dfs:
        # A single query runs the three aggregations concurrently, each over its own columns.
        all_stats = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), stats_dfs
        )
        for row in limits.FEATURES.collect(all_stats):
            stats_by_field[row.field].append(row)

    state = FeatureState(
        bool_modes={name: stats_by_field[name][0].fill_value for name in roles.flags},
        num_stats={
            name: NumericStats(
                *(stats_by_field[name][0][stat] for stat in NumericStats._fields)
            )
            for name in roles.numerics
        },
        cat_levels={
            name: [
                row.level_name
                for row in sorted(stats_by_field[name], key=lambda r: r.level_index)
            ]
            for name in roles.categories
        },
        feature_columns=[],
        roles=roles,
    )
    unused = {name if standardize else f"{name}_z" for name in roles.numerics}
    names = [name for name in state.available_features() if name not in unused]
    return replace(state, feature_columns=names)


def join_feature_blocks(
    base_df: DataFrame, blocks: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join separately stored feature blocks to ``base_df`` on a unique key.

    Features from unmatched blocks are filled with zeros, and ``block_count`` is the number of
    blocks that matched. All joins use the same key, so each table is shuffled at most once.
    """
    marker_cols = [f"_in_block_{index}" for index in range(len(blocks))]
    joined = base_df
    for block, marker_col in zip(blocks, marker_cols):
        joined = joined.join(block.withColumn(marker_col, F.lit(1)), key, "left")
    feature_cols = [name for block in blocks for name in block.columns if name != key]
    return joined.fillna(0, [*feature_cols, *marker_cols]).select(
        *base_df.columns,
        *feature_cols,
        sum(map(F.col, marker_cols), F.lit(0)).alias("block_count"),
    )
