"""Model-ready feature tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sorthouse.operators import splits
from sorthouse.operators.features import FeatureState, fit_feature_state
from sorthouse.operators.fields import CUSTOMER_ROLES, TARGET, FieldRoles
from sorthouse.operators.labels import class_labels, label_index
from sorthouse.sources.storage import join_path
from sorthouse.sources.tables import write_table

STATE_FILE = "feature_state.json"


@dataclass(frozen=True)
class SplitTables:
    """Stored feature rows for all three splits, with the fitted state used to encode them."""

    rows: DataFrame
    state: FeatureState
    labels: Sequence[str]

    def refit_rows(self) -> DataFrame:
        """Return the train and validation rows, scanning only those partitions."""
        return splits.refit_rows(self.rows)


def build_split_tables(
    customers: DataFrame,
    output: str,
    *,
    seed: int,
    key_cols: Sequence[str] = ("row_id",),
    label_col: str = TARGET,
    roles: FieldRoles = CUSTOMER_ROLES,
    standardize: bool = True,
    held_out_fraction: float = 0.2,
    validation_fraction: float = 0.5,
) -> SplitTables:
    """Split labelled rows and encode them using statistics fitted on the train split only.

    Writes ``output/features``, partitioned by split, and ``output/feature_state.json``.
    """
    split_df = splits.stratified_split(
        customers,
        label_col,
        key_cols,
        seed=seed,
        held_out_fraction=held_out_fraction,
        validation_fraction=validation_fraction,
    )
    state = fit_feature_state(
        splits.filter_splits(split_df, splits.TRAIN), roles, standardize=standardize
    )
    state.save(customers.sparkSession, join_path(output, STATE_FILE))
    labels = class_labels(customers, label_col)
    features_df = state.transform(split_df).select(
        *key_cols,
        label_col,
        label_index(label_col, labels).alias("label_index"),
        "split_name",
        "features",
    )
    stored_df = write_table(
        features_df, join_path(output, "features"), partition_by=["split_name"]
    )
    return SplitTables(stored_df, state, labels)
