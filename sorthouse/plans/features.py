"""Preprocessing of the customer tables.

Statistics are fitted on the labelled rows of ``segment_customers`` and applied to ``prospects``,
which is never used for fitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sorthouse.functions.text import one_hot
from sorthouse.jobs.feature_tables import build_split_tables
from sorthouse.jobs.segment_training import LOGISTIC_SEED
from sorthouse.operators import field_stats, labels, splits
from sorthouse.operators.features import FeatureState, fit_feature_state
from sorthouse.operators.fields import CUSTOMER_ROLES, TARGET, FieldRoles, parse_fields
from sorthouse.session import scratch_path
from sorthouse.sources import registry
from sorthouse.sources.tables import load_table, create_small_dataframe

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customers that have a segment label."""
    return labels.filter_labelled(
        load_table(spark, data_dir, "segment_customers"), TARGET
    )


def boolean_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode used to impute each binary field, along with its value counts."""
    return field_stats.flag_modes(load_training_rows(spark, data_dir), CUSTOMER_ROLES)


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric field's exact median for imputation, and mean and stddev for scaling."""
    return field_stats.numeric_stats(
        load_training_rows(spark, data_dir), CUSTOMER_ROLES
    )


def numeric_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``numeric_stats``, but approximate the median to avoid shuffling distinct values."""
    training_df = load_training_rows(spark, data_dir)
    return field_stats.numeric_stats(training_df, CUSTOMER_ROLES, MEDIAN_ACCURACY)


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered levels of each categorical field, including one for missing values."""
    return field_stats.category_levels(
        load_training_rows(spark, data_dir), CUSTOMER_ROLES
    )


def _fit_and_parse(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> tuple[FeatureState, DataFrame]:
    roles = CUSTOMER_ROLES.among(fields)
    state = fit_feature_state(
        load_training_rows(spark, data_dir), roles, standardize=True
    )
    return state, parse_fields(load_table(spark, data_dir, "prospects"), roles)


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each prospect's imputed flags as 0 or 1, and spending as 0 to 2 (-1 if unknown)."""
    fields = [*CUSTOMER_ROLES.flags, *CUSTOMER_ROLES.ordinals]
    state, prospects = _fit_and_parse(spark, data_dir, fields)
    feature_exprs = [
        f"int({feature.sql()}) AS {name}"
        for name, feature in state.available_features().items()
    ]
    return prospects.selectExpr("row_id", *feature_exprs)


def impute_and_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's median-imputed numeric fields, both unscaled and as z-scores."""
    state, prospects = _fit_and_parse(spark, data_dir, CUSTOMER_ROLES.numerics)
    feature_exprs = [
        f"{feature.sql()} AS {name}"
        for name, feature in state.available_features().items()
    ]
    return prospects.selectExpr("row_id", *feature_exprs)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each prospect's categories. Values unseen in training map to all zeros."""
    state, prospects = _fit_and_parse(spark, data_dir, CUSTOMER_ROLES.categories)
    encoded_columns = [
        one_hot(F.col(field), levels).alias(f"{field}_onehot")
        for field, levels in state.cat_levels.items()
    ]
    return prospects.select("row_id", *encoded_columns)


def _build_prospect_vectors(
    spark: SparkSession, data_dir: str, standardize: bool
) -> DataFrame:
    path = scratch_path(spark, "feature-state") + ".json"
    fit_feature_state(
        load_training_rows(spark, data_dir), standardize=standardize
    ).save(spark, path)
    prospects = load_table(spark, data_dir, "prospects")
    return (
        FeatureState.load(spark, path).transform(prospects).select("row_id", "features")
    )


def linear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build prospect feature vectors for logistic regression from a saved and reloaded state."""
    return _build_prospect_vectors(spark, data_dir, standardize=True)


def tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build prospect feature vectors for boosted trees, leaving numeric fields unscaled."""
    return _build_prospect_vectors(spark, data_dir, standardize=False)


def saved_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build prospect feature vectors from the saved state of each of the two served models."""
    versions = registry.parse_versions(load_table(spark, data_dir, "model_artifacts"))
    served_versions = versions.filter(
        F.col("model_key").isin(registry.LOGISTIC_KEY, registry.BOOSTED_KEY)
    )
    states = {
        key: artifact.state
        for key, artifact in registry.load_current(served_versions).items()
    }
    if not states:
        return create_small_dataframe(
            spark, [], "row_id bigint, model_key string, features array<double>"
        )
    roles = FieldRoles.union([state.roles for state in states.values()])
    parsed_df = parse_fields(load_table(spark, data_dir, "prospects"), roles)
    vectors = [
        F.struct(
            F.lit(key).alias("model_key"),
            state.vector(parsed_df.columns).alias("features"),
        )
        for key, state in states.items()
    ]
    return parsed_df.select("row_id", F.inline(F.array(*vectors)))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled customer's class index, with labels indexed in sorted order."""
    return labels.encode_labels(
        load_training_rows(spark, data_dir).select("row_id", TARGET), TARGET
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled customers 80/10/10 into train, validation and test, stratified by class."""
    labelled_df = load_training_rows(spark, data_dir).select("row_id", TARGET)
    return splits.stratified_split(labelled_df, TARGET, ["row_id"], seed=LOGISTIC_SEED)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled customers to five evenly sized, stratified cross-validation folds."""
    labelled_df = load_training_rows(spark, data_dir).select("row_id", TARGET)
    return splits.stratified_folds(labelled_df, TARGET, ["row_id"], seed=LOGISTIC_SEED)


def split_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each split's feature vectors, with preprocessing fitted on train only."""
    customers = load_table(spark, data_dir, "segment_customers")
    output_path = scratch_path(spark, "split-features")
    return build_split_tables(customers, output_path, seed=LOGISTIC_SEED).rows


def refit_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and validation feature vectors used to refit the selected model."""
    customers = load_table(spark, data_dir, "segment_customers")
    output_path = scratch_path(spark, "split-features")
    return build_split_tables(customers, output_path, seed=LOGISTIC_SEED).refit_rows()
