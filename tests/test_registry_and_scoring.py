"""Tests for publishing, loading and scoring with segment models."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.jobs import segment_scoring
from sorthouse.learning.artifact import Artifact
from sorthouse.learning.models import NODE, Forest, LinearModel
from sorthouse.operators.features import FeatureState, NumericStats
from sorthouse.operators.fields import FieldRoles
from sorthouse.operators.scoring import score, score_routed
from sorthouse.sources import registry
from tests.support import (
    collect_rows_by_key,
    column,
    customers,
    is_close,
    get_physical_plan,
    collect_rows,
    table,
)

FEATURE_STATE = FeatureState({}, {"age": NumericStats(30, 30, 10)}, {}, ["age"])
STUMP = np.array(
    [(0, 30, 2, 1, 0), (-1, 0, -1, -1, 1), (-1, 0, -1, -1, -1)], dtype=NODE
)
SINGLE_LEAF_TREE = np.array([(-1, 0, -1, -1, 0.5)], dtype=NODE)
FOREST = Forest(np.array([0, 0.5]), [1, 0], [STUMP, SINGLE_LEAF_TREE])
FOREST_ARTIFACT = Artifact("", ["young", "old"], FEATURE_STATE, FOREST)
LINEAR_ARTIFACT = replace(
    FOREST_ARTIFACT, model=LinearModel(np.array([0.0, -30]), np.array([[0.0], [1]]))
)


def named(spark, *file_names):
    return table(
        spark,
        "model_artifacts",
        [replace(FOREST_ARTIFACT, file_name=n).to_row() for n in file_names],
    )


def test_tree_split_uses_strict_less_than(spark):
    scored_df = score(
        customers(spark, age=["29.999999999", "30", None, "inf"]), FOREST_ARTIFACT
    )
    assert column(scored_df, "prediction") == ["young", "old", "old", "young"]
    assert column(scored_df, "probabilities")[1]["old"] == pytest.approx(
        1 / (1 + np.exp(-1))
    )


def test_logistic_scoring_runs_in_jvm_and_handles_extreme_logits(spark):
    df = customers(spark, age=["30", "1e6", "-1e6", "31"])
    scored_df = score(df, LINEAR_ARTIFACT)
    assert column(scored_df, "prediction") == ["young", "old", "young", "old"]
    assert is_close(
        collect_rows(scored_df),
        collect_rows(score_routed(df, [LINEAR_ARTIFACT], F.lit(0))),
    )
    assert "Python" not in get_physical_plan(
        scored_df
    ) and "Exchange" not in get_physical_plan(scored_df)


def test_one_vs_rest_probabilities_are_normalised_sigmoids(spark):
    artifact = replace(
        LINEAR_ARTIFACT, model=replace(LINEAR_ARTIFACT.model, one_vs_rest=True)
    )
    (probs,) = column(score(customers(spark, age=["32"]), artifact), "probabilities")
    sigmoid = 1 / (1 + np.exp(-2))
    assert probs["old"] == pytest.approx(sigmoid / (sigmoid + 0.5))


def test_routed_scoring_uses_labels_of_selected_model(spark):
    three_class_model = LinearModel(np.array([0.0, 0, 1]), np.zeros((3, 1)))
    models = [
        FOREST_ARTIFACT,
        replace(FOREST_ARTIFACT, class_labels=["x", "y", "z"], model=three_class_model),
    ]
    model_index = F.expr("array(1, NULL, 0, 1)[row_id]")
    scored_df = score_routed(customers(spark, age=["50"] * 4), models, model_index)
    assert column(scored_df, "prediction") == ["z", None, "old", "z"]


def test_union_rejects_conflicting_field_roles():
    with pytest.raises(ValueError, match="age"):
        FieldRoles.union([FieldRoles(numerics=["age"]), FieldRoles(categories=["age"])])


def test_current_version_is_latest_file_name_for_exact_model_key(spark):
    latest = "xgb_20260102_000000.pkl"
    trial = "xgb_trial_20270101_000000.pkl"
    ignored = ["xgb_latest.pkl", "xgb_20280101_000000.pkl.bak"]
    artifacts_df = named(spark, "xgb_20260101_235959.pkl", latest, trial, *ignored)
    assert registry.current_names(artifacts_df) == {"xgb": latest, "xgb_trial": trial}
    with pytest.raises(LookupError, match="logreg"):
        registry.load_current(artifacts_df, ["logreg"])


def test_publish_round_trips_artifacts_without_overwriting(spark, tmp_path):
    registry_dir = str(tmp_path / "registry")
    now = datetime(2026, 3, 1, 1, 30, tzinfo=timezone(timedelta(hours=2)))
    originals = [
        replace(FOREST_ARTIFACT, cv_params={"C": 2.0}, metadata={"seed": 1}),
        LINEAR_ARTIFACT,
    ]
    names = [
        registry.publish(spark, artifact, registry_dir, "a/b=é", now)
        for artifact in originals
    ]
    assert names == ["a/b=é_20260228_233000.pkl", "a/b=é_20260228_233001.pkl"]
    loaded = registry.load_artifacts(registry.read_registry(spark, registry_dir), names)
    assert [replace(a, file_name="").to_row() for a in loaded] == [
        a.to_row() for a in originals
    ]


def test_publish_rows_appends_only_new_artifacts(spark, tmp_path):
    first = "xgb_20260101_000000.pkl"
    second = "xgb_20260102_000000.pkl"
    registry_dir = str(tmp_path / "registry")
    assert registry.read_registry(spark, registry_dir).count() == 0
    assert registry.publish_rows(named(spark, first, "badly named"), registry_dir) == 1
    assert registry.publish_rows(named(spark, first, second), registry_dir) == 1
    assert set(
        collect_rows_by_key(registry.read_registry(spark, registry_dir), "file_name")
    ) == {first, second}


def test_failed_publish_leaves_no_partial_output(spark, tmp_path):
    failing_df = named(spark, "xgb_20260101_000000.pkl").repartition(1)
    failing_df = failing_df.withColumn(
        "scoring", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        registry.publish_rows(failing_df, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_rejects_models_only_when_total_parameters_exceed_limit(spark, set_limit):
    small_artifact = replace(
        FOREST_ARTIFACT, model=Forest(np.zeros(2), [0], [SINGLE_LEAF_TREE])
    )
    row = replace(small_artifact, file_name="small_20260101_000000.pkl").to_row()
    artifacts_df = named(spark, "xgb_20260101_000000.pkl").union(
        table(spark, "model_artifacts", [row])
    )
    set_limit(limits.MODEL_PARAMETERS, 5)
    assert list(registry.load_current(artifacts_df)) == ["small", "xgb"]
    set_limit(limits.MODEL_PARAMETERS, 4)
    with pytest.raises(
        ValueError, match="more than 4 .* spark.sorthouse.maxModelParameters"
    ):
        registry.load_current(artifacts_df)


def test_refresh_scores_only_stale_and_missing_rows(spark, tmp_path):
    old_model = replace(LINEAR_ARTIFACT, file_name="old")
    new_model = replace(FOREST_ARTIFACT, file_name="new")
    df = customers(spark, age=["30", "50", "20"])
    segment_scoring.refresh_predictions(
        df.filter("row_id < 2"), old_model, str(tmp_path)
    )
    for _ in range(2):
        current_df = segment_scoring.refresh_predictions(df, new_model, str(tmp_path))
        assert column(current_df, "prediction") == ["old", "old", "young"]
        assert column(current_df, "previous_prediction") == ["young", "old", None]
        assert sorted(path.name for path in tmp_path.iterdir()) == [
            "batch=0",
            "batch=1",
        ]


def test_compare_models_handles_unknown_labels_null_labels_and_empty_registry(spark):
    artifacts_df = named(spark, "xgb_20260101_000000.pkl")
    df = customers(spark, age=["50", "50", "50"], segmentation=["old", "ancient", None])
    (result,) = collect_rows(
        segment_scoring.compare_models(df, artifacts_df, "segmentation")
    )
    assert (result["row_count"], result["accuracy"], result["is_current"]) == (
        2,
        0.5,
        True,
    )
    assert result["log_loss"] == pytest.approx(
        (np.log1p(np.exp(-1)) - np.log(1e-7)) / 2
    )

    unlabelled_df = df.filter("row_id = 2")
    (result,) = collect_rows(
        segment_scoring.compare_models(unlabelled_df, artifacts_df, "segmentation")
    )
    assert (result["row_count"], result["accuracy"], result["log_loss"]) == (
        0,
        None,
        None,
    )
    assert segment_scoring.compare_models(df, named(spark), "segmentation").count() == 0
