"""Test that boosted trees match a naive reference regardless of how training is distributed."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import numpy as np
import pytest

from sorthouse import limits
from sorthouse.arrays import softmax
from sorthouse.learning.binning import MAX_BINS, find_cuts
from sorthouse.learning.boosting import (
    Booster,
    BoostingParams,
    FitSpec,
    fit_boosted_trees,
)
from sorthouse.learning.examples import training_examples
from sorthouse.learning.search import (
    BoostingGrids,
    cross_validate_boosted,
    search_boosted,
)
from sorthouse.operators.features import fit_feature_state
from sorthouse.plans import training
from tests.support import column, customers, collect_rows


def compute_reference_scores(features, labels, params):
    """Compute boosting scores using exact greedy split finding on unaggregated rows."""

    def soft_threshold_sum(gradient):
        return np.sign(gradient.sum()) * max(abs(gradient.sum()) - params.reg_alpha, 0)

    def compute_leaf_values(node_mask, g, h, depth):
        def structure_score(mask):
            return soft_threshold_sum(g[mask]) ** 2 / (
                h[mask].sum() + params.reg_lambda
            )

        best_split, best_gain = None, 1e-6
        for values in features if depth else []:
            for threshold in np.unique(values[node_mask])[1:]:
                child_masks = node_mask & (values < threshold), node_mask & (
                    values >= threshold
                )
                gain = sum(map(structure_score, child_masks)) - structure_score(
                    node_mask
                )
                if (
                    gain > best_gain
                    and min(h[mask].sum() for mask in child_masks)
                    >= params.min_child_weight
                ):
                    best_split, best_gain = child_masks, gain + 1e-9
        if best_split:
            return sum(
                compute_leaf_values(mask, g, h, depth - 1) for mask in best_split
            )
        return (
            node_mask
            * -params.learning_rate
            * soft_threshold_sum(g[node_mask])
            / (h[node_mask].sum() + params.reg_lambda)
        )

    scores = np.zeros((3, len(labels)))
    root_mask = np.ones(len(labels), dtype=bool)
    for _ in range(params.n_estimators):
        for class_index, p in enumerate(softmax(scores)):
            gradient, hessian = p - (labels == class_index), 2 * p * (1 - p)
            scores[class_index] += compute_leaf_values(
                root_mask, gradient, hessian, params.max_depth
            )
    return scores


@pytest.mark.parametrize(
    "params",
    [
        BoostingParams(n_estimators=4),
        BoostingParams(4, 7.0, 0.5, n_estimators=3, reg_alpha=1.5, reg_lambda=3.0),
        BoostingParams(2, 0.0, 0.1, n_estimators=3, reg_lambda=0.0),
    ],
)
def test_trees_match_reference(training_data, params):
    forest = fit_boosted_trees(training_data.examples, params)
    expected = compute_reference_scores(
        training_data.features, training_data.labels, params
    )
    assert forest.scores(training_data.features) == pytest.approx(expected, abs=1e-5)


def test_trees_match_reference_with_many_profiles_and_bins(spark):
    rng = np.random.default_rng(5)
    age, experience, family_size, profession = (
        rng.integers(0, high, 6000) for high in (200, 30, 9, 6)
    )
    labels = np.where(
        rng.random(6000) < 0.3, profession % 3, (age // 80 + experience // 20) % 3
    )
    fields = {
        "age": age,
        "work_experience": experience,
        "family_size": family_size,
        "profession": profession,
    }
    string_fields = {name: list(map(str, values)) for name, values in fields.items()}
    df = customers(
        spark, **string_fields, segmentation=["ABC"[label] for label in labels]
    )
    state = fit_feature_state(df, standardize=False)
    params = BoostingParams(n_estimators=2)
    features = np.array(column(state.transform(df), "features")).T
    with training_examples(df, state, "segmentation", ["A", "B", "C"]) as examples:
        forest = fit_boosted_trees(examples, params)
    expected = compute_reference_scores(features, labels, params)
    assert forest.scores(features) == pytest.approx(expected, abs=1e-5)


def test_trees_are_independent_of_partitioning(training_data):
    specs = [
        FitSpec(
            BoostingParams(max_depth=2, n_estimators=8), held_out=0, tally_at=[3, 8]
        ),
        FitSpec(
            BoostingParams(max_depth=4, n_estimators=3, reg_alpha=0.5), tally_at=[3]
        ),
    ]
    expected_fits = Booster(training_data.examples).fit_all(specs)
    actual_fits = Booster(training_data.examples, partitions=20).fit_all(specs)
    for spec, actual, expected in zip(specs, actual_fits, expected_fits):
        assert [t.tolist() for t in actual.forest.trees] == [
            t.tolist() for t in expected.forest.trees
        ]
        for n_rounds in spec.tally_at:
            assert actual.tallies[n_rounds] == pytest.approx(expected.tallies[n_rounds])


def test_large_search_runs_concurrent_jobs_and_produces_same_trees(spark):
    df = spark.range(7_000).selectExpr(
        "string(id % 100) AS age",
        "string(id DIV 100) AS work_experience",
        "string((id % 100 DIV 30 + id % 7 DIV 5) % 4) AS segmentation",
    )
    state = fit_feature_state(df, standardize=False)
    tracker = spark.sparkContext.statusTracker()
    specs = [
        FitSpec(BoostingParams(1, learning_rate=n / 200, n_estimators=20))
        for n in range(1, 151)
    ]
    with training_examples(df, state, "segmentation", list("0123")) as examples:
        booster, active_job_counts = Booster(examples), []
        expected_fits = booster.fit_all(specs[:2])
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(booster.fit_all, specs)
            while wait([future], timeout=0.01).not_done:
                active_job_counts.append(len(tracker.getActiveJobsIds()))
    assert max(active_job_counts) == 2
    for actual, expected in zip(future.result(), expected_fits):
        assert [t.tolist() for t in actual.forest.trees] == [
            t.tolist() for t in expected.forest.trees
        ]


@pytest.mark.parametrize("learning_rate", [0.3, 2000.0])
def test_trees_match_reference_with_many_rows_per_profile(spark, learning_rate):
    row_counts = [1500, 511, 3, 512, 2100, 40, 1, 700, 1300]
    age, labels = np.divmod(np.repeat(np.arange(9), row_counts), 3)
    df = customers(
        spark, age=list(map(str, age)), segmentation=["ABC"[label] for label in labels]
    )
    state = fit_feature_state(df, standardize=False)
    params = BoostingParams(2, 0.0, learning_rate, n_estimators=2)
    features = np.array(column(state.transform(df), "features")).T
    with training_examples(df, state, "segmentation", ["A", "B", "C"]) as examples:
        forest = fit_boosted_trees(examples, params)
    expected = compute_reference_scores(features, labels, params)
    assert forest.scores(features) == pytest.approx(expected, rel=1e-5, abs=1e-5)


def test_fits_run_sequentially_when_scores_exceed_memory_limit(
    training_data, set_limit, monkeypatch
):
    specs = [
        FitSpec(BoostingParams(n_estimators=2), held_out=fold) for fold in range(3)
    ]
    booster = Booster(training_data.examples)
    batches = []
    expected_fits = booster.fit_all(specs)
    fit_batch = booster._fit_together
    monkeypatch.setattr(
        booster,
        "_fit_together",
        lambda batch: batches.append(batch) or fit_batch(batch),
    )
    set_limit(limits.SCORE_BYTES, 1)
    for actual, expected in zip(booster.fit_all(specs), expected_fits, strict=True):
        assert [t.tolist() for t in actual.forest.trees] == [
            t.tolist() for t in expected.forest.trees
        ]
    assert batches == [(spec,) for spec in specs]


def test_deep_tree_cv_scores_match_prediction_accuracy(training_data):
    params = BoostingParams(
        max_depth=14, min_child_weight=0.0, n_estimators=2, reg_lambda=0.0
    )
    result, forests = cross_validate_boosted(training_data.examples, params)
    assert max(len(tree) for tree in forests[0].trees) > 128
    for fold, forest in enumerate(forests):
        is_correct = (
            forest.scores(training_data.features).argmax(axis=0) == training_data.labels
        )
        assert result.scores[fold] == is_correct[training_data.folds == fold].mean()
        assert (
            result.train_scores[fold] == is_correct[training_data.folds != fold].mean()
        )
        assert result.train_scores[fold] > result.scores[fold] + 0.1


def test_high_cardinality_features_use_quantile_bins(spark, either_size):
    ages = [str(i if i < 2000 else 0) for i in range(3000)]
    df = customers(spark, age=ages, segmentation=["A", "B"] * 1500).select(
        "age", "segmentation"
    )
    state = fit_feature_state(df, standardize=False)
    with training_examples(df, state, "segmentation", ["A", "B"]) as examples:
        cuts = find_cuts(examples)
    assert 150 < len(cuts.threshold) < MAX_BINS
    assert cuts.threshold[0] == 1 and np.diff(cuts.threshold).max() == 12


def test_constant_features_predict_class_priors(spark):
    df = customers(spark, segmentation=["A"] * 30 + ["B"] * 10)
    state = fit_feature_state(df, standardize=False)
    with training_examples(df, state, "segmentation", ["A", "B"]) as examples:
        scores = fit_boosted_trees(examples).scores(
            np.zeros((len(state.feature_columns), 1))
        )
    assert softmax(scores).ravel() == pytest.approx([0.75, 0.25], abs=1e-3)


def test_search_reuses_best_params_from_earlier_stages(training_data):
    grids = BoostingGrids((1, 3), (1.0,), (0.01, 0.3), (2, 9), (0.0, 50.0), (1.0,))
    initial_params = BoostingParams(n_estimators=5)
    result = search_boosted(
        training_data.examples, grids, metric="neg_log_loss", start=initial_params
    )
    assert [len(stage) for stage in result.stages] == [2, 4, 2]
    assert [candidate.params["n_estimators"] for candidate in result.stages[1]] == [
        2,
        9,
        2,
        9,
    ]
    assert BoostingParams(**result.best.params) == replace(
        initial_params, n_estimators=9
    )
    assert len(result.model.trees) == 9 * 3

    two_round_candidate = result.stages[1][2]
    params = BoostingParams(**two_round_candidate.params)
    standalone_result, _ = cross_validate_boosted(
        training_data.examples, params, metric="neg_log_loss"
    )
    assert two_round_candidate.scores == pytest.approx(standalone_result.scores)


def test_fitted_trees_generalize_to_held_out_customers(spark, medium_data):
    rows = collect_rows(
        training.fit_boosted_trees(spark, medium_data).filter("split_name != 'train'")
    )
    assert np.mean([row["prediction"] == row["segmentation"] for row in rows]) > 0.58
    assert (
        np.mean([-np.log(row["probabilities"][row["segmentation"]]) for row in rows])
        < 1.05
    )


def test_fold_scores_match_accuracy_of_returned_predictions(spark, medium_data):
    rows = collect_rows(training.cross_validate_boosted(spark, medium_data))
    rows_by_fold = [[row for row in rows if row["fold"] == fold] for fold in range(5)]
    correct_by_fold = [
        [row["prediction"] == row["segmentation"] for row in fold_rows]
        for fold_rows in rows_by_fold
    ]
    accuracies = [np.mean(is_correct) for is_correct in correct_by_fold]
    assert all(row["fold_score"] == accuracies[row["fold"]] for row in rows)
    assert rows[0]["cv_score"] == pytest.approx(np.mean(accuracies))
    majority_baseline = max(
        Counter(row["segmentation"] for row in rows).values()
    ) / len(rows)
    assert rows[0]["cv_score"] >= majority_baseline + 0.24

    curve = collect_rows(training.boosting_curve(spark, medium_data))
    assert (curve[-1]["n_estimators"], curve[-1]["accuracy"]) == (
        100,
        rows[0]["cv_score"],
    )
    assert curve[-1]["gap"] > curve[0]["gap"] > 0
