"""Tests for logistic regression convergence and hyperparameter search scoring."""

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from sorthouse.arrays import softmax
from sorthouse.jobs.segment_training import train_two_class_model
from sorthouse.learning import partials, tallies
from sorthouse.learning.boosting import BoostingParams
from sorthouse.learning.examples import training_examples
from sorthouse.learning.logistic import (
    LogisticOptions,
    fit_logistic,
    fit_logistic_models,
    compute_objectives,
)
from sorthouse.learning.search import (
    boosting_curve,
    cross_validate_boosted,
    search_logistic,
)
from sorthouse.operators.features import fit_feature_state
from sorthouse.plans import training
from sorthouse.plans.features import load_training_rows
from sorthouse.sources import registry
from tests.support import (
    collect_rows_by_key,
    compute_pairwise_auc,
    generate_random_customers,
    collect_rows,
)


def compute_loss_gradient(model, data, mask=slice(None)):
    features = data.features[:, mask]
    margins = model.margins(data.features[:, mask])
    probs = 1 / (1 + np.exp(-margins)) if model.one_vs_rest else softmax(margins)
    residuals = probs - np.eye(3)[data.labels[mask]].T
    return residuals @ features.T, residuals.sum(axis=1)


@pytest.mark.parametrize("one_vs_rest", [False, True])
@pytest.mark.parametrize("solver", ["newton", "mllib"])
def test_l2_fit_converges_to_zero_gradient(training_data, solver, one_vs_rest):
    options = LogisticOptions(one_vs_rest=one_vs_rest, solver=solver)
    (model,) = fit_logistic_models(training_data.examples, [(0.5, 1)], options)
    weight_grad, intercept_grad = compute_loss_gradient(
        model, training_data, training_data.folds != 1
    )
    assert np.abs(0.5 * weight_grad + model.weights).max() < 0.01
    assert np.abs(intercept_grad).max() < 0.01
    assert one_vs_rest or model.intercepts.sum() == pytest.approx(0, abs=1e-12)


def test_l1_fit_is_sparse_and_optimal(training_data):
    model = fit_logistic(training_data.examples, 0.1, LogisticOptions(penalty="l1"))
    grad = 0.1 * compute_loss_gradient(model, training_data)[0]
    nonzero = model.weights != 0
    assert 0 < nonzero.sum() < nonzero.size / 2
    assert grad[nonzero] == pytest.approx(-np.sign(model.weights[nonzero]), abs=0.01)
    assert np.abs(grad[~nonzero]).max() <= 1.01


def test_unpenalised_fit_handles_collinear_features(training_data):
    model = fit_logistic(
        training_data.examples, options=LogisticOptions(penalty="none")
    )
    assert np.abs(compute_loss_gradient(model, training_data)[0]).max() < 0.05


def test_objective_is_unchanged_by_executor_side_aggregation(
    training_data, monkeypatch
):
    model = fit_logistic(training_data.examples, 2.0)
    probs = softmax(model.scores(training_data.features))
    loss = -np.log(np.choose(training_data.labels, probs)).sum()
    monkeypatch.setattr(partials, "MAX_COLLECTED_BYTES", 0)
    actual = compute_objectives(training_data.examples, model, 2.0, LogisticOptions())
    assert actual == pytest.approx([2 * loss + (model.weights**2).sum() / 2] * 3)


def test_search_scores_match_individually_fitted_models(training_data):
    result = search_logistic(training_data.examples, [1e-4, 1.0, 1.0])
    (candidates,) = result.stages
    assert result.best is candidates[1]
    (model,) = fit_logistic_models(
        training_data.examples, [(1.0, 2)], LogisticOptions()
    )
    is_correct = (
        model.scores(training_data.features).argmax(axis=0) == training_data.labels
    )
    held_out = training_data.folds == 2
    for mask, scores in [
        (held_out, result.best.scores),
        (~held_out, result.best.train_scores),
    ]:
        recalls = [
            is_correct[mask & (training_data.labels == label)].mean()
            for label in range(3)
        ]
        assert scores[2] == pytest.approx(np.mean(recalls))
    assert result.best.held_out_counts[2] == held_out.sum()
    assert (
        np.abs(
            compute_loss_gradient(result.model, training_data)[0] + result.model.weights
        ).max()
        < 0.01
    )


def test_computes_metrics_from_confusion_matrix():
    # Class 2 appears only as a prediction, and class 3 never occurs.
    counts = np.array([[3, 0, 1, 0, 2.0], [1, 1, 0, 0, 1.0], [0] * 5, [0] * 5])
    assert {
        metric: tallies.score(counts, metric) for metric in tallies.METRICS
    } == pytest.approx(
        {
            "accuracy": 4 / 6,
            "balanced_accuracy": (3 / 4 + 1 / 2) / 2,
            "neg_log_loss": -0.5,
            **dict.fromkeys(["precision_micro", "recall_micro", "f1_micro"], 4 / 6),
            "precision_macro": (3 / 4 + 1) / 3,
            "precision_weighted": (3 + 2) / 6,
            "recall_macro": (3 / 4 + 1 / 2) / 3,
            "recall_weighted": 4 / 6,
            "f1_macro": (3 / 4 + 2 / 3) / 3,
            "f1_weighted": (3 + 4 / 3) / 6,
        }
    )


def test_rejects_unknown_metric_and_penalty(training_data):
    with pytest.raises(ValueError, match="metric"):
        search_logistic(training_data.examples, metric="luck")
    with pytest.raises(ValueError, match="penalty"):
        LogisticOptions(penalty="l3")


@pytest.mark.parametrize(
    ("query", "c"),
    [
        (training.fit_logistic, 1),
        (training.fit_logistic_l1, 0.01),
        (training.fit_logistic_one_vs_rest, 1),
    ],
)
def test_query_coefficients_minimise_penalised_objective(spark, medium_data, query, c):
    train_df = load_training_rows(spark, medium_data)
    state = fit_feature_state(train_df, standardize=True)
    encoded_rows = collect_rows(state.transform(train_df))
    inputs = np.array([[*row["features"], 1] for row in encoded_rows]).T
    y_true = np.array(
        [[row["segmentation"] == label for row in encoded_rows] for label in "ABCD"]
    )

    actual = collect_rows_by_key(
        query(spark, medium_data), "class_label", "feature_name"
    )
    names = [*state.feature_columns, "(intercept)"]
    assert len(actual) == 4 * len(names)
    coefs = np.array(
        [[actual[label, name]["coefficient"] for name in names] for label in "ABCD"]
    )
    margins, weights = coefs @ inputs, coefs[:, :-1]
    if query is training.fit_logistic_one_vs_rest:
        probs = 1 / (1 + np.exp(-margins))
        objective = -np.log(abs(~y_true - probs))[0].sum() + (weights[0] ** 2).sum() / 2
    else:
        probs = softmax(margins)
        penalty = abs(weights) if query is training.fit_logistic_l1 else weights**2 / 2
        objective = -c * np.log(probs[y_true]).sum() + penalty.sum()
    assert actual["A", "(intercept)"]["objective"] == pytest.approx(objective)

    neg_grad = c * (y_true - probs) @ inputs[:-1].T
    if query is training.fit_logistic_l1:
        assert neg_grad[weights != 0] == pytest.approx(
            np.sign(weights[weights != 0]), abs=0.02
        )
        assert abs(neg_grad).max() <= 1.02
    else:
        assert neg_grad == pytest.approx(weights, abs=0.02)


@pytest.mark.parametrize("solver", ["newton", "mllib"])
def test_binary_classification_defaults_to_binomial_model(spark, solver):
    train_df = generate_random_customers(spark, 400).filter("segmentation != 'C'")
    state = fit_feature_state(train_df, standardize=True)
    with training_examples(train_df, state, "segmentation", ["A", "B"]) as examples:
        binomial = fit_logistic(examples, 0.5, LogisticOptions(solver=solver))
        # The multinomial model splits the weights into -w/2 and w/2, which halves the L2 penalty.
        multinomial = fit_logistic(examples, 0.25, LogisticOptions(multinomial=True))
    encoded_rows = collect_rows(state.transform(train_df))
    features = np.array([row["features"] for row in encoded_rows]).T
    residuals = [row["segmentation"] == "B" for row in encoded_rows] - softmax(
        binomial.scores(features)
    )[1]
    assert not binomial.weights[0].any()
    assert 0.5 * features @ residuals == pytest.approx(binomial.weights[1], abs=0.01)
    assert 2 * multinomial.weights[1] == pytest.approx(binomial.weights[1], abs=0.01)


def test_search_supports_roc_auc_metric(training_data):
    def compute_macro_auc(model, mask):
        probs = softmax(model.scores(training_data.features))
        labels = training_data.labels
        return np.mean(
            [compute_pairwise_auc(probs[k, mask], labels[mask] == k) for k in range(3)]
        )

    examples = training_data.examples
    held_out = training_data.folds == 1
    logistic = search_logistic(examples, [1.0], metric="roc_auc", refit=False).best
    (model,) = fit_logistic_models(examples, [(1.0, 1)], LogisticOptions())
    assert logistic.scores[1] == pytest.approx(
        compute_macro_auc(model, held_out), abs=1e-4
    )
    assert logistic.train_scores[1] == pytest.approx(
        compute_macro_auc(model, ~held_out), abs=1e-4
    )

    boosted, _ = boosting_curve(examples, [2, 5], metric="roc_auc")
    _, forests = cross_validate_boosted(examples, BoostingParams(n_estimators=2))
    assert boosted.scores[1] == pytest.approx(compute_macro_auc(forests[1], held_out))


def test_search_accepts_mllib_evaluator_as_metric(training_data):
    by_name, by_evaluator = (
        search_logistic(training_data.examples, [0.1], metric=metric, refit=False).best
        for metric in (
            "neg_log_loss",
            MulticlassClassificationEvaluator(metricName="logLoss"),
        )
    )
    assert by_evaluator.scores == pytest.approx(by_name.scores)


def test_trains_one_vs_rest_model_for_single_segment(spark, medium_data, tmp_path):
    rows = collect_rows(training.train_two_class_model(spark, medium_data))
    source_rows = collect_rows_by_key(load_training_rows(spark, medium_data), "row_id")
    assert len(rows) == len(source_rows)
    for row in rows:
        assert row["target"] == (source_rows[row["row_id"]]["segmentation"] == "A")
        assert row["prediction"] == (row["probability"] > 0.5)
        assert (row["fold"] in range(5)) == (row["split_name"] == "train")
    test_pairs = [
        (row["probability"], row["target"])
        for row in rows
        if row["split_name"] == "test"
    ]
    assert min(compute_pairwise_auc(*zip(*test_pairs)), rows[0]["cv_score"]) >= 0.7
    with pytest.raises(ValueError, match="segment 'Z'"):
        train_two_class_model(
            load_training_rows(spark, medium_data), "Z", *[str(tmp_path)] * 2
        )


def test_search_query_selects_and_publishes_best_model(spark, medium_data, tmp_path):
    rows = collect_rows(training.search_logistic(spark, medium_data, str(tmp_path)))
    best_rows = [row for row in rows if row["is_best"]]
    assert (len(rows), len(best_rows)) == (60, 5)
    assert best_rows[0]["mean_score"] == max(row["mean_score"] for row in rows) >= 0.5
    published = registry.load_current(registry.read_registry(spark, str(tmp_path)))
    assert published["logreg"].cv_params == {"C": best_rows[0]["c"]}
