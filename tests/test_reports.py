"""Edge case tests for metrics, rankings, hyperparameter tuning logs and data profiling."""

import math

import pytest
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.operators import metrics, profiling, ranking, trials
from sorthouse.operators.fields import CUSTOMER_ROLES
from sorthouse.sources import class_names
from tests.support import (
    collect_rows_by_key,
    column,
    customers,
    compute_pairwise_auc,
    get_physical_plan,
    collect_rows,
    table,
)


def make_eval_outputs_df(spark, *rows):
    records = [
        (i, 1, 1, "test", label, vector) for i, (label, vector) in enumerate(rows)
    ]
    return table(spark, "eval_outputs", records).withColumn(
        "class_names", F.lit(["Bean", "Leek"])
    )


def test_only_valid_vectors_with_a_label_in_range_are_evaluated(spark):
    invalid_vectors = [
        None,
        [],
        [0.5, None],
        [math.nan, 0.5],
        [-0.1, 1.0],
        [0.0, 1.5],
        [None],
    ]
    invalid_label_rows = [(label, [0.5, 0.5]) for label in (None, -1, 2)]
    df = make_eval_outputs_df(
        spark,
        *((0, v) for v in invalid_vectors),
        *invalid_label_rows,
        (0, [0.5, 0.5]),
        (0, [0.0, 1.0]),
    )
    evaluated_df = metrics.evaluate_outputs(df, keep_skipped=True)
    (summary,) = collect_rows(metrics.accuracy_and_loss(evaluated_df, []))
    expected_loss = (math.log(2) - math.log(1e-7)) / 2
    assert tuple(summary.values()) == pytest.approx((2, 10, 1, 0.5, expected_loss))
    assert column(metrics.evaluate_outputs(df), "prediction", "output_id") == [0, 1]


def test_report_includes_classes_only_in_labels_or_only_in_predictions(spark):
    df = make_eval_outputs_df(
        spark, (0, [1, 0, 0]), (0, [1, 0, 0]), (0, [0, 0, 1]), (1, [1, 0, 0])
    )
    evaluated_df = metrics.evaluate_outputs(df)
    report = collect_rows_by_key(
        metrics.classification_report(evaluated_df, []), "entry"
    )
    assert {entry: tuple(row.values())[1:] for entry, row in report.items()} == {
        "0": pytest.approx((2 / 3, 2 / 3, 2 / 3, 3)),
        "1": (0, 0, 0, 1),
        "2": (0, 0, 0, 0),
        "accuracy": (None, None, 0.5, 4),
        "macro avg": pytest.approx((2 / 9, 2 / 9, 2 / 9, 4)),
        "weighted avg": pytest.approx((0.5, 0.5, 0.5, 4)),
    }
    (summary,) = collect_rows(metrics.summarize(evaluated_df, []))
    assert (summary["class_count"], summary["balanced_accuracy"]) == pytest.approx(
        (2, 1 / 3)
    )


def test_example_predictions_are_limited_before_the_shuffle(spark):
    df = make_eval_outputs_df(spark, *[(0, [1, 0])] * 20, (1, [1, 0])).repartition(3)
    examples_df = metrics.example_predictions(
        metrics.evaluate_outputs(df), ["run_id"], "output_id"
    )
    assert column(examples_df, "output_id", "output_id") == [0, 1, 2, 3, 4, 20]
    assert "Partial" in get_physical_plan(examples_df)


def test_ranking_breaks_ties_by_lower_index_and_uses_index_for_missing_names(spark):
    df = make_eval_outputs_df(spark, (0, [0.0, 0.5, 0.5, -0.0]))
    assert column(ranking.top_classes(df, 9), "class_name", "place") == [
        "Leek",
        "2",
        "Bean",
        "3",
    ]
    assert column(ranking.decode_predictions(df), "class_name", "output_id") == ["Leek"]
    with pytest.raises(ValueError, match="at least 1"):
        ranking.top_classes(df, 0)


def test_percentages_round_half_up(spark):
    (row,) = collect_rows(
        ranking.format_probabilities(
            make_eval_outputs_df(spark, (0, [0.0625, 1.0, 1e-9]))
        )
    )
    assert row["headline"] == "Top prediction: Leek (100.0%)"
    assert row["listing"] == "Leek - 100.0%; Bean - 6.3%; 2 - 0.0%"


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ('[\n "b", "a\\n\\"é", "b"\n]', ["b", 'a\n"é', "b"]),
        ('{"10": "c", "2": "x", "9": "b", "-1": "z", "2": "a"}', ["z", "a", "b", "c"]),
        ("[]", []),
        (" {} ", []),
    ],
)
def test_reads_class_names_from_json(spark, tmp_path, text, names):
    (tmp_path / "names.json").write_text(text, encoding="utf-8")
    names_df = class_names.read_class_names(spark, str(tmp_path / "names.json"))
    assert column(names_df, "class_name", "label_index") == names


def make_tuning_trials_df(spark):
    def make_fold_rows(stage, params, *scores):
        return [
            (1, stage, params, fold, None, score) for fold, score in enumerate(scores)
        ]

    rows = [
        *make_fold_rows(1, [("depth", 10), ("rate", 1)], 0.7, 0.7 + 1e-10),
        *make_fold_rows(1, [("depth", 9), ("rate", 2)], 0.6, 0.8),
        *make_fold_rows(1, [("depth", 1), ("rate", 1)], 0.99, math.nan),
        *make_fold_rows(2, [("rate", 5)], 0.5),
        *make_fold_rows(3, [("alpha", 1)], None),
    ]
    rows_with_ids = [(trial_id, *row) for trial_id, row in enumerate(rows)]
    return table(spark, "tuning_trials", [*rows_with_ids, *[rows_with_ids[2]] * 5])


def test_best_candidates_breaks_near_ties_by_grid_order_and_excludes_failures(spark):
    best_by_stage = collect_rows_by_key(
        trials.best_candidates(make_tuning_trials_df(spark)), "stage"
    )
    assert set(best_by_stage) == {1, 2}
    assert best_by_stage[1]["params"][0] == {"param": "depth", "setting": 9}
    assert tuple(best_by_stage[1].values())[-3:] == (2, 3, 1)


def test_later_stages_override_even_with_a_lower_score(spark):
    final_params = collect_rows(trials.staged_best_params(make_tuning_trials_df(spark)))
    expected = {(1, "depth", 9, 1, 0.5), (1, "rate", 5, 2, 0.5)}
    assert {tuple(row.values()) for row in final_params} == expected


def test_tuning_surface_orders_candidates_by_parameter_value(spark, either_size):
    first_stage_df = trials.tuning_surface(make_tuning_trials_df(spark)).filter(
        "stage = 1"
    )
    assert column(first_stage_df, "setting_a", "candidate") == [1, 9, 10]
    assert column(first_stage_df, "mean_score", "candidate") == pytest.approx(
        [0.99, 0.7, 0.7]
    )


def test_distributions_skip_infinities_and_require_two_values_for_stddev(
    spark, either_size
):
    df = customers(
        spark,
        age=["1", "2", "10", "inf", None],
        segmentation=["A", "A", "B", "C", None],
    )
    distributions = collect_rows_by_key(
        profiling.numeric_distributions(df, ["age"], "segmentation"), "scope"
    )
    assert {scope: tuple(row.values())[2:] for scope, row in distributions.items()} == {
        "all": pytest.approx((3, 2, 1, 1.5, 2, 6, 10, 13 / 3, math.sqrt(73 / 3))),
        "segment A": pytest.approx((2, 0, 1, 1.25, 1.5, 1.75, 2, 1.5, math.sqrt(0.5))),
        "segment B": (1, 0, 10, 10, 10, 10, 10, 10, None),
        "segment C": (0, 1, *[None] * 7),
    }


def test_correlations_use_pairwise_complete_rows_and_are_null_for_constants(spark):
    df = customers(
        spark,
        age=["1", "2", "3", "900"],
        family_size=["6", "4", "2", "inf"],
        work_experience=["0.1"] * 4,
    ).repartition(3)
    correlations = collect_rows_by_key(
        profiling.feature_correlations(df, CUSTOMER_ROLES), "field_a", "field_b"
    )
    assert len(correlations) == 21
    assert tuple(correlations["age", "family_size"].values())[2:] == pytest.approx(
        (3, -1)
    )
    assert tuple(correlations["age", "work_experience"].values())[2:] == (4, None)
    assert tuple(correlations["age", "gender"].values())[2:] == (0, None)
    assert profiling.feature_correlations(df.limit(0), CUSTOMER_ROLES).count() == 21


def test_column_profile_estimates_distinct_counts(spark):
    df = spark.range(200_000).selectExpr(
        "id",
        "array('', 'NaN', NULL, ' ')[int(id % 4)] AS text",
        "string(NULL) AS nothing",
    )
    profile = collect_rows_by_key(profiling.column_profile(df), "field")
    assert profile["id"]["distinct_estimate"] == pytest.approx(200_000, rel=0.03)
    assert tuple(profile["text"].values()) == ("text", 200_000, 50_000, 3)
    assert tuple(profile["nothing"].values()) == ("nothing", 200_000, 200_000, 0)


def test_auc_is_exact_when_tied_scores_span_partitions(spark, set_limit):
    probabilities = [0.5 if n % 4 else n % 7 / 8 for n in range(120)]
    labels = [
        int(n % 3 == 0 or probability > 0.5)
        for n, probability in enumerate(probabilities)
    ]
    vectors = [[1 - probability, probability] for probability in probabilities]
    set_limit(limits.RANKED_SCORES, 40)
    evaluated_df = metrics.evaluate_outputs(
        make_eval_outputs_df(spark, *zip(labels, vectors))
    )
    report_df = metrics.roc_auc_report(evaluated_df, ["run_id"])
    assert ", 12), REPARTITION_BY_NUM" in get_physical_plan(report_df)
    report = collect_rows_by_key(report_df, "entry")
    assert report["1"]["auc"] == pytest.approx(
        compute_pairwise_auc(probabilities, labels), abs=1e-12
    )
    one_hot_labels = [index == label for label in labels for index in range(2)]
    micro_auc = compute_pairwise_auc(
        [score for vector in vectors for score in vector], one_hot_labels
    )
    assert report["micro avg"]["auc"] == pytest.approx(micro_auc, abs=1e-12)
