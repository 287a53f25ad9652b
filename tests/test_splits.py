"""Tests for ranking, label encoding, stratified splits, folds and batch assignment."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.operators.labels import encode_labels
from sorthouse.operators.ordering import quantile, running_totals
from sorthouse.operators.splits import (
    assign_batches,
    stratified_folds,
    stratified_split,
)
from sorthouse.sources.tables import create_small_dataframe
from tests.support import column, customers, get_physical_plan, collect_rows


def make_customers_with_class_sizes(spark, **class_sizes):
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return customers(spark, segmentation=[*labels, None])


def split(df, seed=45, **fractions):
    return stratified_split(df, "segmentation", ["row_id"], seed=seed, **fractions)


def counts(df, *columns):
    return Counter(tuple(row[name] for name in columns) for row in collect_rows(df))


def test_running_totals_with_skewed_and_null_keys(spark, either_size):
    rows = [
        (i, "hot" if i % 10 else ["rare", None][i % 20 // 10], i % 4)
        for i in range(500)
    ]
    df = create_small_dataframe(
        spark, rows, "row_id int, kind string, weight int"
    ).repartition(3)
    result = collect_rows(running_totals(df, ["kind"], ["row_id"], ["weight"]))
    assert len(result) == len(rows)
    for row in result:
        group = [(i, weight) for i, kind, weight in rows if kind == row["kind"]]
        assert row["weight_before"] == sum(
            weight for i, weight in group if i < row["row_id"]
        )
        assert row["weight_total"] == sum(weight for _, weight in group)


def test_quantiles_of_a_frequency_table(spark, either_size):
    values = np.random.default_rng(0).normal(size=40)
    weights = np.arange(40) % 5
    df = create_small_dataframe(
        spark, list(zip(values, weights)), "value double, rows bigint"
    )
    probabilities = [0, 0.1, 0.25, 0.5, 0.99, 1]
    ranked_df = running_totals(df, [], ["value"], ["rows"])
    actual = ranked_df.agg(
        *(quantile("value", "rows", p) for p in probabilities)
    ).first()
    assert list(actual) == pytest.approx(
        np.quantile(np.repeat(values, weights), probabilities)
    )


@pytest.mark.parametrize("max_classes", [3, 2])
def test_labels_are_encoded_in_code_point_order(
    spark, large_plans, set_limit, max_classes
):
    set_limit(limits.CLASSES, max_classes)
    df = customers(spark, segmentation=["b", "B", None, "b", " b"])
    encoded_df = encode_labels(df, "segmentation")
    assert column(encoded_df, "label_index") == [2, 1, 2, 0]
    assert set(column(encoded_df, "class_count")) == {3}
    with pytest.raises(ValueError, match="target"):
        encode_labels(df.drop("segmentation"), "segmentation")


def test_split_allocates_rows_by_largest_remainder(spark, either_size):
    split_counts = counts(
        split(make_customers_with_class_sizes(spark, A=51, B=25, C=25)),
        "split_name",
        "segmentation",
    )
    assert [split_counts["train", label] for label in "ABC"] == [40, 20, 20]
    assert [split_counts["validation", label] for label in "ABC"] == [5, 3, 2]
    assert [split_counts["test", label] for label in "ABC"] == [6, 2, 3]


def test_split_fractions_are_exact_decimals(spark):
    split_df = split(
        make_customers_with_class_sizes(spark, A=100),
        held_out_fraction=0.07,
        validation_fraction=0.3,
    )
    assert counts(split_df, "split_name") == {
        ("train",): 93,
        ("validation",): 2,
        ("test",): 5,
    }


def test_rare_class_may_be_assigned_entirely_to_train(spark):
    split_counts = counts(
        split(make_customers_with_class_sizes(spark, A=98, B=2)),
        "split_name",
        "segmentation",
    )
    assert split_counts["train", "B"] == 2


@pytest.mark.parametrize("size", [1, 5])
def test_split_rejects_single_row_class_at_either_stage(spark, size):
    with pytest.raises(ValueError, match="too small"):
        split(make_customers_with_class_sizes(spark, A=50, B=size))


def test_split_rejects_duplicate_row_ids(spark):
    with pytest.raises(ValueError, match="identity"):
        split(
            make_customers_with_class_sizes(spark, A=50).withColumn("row_id", F.lit(1))
        )


def test_split_is_empty_without_labelled_rows(spark):
    assert split(make_customers_with_class_sizes(spark)).count() == 0


def test_split_depends_on_seed_but_not_on_partitioning_or_plan(spark, request):
    df = make_customers_with_class_sizes(spark, A=700, B=300)
    baseline = column(split(df), "split_name")
    assert "Exchange" not in get_physical_plan(split(df))
    assert 0.7 < baseline[:200].count("train") / 200 < 0.9
    assert column(split(df, seed=46), "split_name") != baseline
    request.getfixturevalue("large_plans")
    assert column(split(df.repartition(7)), "split_name") == baseline


def test_folds_are_balanced_per_class_and_overall(spark, either_size):
    class_sizes = {"A": 103, "B": 3, "C": 48, "D": 1}
    folds_df = stratified_folds(
        make_customers_with_class_sizes(spark, **class_sizes),
        "segmentation",
        ["row_id"],
        seed=1,
    )
    fold_counts = counts(folds_df, "segmentation", "fold")
    matrix = np.array(
        [[fold_counts[label, fold] for fold in range(5)] for label in class_sizes]
    )
    assert matrix.sum(axis=1).tolist() == list(class_sizes.values())
    assert np.ptp(matrix, axis=1).max() <= 1
    assert np.ptp(matrix.sum(axis=0)) <= 1


def test_batches_shuffle_train_and_preserve_order_in_other_splits(spark, either_size):
    rows = [(i, "train" if i < 100 else "test") for i in range(170)]
    df = create_small_dataframe(spark, rows, "row_id int, split_name string")

    def get_positions(input_df):
        batched_df = assign_batches(input_df, ["row_id"], seed=42)
        return column(
            batched_df.withColumn("position", F.expr("32 * batch_index + slot")),
            "position",
        )

    positions = get_positions(df)
    assert sorted(positions[:100]) == list(range(100)) != positions[:100]
    assert positions[100:] == list(range(70))
    assert get_positions(df.repartition(5)) == positions
