"""Test field parsing and the fit and transform steps of feature preprocessing."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from sorthouse import limits
from sorthouse.functions.text import number, encode_token
from sorthouse.jobs.feature_tables import STATE_FILE, build_split_tables
from sorthouse.operators import field_stats
from sorthouse.operators.features import (
    FeatureState,
    join_feature_blocks,
    fit_feature_state,
)
from sorthouse.operators.fields import CUSTOMER_ROLES, FieldRoles, parse_fields
from sorthouse.sources.tables import create_small_dataframe
from tests.support import (
    collect_rows_by_key,
    column,
    customers,
    get_physical_plan,
    generate_random_customers,
    collect_rows,
)


def test_numbers_are_parsed_strictly(spark):
    valid_cases = {
        "7": 7,
        " -1.5e1\t": -15,
        "+.5": 0.5,
        "3.": 3,
        "\v2\r\n": 2,
        "1e999": math.inf,
    }
    valid_cases |= {"INF": math.inf, " +inf ": math.inf, "-Infinity": -math.inf}
    invalid_inputs = [
        None,
        "",
        " ",
        "NaN",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "3,5",
        "\xa07",
        "٣",
        "1e",
        ".",
    ]
    df = customers(spark, age=[*valid_cases, *invalid_inputs]).withColumn(
        "read", number(F.col("age"))
    )
    assert column(df, "read") == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_token_encoding_ignores_case_and_surrounding_whitespace(spark):
    texts = [
        " MALE ",
        "\tfemale\n",
        "Male\xa0",
        "\N{EM SPACE}male",
        "ma le",
        "yes",
        "",
        None,
    ]
    encoded_col = encode_token(F.col("gender"), ["female", "male"])
    encoded_df = customers(spark, gender=texts).withColumn("code", encoded_col)
    assert column(encoded_df, "code") == [1, 0, 1, 1, None, None, None, None]


def test_flag_mode_is_zero_when_tied_or_all_null(spark):
    df = customers(
        spark, gender=["male", "Male", "female"], graduated=["yes", "no", "male"]
    )
    modes = collect_rows_by_key(field_stats.flag_modes(df, CUSTOMER_ROLES), "field")
    assert {field: tuple(row.values())[1:] for field, row in modes.items()} == {
        "gender": (2, 1, 0, 1),
        "graduated": (1, 1, 1, 0),
        "ever_married": (0, 0, 3, 0),
    }


def test_numeric_stats_are_computed_after_imputation(spark, either_size):
    df = customers(
        spark, age=["1", "3", None, "x"], family_size=["0.1", ".1", "0.10", None]
    )
    stats = fit_feature_state(df, standardize=True).num_stats
    assert stats["age"] == pytest.approx((2, 2, math.sqrt(0.5)))
    assert stats["family_size"] == pytest.approx((0.1, 0.1, 1))
    assert stats["work_experience"] == (0, 0, 1)


def test_numeric_stats_are_stable_for_large_mean_and_small_variance(spark):
    values = 1e12 + np.arange(101.0)
    state = fit_feature_state(
        customers(spark, age=list(map(str, values))), standardize=True
    )
    expected = (values[50], values[50], values.std())
    assert state.num_stats["age"] == pytest.approx(expected, rel=1e-12)


def test_approximate_median_is_within_rank_tolerance(spark):
    values = np.random.default_rng(1).lognormal(size=30_000)
    df = customers(spark, age=[*map(str, values), *[None] * 500]).repartition(4)
    stats = collect_rows_by_key(
        field_stats.numeric_stats(df, CUSTOMER_ROLES, 10_000), "field"
    )
    imputed = np.append(values, [stats["age"]["median"]] * 500)
    assert abs((values < stats["age"]["median"]).mean() - 0.5) < 0.001
    assert stats["age"]["missing_count"] == 500
    assert stats["age"]["mean"] == pytest.approx(imputed.mean())
    assert stats["age"]["std"] == pytest.approx(imputed.std())
    assert tuple(stats["family_size"].values()) == ("family_size", 30_500, 0, 0, 1)


def test_missing_level_is_sorted_if_observed_and_appended_otherwise(spark, either_size):
    fullwidth_char = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
    emoji = "\N{CARROT}"
    professions = ["Zed", "Art", None, "Missing"]
    df = customers(
        spark, profession=professions, var_1=[emoji, "a", "", fullwidth_char]
    )
    assert fit_feature_state(df, standardize=False).cat_levels == {
        "profession": ["Art", "Missing", "Zed"],
        "var_1": ["", "a", fullwidth_char, emoji, "Missing"],
    }


def test_empty_input_produces_default_state(spark):
    state = fit_feature_state(customers(spark, age=[]), standardize=True)
    assert set(state.bool_modes.values()) == {0}
    assert set(state.num_stats.values()) == {(0, 0, 1)}
    assert state.cat_levels == {"profession": ["Missing"], "var_1": ["Missing"]}


def test_feature_vectors_are_imputed_and_finite(spark):
    # The first level mimics SQL injection and includes a Spark variable reference.
    injection_level = "a'); `x` ${spark.app.name} \\"
    train_df = customers(
        spark, gender=["male"] * 2, age=["10", "30"], profession=[injection_level, "b"]
    )
    roles = CUSTOMER_ROLES.among(["gender", "spending_score", "profession", "age"])
    test_df = customers(
        spark,
        gender=["maybe", "Female", None],
        spending_score=[" HIGH", "medium", None],
        profession=[injection_level, "B", None],
        age=["inf", "40", "?"],
    )
    unscaled_df = fit_feature_state(train_df, roles, standardize=False).transform(
        test_df
    )
    assert column(unscaled_df, "features") == [
        [1, 2, 1, 0, 0, 0],
        [0, -1, 0, 0, 0, 40],
        [1, -1, 0, 0, 1, 20],
    ]
    scaled_df = fit_feature_state(train_df, roles, standardize=True).transform(test_df)
    assert [vector[-1] for vector in column(scaled_df, "features")] == [0, 2, 0]


def test_state_with_infinite_statistics_round_trips(spark, tmp_path):
    df = customers(spark, age=["1", "2", "inf"])
    state = fit_feature_state(df, standardize=True)
    state.save(spark, str(tmp_path / "state.json"))
    loaded = FeatureState.load(spark, str(tmp_path / "state.json"))
    assert loaded == state
    assert loaded.num_stats["age"] == (2, math.inf, 1)
    assert [vector[-3] for vector in column(loaded.transform(df), "features")] == [
        0,
        0,
        0,
    ]


def test_transform_follows_feature_order_and_handles_missing_columns(spark):
    df = customers(spark, age=["5"], gender=["male"], profession=["Baker"])
    feature_columns = [
        "age",
        "profession_Notary",
        "no such thing",
        "gender",
        "spending_score_ordinal",
    ]
    state = replace(
        fit_feature_state(df, standardize=False), feature_columns=feature_columns
    )
    notary_df = df.withColumn("profession", F.lit("Notary"))
    assert column(state.transform(notary_df), "features") == [[5, 0, 0, 1, -1]]
    without_tokens_df = notary_df.drop("gender", "spending_score")
    assert column(state.transform(without_tokens_df), "features") == [[5, 0, 0, 0, 0]]
    with pytest.raises(ValueError, match="age"):
        state.transform(notary_df.drop("age"))


def test_numpy_and_jvm_features_match(spark):
    df = generate_random_customers(spark, 300).withColumn(
        "work_experience", F.lit("-inf")
    )
    state = fit_feature_state(df, standardize=True)
    (batch,) = parse_fields(df, state.roles).toArrow().combine_chunks().to_batches()
    assert state.feature_matrix(batch).T.tolist() == column(
        state.transform(df), "features"
    )
    assert "Exchange" not in get_physical_plan(state.transform(df))


def test_supports_custom_field_roles(spark):
    schema = "row_id int, `is.ripe` boolean, `weight (g)` int"
    df = create_small_dataframe(
        spark, [(0, True, 10), (1, None, None), (2, True, 30)], schema
    )
    roles = FieldRoles(
        flags={"is.ripe": ["false", "true"]}, numerics=["weight (g)", "absent"]
    )
    state = fit_feature_state(df, roles, standardize=False)
    assert column(state.transform(df), "features") == [[1, 10], [1, 20], [1, 30]]


def test_encodes_high_cardinality_categories_and_duplicate_feature_names(spark):
    df = customers(spark, profession=[f"{index:04}" for index in range(600)])
    state = fit_feature_state(
        df, CUSTOMER_ROLES.among(["profession"]), standardize=True
    )
    assert (column(state.transform(df), "features") == np.eye(600, 601)).all()
    state_with_duplicates = replace(
        state, feature_columns=["profession_0001", "profession_0000"] * 2
    )
    assert column(state_with_duplicates.transform(df), "features")[:3] == [
        [0, 1, 0, 1],
        [1, 0, 1, 0],
        [0] * 4,
    ]


def test_raises_when_cardinality_exceeds_feature_limit(spark, set_limit):
    set_limit(limits.FEATURES, 20)
    with pytest.raises(ValueError, match="more than 20"):
        fit_feature_state(
            customers(spark, profession=list(map(str, range(50)))), standardize=True
        )


def test_feature_blocks_are_joined_by_key(spark):
    base_df = create_small_dataframe(
        spark, [(3, None), (1, "A")], "row_id int, label string"
    )
    ages_df = create_small_dataframe(
        spark, [(2, 9.5), (1, 4.5)], "row_id int, age double"
    )
    flags_df = create_small_dataframe(spark, [(1, 0)], "row_id int, flag int")
    assert collect_rows_by_key(
        join_feature_blocks(base_df, [ages_df, flags_df], "row_id"), "row_id"
    ) == {
        1: {"row_id": 1, "label": "A", "age": 4.5, "flag": 0, "block_count": 2},
        3: {"row_id": 3, "label": None, "age": 0, "flag": 0, "block_count": 0},
    }


def test_split_tables_fit_state_on_train_split_only(spark, tmp_path):
    df = generate_random_customers(spark, 200).withColumn(
        "var_1", F.col("row_id").cast("string")
    )
    tables = build_split_tables(df, str(tmp_path), seed=1)
    train_rows = [
        row for row in collect_rows(tables.rows) if row["split_name"] == "train"
    ]
    ages = np.array([row["features"][-3] for row in train_rows])
    assert (ages.mean(), ages.std()) == pytest.approx((0, 1), abs=1e-9)
    assert set(tables.state.cat_levels["var_1"]) == {
        "Missing",
        *(str(r["row_id"]) for r in train_rows),
    }
    assert FeatureState.load(spark, str(tmp_path / STATE_FILE)) == tables.state
    assert tables.refit_rows().count() == 180
    assert len(list((tmp_path / "features").glob("split_name=*"))) == 3
