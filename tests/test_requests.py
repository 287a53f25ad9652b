"""Tests for validating, parsing and responding to JSON scoring requests."""

import json
import math
import random
from datetime import datetime

import pytest

from sorthouse import limits
from sorthouse.jobs.ingestion import screen_requests
from sorthouse.jobs.segment_scoring import answer_requests
from sorthouse.operators import monitoring
from sorthouse.operators.fields import CUSTOMER_ROLES, parse_fields
from sorthouse.operators.requests import (
    explode_records,
    parse_requests,
    validate_requests,
)
from sorthouse.sources.tables import load_table
from tests.support import (
    collect_rows_by_key,
    column,
    get_physical_plan,
    collect_rows,
    table,
)

# Synthetic request bodies keyed by expected outcome. Most are intentionally invalid.
REQUEST_BODIES = {
    "invalid_json": [
        None,
        "",
        " ",
        "null",
        "{'data': {}}",
        '{"data": {}} trailing',
        '{"data": {}}{"data": {}}',
        '{"data": {}}, {"data": {}}',
        '{"data": {}}, {}]} x',
        '{"data": {}}]',
        '{"data": {},}',
        '{"data": {"Age": NaN}}',
        '{"x": NaN, "data": {}}',
        '{"data": {"Age": 07}}',
        '{"data": {"Age": "a\nb"}}',
        '{"data": {}} // note',
        '{"data": [{}',
        "1 2",
        '{"data":{},"end of request body":true} trailing }',
        '{"data":{}},{"end of request body":true}]} junk',
        '\ufeff{"data": {}}',
        '{"note": "\\x", "data": {}}',
    ],
    "not_object": [
        "17",
        '"xgb"',
        '""',
        "true",
        "[]",
        '[{"data": {}}]',
        '"{\\"data\\": {}}"',
    ],
    "missing_data": ["{}", '{"data": null}', '{"Data": {}}', '{"model": "forest"}'],
    "unknown_model": [
        '{"model": null, "data": {}}',
        '{"model": 2, "data": {}}',
        '{"model": ["xgb"], "data": {}}',
        '{"model": "", "data": {}}',
        '{"model": "forest", "data": 3}',
    ],
    "bad_payload": [
        '{"data": 3}',
        '{"data": false}',
        '{"data": ""}',
        '{"data": "null"}',
        '{"data": "{}"}',
        '{"data": " [{}]"}',
        '{"data": "\\n{}"}',
        '{"data": "[]"}',
        '{"data": [{}, 2]}',
        '{"data": [{}, null]}',
        '{"data": [{}, "{}"]}',
        '{"data": [[{}], {}]}',
    ],
    "empty_data": ['{"data": []}', '{"data": [ ], "note": "[x"}'],
    "ok": [
        '{"data": {}}',
        ' \n{\n  "data": [{}, {}]\n}\t',
        '{"model": " LogReg\xa0", "data": {"Profession": "{x"}}',
        '{"model": "2", "data": {}}',
        '{"Model": "forest", "data": {"model": 1, "data": "x"}}',
        '{"data": 3, "data": {"Age": 1, "Age": 2}}',
        ' {"data": [{"x": {"a": 1, "a": 2}, "data": ""}]}',
        f'{{"data": {{"Age": {"1" * 1200}}}}}',
        f'{{"note": {"[" * 100_000 + "]" * 100_000}, "data": {{}}}}',
    ],
}
MODEL_KEYS = ["logreg", "xgb", "2"]


def make_requests_df(spark, bodies):
    rows = [{"request_id": index, "body": body} for index, body in enumerate(bodies)]
    return table(spark, "score_requests", rows)


def test_each_request_gets_the_first_matching_outcome(spark):
    expected = {
        body: outcome for outcome, bodies in REQUEST_BODIES.items() for body in bodies
    }
    validated_df = validate_requests(make_requests_df(spark, expected), MODEL_KEYS)
    assert (
        dict(zip(expected, column(validated_df, "outcome", "request_id"))) == expected
    )
    accepted_df = validated_df.filter(
        "model_key IS NOT NULL OR record_count IS NOT NULL"
    )
    model_keys = column(accepted_df, "model_key", "request_id")
    assert model_keys == ["xgb", "xgb", "logreg", "2", *["xgb"] * 5]
    assert column(accepted_df, "record_count", "request_id") == [1, 2, *[1] * 7]


def test_truncated_or_malformed_bodies_are_invalid_json(spark):
    body = json.dumps(
        {"model": "xgb", "data": [{"Age": 1.5, "Var_1": 'é"'}, {"Gender": None}]}
    )
    corrupted_bodies = [body[:end] for end in range(len(body))]
    corrupted_bodies += [body[:index] + body[index + 1 :] for index in range(len(body))]

    def is_json(text):
        try:
            return json.loads(text) is not None
        except ValueError:
            return False

    validated_df = validate_requests(
        make_requests_df(spark, corrupted_bodies), MODEL_KEYS
    )
    outcomes = column(validated_df, "outcome", "request_id")
    assert [outcome != "invalid_json" for outcome in outcomes] == list(
        map(is_json, corrupted_bodies)
    )


def test_record_fields_preserve_raw_text(spark):
    record = """{"Gender": true, "Graduated": 1, "Profession": " NA\\t", "Var_1": {"Age": [1]},
        "Spending_Score": "", "age": 5, "Work_Experience": 3e0, "Family_Size": -1e999}"""
    parsed_df = parse_requests(
        make_requests_df(spark, [f'{{"model": 9, "data": [{{}}, {record}]}}'])
    )
    records_df = explode_records(parsed_df.select("records"))
    typed_df = parse_fields(records_df, CUSTOMER_ROLES.among(CUSTOMER_ROLES.numerics))
    records_by_index = collect_rows_by_key(typed_df, "record_index")
    assert set(records_by_index[0].values()) == {0, None}
    assert records_by_index[1] == {
        "record_index": 1,
        "gender": "true",
        "ever_married": None,
        "age": None,
        "graduated": "1",
        "profession": " NA\t",
        "work_experience": 3,
        "spending_score": "",
        "family_size": -math.inf,
        "var_1": '{"Age":[1]}',
    }


def test_number_literals_and_quotes_are_preserved(spark):
    literals = ["12345678.9", "0.0001", "1e2", "1e999", "2.50", "-0", '[1e2,"a \\" b"]']
    bodies = [
        f'{{"data": {{"Var_1": {literal}}}}}'
        for literal in [*literals, r'"\"Infinity\""']
    ]
    records_df = explode_records(parse_requests(make_requests_df(spark, bodies)))
    assert column(records_df, "var_1", "request_id") == [*literals, '"Infinity"']


class Number(str):
    """A JSON number stored as its original source text."""


def read_plainly(body):
    """Return the expected outcome and each record's Var_1, using Python's JSON parser."""

    def serialize(value, nested=False):
        if isinstance(value, list):
            return f"[{','.join(serialize(item, True) for item in value)}]"
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(f'"{k}":{serialize(v, True)}' for k, v in value.items())
                + "}"
            )
        is_raw = isinstance(value, Number) or (
            not nested and not isinstance(value, bool)
        )
        return value if is_raw else json.dumps(value)

    try:
        request = json.loads(
            body, parse_int=Number, parse_float=Number, parse_constant=int
        )
    except ValueError:
        request = None
    if not isinstance(request, dict):
        return "invalid_json" if request is None else "not_object", None
    data = request.get("data")
    model = request.get("model", "xgb")
    records = data if isinstance(data, list) else [data]
    rejection_reasons = {
        "missing_data": data is None,
        "unknown_model": type(model) is not str
        or model.strip().lower() not in MODEL_KEYS,
        "bad_payload": not all(isinstance(record, dict) for record in records),
        "empty_data": not records,
    }
    outcome = next(
        (reason for reason, applies in rejection_reasons.items() if applies), "ok"
    )
    return outcome, (
        [serialize(record.get("Var_1")) for record in records]
        if outcome == "ok"
        else None
    )


def test_fuzzed_bodies_match_python_json_parser(spark):
    rng = random.Random(0)
    scalars = [
        "null",
        "true",
        "2",
        "1.50",
        "-1E+400",
        '"xgb"',
        '"2"',
        r'"\u00e9 \"{"',
        '""',
    ]

    def generate_json(depth):
        kind = rng.choice("soool" if depth else "s")
        if kind == "l":
            return f"[{' ,'.join(generate_json(depth - 1) for _ in range(rng.randint(0, 2)))}]"
        keys = rng.sample(["data", "model", "Var_1"], rng.randint(0, 2))
        members = (f'"{key}":\n{generate_json(depth - 1)}' for key in keys)
        return rng.choice(scalars) if kind == "s" else f"{{{', '.join(members)}}}"

    def corrupt_json(body):
        position = rng.choice(
            [i for i, char in enumerate(f"{body},") if char in ",:]}"]
        )
        return (
            body[:position]
            + rng.choice([*",:]}0x'", "NaN", "{}", "\x0b"])
            + body[position:]
        )

    bodies = [generate_json(4) for _ in range(3000)] + [
        corrupt_json(generate_json(3)) for _ in range(1000)
    ]
    validated_df = validate_requests(make_requests_df(spark, bodies), MODEL_KEYS)
    actual = (
        validated_df.orderBy("request_id").select("outcome", "records.var_1").collect()
    )
    assert list(map(tuple, actual)) == list(map(read_plainly, bodies))
    assert {row.outcome for row in actual} == set(REQUEST_BODIES)


def test_filtering_on_outcome_does_not_reparse_requests(spark, small_data):
    validated_df = validate_requests(
        load_table(spark, small_data, "score_requests"), MODEL_KEYS
    )
    filtered_df = validated_df.filter("outcome = 'ok' AND record_count > 1")
    assert get_physical_plan(filtered_df).count("parse_request") == 1


def test_scoring_preserves_record_order_and_deduplicates_requests(
    spark, small_data, tmp_path
):
    records = [{"Age": 18 + (7 * index) % 60} for index in range(300)]
    bodies = [
        json.dumps({"model": "logreg", "data": data})
        for data in [records, *records[:3]]
    ]
    requests_df = make_requests_df(spark, [*bodies, "oops"])
    artifacts_df = load_table(spark, small_data, "model_artifacts")
    accepted_df, rejected_df = answer_requests(
        requests_df.union(requests_df), artifacts_df, str(tmp_path)
    )
    responses = collect_rows_by_key(accepted_df, "request_id")
    assert responses[0]["predictions"][:3] == [
        responses[i]["predictions"][0] for i in (1, 2, 3)
    ]
    assert responses[0]["predictions"][:60] * 5 == responses[0]["predictions"]
    assert json.loads(responses[0]["response"]) == {
        "model": "logreg",
        "version": responses[0]["artifact"],
        "count": 300,
        "predictions": responses[0]["predictions"],
        "probabilities": responses[0]["probabilities"],
    }
    assert [(r["outcome"], r["body"]) for r in collect_rows(rejected_df)] == [
        ("invalid_json", "oops")
    ]


def test_unused_models_do_not_count_against_the_limit(
    spark, small_data, tmp_path, set_limit
):
    set_limit(limits.MODEL_PARAMETERS, 1000)
    requests_df = make_requests_df(spark, ['{"model": "logreg", "data": {}}'])
    artifacts_df = load_table(spark, small_data, "model_artifacts")
    assert (
        answer_requests(
            requests_df, artifacts_df, str(tmp_path / "small")
        ).accepted.count()
        == 1
    )
    with pytest.raises(ValueError, match="maxModelParameters"):
        answer_requests(
            make_requests_df(spark, ['{"data": {}}']),
            artifacts_df,
            str(tmp_path / "large"),
        )


def test_empty_registry_rejects_requests_without_failing(spark, tmp_path):
    requests_df = make_requests_df(spark, ["{}", '{"data": 3}'])
    empty_artifacts_df = table(spark, "model_artifacts", [])
    for job in (screen_requests, answer_requests):
        accepted_df, rejected_df = job(
            requests_df, empty_artifacts_df, str(tmp_path / job.__name__)
        )
        assert accepted_df.count() == 0
        assert column(rejected_df, "outcome", "request_id") == [
            "missing_data",
            "no_models",
        ]


def test_caller_summary_breaks_ties(spark):
    noon = datetime(2026, 3, 1, 12)
    earlier = datetime(2026, 3, 1, 11)
    rows = [
        (1, noon, None, "{}"),
        (2, noon, None, "x"),
        (3, earlier, None, '{"data": [{}, {}]}'),
    ]
    validated_df = validate_requests(
        table(spark, "score_requests", [*rows, (4, noon, 7, "1")]), MODEL_KEYS
    )
    summary = collect_rows_by_key(
        monitoring.outcomes_by_caller(validated_df), "caller_id"
    )
    assert tuple(summary[None].values()) == (
        None,
        3,
        2,
        2,
        2,
        "invalid_json",
        "invalid_json",
    )
    assert tuple(summary[7].values()) == (7, 1, 1, 0, 0, "not_object", "not_object")
