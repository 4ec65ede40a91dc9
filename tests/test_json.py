"""Tests for JSON parsing, using Python's parser as the reference. Corrupt inputs are synthetic."""

import json
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from obsflow.analytics.payload_audit import payload_schema_drift
from obsflow.functions.jsontext import is_json, parse_object
from obsflow.operators.payloads import clean_observations, validate_payload_shape
from tests.awkward import INVALID_PAYLOADS
from tests.building import (
    make_values_df,
    make_payload,
    make_bronze_df,
    collect_rows,
    collect_values,
)
from tests.comparing import same_value

MALFORMED = object()
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer",
    float: "float",
    type(None): "null",
}
EDGE_CASE_TEXTS = [
    *INVALID_PAYLOADS,
    '{"a": 01}',
    '{"a": 1.}',
    '{"a": 1.5.5}',
    '{"a": -}',
    '{"a": 1,}',
    '{"a": 1}{"a": 2}',
    '{"a": 1},{"a": 2}',
    '{"a": 1}]',
    '{"a": 1, "a": 2.5, "b": 7, "b": null}',
    '{"a": 1e3, "b": 60.0, "c": -0, "d": 123456789012345678901234567890}',
    '{"a\\": 12": 1, ": 34": 2, "\\u0061": NaN}',
    '{"a": -1, "a": [], "b": 60, "b": 60.5}',
    '{"a": 1, "\\u0061" : "x", "b": 1, "b": 2147483648}',
    '{"a": "NaN", "b": "x", "b": 2147483647}',
    '{"a": "+\\u0049NF", "c": ["a,", ":"], " \\"a": "x"}',
    '{"a": 1},{"_end_of_text":true}] <html>',
    '\n{ "current" : {"b":2,"b":"x"} }\t',
]

_names = st.sampled_from(["a", "b", "A", "current", "a1", 'a": 2', "\\", "é", ""])
_scalars = (
    st.none() | st.booleans() | st.integers() | st.floats(allow_infinity=False) | _names
)
_values = st.recursive(
    _scalars,
    lambda children: st.lists(children, max_size=2) | st.dictionaries(_names, children),
    max_leaves=8,
)
_documents = st.dictionaries(_names, _values) | _values
_valid_json = st.builds(json.dumps, _documents, ensure_ascii=st.booleans())
_corrupted_json = st.builds(
    lambda text, index: text[:index] + text[index + 1 :],
    _valid_json,
    st.integers(0, 20),
)
json_texts = st.lists(_valid_json | _corrupted_json, min_size=60, max_size=60).map(
    lambda texts: texts + EDGE_CASE_TEXTS
)


def loaded(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return MALFORMED


@given(json_texts)
def test_is_json_matches_python_parser(spark, texts):
    result_df = make_values_df(spark, "string", texts).withColumn(
        "ok", is_json("value")
    )
    assert collect_values(result_df, "ok", "id") == [
        loaded(text) is not MALFORMED for text in texts
    ]


@given(json_texts)
def test_parse_object_nulls_only_fields_with_wrong_type(spark, texts):
    parsed_col = parse_object("value", {"a": "double", "b": "int"})
    for row in collect_rows(
        make_values_df(spark, "string", texts).withColumn("members", parsed_col)
    ):
        document = loaded(row["value"])
        if not isinstance(document, dict):
            assert row["members"] is None, row["value"]
            continue
        a, b = document.get("a"), document.get("b")
        assert same_value(
            row["members"]["a"], float(a) if type(a) in (int, float) else None
        ), row
        assert row["members"]["b"] == (
            b if type(b) is int and -(2**31) <= b < 2**31 else None
        ), row


@pytest.mark.parametrize(
    "text, problem",
    [
        (make_payload()[:-2] + ', "temperature_2m": "x"}}', None),
        (make_payload()[:-2] + ', "relative_humidity_2m": 60.5}}', None),
        (make_payload()[:-1] + ', "current": "gone"}', "no_current"),
        (make_payload() + ',{"_end_of_text":true}] <html>', "not_json"),
        (make_payload(temperature_2m="NaN"), None),
        (make_payload(latitude="Infinity"), None),
        (make_payload(wind_speed_10m="+INF"), None),
    ],
)
def test_rejects_payloads_with_wrong_types_or_trailing_content(spark, text, problem):
    bronze_df = make_bronze_df(spark, [text])
    assert clean_observations(bronze_df).isEmpty()
    assert collect_values(validate_payload_shape(bronze_df, "raw_json"), "problem") == [
        problem
    ]


def test_duplicate_keys_resolve_to_last_value_at_any_depth(spark):
    rng = Random(1)
    values = [
        "1",
        "-2.5",
        "3e1",
        "NaN",
        '"NaN"',
        '""',
        "null",
        "true",
        "[1]",
        '{"a":1}',
        "4" * 10,
    ]

    def generate_fields(*names, depth=0):
        for name in rng.choices(names, k=rng.randrange(5)):
            nested_json = (
                "{" + ",".join(generate_fields("a", "b", "x", depth=1)) + "}"
                if not depth
                else "{}"
            )
            yield f'"{name}": {rng.choice(values + [nested_json] * 20 * (name == "current"))}'

    def get_typed_values(document):
        a, b = document.get("a"), document.get("b")
        is_int = type(b) is int and b < 2**31
        return float(a) if type(a) in (int, float) else None, b if is_int else None

    texts = [
        "{" + ", ".join(generate_fields("a", "b", "current")) + "}" for _ in range(3000)
    ]
    schema = {"a": "double", "b": "int", "current": "struct<a double, b int>"}
    parsed_df = make_values_df(spark, "string", texts).withColumn(
        "root", parse_object("value", schema)
    )
    for row in collect_rows(parsed_df):
        document = json.loads(row["value"])
        for actual, expected in [
            (row["root"], document),
            (row["root"]["current"], document.get("current")),
        ]:
            assert (actual is not None) == isinstance(expected, dict), row
            assert not actual or all(
                map(same_value, (actual["a"], actual["b"]), get_typed_values(expected))
            ), row


def test_valid_duplicate_key_overrides_earlier_mistyped_value(spark):
    text = '{"current": 1, "latitude": "NaN", ' + make_payload()[1:]
    assert collect_values(
        clean_observations(make_bronze_df(spark, [text])), "latitude"
    ) == [36.8]


@given(json_texts)
def test_schema_drift_reports_exact_field_counts(spark, texts):
    texts = [
        *texts,
        make_payload(),
        make_payload(temperature_2m=3),
        make_payload(temperature_2m=-17.25),
    ]
    expected = Counter()
    for root in filter(lambda document: isinstance(document, dict), map(loaded, texts)):
        for parent, fields in (("root", root), ("current", root.get("current"))):
            if isinstance(fields, dict):
                expected.update(
                    (parent, name, JSON_TYPES[type(v)]) for name, v in fields.items()
                )
    bronze_df = make_bronze_df(spark, texts)
    actual = {
        (row["parent"], row["member_name"], row["json_type"]): row["message_count"]
        for row in collect_rows(payload_schema_drift(bronze_df.union(bronze_df)))
    }
    assert actual == expected
