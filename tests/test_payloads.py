"""Payload validation, parsing into observations, and JSON encoding."""

import json
from dataclasses import replace

import pytest

from obsflow.operators import payloads
from obsflow.plans.silver import get_rejected_messages
from obsflow.schemas import LINEAGE
from obsflow.weather import MEASUREMENTS, WEATHER
from tests.building import (
    INFINITY,
    NAN,
    after_noon,
    make_values_df,
    make_payload,
    make_bronze_df,
    reading,
    readings,
    collect_rows,
    utc,
    collect_values,
)
from tests.comparing import assert_same_rows


def validate_shapes(spark, raw_payloads):
    validated_df = payloads.validate_payload_shape(
        make_values_df(spark, "string", raw_payloads), "value"
    )
    rows = collect_rows(validated_df, "id")
    assert all(row["shape_ok"] == (row["problem"] is None) for row in rows)
    return [(row["problem"], row["missing_names"]) for row in rows]


def get_valid_offsets(spark, raw_payloads):
    return collect_values(
        payloads.clean_observations(make_bronze_df(spark, raw_payloads)), "kafka_offset"
    )


def test_shape_validation_reports_failure_reason(spark):
    cases = {
        "not_json": [None, "", "<html>", make_payload()[:-1], make_payload() + "x"],
        "not_object": ["null", "[]", '"bad"', "42", f"[{make_payload()}]"],
        "no_current": [
            "{}",
            *(
                make_payload(current=value)
                for value in (None, [], "bad", make_payload())
            ),
        ],
    }
    raw_payloads = [payload for examples in cases.values() for payload in examples]
    expected = [
        (problem, None) for problem, examples in cases.items() for _ in examples
    ]
    assert validate_shapes(spark, raw_payloads) == expected


def test_shape_validation_requires_every_measurement_field(spark):
    raw_payloads = [make_payload(**{name: ...}) for name in MEASUREMENTS] + [
        make_payload(current={})
    ]
    missing = [*MEASUREMENTS, ",".join(MEASUREMENTS)]
    assert validate_shapes(spark, raw_payloads) == [
        ("missing_names", names) for names in missing
    ]


def test_shape_validation_checks_only_presence_of_measurements(spark):
    raw_payloads = [
        json.dumps({"current": dict.fromkeys(MEASUREMENTS, value)})
        for value in (0, None, NAN, "text", [], {})
    ]
    assert (
        validate_shapes(spark, [*raw_payloads, make_payload(extra=1)])
        == [(None, None)] * 7
    )


def test_invalid_observations_are_dropped(spark):
    invalid = [
        make_payload(relative_humidity_2m=-1),
        make_payload(relative_humidity_2m=101),
        make_payload(relative_humidity_2m=60.0),
        make_payload(relative_humidity_2m="60"),
        make_payload(wind_speed_10m=-1.0),
        make_payload(time="junk"),
        *(
            make_payload(**{name: None})
            for name in ("latitude", "longitude", "timezone", "elevation")
        ),
        *(
            make_payload(**{name: None})
            for name in ("time", "temperature_2m", "wind_speed_10m")
        ),
        make_payload()[:-1],
        "{}",
        None,
    ]
    assert get_valid_offsets(spark, [make_payload(), *invalid]) == [0]


def test_bounds_are_inclusive_and_edge_case_values_are_accepted(spark):
    valid = [
        make_payload(temperature_2m=0.0, relative_humidity_2m=0, wind_speed_10m=0.0),
        make_payload(relative_humidity_2m=100),
        make_payload(temperature_2m=NAN, wind_speed_10m=NAN),
        make_payload(temperature_2m=-999, timezone=""),
        make_payload(weather_code=None),
        make_payload(weather_code="3"),
    ]
    assert get_valid_offsets(spark, valid) == list(range(len(valid)))


def test_cleaned_row_contains_payload_fields_and_kafka_metadata(spark):
    cleaned_df = payloads.clean_observations(
        make_bronze_df(spark, [make_payload(timezone="Asia/Tokyo")], 7)
    )
    expected = reading(7, timezone="Asia/Tokyo", weather_time=after_noon(minutes=15))
    assert collect_rows(cleaned_df) == [expected]


def test_naive_timestamps_are_parsed_in_feed_timezone(spark):
    cleaned_df = payloads.clean_observations(
        make_bronze_df(spark, [make_payload()]), replace(WEATHER, zone="UTC")
    )
    assert collect_values(cleaned_df, "weather_time") == [utc("2026-09-22T12:15")]


def test_strict_cleaning_fails_on_unparseable_timestamp(spark):
    with pytest.raises(Exception, match="Unreadable observation time"):
        collect_rows(
            payloads.clean_observations(
                make_bronze_df(spark, [make_payload(time="junk")]), strict=True
            )
        )


def test_rejected_messages_list_all_failed_rules(spark):
    raw_payloads = [
        make_payload(),
        "[]",
        make_payload(current=1),
        make_payload(latitude="1", relative_humidity_2m=101),
    ]
    assert collect_values(
        get_rejected_messages(make_bronze_df(spark, raw_payloads)),
        "failed_rules",
        "kafka_offset",
    ) == [
        "json",
        "time,temperature,humidity,wind",
        "latitude,humidity",
    ]


def test_json_round_trip_is_lossless(spark):
    rows = [
        reading(0, weather_code=None, timezone=""),
        reading(1, temperature_2m=NAN, wind_speed_10m=INFINITY, timezone=' "é\\\n '),
        reading(
            2, latitude=1e-300, weather_time=after_noon(seconds=1, microseconds=10)
        ),
    ]
    json_col = payloads.encode_json_payload().cast("string")
    encoded_df = readings(spark, *rows).withColumn("raw_json", json_col)
    assert (
        validate_shapes(spark, collect_values(encoded_df, "raw_json"))
        == [(None, None)] * 3
    )
    assert_same_rows(
        payloads.clean_observations(encoded_df.select("raw_json", *LINEAGE)), rows
    )
