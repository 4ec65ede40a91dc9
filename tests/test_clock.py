"""Tests for date and time expressions, using Python's datetime as the reference."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql.functions import col, current_timestamp, isnotnull

from obsflow.functions import clock
from obsflow.functions.zones import resolve_zone
from tests.building import make_values_df, collect_rows, utc, collect_values

TIMEZONES = [
    "Africa/Tunis",
    "Asia/Kolkata",
    "Asia/Kathmandu",
    "Europe/Paris",
    "America/New_York",
]
CLOCK_CHANGES = [
    "2026-03-29T01:00",
    "2026-10-25T01:00",
    "2026-11-01T06:00",
    "1970-01-01T00:00",
]
INSTANTS = [
    utc(transition) + timedelta(minutes=minutes, microseconds=micros)
    for transition in CLOCK_CHANGES
    for minutes in range(-120, 121, 15)
    for micros in (-1, 0)
]


def parse_timestamps(spark, texts, zone="Africa/Tunis", strict=False):
    event_time = clock.parse_event_time("value", zone, strict)
    return collect_values(
        make_values_df(spark, "string", texts).withColumn("at", event_time), "at", "id"
    )


@pytest.mark.parametrize("zone", TIMEZONES)
def test_hour_date_and_format_use_given_timezone_not_session_timezone(spark, zone):
    result_df = make_values_df(spark, "timestamp", INSTANTS).select(
        "value",
        clock.truncate_to_hour("value", zone).alias("hour"),
        clock.local_date("value", zone).alias("date"),
        clock.format_wall_clock("value", zone).alias("text"),
    )
    for row in collect_rows(result_df):
        local_time = row["value"].astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        since_hour_start = local_time - local_time.replace(
            minute=0, second=0, microsecond=0
        )
        assert row["hour"] == row["value"] - since_hour_start
        assert row["date"] == local_time.date()
        assert datetime.fromisoformat(row["text"]) == local_time


def test_period_rounding_handles_pre_epoch_timestamps(spark):
    timestamps_df = make_values_df(
        spark, "timestamp", [utc("1969-12-31T23:59:59"), utc("1970-01-01T01:00")]
    )
    result_df = timestamps_df.select(
        "id",
        clock.floor_time("value", clock.HOUR).alias("floor"),
        clock.ceil_time("value", clock.HOUR).alias("ceil"),
        clock.period_number("value", clock.HOUR).alias("number"),
    )
    assert [tuple(row.values())[1:] for row in collect_rows(result_df, "id")] == [
        (utc("1969-12-31T23:00"), utc("1970-01-01T00:00"), -1),
        (utc("1970-01-01T01:00"), utc("1970-01-01T01:00"), 1),
    ]


def test_parses_supported_timestamp_formats(spark):
    expected = {
        "2026-09-22T12:15": utc("2026-09-22T11:15"),
        "2026-09-22 12:15": utc("2026-09-22T11:15"),
        "2026-09-22T12:15:30": utc("2026-09-22T11:15:30"),
        "2026-09-22T12:15:30.000001": utc("2026-09-22T11:15:30.000001"),
        "2026-09-22T12:15:00Z": utc("2026-09-22T12:15"),
        "2026-09-22 12:15:00+05:45": utc("2026-09-22T06:30"),
        "2026-09-22T12:15:00-04:00": utc("2026-09-22T16:15"),
    }
    assert parse_timestamps(spark, expected) == list(expected.values())


def test_invalid_timestamps_parse_to_null(spark):
    texts = [None, "", "now", "12:15", "2026", "2026-02-30T10:00", "2026-09-22T25:00"]
    texts += [
        "2026-09-22T12:60",
        " 2026-09-22T12:15",
        "2026-09-22T12:15\n",
        "22/09/2026 12:15",
    ]
    assert parse_timestamps(spark, texts) == [None] * len(texts)


def test_dst_overlap_and_gap_use_offset_before_transition(spark):
    texts = ["2026-10-25T02:30", "2026-03-29T02:30"]
    expected = [utc("2026-10-25T00:30"), utc("2026-03-29T01:30")]
    assert parse_timestamps(spark, texts, "Europe/Paris") == expected


def test_strict_parsing_raises_on_invalid_timestamp_but_allows_null(spark):
    assert parse_timestamps(spark, [None], strict=True) == [None]
    with pytest.raises(Exception, match="Unreadable observation time: junk"):
        parse_timestamps(spark, ["2026-09-22T12:15", "junk"], strict=True)


def test_parse_wall_clock_requires_exact_format(spark):
    valid = "2026-03-29 02:00:00"
    texts = [
        valid,
        None,
        f"{valid} ",
        valid[:-3],
        valid.replace(" ", "T"),
        "2026-02-30 02:00:00",
    ]
    result_df = make_values_df(spark, "string", texts).withColumn(
        "at", clock.parse_wall_clock("value")
    )
    assert (
        collect_values(result_df, "at", "id")
        == [datetime.fromisoformat(valid)] + [None] * 5
    )


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    naive_time = datetime(2026, 9, 27, 2, 50, 0, 1)
    result_df = make_values_df(spark, "timestamp_ntz", [naive_time]).select(
        clock.as_utc("value").alias("at")
    )
    assert collect_values(result_df, "at") == [naive_time.replace(tzinfo=UTC)]


def test_resolve_zone_accepts_only_exact_iana_names(spark):
    valid_zones = {"GMT", "EST", "Etc/GMT+5", "Asia/Calcutta", "America/New_York"}
    assert valid_zones <= available_timezones()
    invalid_zones = [
        None,
        "",
        "gmt",
        " GMT",
        "+01:00",
        "PST",
        "GMT+5",
        "Mars/Olympus",
        "SystemV/EST5",
    ]
    zones_df = make_values_df(
        spark, "string", [*valid_zones, *invalid_zones]
    ).withColumn("zone", resolve_zone("value"))
    resolved_df = zones_df.filter(
        isnotnull(clock.local_date(current_timestamp(), col("zone")))
    )
    assert set(collect_values(resolved_df, "value")) == valid_zones
