"""Tests for streaming views, using explicit input batches with a restart between them."""

from dataclasses import replace
from datetime import timedelta

import pytest

from obsflow import schemas
from obsflow.plans.layers import Layout
from obsflow.sources.logs import AppendLog
from obsflow.streaming import monitors, observations
from obsflow.streaming.replay import Replay, replay_with_restart
from obsflow.streaming.runner import AVAILABLE_NOW, CONTINUOUS, run_stream
from obsflow.weather import WEATHER
from tests.building import (
    NAN,
    NOON,
    after_noon,
    list_data_files,
    make_df,
    make_message,
    make_payload,
    reading,
    readings,
    make_response,
    collect_rows,
    utc,
    collect_values,
)
from tests.comparing import assert_same_rows


class ViewBatchRunner:
    """Run a view one batch at a time, applying each batch twice to simulate crash recovery."""

    def __init__(self, spark, folder, view_class, *input_schemas, **view_kwargs):
        self.view = view_class(spark, f"{folder}/view", **view_kwargs)
        self.logs = [
            AppendLog(spark, f"{folder}/input-{index}", schema)
            for index, schema in enumerate(input_schemas or [schemas.SILVER])
        ]
        original_apply = self.view.apply
        self.view.apply = lambda batch: [original_apply(batch), original_apply(batch)]

    def feed(self, *rows, to=0):
        log = self.logs[to]
        log.append(make_df(log.spark, log.schema, rows))
        self.job = self.view.start(
            *(log.read_stream() for log in self.logs), mode=AVAILABLE_NOW
        )
        self.job.wait()
        return self.view.read()


@pytest.fixture
def feeder(spark, tmp_path):
    return lambda *args, **kwargs: ViewBatchRunner(spark, tmp_path, *args, **kwargs)


parametrize_layouts = pytest.mark.parametrize(
    "layout", [Layout("day"), Layout("hour")], ids=str
)


def test_hourly_gold_uses_feed_timezone(feeder):
    runner = feeder(observations.HourlyGold, feed=replace(WEATHER, zone="Asia/Kolkata"))
    assert collect_values(runner.feed(reading(1)), "hour_start") == [
        after_noon(minutes=-30)
    ]


def test_hourly_gold_retracts_superseded_values(feeder):
    runner = feeder(observations.HourlyGold)
    assert collect_values(
        runner.feed(reading(5, temperature_2m=35.0)), "max_temperature"
    ) == [35.0]
    for batch in (
        [reading(6), reading(7, latitude=1.0)],
        [reading(1, temperature_2m=50.0)],
    ):
        assert collect_values(runner.feed(*batch), "max_temperature") == [20.0, 20.0]


def test_current_conditions_apply_corrections_and_ignore_older_readings(feeder):
    runner = feeder(observations.CurrentConditions)
    correction = reading(2, weather_code=None, temperature_2m=NAN)
    runner.feed(reading(1))
    assert_same_rows(runner.feed(correction), [correction])
    late_row = reading(
        3, weather_time=after_noon(hours=-1), kafka_timestamp=after_noon(days=9)
    )
    assert_same_rows(runner.feed(late_row), [correction])


@pytest.mark.parametrize(
    "name", ["HourlyGold", "CurrentConditions", "WindAlerts", "FeedSessions"]
)
def test_stale_batch_writes_no_files(feeder, name):
    runner = feeder(getattr(observations, name))
    windy_row = reading(1, wind_speed_10m=70.0)
    runner.feed(windy_row)
    files_before = list_data_files(runner.view.path)
    assert not runner.feed(windy_row).isEmpty()
    assert list_data_files(runner.view.path) == files_before


def test_distinct_readings_append_corrections_without_rewriting_files(feeder):
    runner = feeder(observations.DistinctReadings)
    null_nan_row = reading(1, weather_code=None, temperature_2m=NAN)
    runner.feed(null_nan_row, null_nan_row)
    files_before = list_data_files(runner.view.path)
    late_duplicate = {
        **null_nan_row,
        "kafka_offset": 2,
        "kafka_timestamp": after_noon(days=400),
        "timezone": "GMT",
    }
    assert_same_rows(
        runner.feed(late_duplicate, reading(3)), [null_nan_row, reading(3)]
    )
    assert files_before < list_data_files(runner.view.path)


@parametrize_layouts
def test_wind_alerts_span_midnight_and_are_retracted_by_corrections(feeder, layout):
    runner = feeder(observations.WindAlerts, layout=layout)
    midnight = utc("2026-09-23T00:00")
    before_midnight = utc("2026-09-22T23:45")
    runner.feed(reading(1, weather_time=before_midnight, wind_speed_10m=50.0))
    alerts_df = runner.feed(reading(2, weather_time=midnight, wind_speed_10m=70.0))
    assert collect_values(alerts_df, "windy_count", "window_start") == [1, 2, 2, 2, 1]

    remaining = collect_rows(
        runner.feed(reading(3, weather_time=before_midnight, wind_speed_10m=NAN)),
        "window_start",
    )
    assert [
        (row["window_start"], row["windy_count"], row["max_wind_speed"])
        for row in remaining
    ] == [
        (midnight - timedelta(minutes=minutes), 1, 70.0) for minutes in (45, 30, 15, 0)
    ]
    assert runner.feed(reading(4, weather_time=midnight, wind_speed_10m=49.9)).isEmpty()


@parametrize_layouts
def test_late_message_merges_two_sessions(feeder, layout):
    runner = feeder(observations.FeedSessions, layout=layout)
    first = reading(1)
    last = reading(2, kafka_timestamp=after_noon(hours=3))
    assert collect_values(runner.feed(first, last, last), "message_count") == [1, 1]
    just_past_gap = reading(3, kafka_timestamp=after_noon(minutes=90, microseconds=1))
    assert collect_values(
        runner.feed(just_past_gap, first), "message_count", "session_start"
    ) == [1, 2]
    (session,) = collect_rows(
        runner.feed(reading(4, kafka_timestamp=after_noon(minutes=90)))
    )
    assert (session["session_start"], session["session_end"]) == (
        NOON,
        after_noon(hours=3),
    )
    assert session["message_count"] == 4


def test_quality_counters_count_late_messages_once(feeder):
    runner = feeder(monitors.QualityCounters, schemas.MESSAGES)
    runner.feed(
        make_message(1, make_payload()),
        make_message(2, None, message_timestamp=after_noon(days=3)),
    )
    result_df = runner.feed(
        make_message(3, make_payload()), make_message(4, "{}"), make_message(5, "[]")
    )
    assert [tuple(row.values()) for row in collect_rows(result_df, "window_start")] == [
        (NOON, 4, 2, 1, 1),
        (after_noon(days=3), 1, 0, 1, 0),
    ]
    (state,) = runner.job.query.lastProgress.stateOperators
    assert (
        state.numRowsUpdated == 2
    ), "one window changed, and the batch was applied twice"


def test_site_health_includes_unknown_sites(spark, feeder):
    sites_df = make_df(spark, schemas.SITES, [{"site_id": 1, "site_name": " Gabès "}])
    runner = feeder(monitors.SiteApiHealth, schemas.RESPONSES, sites=sites_df)
    runner.feed(
        make_response(1, None), make_response(2, None, site_id=2, http_status=None)
    )
    result_df = runner.feed(make_response(3, None, attempt=2, http_status=503))
    assert [tuple(row.values())[2:] for row in collect_rows(result_df, "site_id")] == [
        (" Gabès ", 2, 1, 0, 1, after_noon(seconds=1)),
        (None, 1, 0, 1, 0, None),
    ]


def test_poll_outcome_uses_first_success_or_last_attempt(feeder):
    runner = feeder(monitors.PollOutcomes, schemas.RESPONSES)

    def process_attempt(attempt, body):
        (poll,) = collect_rows(
            runner.feed(make_response(attempt, body, poll_id=1, attempt=attempt))
        )
        return poll["response_id"], poll["outcome"], poll["attempt_count"]

    assert process_attempt(3, "{}") == (3, "shape", 1)
    assert process_attempt(1, "junk") == (3, "shape", 2)
    assert process_attempt(2, make_payload()) == (2, "ok", 3)
    assert not runner.job.query.lastProgress.stateOperators


@parametrize_layouts
def test_delivery_check_matches_regardless_of_stream_arrival_order(feeder, layout):
    runner = feeder(
        monitors.DeliveryCheck, schemas.RESPONSES, schemas.MESSAGES, layout=layout
    )
    midnight = utc("2026-09-23T00:00")

    def build_response(latitude, seconds):
        received_at = midnight + timedelta(seconds=seconds)
        return make_response(
            latitude, make_payload(latitude=latitude), received_at=received_at
        )

    def build_message(latitude, seconds):
        timestamp = midnight + timedelta(seconds=seconds)
        return make_message(
            latitude,
            make_payload(latitude=float(latitude)),
            message_timestamp=timestamp,
        )

    runner.feed(build_message(1, -1), build_message(2, -1), to=1)
    result_df = runner.feed(
        build_response(1, 299),
        build_response(2, 300),
        build_response(3, -1),
        build_response(4, -2),
    )
    assert collect_values(result_df, "delivered", "response_id") == [
        True,
        False,
        False,
        False,
    ]
    result_df = runner.feed(build_message(3, 299), build_message(4, 299), to=1)
    assert collect_values(result_df, "delivered", "response_id") == [
        True,
        False,
        True,
        False,
    ]


def test_replay_delivers_one_batch_per_chunk_and_restarts_before_last(spark, tmp_path):
    rows = [
        reading(index, kafka_timestamp=after_noon(hours=index)) for index in range(3)
    ]
    replay = Replay(readings(spark, *rows), "kafka_timestamp")
    batches = []

    def start_job(mode):
        def record_batch(batch_df, _name):
            batches.append((mode, collect_values(batch_df, "kafka_offset")))

        return run_stream(replay.log.read_stream(), record_batch, str(tmp_path), mode)

    replay_with_restart(start_job, replay)
    assert batches == [(CONTINUOUS, [0]), (CONTINUOUS, [1]), (AVAILABLE_NOW, [2])]


def test_replay_delivers_each_row_exactly_once(spark):
    rows = [
        reading(index, kafka_timestamp=after_noon(microseconds=index % 4))
        for index in range(9)
    ]
    replay = Replay(readings(spark, *rows), "kafka_timestamp")
    cumulative_counts = []
    while replay.portions_left:
        replay.deliver()
        cumulative_counts.append(replay.log.read().count())
    assert cumulative_counts == [3, 5, 9]
    assert_same_rows(replay.log.read(), rows)
