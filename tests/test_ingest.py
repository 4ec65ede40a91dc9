"""Tests for fetching, validating and publishing responses. No test opens a connection."""

import io
from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql.functions import col

from obsflow import schemas
from obsflow.analytics.feed_health import offset_gaps
from obsflow.operators.payloads import decode_envelope
from obsflow.plans import ingest
from obsflow.plans.bronze import deduplicate_by_offset
from obsflow.plans.fetch import (
    FetchFailedError,
    WeatherService,
    check_fetch,
    fetch_observations,
)
from obsflow.sources import web
from obsflow.sources.topics import KafkaTopic
from obsflow.weather import MEASUREMENTS, KAFKA_POSITION_COLUMNS, VERSION_COLUMNS
from tests.building import (
    NOON,
    after_noon,
    make_df,
    make_message,
    make_payload,
    reading,
    readings,
    make_response,
    responses,
    collect_rows,
    collect_values,
)

# Synthetic responses: two valid ones with identical bodies, then one per failure type.
MIXED_RESPONSES = [
    make_response(1, make_payload(extra=None)),
    make_response(2, make_payload(extra=None), http_status=399),
    make_response(3, None, http_status=None, error_kind="timeout"),
    make_response(4, make_payload(), http_status=503),
    make_response(5, "<html>"),
    make_response(6, "{}"),
]


def read_published_messages(lake):
    return collect_values(lake.topic.read(), "message_value", "kafka_offset")


def fetch(spark, lake, transport, latitudes, scheduled_at=NOON):
    site_defaults = {
        "longitude": 10.1815,
        "timezone": "Africa/Tunis",
        "poll_minutes": 5,
    }
    rows = (
        {**site_defaults, "site_id": -index, "latitude": latitude}
        for index, latitude in enumerate(latitudes)
    )
    service = WeatherService(
        "https://weather.invalid/now",
        retry_delay_seconds=0,
        tasks=2,
        transport=transport,
    )
    sites_df = make_df(spark, schemas.SITES, rows)
    attempts_df = fetch_observations(sites_df, service, lake.responses, scheduled_at)
    return collect_rows(attempts_df, "site_id", "attempt")


def test_request_includes_coordinates_timezone_and_measurements(spark, lake):
    attempts = fetch(
        spark, lake, lambda url, timeout: (200, f"{timeout} {url}"), [36.8065]
    )
    timeout, url = attempts[0]["response_body"].split()
    assert float(timeout) == 10
    assert url.startswith("https://weather.invalid/now?")
    assert dict(parse_qsl(urlsplit(url).query)) == {
        "latitude": "36.8065",
        "longitude": "10.1815",
        "timezone": "Africa/Tunis",
        "current": ",".join(MEASUREMENTS),
    }


def test_fetch_makes_up_to_three_attempts_and_is_idempotent(spark, lake, tmp_path):
    valid_payload = make_payload()
    call_log = tmp_path / "calls"

    def transport(url, timeout):
        latitude = dict(parse_qsl(urlsplit(url).query))["latitude"]
        with call_log.open("a") as log_file:
            print(latitude, file=log_file)
        if latitude == "1.0":
            raise TimeoutError
        if latitude == "2.0":
            raise URLError(ConnectionRefusedError())
        recovered = call_log.read_text().split().count(latitude) == 2
        return (
            (503, valid_payload)
            if latitude == "3.0" and not recovered
            else (200, valid_payload)
        )

    attempts = fetch(spark, lake, transport, [0.0, 1.0, 2.0, 3.0])
    assert [(row["http_status"] or row["error_kind"]) for row in attempts] == [
        *(503, 200),
        *["connection"] * 3,
        *["timeout"] * 3,
        200,
    ]
    assert attempts[-1]["response_body"] == valid_payload
    assert fetch(spark, lake, transport, [0.0, 1.0, 2.0, 3.0]) == attempts
    assert len(call_log.read_text().split()) == len(attempts)

    fetch(spark, lake, transport, [0.0], NOON + timedelta(minutes=5))
    assert (
        len(set(collect_values(lake.responses.read(), "response_id")))
        == len(attempts) + 1
    )


def test_resumed_run_retries_failed_site_after_site_list_changes(spark, lake):
    valid_payload = make_payload()
    epoch_minute = int(NOON.timestamp()) // 60
    first_attempts = make_response(1, valid_payload, site_id=0), make_response(
        2, None, site_id=-1, http_status=503
    )
    lake.responses.append(
        responses(spark, *first_attempts), f"run-{epoch_minute}-attempt-1"
    )
    attempts = fetch(
        spark, lake, lambda url, timeout: (200, valid_payload), [0.0, 1.0, 2.0, 3.0]
    )
    assert [(row["site_id"], row["poll_id"]) for row in attempts] == [
        (-1, 2),
        (-1, 2),
        (0, 1),
    ]


def test_check_fetch_reports_failed_sites_and_raises_on_outage(spark, log):
    successful_retry = make_response(7, make_payload(), poll_id=3, attempt=2)
    assert check_fetch(responses(spark, *MIXED_RESPONSES, successful_retry)) == {
        "http": 1,
        "json": 1,
        "shape": 1,
    }
    assert "No payload for 3 of 6 site(s)" in log.text
    with pytest.raises(FetchFailedError, match="4 of 4"):
        check_fetch(responses(spark, *MIXED_RESPONSES[2:]))
    with pytest.raises(FetchFailedError, match="1 of 3"):
        check_fetch(responses(spark, *MIXED_RESPONSES[:3]), failing_share=0)


def test_http_session_reuses_connection_and_reconnects_after_reset(monkeypatch):
    mock_connect = MagicMock()
    response = MagicMock(status=200, **{"read.return_value": b"fine"})
    mock_connect.return_value.getresponse.side_effect = [
        response,
        response,
        ConnectionResetError(),
        response,
    ]
    monkeypatch.setattr(web, "HTTPSConnection", mock_connect)
    monkeypatch.setattr(web, "getproxies", dict)
    with web.HttpSession() as session:
        for expected_connections in (1, 1, 2):
            assert session("https://weather.invalid/now?a=1", 10) == (200, "fine")
            assert mock_connect.call_count == expected_connections
    mock_connect.assert_called_with("weather.invalid", timeout=10)
    mock_connect.return_value.request.assert_called_with("GET", "/now?a=1")
    assert mock_connect.return_value.close.call_count == 2


def test_http_get_returns_error_status_without_raising(monkeypatch):
    error = HTTPError(
        "https://weather.invalid", 503, "Unavailable", {}, io.BytesIO(b"busy")
    )
    mock_urlopen = MagicMock(side_effect=error)
    monkeypatch.setattr(web, "urlopen", mock_urlopen)
    assert web.http_get("https://weather.invalid", 10) == (503, "busy")
    mock_urlopen.assert_called_once_with("https://weather.invalid", timeout=10)


def test_valid_payloads_are_published_unchanged_and_failures_are_reported(
    spark, lake, log
):
    counts = ingest.publish_responses(
        responses(spark, *MIXED_RESPONSES), lake.topic, lake.failures
    )
    assert counts == {"ok": 2, "network": 1, "http": 1, "json": 1, "shape": 1}
    assert read_published_messages(lake) == [make_payload(extra=None).encode()] * 2
    assert collect_values(lake.topic.read(), "message_key", "kafka_offset") == [
        None,
        None,
    ]
    failures = collect_values(lake.failures.read(), "outcome", "response_id")
    assert failures == ["network", "http", "json", "shape"]
    assert "Failed fetches" in log.text


def test_strict_mode_publishes_nothing_if_any_payload_is_invalid(spark, lake):
    with pytest.raises(ingest.InvalidPayloadError):
        ingest.publish_responses(
            responses(spark, *MIXED_RESPONSES), lake.topic, lake.failures, strict=True
        )
    assert read_published_messages(lake) == []


def test_strict_mode_tolerates_network_and_http_failures(spark, lake):
    ingest.publish_responses(
        responses(spark, *MIXED_RESPONSES[:4]), lake.topic, lake.failures, strict=True
    )
    assert (len(read_published_messages(lake)), lake.failures.read().count()) == (2, 2)


def test_replayed_batch_is_published_once(spark, lake):
    for _ in range(2):
        ingest.publish_responses(
            responses(spark, *MIXED_RESPONSES), lake.topic, lake.failures, "batch-0"
        )
    assert (len(read_published_messages(lake)), lake.failures.read().count()) == (2, 4)


def test_publish_error_fails_the_job(spark, lake):
    mock_topic = MagicMock(**{"publish.side_effect": OSError("broker down")})
    with pytest.raises(OSError, match="broker down"):
        ingest.publish_responses(
            responses(spark, *MIXED_RESPONSES), mock_topic, lake.failures
        )


def test_publishing_is_all_or_nothing_per_run(spark, lake):
    second_run = [
        {
            **row,
            "response_id": row["response_id"] + 10,
            "scheduled_at": after_noon(minutes=5),
        }
        for row in MIXED_RESPONSES
    ]
    responses_df = responses(spark, *MIXED_RESPONSES[:4], *second_run)
    run_summary_df = ingest.publish_whole_runs(responses_df, lake.topic, lake.failures)
    assert [
        tuple(row.values())[1:] for row in collect_rows(run_summary_df, "scheduled_at")
    ] == [
        (2, 0, True, None),
        (4, 2, False, 15),
    ]
    assert collect_values(lake.topic.read(), "message_timestamp") == [
        after_noon(seconds=n) for n in (1, 2)
    ]
    assert collect_values(lake.failures.read(), "response_id") == [15, 16]


def test_messages_without_ids_get_unique_kafka_positions(spark, lake):
    for _ in range(2):
        ingest.republish_observations(
            readings(spark, *map(reading, range(5))), lake.topic
        )
    assert lake.topic.read().select(*KAFKA_POSITION_COLUMNS).distinct().count() == 10


def test_all_publishers_share_consecutive_offsets_in_arrival_order(
    spark, lake, monkeypatch
):
    def publish(ids):
        rows = (
            make_response(16 * n, make_payload(elevation=n), received_at=NOON)
            for n in ids
        )
        ingest.publish_responses(responses(spark, *rows), lake.topic, lake.failures)

    publish(range(19, -1, -1))
    ingest.republish_observations(readings(spark, *map(reading, range(7))), lake.topic)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(lake.topic.log, "append", MagicMock(side_effect=OSError("crash")))
        publish(range(20, 25))
    publish(range(20, 25))
    Path(lake.topic.log.path, "_last_call").write_bytes(b"")
    publish(range(25, 30))
    raw_df = decode_envelope(lake.topic.read())
    assert deduplicate_by_offset(raw_df).count() == 37 and offset_gaps(raw_df).isEmpty()
    assert len(set(collect_values(raw_df, "kafka_partition"))) == lake.topic.partitions
    fetched_df = raw_df.filter(col("kafka_timestamp") == NOON)
    assert collect_values(fetched_df, "raw_json", *VERSION_COLUMNS) == [
        make_payload(elevation=n) for n in range(30)
    ]


def test_offsets_continue_without_gaps_in_uneven_partitions(spark, lake):
    last_offsets = {0: 2**40, 1: 0, 3: 2, 4: 2, 11: 5}
    seed_messages = (
        make_message(offset, None, kafka_partition=partition)
        for partition, offset in last_offsets.items()
    )
    lake.topic.log.append(make_df(spark, schemas.MESSAGES, seed_messages))
    for ids in (range(3), range(3, 40)):
        rows = (
            make_response(n, make_payload(elevation=n), received_at=NOON) for n in ids
        )
        ingest.publish_responses(responses(spark, *rows), lake.topic, lake.failures)
    raw_df = decode_envelope(lake.topic.read())
    assert deduplicate_by_offset(raw_df).count() == 45 and offset_gaps(raw_df).isEmpty()
    assert lake.topic.end_offsets() == [2**40 + 1, 7, 7, 7, 7, 7, 6, 6]
    published_df = raw_df.dropna(subset="raw_json")
    assert collect_values(published_df, "raw_json", *VERSION_COLUMNS) == [
        make_payload(elevation=n) for n in range(40)
    ]


def test_kafka_sink_writes_keyless_messages_with_acks_all(spark):
    mock_df = MagicMock()
    KafkaTopic(spark, "broker.invalid:9092").publish(mock_df)
    (value_col,) = mock_df.select.call_args.args
    assert str(value_col) == str(col("message_value").alias("value"))
    options = mock_df.select().write.save.call_args.kwargs
    assert (options["format"], options["topic"]) == ("kafka", "weather")
    assert (options["kafka.acks"], options["kafka.enable.idempotence"]) == (
        "all",
        "true",
    )


def test_kafka_source_reads_from_earliest_offsets(spark):
    kafka_columns = [
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    ]
    mock_spark = MagicMock()
    mock_spark.readStream.load.return_value = make_df(spark, schemas.MESSAGES, []).toDF(
        *kafka_columns
    )
    stream_df = KafkaTopic(
        mock_spark, "broker.invalid:9092", max_batch_messages=5
    ).read_stream()
    assert stream_df.dtypes == list(schemas.MESSAGES.items())
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "weather",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": 1_000_000,
        "maxOffsetsPerTrigger": 5,
    }
