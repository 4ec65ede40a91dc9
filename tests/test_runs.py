"""Scheduled runs that poll, publish and alert. The API responses are synthetic."""

from unittest.mock import MagicMock

import pytest

from obsflow import schemas
from obsflow.plans.fetch import FetchFailedError, recorded_responder
from obsflow.plans.runs import run_polls
from tests.building import (
    NOON,
    after_noon,
    make_payload,
    make_response,
    responses,
    collect_rows,
    collect_values,
)

OUTAGE = after_noon(minutes=5)
RECOVERY = after_noon(minutes=10)

RECORDED_RESPONSES = [
    make_response(1, make_payload(elevation=1), poll_id=1),
    make_response(2, make_payload(elevation=2), poll_id=1),
    make_response(3, make_payload(elevation=1), poll_id=2, attempt=7),
    make_response(4, "<html>", poll_id=2, attempt=2),
    make_response(5, "{}", poll_id=2, attempt=2),
    *(make_response(n, make_payload(), poll_id=3, http_status=503) for n in (6, 7, 8)),
    make_response(9, make_payload(elevation=9), poll_id=3),
    make_response(
        10, None, poll_id=1, scheduled_at=OUTAGE, http_status=None, error_kind="timeout"
    ),
    make_response(11, make_payload(elevation=3), poll_id=1, scheduled_at=RECOVERY),
]


def run(spark, lake, rows, retries=2):
    responses_df = responses(spark, *rows)
    polls_df = responses_df.select(*schemas.POLLS).distinct()
    responder = recorded_responder(responses_df, retries)
    return run_polls(
        polls_df, responder, lake.topic, lake.alerts, lake.runs, lake.attempts, "test"
    )


def read_log_tuples(log):
    return sorted(tuple(row.values()) for row in collect_rows(log.read()))


def test_failed_run_fails_job_after_all_runs_publish_and_alert(spark, lake):
    with pytest.raises(FetchFailedError, match="1 of 3 run"):
        run(spark, lake, RECORDED_RESPONSES)
    assert read_log_tuples(lake.runs) == [
        (NOON, 3, 7, 2, 1, "partial"),
        (OUTAGE, 1, 3, 0, 1, "failed"),
        (RECOVERY, 1, 1, 1, 0, "ok"),
    ]
    assert read_log_tuples(lake.alerts) == [
        (NOON, 1, 3, 3, "http 503"),
        (OUTAGE, 1, 1, 3, "network connection"),
    ]
    expected_messages = [make_payload(elevation=n).encode() for n in (1, 1, 3)]
    assert collect_values(lake.topic.read(), "message_value") == expected_messages


def test_higher_retry_limit_recovers_failed_poll(spark, lake):
    assert collect_values(
        run(spark, lake, RECORDED_RESPONSES[:9], retries=3), "status"
    ) == ["ok"]


def test_rerun_after_crash_completes_without_duplicates(spark, lake, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        patch.setattr(lake.runs, "append", MagicMock(side_effect=OSError("crash")))
        run(spark, lake, RECORDED_RESPONSES[:9])
    run(spark, lake, RECORDED_RESPONSES[:9])
    logs = lake.attempts, lake.topic, lake.alerts, lake.runs
    assert [log.read().count() for log in logs] == [7, 2, 1, 1]
