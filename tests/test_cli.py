"""Tests for the CLI, run in the shared test Spark session."""

import signal
from datetime import datetime
from functools import partial

import pytest

from obsflow import cli, schemas
from obsflow.plans import fetch
from obsflow.plans.ingest import InvalidPayloadError
from obsflow.plans.views import VIEWS
from obsflow.queries.datasets import load
from tests.building import (
    after_noon,
    list_data_files,
    make_df,
    make_payload,
    make_bronze_df,
    reading,
    readings,
    make_response,
    responses,
    utc,
    collect_values,
)

AVAILABLE_NOW_ARGS = ["--mode", "available-now"]


@pytest.fixture
def run(spark, lake, monkeypatch):
    monkeypatch.setattr(signal, "signal", lambda *args: None)
    monkeypatch.delenv("KAFKA_BOOTSTRAP_SERVERS", raising=False)
    high_wind = make_response(1, make_payload(wind_speed_10m=60.0))
    invalid_time = make_response(2, make_payload(time="junk"))
    lake.responses.append(responses(spark, high_wind, invalid_time))
    return lambda command, *options: cli.main([command, *options, "--lake", lake.root])


@pytest.mark.parametrize(
    "arguments, environment, complaint",
    [
        (["bronze"], {"BRONZE_RUN_MODE": "once"}, "continuous or available-now"),
        (["silver", "--mode", "once"], {}, "continuous or available-now"),
        (["export", "--database"], {"WEATHER_DB_HOST": ""}, "WEATHER_DB_HOST"),
        (["view", "site-api-health"], {}, "--sites"),
        (["gold", "--zone", "Mars/Olympus"], {}, "Unknown time zone"),
    ],
)
def test_invalid_settings_are_rejected_before_spark_starts(
    monkeypatch, capsys, arguments, environment, complaint
):
    monkeypatch.setattr(
        cli, "build_session", lambda job: pytest.fail("Spark was started")
    )
    for name, value in environment.items():
        monkeypatch.setenv(name, value)
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--lake", "unused"])
    assert complaint in capsys.readouterr().err


def test_pipeline_stages_and_maintenance_jobs_run_individually(
    spark, lake, run, tmp_path, capsys
):
    for stage in ("ingest", "bronze", "silver"):
        run(stage, *AVAILABLE_NOW_ARGS)
    run("gold", "--run-time", after_noon(hours=1).isoformat())
    run("export")
    assert collect_values(lake.serving.read(), "updated_at") == [after_noon(hours=1)]

    with pytest.raises(Exception, match="Unreadable observation time"):
        run(
            "silver",
            *AVAILABLE_NOW_ARGS,
            "--strict",
            "--checkpoint",
            str(tmp_path / "replay"),
        )
    run("quarantine")
    assert collect_values(lake.quarantine.read(), "failed_rules") == ["time"]

    readings(spark, reading(9)).write.parquet(str(tmp_path / "late"))
    run("repair", "--readings", str(tmp_path / "late"))
    assert collect_values(lake.gold.read(), "observation_count") == [2]
    run("rebuild-gold")
    assert collect_values(lake.gold.read(), "observation_count") == [1]

    run("republish")
    run("catch-up")
    run("compact", "--output", str(tmp_path / "compacted"))
    assert spark.read.parquet(str(tmp_path / "compacted")).count() == 4

    files_before = list_data_files(lake.root)
    run("audit")
    assert "silver_rows" in capsys.readouterr().out
    assert list_data_files(lake.root) == files_before


def test_views_and_queries_run_on_a_lake(
    spark, lake, run, tmp_path, awkward_dataset, capsys
):
    run("refresh")
    for name in VIEWS:
        sites_args = ["--sites", f"{awkward_dataset}/poll_sites.parquet"] * (
            name == "site-api-health"
        )
        run("view", name, *AVAILABLE_NOW_ARGS, *sites_args)
        assert len(capsys.readouterr().out.strip().splitlines()) > 4, name

    cli.main(
        [
            "query",
            "daily_rollup",
            "--data",
            lake.root,
            "--output",
            str(tmp_path / "days"),
        ]
    )
    assert collect_values(
        spark.read.parquet(str(tmp_path / "days")), "max_wind_speed"
    ) == [60.0]
    assert load(spark, lake.root, "readings").count() == 1


def test_invalid_payload_fails_strict_refresh_and_blocks_whole_run(spark, lake, run):
    lake.responses.append(
        responses(
            spark,
            make_response(3, "{}"),
            make_response(4, make_payload(), scheduled_at=after_noon(minutes=5)),
        )
    )
    with pytest.raises(InvalidPayloadError):
        run("refresh", "--gate", "strict")
    assert lake.topic.read().isEmpty()
    run("ingest", *AVAILABLE_NOW_ARGS, "--gate", "whole-run")
    assert collect_values(lake.topic.read(), "message_timestamp") == [
        after_noon(seconds=4)
    ]


def test_poll_publishes_successes_and_alerts_on_failures(
    spark, lake, run, tmp_path, monkeypatch
):
    valid_payload = make_payload()
    service_factory = partial(
        fetch.WeatherService,
        retry_delay_seconds=0,
        transport=lambda url, timeout: (
            503 if "latitude=1." in url else 200,
            valid_payload,
        ),
    )
    monkeypatch.setattr(fetch, "WeatherService", service_factory)
    sites = (
        {"site_id": n, "latitude": n, "longitude": 5, "timezone": "UTC"}
        for n in range(3)
    )
    make_df(spark, schemas.SITES, sites).write.parquet(str(tmp_path / "sites"))
    run(
        "poll",
        "--url",
        "https://weather.invalid/now",
        "--sites",
        str(tmp_path / "sites"),
    )
    assert lake.topic.read().count() == 2
    assert collect_values(lake.alerts.read(), "site_id") == [1]
    assert collect_values(lake.runs.read(), "status") == ["partial"]


def test_silver_writes_change_feed_and_rejects_are_redriven(spark, lake, run, capsys):
    for offset, payload in enumerate(
        [make_payload(), make_payload(elevation=2), make_payload(elevation="3")]
    ):
        lake.bronze.append(make_bronze_df(spark, [payload], offset))
        run("silver", *AVAILABLE_NOW_ARGS, "--change-feed")
    changes = collect_values(
        lake.silver_changes.read(), "change_type", "batch_number", "kafka_offset"
    )
    assert changes == ["insert", "update_before", "update_after"]
    run("redrive")
    assert "updated" in capsys.readouterr().out
    assert collect_values(lake.silver.read(), "elevation") == [3.0]


def test_audit_reports_every_duplicate(spark, lake, run, tmp_path, capsys):
    lake.silver.write(
        readings(spark, *(reading(n, latitude=float(n % 150)) for n in range(300)))
    )
    run("audit")
    assert capsys.readouterr().out.count("duplicate") == 150
    run("audit", "--report", str(tmp_path / "report"))
    assert (
        spark.read.parquet(str(tmp_path / "report"))
        .filter("section = 'duplicate'")
        .count()
        == 150
    )


def test_sigterm_stops_active_streams(spark, run, monkeypatch):
    def trigger_sigterm_on_register(signum, handler):
        if signum == signal.SIGTERM:
            handler(signum, None)

    monkeypatch.setattr(signal, "signal", trigger_sigterm_on_register)
    with pytest.raises(SystemExit, match="143"):
        run("follow")
    assert not spark.streams.active


def test_lake_persists_settings_from_first_run(spark, lake, run):
    run(
        "ingest",
        *AVAILABLE_NOW_ARGS,
        "--zone",
        "Asia/Kolkata",
        "--partition-by",
        "hour",
    )
    with pytest.raises(ValueError, match="is Asia/Kolkata, not UTC"):
        run("refresh", "--zone", "UTC")
    run("refresh")
    run("export")
    assert {path.parent.name for path in list_data_files(lake.gold.path)} == {
        "clock_hour=2026-09-22T12"
    }
    assert collect_values(lake.serving.read(), "local_hour") == [
        datetime(2026, 9, 22, 12)
    ]
    (event_time,) = collect_values(load(spark, lake.root, "readings"), "weather_time")
    assert event_time == utc("2026-09-22T06:45")


def test_query_accepts_only_supported_settings(
    spark, awkward_dataset, tmp_path, capsys
):
    def run_query(name, *options):
        cli.main(["query", name, "--data", awkward_dataset, *options])

    run_query(
        "daily_extreme_locations", "--set", "top=2", "--output", str(tmp_path / "top")
    )
    assert set(
        collect_values(spark.read.parquet(str(tmp_path / "top")), "ranking")
    ) == {1, 2}
    with pytest.raises(Exception, match="Unreadable observation time"):
        run_query("event_time_audit", "--set", "strict=true")
    with pytest.raises(SystemExit):
        run_query("daily_rollup", "--set", "top=2")
    assert "daily_rollup takes zone, not top" in capsys.readouterr().err


def test_export_backlog_is_loaded(lake, run, awkward_dataset, log):
    run("load-exports", "--backlog", f"{awkward_dataset}/staged_exports.parquet")
    assert set(collect_values(lake.serving.read(), "export_id")) == {1, 3, 6}
    assert log.text.count("refused") == 3
