"""Incremental refresh of all layers."""

from pathlib import Path
from unittest.mock import MagicMock

import pytest

from obsflow.plans.layers import Lake, Layout
from obsflow.plans.refresh import refresh_layers, refresh_with_report
from tests.building import (
    NOON,
    after_noon,
    list_data_files,
    make_payload,
    make_response,
    responses,
    collect_rows,
    collect_values,
)

INITIAL_RESPONSES = [
    make_response(1, make_payload(temperature_2m=30.0)),
    make_response(2, make_payload(time="2026-09-01T08:00")),
    make_response(3, make_payload(), http_status=500),
]
CORRECTION = make_response(4, make_payload(temperature_2m=10.0))

# Maps each stage's target layer to its write method.
STAGES = {
    "topic": "publish",
    "bronze": "append",
    "silver": "merge",
    "gold": "merge",
    "serving": "upsert",
}


def read_serving_rows(lake):
    rows = collect_rows(lake.serving.read(), "local_hour")
    return [(row["max_temperature"], row["updated_at"]) for row in rows]


@pytest.mark.parametrize("period", ["day", "hour"])
def test_refresh_processes_only_new_data(spark, tmp_path, period):
    lake = Lake(spark, str(tmp_path), layout=Layout(period))
    lake.responses.append(responses(spark, *INITIAL_RESPONSES))
    assert refresh_layers(lake, NOON) == 2

    lake.serving = MagicMock(wraps=lake.serving)
    lake.responses.append(responses(spark, CORRECTION))
    assert refresh_layers(lake, after_noon(minutes=5)) == 1
    staged_df, _ = lake.serving.upsert.call_args.args
    assert collect_values(staged_df, "hour_text") == ["2026-09-22 12:00:00"]
    assert read_serving_rows(lake) == [(20.0, NOON), (10.0, after_noon(minutes=5))]

    files_before = list_data_files(lake.root)
    assert refresh_layers(lake, after_noon(minutes=10)) == 0
    assert list_data_files(lake.root) == files_before


def test_correction_recomputes_and_stages_only_affected_row(spark, lake, monkeypatch):
    same_day_responses = [
        make_response(10 + n, make_payload(latitude=n % 3, time=f"2026-09-22T1{n}:00"))
        for n in range(9)
    ]
    lake.responses.append(responses(spark, *INITIAL_RESPONSES, *same_day_responses))
    refresh_layers(lake, NOON)

    monkeypatch.setattr(lake.gold, "merge", MagicMock(wraps=lake.gold.merge))
    lake.serving = MagicMock(wraps=lake.serving)
    lake.responses.append(responses(spark, CORRECTION))
    assert refresh_layers(lake, after_noon(minutes=5)) == 1
    assert lake.gold.merge.call_args.args[0].count() == 1
    assert lake.serving.upsert.call_args.args[0].count() == 1


def test_refresh_skips_listing_fully_consumed_log_directories(spark, lake, monkeypatch):
    monkeypatch.setattr("obsflow.sources.logs.SHELF_SEGMENTS", 1)
    for row in INITIAL_RESPONSES[:2]:
        lake.responses.append(responses(spark, row))
        assert refresh_layers(lake, NOON) == 1
    # Add corrupt files that would fail any stream that discovers them.
    for log in (lake.responses, lake.topic.log, lake.bronze):
        Path(log.path, "unreadable.parquet").write_text("no Parquet")

    for _ in range(2):
        lake.responses.append(responses(spark, CORRECTION), "correction")
        lake.responses.append(responses(spark, INITIAL_RESPONSES[2]))
    assert refresh_layers(lake, after_noon(minutes=5)) == 1
    assert read_serving_rows(lake) == [(20.0, NOON), (10.0, after_noon(minutes=5))]
    assert len(list(Path(lake.responses.path).glob("*/correction"))) == 1


def test_stage_failure_stops_downstream_stages_and_rerun_resumes(
    spark, lake, monkeypatch
):
    lake.responses.append(responses(spark, *INITIAL_RESPONSES, CORRECTION))
    for stage_index, (layer, method) in enumerate(STAGES.items()):
        with monkeypatch.context() as patch, pytest.raises(OSError, match=layer):
            patch.setattr(
                getattr(lake, layer), method, MagicMock(side_effect=OSError(layer))
            )
            refresh_layers(lake, NOON)
        written_layers = [
            name for name in STAGES if list_data_files(Path(lake.root) / name)
        ]
        assert written_layers == list(STAGES)[:stage_index]

    assert refresh_layers(lake, after_noon(minutes=5)) == 2
    assert read_serving_rows(lake) == [(20.0, NOON), (10.0, NOON)]
    assert collect_values(lake.bronze.read(), "kafka_timestamp") == [
        after_noon(seconds=n) for n in (1, 2, 4)
    ]


def test_quality_gate_failure_writes_nothing_and_leaves_input_unconsumed(spark, lake):
    def run_refresh(gate):
        report = collect_rows(refresh_with_report(lake, NOON, gate))
        return {row["stage"]: (row["state"], row["row_count"]) for row in report}

    malformed_response = make_response(9, "{}", scheduled_at=after_noon(minutes=5))
    lake.responses.append(responses(spark, *INITIAL_RESPONSES, malformed_response))
    files_before = list_data_files(lake.root)
    downstream_stages = list(STAGES)[1:]
    skipped = dict.fromkeys(downstream_stages, ("skipped", 0))
    assert run_refresh("strict") == {"ingest": ("failed", 0), **skipped}
    assert list_data_files(lake.root) == files_before
    assert run_refresh("whole-run") == dict.fromkeys(
        ["ingest", *downstream_stages], ("done", 2)
    )
