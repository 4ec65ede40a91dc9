"""Tests for the bronze, silver and gold jobs across restarts, crashes and late data."""

from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from obsflow import schemas
from obsflow.operators.rollup import hourly_metrics
from obsflow.plans import bronze, gold, silver
from obsflow.plans.audit import audit_layers
from obsflow.plans.layers import Lake
from obsflow.plans.refresh import topic_to_silver
from obsflow.streaming.runner import AVAILABLE_NOW
from obsflow.weather import OBSERVATION_KEY, VERSION_COLUMNS, WEATHER
from tests.building import (
    NAN,
    NOON,
    after_noon,
    list_data_files,
    make_df,
    make_message,
    make_payload,
    make_bronze_df,
    make_bronze_row,
    reading,
    readings,
    collect_rows,
    collect_values,
)
from tests.comparing import assert_same_rows

# Versions of a few observations spanning two hours and two days, with many timestamp ties.
versions = st.builds(
    lambda offset, partition, kafka_minutes, event_minutes, temperature: reading(
        offset,
        kafka_partition=partition,
        kafka_timestamp=after_noon(minutes=kafka_minutes),
        weather_time=after_noon(minutes=event_minutes),
        temperature_2m=temperature,
    ),
    st.integers(0, 5),
    st.integers(0, 2),
    st.integers(0, 1),
    st.sampled_from([0, 15, 60, -1440]),
    st.sampled_from([1.0, 2.5, 30.0, NAN]),
)
messages = st.lists(
    versions,
    min_size=8,
    unique_by=lambda row: (row["kafka_partition"], row["kafka_offset"]),
)


def send_messages(spark, lake, *rows):
    lake.topic.log.append(make_df(spark, schemas.MESSAGES, rows))


def drain_bronze(lake):
    bronze.start_bronze(
        lake.topic, lake.bronze, lake.checkpoint("bronze"), AVAILABLE_NOW
    ).wait()


def drain_silver(lake, checkpoint="silver"):
    silver.start_silver(
        lake.bronze, lake.silver, lake.checkpoint(checkpoint), AVAILABLE_NOW
    ).wait()


def crash_after(monkeypatch, target, method_name):
    """Patch a method to run and then raise, simulating a crash before the checkpoint commit."""
    original_method = getattr(target, method_name)

    def call_then_raise(*args):
        original_method(*args)
        raise OSError("crash")

    monkeypatch.setattr(target, method_name, call_then_raise)


def test_unknown_run_mode_is_rejected_before_startup(spark, lake):
    with pytest.raises(ValueError, match="continuous or available-now"):
        bronze.start_bronze(lake.topic, lake.bronze, lake.checkpoint("bronze"), "once")
    with pytest.raises(ValueError, match="continuous or available-now"):
        silver.start_silver(lake.bronze, lake.silver, lake.checkpoint("silver"), "once")
    assert not Path(lake.root).exists()


def test_bronze_writes_exactly_once_across_crash_and_restarts(spark, lake, monkeypatch):
    payloads = [make_payload(), make_payload(), None, "", " {brokén "]
    send_messages(
        spark,
        lake,
        *(make_message(offset, payload) for offset, payload in enumerate(payloads[:3])),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        crash_after(patch, lake.bronze, "append")
        drain_bronze(lake)
    send_messages(
        spark, lake, make_message(3, payloads[3]), make_message(4, payloads[4])
    )
    drain_bronze(lake)
    drain_bronze(lake)
    assert_same_rows(lake.bronze.read(), make_bronze_df(spark, payloads))


def test_catch_up_appends_only_missing_offsets(spark, lake):
    existing_rows = [
        make_bronze_row(1, "a"),
        make_bronze_row(3, "b"),
        make_bronze_row(3, "b"),
    ]
    lake.bronze.append(make_df(spark, schemas.BRONZE, existing_rows))
    send_messages(spark, lake, *(make_message(offset, "a") for offset in (2, 3, 4)))
    send_messages(spark, lake, make_message(1, None, kafka_partition=1))
    appended_rows = collect_rows(
        bronze.catch_up(lake.topic.read(), lake.bronze), "kafka_offset"
    )
    assert [(row["kafka_offset"], row["fills_hole"]) for row in appended_rows] == [
        (1, False),
        (2, True),
        (4, False),
    ]
    assert bronze.catch_up(lake.topic.read(), lake.bronze).isEmpty()
    assert lake.bronze.read().count() == 6


@pytest.mark.parametrize("max_blocks", [0, 10])
def test_deduplicates_by_offset_regardless_of_max_blocks(spark, max_blocks):
    rows = [make_bronze_row(offset, "same") for offset in (-1, 0, 63, 64, 2**40)]
    rows.append(make_bronze_row(0, None, kafka_partition=1))
    bronze_df = make_df(spark, schemas.BRONZE, [*rows, rows[0], rows[2], rows[2]])
    assert_same_rows(bronze.deduplicate_by_offset(bronze_df, max_blocks), rows)


def test_compaction_rerun_overwrites_daily_partitions(spark, tmp_path):
    rows = [
        make_bronze_row(1, "é"),
        make_bronze_row(1, "é"),
        make_bronze_row(2, None, kafka_timestamp=after_noon(days=1)),
    ]
    bronze_df = make_df(spark, schemas.BRONZE, rows)
    for _ in range(2):
        report = collect_rows(bronze.compact(bronze_df, str(tmp_path)), "log_date")
    counts = [
        (row["message_count"], row["payload_bytes"], row["removed_rows"])
        for row in report
    ]
    assert counts == [(1, 2, 1), (1, 0, 0)]
    partition_dirs = {path.parent.name for path in list_data_files(tmp_path)}
    assert partition_dirs == {"log_date=2026-09-22", "log_date=2026-09-23"}

    files_before = list_data_files(tmp_path)
    second_day = after_noon(days=1).date()
    assert collect_values(
        bronze.compact(bronze_df, str(tmp_path), second_day), "log_date"
    ) == [second_day]
    assert {path.parent.name for path in files_before & list_data_files(tmp_path)} == {
        "log_date=2026-09-22"
    }


def test_silver_is_unchanged_by_invalid_duplicate_and_replayed_input(
    spark, lake, monkeypatch
):
    lake.bronze.append(make_bronze_df(spark, ["junk"]))
    drain_silver(lake)
    assert not lake.silver.exists()

    lake.bronze.append(
        make_bronze_df(spark, [make_payload(), make_payload(temperature_2m=2.0)], 1)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        crash_after(patch, lake.silver, "merge")
        drain_silver(lake)
    files_before = list_data_files(lake.silver.path)

    lake.bronze.append(
        make_bronze_df(spark, [make_payload(relative_humidity_2m=101)], 3)
    )
    drain_silver(lake)
    drain_silver(lake, checkpoint="fresh")
    assert list_data_files(lake.silver.path) == files_before
    assert collect_values(lake.silver.read(), "temperature_2m") == [2.0]


def test_bronze_and_silver_streams_process_new_messages_and_stop_cleanly(spark, lake):
    with topic_to_silver(lake) as jobs:
        for offset in (1, 2):
            send_messages(
                spark, lake, make_message(offset, make_payload(temperature_2m=offset))
            )
            for job in jobs:
                job.catch_up()
            assert collect_values(lake.silver.read(), "temperature_2m") == [offset]
    assert [(job.query.isActive, job.query.exception()) for job in jobs] == [
        (False, None)
    ] * 2


def test_trigger_interval_defers_new_messages_to_next_batch(spark, lake):
    send_messages(spark, lake, make_message(1, "a"))
    checkpoint = lake.checkpoint("bronze")
    trigger_interval = timedelta(days=36_500)
    with bronze.start_bronze(
        lake.topic, lake.bronze, checkpoint, interval=trigger_interval
    ) as job:
        while not job.query.lastProgress and not job.wait(seconds=0.1):
            pass
        send_messages(spark, lake, make_message(2, "b"))
        assert not job.wait(seconds=2)
    assert collect_values(lake.bronze.read(), "raw_json") == ["a"]


def test_quarantine_is_idempotent(spark, lake):
    bronze_df = make_bronze_df(spark, [make_payload(), "junk", None])
    for _ in range(2):
        silver.quarantine_rejected(bronze_df.union(bronze_df), lake.quarantine)
    assert collect_values(lake.quarantine.read(), "kafka_offset") == [1, 2]


def test_incremental_quarantine_reads_each_message_once(spark, lake, monkeypatch):
    batch_offsets = []

    def record_offsets(bronze_df, *_args):
        batch_offsets.append(collect_values(bronze_df, "kafka_offset"))

    monkeypatch.setattr(silver, "quarantine_rejected", record_offsets)
    for offset in (1, 2):
        lake.bronze.append(make_bronze_df(spark, ["junk"], offset))
        silver.quarantine_new_rejects(
            lake.bronze, lake.quarantine, lake.checkpoint("quarantine")
        )
    assert batch_offsets == [[1], [2]]


@given(messages, st.randoms(use_true_random=False))
def test_silver_and_gold_are_independent_of_arrival_order_and_batching(
    spark, tmp_path_factory, rows, rng
):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    shuffled_rows = rng.sample(rows + rows[:3], len(rows) + 3)
    for batch in range(3):
        gold.apply_late_data(
            readings(spark, *shuffled_rows[batch::3]), lake.silver, lake.gold
        )

    sorted_rows = sorted(rows, key=lambda row: [row[name] for name in VERSION_COLUMNS])
    latest_rows = {
        tuple(row[name] for name in OBSERVATION_KEY): row for row in sorted_rows
    }.values()
    assert_same_rows(lake.silver.read(), latest_rows)
    expected_df = hourly_metrics(readings(spark, *latest_rows), WEATHER)
    assert_same_rows(lake.gold.read().drop("updated_at"), expected_df)


def test_gold_upsert_sets_updated_at_only_on_new_or_changed_rows(spark, lake, log):
    initial_rows = [
        reading(1),
        reading(2, weather_time=after_noon(hours=1)),
        reading(3, latitude=1.0),
    ]
    assert gold.run_gold(readings(spark, *initial_rows), lake.gold, NOON).inserted == 3
    assert "Earliest gold rows" in log.text

    updated_df = readings(
        spark, initial_rows[0], {**initial_rows[1], "temperature_2m": 21.0}
    )
    assert gold.run_gold(updated_df, lake.gold, after_noon(minutes=5)).updated == 1
    files_before = list_data_files(lake.gold.path)
    gold.run_gold(updated_df, lake.gold, after_noon(minutes=10))
    assert list_data_files(lake.gold.path) == files_before
    assert collect_values(lake.gold.read(), "updated_at", "hour_start") == [
        NOON,
        NOON,
        after_noon(minutes=5),
    ]


def test_correction_lowers_maximum_despite_crash_between_merges(
    spark, lake, monkeypatch
):
    rows = [
        reading(1, temperature_2m=35.0),
        reading(2, weather_time=after_noon(minutes=15)),
    ]
    gold.apply_late_data(readings(spark, *rows), lake.silver, lake.gold, NOON)
    correction_df = readings(spark, reading(3, temperature_2m=15.0))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
        crash_after(patch, lake.silver, "merge")
        gold.apply_late_data(correction_df, lake.silver, lake.gold)
    gold.apply_late_data(correction_df, lake.silver, lake.gold, after_noon(days=60))
    (gold_row,) = collect_rows(lake.gold.read())
    assert (gold_row["max_temperature"], gold_row["observation_count"]) == (20.0, 2)
    assert gold_row["updated_at"] == after_noon(days=60)


def test_audit_reports_row_counts_preview_and_duplicates(spark, log):
    rows = [
        reading(index, weather_time=after_noon(minutes=-index)) for index in range(25)
    ]
    silver_df = readings(spark, *rows, *rows[:3], rows[0])
    report = collect_rows(
        audit_layers(make_bronze_df(spark, []), silver_df), "section", "line_number"
    )

    def get_section_values(section, column):
        section_rows = [row for row in report if row["section"] == section]
        assert [row["line_number"] for row in section_rows] == list(
            range(1, len(section_rows) + 1)
        )
        return [row[column] for row in section_rows]

    assert (
        get_section_values("bronze_rows", "row_count"),
        get_section_values("silver_rows", "row_count"),
    ) == ([0], [29])
    assert get_section_values("preview", "weather_time") == [
        row["weather_time"] for row in rows[:4:-1]
    ]
    assert get_section_values("duplicate", "row_count") == [2, 2, 3]
    assert "weather_time: timestamp" in log.text
