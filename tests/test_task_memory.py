"""Tests for task memory usage when reading and writing keyed tables. All data is synthetic."""

from contextlib import ExitStack
from uuid import uuid4

import pytest

from obsflow import schemas
from obsflow.operators import skew
from obsflow.operators.rollup import hourly_metrics
from obsflow.plans.audit import audit_counts_concurrently
from obsflow.plans.gold import merge_hours_concurrently
from obsflow.plans.silver import upsert_with_changes
from obsflow.session import temporary_setting
from obsflow.sources import tables
from obsflow.sources.logs import AppendLog
from obsflow.weather import WEATHER
from tests.building import NAN, after_noon, list_data_files, reading, readings
from tests.comparing import assert_same_rows

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

EDGE_CASE_ROWS = [
    reading(1, latitude=None),
    reading(2, latitude=NAN),
    reading(3, latitude=1.0, timezone=None, topic=None),
    reading(4, latitude=2.0),
    reading(4, latitude=2.0),
]


def collect_stage_metrics(spark, action) -> list:
    """Run the action and return Spark's metrics for each executed stage, ordered by stage ID."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    stages = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
    return [stage for stage in stages if stage.numCompleteTasks()]


@pytest.fixture
def large_scans(spark, monkeypatch):
    """Let Spark pack several files into one split, with a task memory budget of only one file."""
    monkeypatch.setattr(skew, "_HELD_BYTES", 2**20)
    with temporary_setting(spark, "spark.sql.files.minPartitionNum", 1):
        yield


def test_write_does_not_buffer_rows_for_sorting(spark, lake):
    df = readings(
        spark, *(reading(n, weather_time=after_noon(days=n % 3)) for n in range(30))
    )
    *_, write_stage = collect_stage_metrics(spark, lambda: lake.silver.write(df))
    assert (write_stage.outputRecords(), write_stage.peakExecutionMemory()) == (30, 0)
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_writes_one_file_per_partition_above_open_file_limit(spark, lake):
    n_days = 2 * tables._OPEN_FILES
    rows = [
        reading(n, latitude=-1.0 - n, weather_time=after_noon(days=n % n_days))
        for n in range(99)
    ]
    lake.silver.write(
        readings(spark, *EDGE_CASE_ROWS, *rows, reading(5, weather_time=None))
    )
    assert len(list_data_files(lake.silver.path)) == n_days + 1
    assert_same_rows(
        lake.silver.read(), [*EDGE_CASE_ROWS, *rows, reading(5, weather_time=None)]
    )


def test_temporary_setting_is_restored_after_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with pytest.raises(OSError), temporary_setting(spark, MAX_FILE_WRITERS_KEY, 4):
            stack.enter_context(temporary_setting(spark, MAX_FILE_WRITERS_KEY, 4))
            raise OSError("the earlier block fails")
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "4"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_audit_and_gold_refresh_aggregate_silver_in_small_splits(
    spark, lake, large_scans
):
    later_rows = (reading(n, weather_time=after_noon(days=n)) for n in (5, 6))
    lake.silver.write(df := readings(spark, *EDGE_CASE_ROWS, *later_rows))
    assert lake.silver.read().rdd.getNumPartitions() == 1

    audit_stage, *_ = collect_stage_metrics(
        spark, lambda: audit_counts_concurrently(lake.silver)
    )
    refresh_stage, *_ = collect_stage_metrics(
        spark, lambda: merge_hours_concurrently(lake.silver, lake.gold)
    )
    assert (audit_stage.numTasks(), refresh_stage.numTasks()) == (3, 3)
    assert audit_counts_concurrently(lake.silver) == (7, 1)
    assert_same_rows(lake.gold.read().drop("updated_at"), hourly_metrics(df, WEATHER))
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_audit_and_gold_refresh_handle_empty_table(lake):
    assert audit_counts_concurrently(lake.silver) == (0, 0)
    assert merge_hours_concurrently(lake.silver, lake.gold) == tables.MergeResult()


def test_small_splits_preserves_smaller_configured_size(spark):
    with temporary_setting(spark, MAX_PARTITION_BYTES_KEY, 1000):
        with skew.small_splits(spark):
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1000"
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1000"


def test_batch_deduplication_sorts_in_small_splits(spark, lake, tmp_path, large_scans):
    old_row = reading(0, latitude=2.0)
    latest_row = reading(9, latitude=2.0)
    lake.silver.write(readings(spark, old_row))
    batch_log = AppendLog(spark, str(tmp_path / "batch"), schemas.SILVER)
    for rows in (EDGE_CASE_ROWS, [latest_row], EDGE_CASE_ROWS):
        batch_log.append(readings(spark, *rows).coalesce(1))
    assert batch_log.read().rdd.getNumPartitions() == 1

    def upsert(df, batch_name):
        upsert_with_changes(df, lake.silver, lake.silver_changes, batch_name)

    sort_stage, *_ = collect_stage_metrics(
        spark, lambda: upsert(batch_log.read(), "batch-1")
    )
    upsert(readings(spark), "batch-2")
    changes = [("insert", row) for row in EDGE_CASE_ROWS[:3]]
    changes += [("update_before", old_row), ("update_after", latest_row)]
    assert_same_rows(
        lake.silver_changes.read(),
        [
            {"batch_number": 1, "change_type": change_type, **row}
            for change_type, row in changes
        ],
    )
    assert_same_rows(lake.silver.read(), [*EDGE_CASE_ROWS[:3], latest_row])
    assert (sort_stage.inputRecords(), sort_stage.numTasks()) == (11, 3)
