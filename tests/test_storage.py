"""Tests for keyed tables, append-only logs and temporary storage."""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from itertools import count, takewhile
from pathlib import Path
from threading import Event
from types import SimpleNamespace
from unittest.mock import MagicMock

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, rand, udf, when

from obsflow import schemas
from obsflow.functions.compare import is_newer_version
from obsflow.operators.reuse import (
    cached_unless_stored,
    build_lookup_table,
    materialize,
)
from obsflow.plans.audit import audit_layers
from obsflow.plans.gold import run_gold
from obsflow.plans.layers import Lake, Layout, silver_table
from obsflow.sources import files, tables
from obsflow.sources.logs import AppendLog
from obsflow.streaming.changes import process_changed_groups
from obsflow.streaming.runner import AVAILABLE_NOW, run_stream
from obsflow.weather import VERSION_COLUMNS
from tests.building import (
    NAN,
    after_noon,
    list_data_files,
    make_bronze_df,
    reading,
    readings,
    collect_values,
)
from tests.comparing import assert_same_rows

LAYOUTS = [Layout(), Layout(period="hour"), Layout(table_format="orc")]
TWO_DAY_READINGS = [
    reading(1),
    reading(2, latitude=1.0),
    reading(3, weather_time=after_noon(days=1)),
]


@pytest.fixture
def table(spark, tmp_path):
    return silver_table(spark, str(tmp_path / "silver"))


def merge(table, *rows):
    return table.merge(readings(table.spark, *rows), is_newer_version(VERSION_COLUMNS))


def with_failing_column(df):
    """Replace ``kafka_offset`` with an expression that raises on every task attempt."""
    offset = col("kafka_offset")
    failing_offset = when(offset < 0, offset).otherwise(raise_error("lost"))
    return df.withColumn("kafka_offset", failing_offset)


@pytest.mark.parametrize("layout", LAYOUTS, ids=str)
def test_merge_creates_table_then_upserts(spark, tmp_path, layout):
    table = silver_table(spark, str(tmp_path / "silver"), layout=layout)
    assert table.read().isEmpty()
    assert merge(table, *TWO_DAY_READINGS).inserted == 3

    source_rows = [
        reading(4),
        reading(0, latitude=1.0),
        reading(5, weather_time=after_noon(days=-9)),
    ]
    result = merge(table, *source_rows)
    assert (result.inserted, result.updated, len(result.partitions)) == (1, 1, 2)
    assert_same_rows(
        table.read(), [source_rows[0], source_rows[2], *TWO_DAY_READINGS[1:]]
    )
    assert collect_values(table.read_partitions(result.partitions), "kafka_offset") == [
        2,
        4,
        5,
    ]


def test_merge_above_broadcast_limit_gives_same_result(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 0)
    table.write(readings(spark, *TWO_DAY_READINGS))
    merge(table, reading(4))
    assert_same_rows(table.read(), [reading(4), *TWO_DAY_READINGS[1:]])


def test_merge_rewrites_only_changed_partitions(spark, table):
    table.write(readings(spark, *TWO_DAY_READINGS))
    files_before = list_data_files(table.path)
    merge(table, *TWO_DAY_READINGS)
    assert list_data_files(table.path) == files_before

    merge(table, reading(4), TWO_DAY_READINGS[2])
    assert {
        path.parent.name for path in files_before & list_data_files(table.path)
    } == {"day=2026-09-23"}


@pytest.fixture
def large_partitions(monkeypatch):
    """Treat every stored partition as large, so it is shuffled or rewritten only when required."""
    monkeypatch.setattr(tables, "SMALL_BYTES", 0)


def test_large_partition_with_only_inserts_keeps_existing_files(
    spark, table, large_partitions
):
    table.write(readings(spark, *TWO_DAY_READINGS))
    files_before = list_data_files(table.path)
    new_row = reading(4, latitude=2.0)
    correction = {**TWO_DAY_READINGS[2], "kafka_offset": 5}
    for expected_counts in ((1, 1), (0, 0)):
        result = merge(table, new_row, correction)
        assert (result.offered, result.inserted, result.updated) == (
            2,
            *expected_counts,
        )
    assert {
        path.parent.name for path in files_before & list_data_files(table.path)
    } == {"day=2026-09-22"}
    assert_same_rows(table.read(), [*TWO_DAY_READINGS[:2], new_row, correction])


def test_late_rows_in_large_batch_do_not_shuffle_target_partitions(
    spark, table, large_partitions, monkeypatch
):
    target_rows = [
        *TWO_DAY_READINGS,
        reading(4, latitude=1.0, weather_time=after_noon(days=1)),
    ]
    source_rows = [{**row, "kafka_offset": 9} for row in TWO_DAY_READINGS]
    table.write(readings(spark, *target_rows))
    original_save, plans = DataFrameWriter.save, []

    def record_plan(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().analyzed().toString())
        original_save(writer, *args, **options)

    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(DataFrameWriter, "save", record_plan)
    assert merge(table, *source_rows).updated == 3
    (plan,) = plans
    assert "Join LeftSemi" in plan
    assert (
        len(re.findall("Join Left(?:Semi|Anti)", plan))
        == plan.count("strategy=broadcast") + 1
    )
    assert_same_rows(table.read(), [*source_rows, target_rows[3]])


def test_cached_unless_stored_skips_materialized_data(spark):
    materialized_df = materialize(readings(spark, *TWO_DAY_READINGS), "rows")
    with cached_unless_stored(materialized_df.withColumn("topic", lit("other"))) as df:
        assert not df.is_cached
    for derived_df in (
        materialized_df.distinct(),
        materialized_df.withColumn("latitude", rand()),
    ):
        with cached_unless_stored(derived_df) as df:
            assert df.is_cached


def test_small_inserts_do_not_accumulate_small_files(spark, table, monkeypatch):
    table.write(readings(spark, *(reading(n, latitude=n / 7) for n in range(20_000))))
    (large_file,) = list_data_files(table.path)
    monkeypatch.setattr(tables, "SMALL_BYTES", large_file.stat().st_size - 1)
    for offset in range(1, 9):
        merge(table, reading(offset, latitude=-float(offset)))
    assert table.read().count() == 20_008
    assert (
        large_file in list_data_files(table.path)
        and len(list_data_files(table.path)) < 8
    )


@pytest.fixture
def large_day(spark, table, large_partitions, monkeypatch):
    """Write one daily partition split into ten buckets and return its rows."""
    monkeypatch.setattr(tables, "PIECE_ROWS", 100)
    rows = [reading(offset, latitude=float(offset)) for offset in range(1000)]
    table.write(readings(spark, *rows))
    return rows


def test_update_rewrites_one_bucket_of_large_partition(table, large_day):
    files_before = list_data_files(table.path)
    correction = reading(5000, latitude=0.0)
    assert merge(table, correction).updated == 1
    assert (len(files_before), len(files_before & list_data_files(table.path))) == (
        10,
        9,
    )
    assert_same_rows(table.read(), [correction, *large_day[1:]])


def test_partition_overwrite_removes_stale_buckets(spark, table, large_day):
    table.write(readings(spark, *large_day[:150]))
    assert_same_rows(table.read(), large_day[:150])
    assert merge(table, *large_day).inserted == 850
    assert_same_rows(table.read(), large_day)


def test_read_succeeds_under_continuous_writes(table, large_day):
    corrections = (reading(offset, latitude=0.0) for offset in count(5000))

    def count_locations(df):
        merge(table, next(corrections))
        return df.select("latitude").distinct().count()

    assert (
        silver_table(table.spark, table.path).read_beside_writer(count_locations)
        == 1000
    )


@pytest.mark.parametrize("n_rewrites", [1, 3])
def test_read_uses_snapshot_only_after_repeated_rewrites(spark, table, n_rewrites):
    table.write(readings(spark, *TWO_DAY_READINGS))
    used_snapshot = []

    def count_locations(df):
        used_snapshot.append(any("/snapshot-" in path for path in df.inputFiles()))
        if len(used_snapshot) <= n_rewrites:
            merge(
                table,
                *(
                    {**row, "kafka_offset": 10 + len(used_snapshot)}
                    for row in TWO_DAY_READINGS
                ),
            )
        return df.select("latitude").distinct().count()

    assert silver_table(spark, table.path).read_beside_writer(count_locations) == 2
    assert used_snapshot == [False, False, True][: n_rewrites + 1]


def test_gold_and_audit_read_all_partitions_during_silver_merges(spark, lake):
    lake.silver.write(readings(spark, *TWO_DAY_READINGS))
    writer = silver_table(spark, lake.silver.path)
    stop_event = Event()

    def merge_until_stopped():
        for offset in takewhile(lambda _: not stop_event.is_set(), count(10)):
            merge(writer, {**TWO_DAY_READINGS[offset % 3], "kafka_offset": offset})

    def count_rows(silver_df):
        report_df = audit_layers(lake.bronze.read(), silver_df)
        return collect_values(report_df.filter("section = 'silver_rows'"), "row_count")

    with ThreadPoolExecutor() as pool:
        writer_future = pool.submit(merge_until_stopped)
        try:
            for _ in range(2):
                assert lake.silver.read_beside_writer(count_rows) == [3]
                assert (
                    lake.silver.read_beside_writer(
                        lambda df: run_gold(df, lake.gold)
                    ).offered
                    == 3
                )
        finally:
            stop_event.set()
        writer_future.result()


def test_delta_merge_receives_only_changed_rows(spark, tmp_path, monkeypatch):
    orc_table = silver_table(spark, str(tmp_path), layout=Layout(table_format="orc"))
    orc_table.write(readings(spark, *TWO_DAY_READINGS))
    original_load = DataFrameReader.load
    mock_writer = MagicMock()
    offset_pairs = []

    def fake_merge_into(source_df, view, condition):
        joined_df = source_df.join(spark.table(view), condition, "left")
        offset_pairs.extend(
            joined_df.select("source.kafka_offset", f"{view}.kafka_offset").collect()
        )
        return mock_writer

    # Simulate Delta with ORC files for storage and a join for the merge.
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda reader, path, _format: original_load(reader, path, "orc"),
    )
    monkeypatch.setattr(type(orc_table.read()), "mergeInto", fake_merge_into)
    delta_table = silver_table(
        spark, str(tmp_path), layout=Layout(table_format="delta")
    )
    merge(delta_table, reading(4), TWO_DAY_READINGS[1], reading(5, latitude=2.0))
    assert sorted(map(tuple, offset_pairs)) == [(4, 1), (5, None)]
    mock_writer.whenMatched().updateAll().whenNotMatched().insertAll().merge.assert_called_once()


def test_small_batch_matches_nan_and_signed_zero_keys_in_large_partition(
    spark, table, large_partitions
):
    table.write(
        readings(spark, reading(1, latitude=-0.0), reading(2, latitude=NAN), reading(3))
    )
    result = merge(table, reading(4, latitude=0.0), reading(5, latitude=-NAN))
    assert (result.inserted, result.updated) == (0, 2)
    table.append_missing(
        readings(spark, reading(6, latitude=-0.0), reading(7, latitude=1.0))
    )
    assert collect_values(table.read(), "kafka_offset") == [3, 4, 5, 7]


def test_next_writer_recovers_partition_after_interrupted_commit(
    spark, table, monkeypatch
):
    def write_staging_dir(name, rows, finished, age_seconds):
        staging_table = silver_table(spark, f"{table.path}/.spark-staging-{name}")
        staging_table.write(readings(spark, *rows))
        if finished:
            Path(staging_table.path, "_SUCCESS").touch()
        os.utime(staging_table.path, (1e9 - age_seconds, 1e9 - age_seconds))

    # Simulate crashed writers: the first partition is deleted and its replacement is still staged.
    table.write(readings(spark, TWO_DAY_READINGS[2]))
    write_staging_dir("earlier", TWO_DAY_READINGS[:1], finished=True, age_seconds=20)
    write_staging_dir(
        "swapping",
        [*TWO_DAY_READINGS[:2], {**TWO_DAY_READINGS[2], "kafka_offset": 9}],
        finished=True,
        age_seconds=10,
    )
    write_staging_dir("unfinished", TWO_DAY_READINGS[:1], finished=False, age_seconds=0)

    reopened = silver_table(spark, table.path)
    monkeypatch.setattr(tables, "_PAUSES_SECONDS", (0, 0))
    with pytest.raises(tables.ConcurrentModificationError):
        reopened.read()
    assert merge(reopened, reading(4)).updated == 1
    assert_same_rows(reopened.read(), [reading(4), *TWO_DAY_READINGS[1:]])


def test_append_does_not_commit_orphaned_task_output(spark, table):
    df = readings(spark, *TWO_DAY_READINGS)
    silver_table(spark, f"{table.path}/_temporary/0/task_20260922_0001_m_000000").write(
        df
    )
    table.append_missing(df)
    assert_same_rows(table.read(), TWO_DAY_READINGS)


def test_empty_merge_does_not_create_table(spark, table):
    assert merge(table) == tables.MergeResult()
    assert not table.exists()


def test_failed_write_leaves_table_unchanged(spark, table):
    table.write(readings(spark, *TWO_DAY_READINGS))
    with pytest.raises(Exception, match="lost"):
        table.write(with_failing_column(readings(spark, reading(4)).repartition(1)))
    assert_same_rows(table.read(), TWO_DAY_READINGS)


def test_merge_succeeds_after_task_retry(spark, table):
    @udf("bigint")
    def fail_first_attempt(offset):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return offset

    table.write(readings(spark, *TWO_DAY_READINGS))
    df = readings(spark, reading(4)).withColumn(
        "kafka_offset", fail_first_attempt("kafka_offset")
    )
    table.merge(df, is_newer_version(VERSION_COLUMNS))
    assert_same_rows(table.read(), [reading(4), *TWO_DAY_READINGS[1:]])


def test_append_missing_deduplicates_null_and_nan_keys(spark, tmp_path):
    key = ["weather_time", "temperature_2m", "weather_code"]
    table = tables.KeyedTable(
        spark, str(tmp_path), schemas.SILVER, key, tables.by_day(key[0])
    )
    null_nan_row = reading(0, temperature_2m=NAN, weather_code=None)
    table.append_missing(readings(spark, null_nan_row, null_nan_row))
    files_before = list_data_files(table.path)
    table.append_missing(readings(spark, null_nan_row, reading(1)))
    assert_same_rows(table.read(), [null_nan_row, reading(1)])
    assert files_before < list_data_files(table.path)


def test_table_rejects_mismatched_layout(spark, tmp_path):
    hourly_lake = Lake(spark, str(tmp_path), layout=Layout(period="hour"))
    hourly_lake.silver.write(readings(spark, reading(1)))
    with pytest.raises(ValueError, match="another layout"):
        merge(Lake(spark, str(tmp_path)).silver, reading(2))
    assert merge(Lake.open(spark, str(tmp_path)).silver, reading(2)).updated


def test_changed_groups_are_redelivered_until_handler_succeeds(spark, table, tmp_path):
    batches = []

    def process_changes(
        handler=lambda df: batches.append(collect_values(df, "kafka_offset"))
    ):
        process_changed_groups(
            table, str(tmp_path / "checkpoint"), ["weather_time"], handler
        )

    process_changes()
    table.write(readings(spark, *TWO_DAY_READINGS))
    process_changes()
    process_changes()
    assert batches == [[1, 2, 3]]

    merge(table, reading(4))
    with pytest.raises(ZeroDivisionError):
        process_changes(lambda df: 1 / 0)
    merge(table, reading(5))
    process_changes()
    assert batches == [[1, 2, 3], [2, 5]]

    merge(table, reading(6, weather_time=after_noon(hours=1)))
    merge(table, reading(7, weather_time=after_noon(hours=2)))
    process_changes()
    assert batches[2:] == [[6, 7]]


def test_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), schemas.BRONZE)
    assert log.read().isEmpty()
    for _ in range(2):
        log.append(make_bronze_df(spark, ["a", "b"]), "first")
    with pytest.raises(Exception, match="lost"):
        log.append(
            with_failing_column(make_bronze_df(spark, ["c"]).repartition(1)), "second"
        )
    assert collect_values(log.read(), "raw_json") == ["a", "b"]
    assert [path.name for path in Path(log.path).iterdir()] == ["first"]


def test_delta_log_sets_txn_version_and_streams_from_empty_table(
    spark, tmp_path, monkeypatch
):
    log = Lake(spark, str(tmp_path), layout=Layout(table_format="delta")).bronze
    original_save = DataFrameWriter.save
    commit_options = []
    payloads = []

    def spy_save(*args, **options):
        commit_options.append(options)
        original_save(*args, **options)

    def collect_payloads(batch_df, _name):
        payloads.extend(collect_values(batch_df, "raw_json"))

    # Simulate Delta with ORC. Schema inference is needed because Delta supplies its own schema.
    monkeypatch.setattr(log, "table_format", "orc")
    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    spark.conf.set("spark.sql.streaming.schemaInference", "true")
    try:
        stream_df = log.read_stream()
    finally:
        spark.conf.unset("spark.sql.streaming.schemaInference")
    log.append(make_bronze_df(spark, ["a"]), "some-query-000000007")
    missing_df = make_bronze_df(spark, ["a", "b"]).join(
        log.read(), "kafka_offset", "left_anti"
    )
    assert collect_values(log.append(missing_df), "raw_json") == ["b"]
    run_stream(
        stream_df, collect_payloads, str(tmp_path / "checkpoint"), AVAILABLE_NOW
    ).wait()
    assert payloads == ["a", "b"]
    assert commit_options == [{}, {"txnAppId": "some-query", "txnVersion": 7}, {}]


def test_materialize_writes_to_checkpoint_dir(spark):
    stored_file, *_ = materialize(spark.range(3), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in stored_file


def test_create_temp_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.create_temp_dir(session, "test")


@pytest.mark.parametrize("limit, is_hinted", [(3, True), (2, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, capsys, limit, is_hinted
):
    build_lookup_table(spark.range(3), limit).explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_hinted
