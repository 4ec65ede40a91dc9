"""Exports to a file-based serving table and to an embedded in-memory Derby database."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock
from uuid import uuid4

import duckdb
import pytest

from obsflow import schemas
from obsflow.plans import export
from obsflow.sources import files
from obsflow.sources import serving as serving_tables
from obsflow.sources.jdbc import Database, JdbcServingTable
from tests.building import (
    NAN,
    NOON,
    after_noon,
    make_arrow_table,
    make_df,
    gold,
    make_gold_row,
    collect_rows,
    utc,
    collect_values,
)

# Dummy credentials.
DB_SETTINGS = {
    "WEATHER_DB_HOST": "db.invalid",
    "WEATHER_DB_PORT": "5432",
    "WEATHER_DB_NAME": "weather",
    "WEATHER_DB_USER": "tester",
    "WEATHER_DB_PASSWORD": "not-a-password",
}


@pytest.fixture
def database_table(spark):
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    database = Database(url, "app", "unused", "org.apache.derby.jdbc.EmbeddedDriver")
    return JdbcServingTable(spark, database, connections=1)


@pytest.fixture(params=["folder", "database"])
def serving(request, lake):
    return (
        lake.serving
        if request.param == "folder"
        else request.getfixturevalue("database_table")
    )


def make_staged_row(export_id, **overrides):
    return make_gold_row(
        **{"export_id": export_id, "hour_text": "2026-09-22 12:00:00", **overrides}
    )


def test_export_upserts_only_new_and_changed_rows(spark, serving, log):
    humidities = {0.0: None, 1.0: None, 2.0: 50.0, 3.0: 50.0}
    first_batch = [
        make_gold_row(latitude=latitude, avg_humidity=value)
        for latitude, value in humidities.items()
    ]
    assert export.export_gold(gold(spark, *first_batch), serving) == 4
    assert export.export_gold(gold(spark, *first_batch), serving) == 0

    later = after_noon(minutes=5)
    second_batch = [
        make_gold_row(latitude=latitude, avg_humidity=value, updated_at=later)
        for latitude, value in [(0.0, None), (1.0, 50.0), (2.0, None), (9.0, 50.0)]
    ]
    assert export.export_gold(gold(spark, *second_batch), serving) == 3
    assert "3 row(s) affected" in log.text

    rows = collect_rows(serving.read(), "latitude")
    assert [row["updated_at"] for row in rows] == [NOON, later, later, NOON, later]
    assert [row["avg_humidity"] for row in rows] == [None, 50.0, None, 50.0, 50.0]
    assert {row["local_hour"] for row in rows} == {datetime(2026, 9, 22, 12)}


def test_change_detection_treats_nans_as_equal(spark, lake):
    gold_df = gold(spark, make_gold_row(avg_temperature=NAN))
    assert [export.export_gold(gold_df, lake.serving) for _ in range(2)] == [1, 0]


def test_duplicate_dst_hour_is_rejected_before_writing(spark, lake):
    gold_df = gold(
        spark,
        *(make_gold_row(hour_start=utc(f"2026-10-25T0{hour}:00")) for hour in (0, 1)),
    )
    with pytest.raises(export.ExportRefusedError, match="duplicate_keys"):
        export.export_gold(gold_df, lake.serving, "Europe/Paris")
    assert not Path(lake.serving.path).exists()
    collisions_df = export.find_wall_clock_collisions(gold_df, "Europe/Paris")
    assert collect_values(collisions_df, "local_hour") == ["2026-10-25 02:00:00"]
    assert export.export_gold(gold_df, lake.serving, "Africa/Tunis") == 2


def test_failed_commit_leaves_no_partial_files(spark, lake, monkeypatch):
    export.export_gold(gold(spark, make_gold_row()), lake.serving)
    monkeypatch.setattr(files, "publish_folder", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        export.export_gold(
            gold(spark, make_gold_row(observation_count=2)), lake.serving
        )
    assert collect_values(lake.serving.read(), "observation_count") == [1]
    assert len(list(Path(lake.serving.path).iterdir())) == 1


def test_old_commits_are_compacted_and_export_prunes_date_partitions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(serving_tables, "_FOLD", 2)
    for export_id in range(1, 7):
        row = make_gold_row(
            hour_start=after_noon(days=export_id % 3), observation_count=export_id
        )
        export.export_gold(gold(spark, row), lake.serving, export_id=export_id)
    serving_df = lake.serving.read()
    assert (
        collect_values(serving_df, "export_id")
        == collect_values(serving_df, "observation_count")
        == [4, 5, 6]
    )
    assert {file.split("/")[-3][-1] for file in serving_df.inputFiles()} == {"4", "6"}

    monkeypatch.setattr(files, "read_parquet", MagicMock(wraps=files.read_parquet))
    assert export.export_gold(gold(spark, make_gold_row()), lake.serving) == 1
    scanned_paths = [
        path for call in files.read_parquet.call_args_list for path in call.args[2:]
    ]
    assert [Path(path).name for path in scanned_paths] == ["local_date=2026-09-22"] * 2


def test_concurrent_writer_with_stale_snapshot_fails_to_commit(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(lake.serving, "_last_commit", lambda: 0)
    export.export_gold(gold(spark, make_gold_row()), lake.serving)
    with pytest.raises(FileExistsError):
        export.export_gold(gold(spark, make_gold_row(latitude=1.0)), lake.serving)
    monkeypatch.undo()
    assert collect_values(lake.serving.read(), "latitude") == [36.8]


def test_partitioned_jdbc_read_returns_all_rows(spark, database_table):
    longitudes = [-200.0, -180.0, 0.0, 10.1, 180.0, 200.0]
    export.export_gold(
        gold(spark, *(make_gold_row(longitude=longitude) for longitude in longitudes)),
        database_table,
    )
    serving_df = replace(database_table, connections=4).read()
    assert (
        serving_df.rdd.getNumPartitions(),
        collect_values(serving_df, "longitude"),
    ) == (4, longitudes)


def test_database_enforces_constraints_and_rolls_back(spark, database_table):
    export.export_gold(gold(spark, make_gold_row()), database_table)
    valid_row = make_staged_row(1, observation_count=2)
    for invalid_rows in (
        [make_staged_row(1, latitude=1.0, updated_at=None)],
        [make_staged_row(1, latitude=1.0)] * 2,
    ):
        with pytest.raises(Exception, match="SQLIntegrityConstraintViolationException"):
            database_table.upsert(
                make_df(spark, schemas.STAGING, [valid_row, *invalid_rows]), 1
            )
    assert collect_values(database_table.read(), "observation_count") == [1]

    list_tables_sql = "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    tables_df = spark.read.load(
        format="jdbc", query=list_tables_sql, **database_table.database.options()
    )
    assert collect_values(tables_df, "TABLENAME") == ["weather_hourly"]


def test_postgresql_upsert_handles_duplicates_staged_by_task_retries(spark):
    table = JdbcServingTable(spark, Database.from_environment(DB_SETTINGS))
    connection = duckdb.connect()
    connection.execute(table.create_statement())

    def upsert_rows(*rows):
        connection.register("staging", make_arrow_table(schemas.STAGING, rows))
        return connection.execute(table.merge_statement("staging")).fetchone()[0]

    rows = [
        make_staged_row(1, avg_temperature=NAN),
        make_staged_row(1, latitude=1.0, avg_humidity=None),
    ]
    assert upsert_rows(*rows, *rows) == 2
    assert upsert_rows(*rows) == 0
    assert upsert_rows(make_staged_row(1), make_staged_row(1)) == 1


def test_backlog_loads_in_order_and_continues_after_rejected_export(spark, serving):
    backlog = [
        make_staged_row(4, observation_count=2, updated_at=after_noon(hours=4)),
        make_staged_row(1),
        make_staged_row(3, observation_count=2, updated_at=after_noon(hours=3)),
        make_staged_row(2, latitude=1.0),
        make_staged_row(2, hour_text="2026-02-30 12:00:00"),
    ]
    outcomes = export.apply_staged_exports(
        make_df(spark, schemas.STAGED_EXPORTS, backlog), serving
    )
    assert outcomes == [
        export.ExportOutcome(1, rows_affected=1),
        export.ExportOutcome(2, violations={"bad_hour": 1}),
        export.ExportOutcome(3, rows_affected=1),
        export.ExportOutcome(4, rows_affected=0),
    ]
    assert collect_values(serving.read(), "updated_at") == [after_noon(hours=3)]


def test_database_settings_are_required_and_repr_hides_password(spark):
    database = Database.from_environment(DB_SETTINGS)
    assert database.url == "jdbc:postgresql://db.invalid:5432/weather"
    assert DB_SETTINGS["WEATHER_DB_PASSWORD"] not in repr(database)
    statement = JdbcServingTable(spark, database).create_statement()
    assert '"updated_at" TIMESTAMP WITH TIME ZONE NOT NULL' in statement
    with pytest.raises(ValueError, match="WEATHER_DB_PORT, WEATHER_DB_USER"):
        Database.from_environment(
            {**DB_SETTINGS, "WEATHER_DB_PORT": "", "WEATHER_DB_USER": ""}
        )
