"""Tests for skew handling: splitting long series or hot keys must not change the result."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import rand

from obsflow import schemas
from obsflow.analytics import feed_health, history, sensors, timeseries
from obsflow.analytics.selection import get_latest_versions
from obsflow.operators import skew
from obsflow.operators.series import CHUNK, with_balanced_chunks, with_row_number
from obsflow.queries.catalog import all_queries, get_equivalent_sql
from obsflow.queries.datasets import load
from obsflow.weather import VERSION_COLUMNS
from tests.building import (
    after_noon,
    make_values_df,
    make_df,
    make_bronze_row,
    reading,
    readings,
    collect_rows,
    collect_values,
)
from tests.comparing import assert_matches_sql, assert_same_rows, connect

SHORT_INTERVAL = timedelta(minutes=20)

# Query name -> (input table, operator configured with much smaller chunks than the default).
SMALL_CHUNK_QUERIES = {
    "offset_gaps": ("bronze_log", lambda df: feed_health.offset_gaps(df, chunk=3)),
    "lateness_bound_losses": (
        "readings",
        lambda df: feed_health.lateness_bound_losses(df, chunk=7),
    ),
    "location_feed_health": (
        "readings",
        lambda df: feed_health.location_feed_health(df, hot_rows=100, chunks=25),
    ),
    "observation_revision_history": (
        "readings",
        lambda df: history.revision_history(df, hot_rows=2, chunks=25),
    ),
    "rolling_24h_metrics": (
        "silver_stored",
        lambda df: timeseries.rolling_metrics(
            df, span=SHORT_INTERVAL
        ).withColumnRenamed("temperature_before", "temperature_day_before"),
    ),
    "temperature_spikes": (
        "silver_stored",
        lambda df: sensors.temperature_spikes(df, span=SHORT_INTERVAL),
    ),
    "stuck_sensor_runs": (
        "silver_stored",
        lambda df: sensors.stuck_sensor_runs(df, span=SHORT_INTERVAL),
    ),
    "clipped_temperature_baseline": (
        "silver_stored",
        lambda df: sensors.clipped_temperature_baseline(df, max_values_in_row=2),
    ),
    "weather_code_episodes": (
        "readings",
        lambda df: timeseries.weather_code_episodes(
            get_latest_versions(df), span=SHORT_INTERVAL
        ),
    ),
    "smoothed_temperature": (
        "readings",
        lambda df: timeseries.smoothed_temperature(
            get_latest_versions(df), span=SHORT_INTERVAL
        ),
    ),
}


@pytest.mark.parametrize("name", SMALL_CHUNK_QUERIES)
def test_result_is_independent_of_chunk_size(spark, awkward_dataset, name):
    table, operator = SMALL_CHUNK_QUERIES[name]
    result_df = operator(load(spark, awkward_dataset, table))
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df, get_equivalent_sql(all_queries()[name]), connect(awkward_dataset)
    )


def test_offset_gaps_are_detected_within_between_and_across_blocks(spark):
    gaps = [
        (-66, -64),
        (-1, 0),
        (63, 63),
        (128, 128),
        (130, 131),
        (256, 383),
        (500, 2**40),
    ]
    offsets = [
        offset
        for offset in range(-130, 500)
        if not any(start <= offset <= end for start, end in gaps)
    ]
    rows = [
        make_bronze_row(offset, None, kafka_timestamp=after_noon(seconds=-offset))
        for offset in offsets
    ]
    rows += [*rows[::3], make_bronze_row(2**40 + 1, None)]
    actual = collect_rows(
        feed_health.offset_gaps(make_df(spark, schemas.BRONZE, rows)), "first_missing"
    )
    assert [(row["first_missing"], row["last_missing"]) for row in actual] == gaps
    assert [row["before_timestamp"] for row in actual] == [
        after_noon(seconds=1 - start) for start, _ in gaps
    ]


def test_messages_with_identical_timestamps_are_chunked_evenly_and_merged(spark):
    rows = [reading(offset, weather_code=offset // 90 % 2) for offset in range(200)]
    messages_df = readings(spark, *rows)
    chunk_sizes = collect_values(
        with_balanced_chunks(messages_df, VERSION_COLUMNS, 10).groupBy(CHUNK).count(),
        "count",
    )
    assert chunk_sizes == [20] * 10
    revisions_df = history.revision_history(
        messages_df.union(messages_df), hot_rows=2, chunks=10
    )
    assert collect_values(revisions_df, "message_count", "revision") == [90, 90, 20]


def test_split_hot_keys_preserves_all_rows(spark):
    df = make_values_df(spark, "string", "aaabbc")
    regular_df, hot_df = skew.split_hot_keys(df, ["value"], limit=2)
    assert (collect_values(regular_df, "value"), collect_values(hot_df, "value")) == (
        list("bbc"),
        list("aaa"),
    )
    assert skew.split_hot_keys(df, ["value"], limit=3) == (df, None)


def test_repartitions_only_small_input_with_few_files(spark, tmp_path, monkeypatch):
    spark.range(50_000, numPartitions=1).select(rand(0)).write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert skew.repartition_if_small(df).rdd.getNumPartitions() == 3
    monkeypatch.setattr(skew, "_SPLIT_BYTES", 1000)
    assert skew.repartition_if_small(df) is df


def test_tiled_join_returns_each_match_once(spark):
    left_df = make_values_df(spark, "string", "a" * 11 + "bc")
    right_df = make_values_df(spark, "string", "a" * 7 + "bbd").withColumnRenamed(
        "id", "other_id"
    )
    joined_df = skew.tiled_join(left_df, right_df, ["value"], tile_rows=3)
    assert_same_rows(joined_df, left_df.join(right_df, "value"))


def test_rows_are_numbered_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_row_number(
            make_values_df(spark, "int", range(50, 0, -1)), "number", ["value"]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(numbered_df.inputFiles()) > 1
    assert collect_values(numbered_df, "number", "value") == list(range(1, 51))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_preserves_rows(spark, monkeypatch, how):
    session = spark.newSession()
    for name, value in [
        ("shuffle.partitions", 16),
        ("adaptive.enabled", False),
        ("autoBroadcastJoinThreshold", -1),
    ]:
        session.conf.set(f"spark.sql.{name}", value)
    monkeypatch.setattr(skew, "_BROADCAST_BYTES", 0)
    skewed_df = session.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )
    counts_df = (
        skewed_df.filter("key != 7").groupBy("key").count().toDF("key", "n_rows")
    )
    joined_df = skew.salted_join(skewed_df, counts_df, "key", how)
    assert_same_rows(joined_df, skewed_df.join(counts_df, "key", how))
    partition_sizes = Counter(
        collect_values(
            joined_df.selectExpr("spark_partition_id() AS task", "n_rows"), "task"
        )
    )
    assert max(partition_sizes.values()) < 5000


@pytest.mark.parametrize(
    "limit, method", [(2**20, "ShuffledHashJoin"), (100, "SortMergeJoin")]
)
def test_salted_join_uses_hash_join_only_within_size_limit(
    spark, monkeypatch, limit, method
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "_HASHED_BYTES", limit)
    skewed_df = session.range(3000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 100) AS key"
    )
    counts_df = (
        skewed_df.filter("key != 7").groupBy("key").count().toDF("key", "n_rows")
    )
    joined_df = skew.salted_join(skewed_df, counts_df, "key", hashed=True)
    assert method in joined_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(joined_df, skewed_df.join(counts_df, "key"))
