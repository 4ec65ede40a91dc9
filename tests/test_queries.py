"""Compare each query with its equivalent SQL on captured, edge-case and empty datasets."""

import functools
import json
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from obsflow import schemas
from obsflow.queries import sql_parts
from obsflow.queries.bronze import BACKFILL_TIME
from obsflow.queries.catalog import all_queries, get_equivalent_sql
from obsflow.queries.datasets import load
from obsflow.weather import KAFKA_POSITION_COLUMNS
from tests.building import collect_rows, collect_values
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    assert_same_tables,
    connect,
)

QUERIES = all_queries()

_cached_connect = functools.cache(connect)


@pytest.fixture(scope="module")
def datasets(small_dataset, awkward_dataset, empty_dataset):
    return {"small": small_dataset, "awkward": awkward_dataset, "empty": empty_dataset}


@pytest.fixture(scope="module", params=QUERIES)
def name(request):
    return request.param


@pytest.fixture(scope="module")
def runs(spark, datasets, name):
    """Run the query on all datasets concurrently, since one small run leaves most cores idle."""

    def run_query(data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(run_query, data_dir)
            for dataset, data_dir in datasets.items()
        }


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_query(spark, datasets, runs, name, dataset):
    result = runs[dataset].result()
    if sql := get_equivalent_sql(QUERIES[name]):
        assert_same_tables(
            result, _cached_connect(datasets[dataset]).sql(sql).to_arrow_table()
        )
    elif dataset == "empty":
        assert result.num_rows == (name == "approx_distinct_counts")
    else:
        assert result.num_rows > 0
    assert not spark.streams.active


def test_initial_gold_load_aggregates_silver_with_single_timestamp(
    spark, awkward_dataset
):
    started_at = datetime.now(UTC)
    gold_df = QUERIES["hourly_metrics"](spark, awkward_dataset)
    expected_sql = f"SELECT * FROM {sql_parts.aggregate_hourly('silver_stored')}"
    assert_matches_sql(
        gold_df.drop("updated_at"), expected_sql, _cached_connect(awkward_dataset)
    )
    (updated_at,) = set(collect_values(gold_df, "updated_at"))
    assert started_at <= updated_at <= datetime.now(UTC)


def test_republished_messages_preserve_all_stored_values(spark, awkward_dataset):
    messages_df = QUERIES["republish_observations"](spark, awkward_dataset)
    observations_df = messages_df.drop("has_code_member", "message_json")
    assert_same_rows(observations_df, load(spark, awkward_dataset, "silver_stored"))
    assert_same_rows(
        QUERIES["encode_json_payload"](spark, awkward_dataset), messages_df
    )
    for row in collect_rows(messages_df):
        payload = json.loads(row["message_json"])
        assert list(payload) == [*schemas.PLACE, "current"]
        assert list(payload["current"]) == ["time", *schemas.MEASUREMENTS]
        assert (
            payload["current"]["weather_code"] == row["weather_code"]
            and row["has_code_member"]
        )


@pytest.mark.parametrize("dataset", ["small", "awkward"])
def test_gold_refreshed_during_streaming_matches_final_silver(spark, datasets, dataset):
    gold_df = QUERIES["gold_beside_silver_stream"](spark, datasets[dataset])
    expected_sql = f"""
        WITH fresh AS {sql_parts.aggregate_hourly(sql_parts.merged_silver(sql_parts.valid_observations("bronze_log")))}
        SELECT * FROM fresh UNION ALL
        SELECT * EXCLUDE (updated_at)
        FROM gold_stored ANTI JOIN fresh USING (hour_start, {sql_parts.LOCATION})
    """
    assert_matches_sql(
        gold_df.drop("updated_at"), expected_sql, _cached_connect(datasets[dataset])
    )


@pytest.mark.parametrize("dataset", ["small", "awkward"])
def test_backfill_appends_each_message_once_at_next_offset(spark, datasets, dataset):
    log_df = QUERIES["backfill_live_topic"](spark, datasets[dataset])
    columns = f"{sql_parts.OBSERVATION}, temperature_2m"
    responses_sql = (
        f"(SELECT *, response_body AS raw_json FROM {sql_parts.ACCEPTED_RESPONSES})"
    )
    expected_sql = f"""
        SELECT 0 AS publish_step, {columns} FROM {sql_parts.flatten_raw_rows(sql_parts.DECODED_TOPIC)}
        UNION ALL SELECT 2, {columns} FROM silver_stored
        UNION ALL SELECT if(received_at < TIMESTAMPTZ '{BACKFILL_TIME}', 1, 3), {columns}
        FROM {sql_parts.flatten_raw_rows(responses_sql)}
    """
    assert_matches_sql(
        log_df.drop(*KAFKA_POSITION_COLUMNS),
        expected_sql,
        _cached_connect(datasets[dataset]),
    )

    latest_by_partition = {}
    for row in collect_rows(
        log_df.select("publish_step", *KAFKA_POSITION_COLUMNS), *KAFKA_POSITION_COLUMNS
    ):
        step, partition, offset = row.values()
        last_step, last_offset = latest_by_partition.get(partition, (0, -1))
        assert step >= last_step and (step == 0 or offset == last_offset + 1)
        latest_by_partition[partition] = step, offset


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_missing_table_raises_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        QUERIES["latest_per_key"](spark, str(tmp_path))
