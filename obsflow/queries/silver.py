"""Queries that parse, validate and upsert observations into the silver layer."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from obsflow import schemas
from obsflow.functions import clock, compare
from obsflow.operators import merge, payloads, quality
from obsflow.plans import silver
from obsflow.plans.layers import create_scratch_lake
from obsflow.plans.refresh import topic_to_silver
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load
from obsflow.streaming.replay import Replay, replay_with_restart
from obsflow.streaming.runner import AVAILABLE_NOW
from obsflow.weather import (
    OBSERVATION_KEY,
    KAFKA_POSITION_COLUMNS,
    VERSION_COLUMNS,
    WEATHER,
    TIMEZONE,
)

# Inclusive lower bounds on the Kafka timestamp for the second and third batches.
SECOND_BATCH_FROM = datetime(2026, 11, 1, tzinfo=UTC)
THIRD_BATCH_FROM = datetime(2026, 11, 3, tzinfo=UTC)


def parse_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's Kafka position and payload fields, parsed with a fixed schema."""
    parsed_df = payloads.parse_json_payload(load(spark, data_dir, "bronze_log"))
    location_columns = (f"payload.{name}" for name in schemas.PLACE)
    return parsed_df.select(
        *KAFKA_POSITION_COLUMNS, *location_columns, "payload.current.*"
    ).withColumnsRenamed({"time": "time_text", "interval": "interval_seconds"})


PARSE_JSON_PAYLOAD_SQL = f"""
SELECT kafka_partition, kafka_offset, {sql.LOCATION}, timezone, elevation,
       json_extract_string(doc, '$.current.time') AS time_text,
       {sql.json_field("doc", "current.interval", "INTEGER")} AS interval_seconds, {sql.MEASUREMENTS}
FROM {sql.flatten_raw_rows("bronze_log")}
"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's event time as both the raw string and a parsed timestamp."""
    summary_df = payloads.with_summary_fields(
        load(spark, data_dir, "bronze_log"), "raw_json"
    )
    event_time = clock.parse_event_time("time_text", TIMEZONE)
    return summary_df.select(
        *KAFKA_POSITION_COLUMNS, "time_text", event_time.alias("weather_time")
    )


PARSE_EVENT_TIME_SQL = f"""
SELECT kafka_partition, kafka_offset, time_text, weather_time FROM {sql.flatten_raw_rows("bronze_log")}
"""


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every bronze row into typed columns, with nulls for unparseable values."""
    flattened_df = payloads.flatten_observations(load(spark, data_dir, "bronze_log"))
    return flattened_df.select(*schemas.SILVER)


FLATTEN_PAYLOADS_SQL = (
    f"SELECT {sql.SILVER_COLUMNS} FROM {sql.flatten_raw_rows('bronze_log')}"
)


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened rows with non-null location fields, event time and temperature."""
    return quality.filter_required(flatten_payloads(spark, data_dir), WEATHER.rules)


FILTER_REQUIRED_SQL = f"{FLATTEN_PAYLOADS_SQL} WHERE {sql.HAS_REQUIRED}"


def filter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened rows with humidity between 0 and 100 and a non-negative wind speed."""
    return quality.filter_ranges(flatten_payloads(spark, data_dir), WEATHER.rules)


FILTER_RANGES_SQL = f"{FLATTEN_PAYLOADS_SQL} WHERE {sql.IS_IN_RANGE}"


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid bronze rows as flattened observations."""
    return payloads.clean_observations(load(spark, data_dir, "bronze_log"))


CLEAN_OBSERVATIONS_SQL = f"SELECT * FROM {sql.valid_observations('bronze_log')}"


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the messages that fail silver validation, with their failed rules."""
    quarantine = create_scratch_lake(spark).quarantine
    silver.quarantine_rejected(load(spark, data_dir, "bronze_log"), quarantine)
    return quarantine.read()


QUARANTINE_REJECTED_MESSAGES_SQL = f"""
SELECT kafka_partition, kafka_offset, kafka_timestamp, raw_json,
       CASE WHEN NOT is_object THEN 'json' ELSE concat_ws(',',
           CASE WHEN latitude IS NULL THEN 'latitude' END,
           CASE WHEN longitude IS NULL THEN 'longitude' END,
           CASE WHEN timezone IS NULL THEN 'timezone' END,
           CASE WHEN elevation IS NULL THEN 'elevation' END,
           CASE WHEN weather_time IS NULL THEN 'time' END,
           CASE WHEN temperature_2m IS NULL THEN 'temperature' END,
           CASE WHEN (relative_humidity_2m BETWEEN 0 AND 100) IS NOT TRUE THEN 'humidity' END,
           CASE WHEN (wind_speed_10m >= 0) IS NOT TRUE THEN 'wind' END
       ) END AS failed_rules
FROM {sql.flatten_raw_rows(sql.DISTINCT_BRONZE)} WHERE NOT {sql.IS_VALID}
"""


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings, keeping the latest version of each observation."""
    return merge.latest_per_key(
        load(spark, data_dir, "readings"), OBSERVATION_KEY, VERSION_COLUMNS
    )


LATEST_PER_KEY_SQL = f"SELECT * FROM {sql.LATEST_READINGS}"


def is_newer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to matching silver rows and flag those newer than the stored version."""
    target_df = load(spark, data_dir, "silver_stored")
    source_df = load(spark, data_dir, "readings")
    return merge.join_source_to_target(
        target_df, source_df, OBSERVATION_KEY, "inner"
    ).select(
        *map(compare.source, OBSERVATION_KEY + VERSION_COLUMNS),
        compare.is_newer_version(VERSION_COLUMNS).alias("is_newer"),
    )


IS_NEWER_VERSION_SQL = f"""
SELECT {sql.OBSERVATION}, r.kafka_timestamp, r.kafka_offset, r.kafka_partition,
       (r.kafka_timestamp, r.kafka_offset, r.kafka_partition)
           > (s.kafka_timestamp, s.kafka_offset, s.kafka_partition) AS is_newer
FROM readings r JOIN silver_stored s USING ({sql.OBSERVATION})
"""


def upsert_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the readings into the existing silver table and return each row with its action."""
    table = create_scratch_lake(spark).silver
    table.write(load(spark, data_dir, "silver_stored"))
    merge_result = silver.upsert_observations(
        load(spark, data_dir, "readings"), table, report=True
    )
    return merge.with_actions(table.read(), merge_result.actions, table.key)


UPSERT_NEWEST_SQL = f"""
SELECT merged.*,
       CASE WHEN s.topic IS NULL THEN 'inserted'
            WHEN r.topic IS NULL THEN 'untouched'
            WHEN (r.kafka_timestamp, r.kafka_offset, r.kafka_partition)
                > (s.kafka_timestamp, s.kafka_offset, s.kafka_partition) THEN 'updated'
            WHEN (r.kafka_timestamp, r.kafka_offset, r.kafka_partition)
                = (s.kafka_timestamp, s.kafka_offset, s.kafka_partition) THEN 'replayed'
            ELSE 'stale' END AS action
FROM {sql.merged_silver("readings")} merged
LEFT JOIN silver_stored s USING ({sql.OBSERVATION})
LEFT JOIN {sql.LATEST_READINGS} r USING ({sql.OBSERVATION})
"""


def create_or_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored rows and then the readings into a new silver table, and return it."""
    table = create_scratch_lake(spark).silver
    for dataset_name in ("silver_stored", "readings"):
        silver.upsert_observations(load(spark, data_dir, dataset_name), table)
    return table.read()


CREATE_OR_MERGE_SQL = f"SELECT * FROM {sql.merged_silver('readings')}"


def silver_change_feed(
    spark: SparkSession,
    data_dir: str,
    second_from: datetime = SECOND_BATCH_FROM,
    third_from: datetime = THIRD_BATCH_FROM,
) -> DataFrame:
    """Upsert the readings into silver in three batches and return the resulting change feed."""
    lake = create_scratch_lake(spark)
    lake.silver.write(load(spark, data_dir, "silver_stored"))
    readings_df = load(spark, data_dir, "readings")
    kafka_ts = col("kafka_timestamp")
    batch_filters = (
        kafka_ts < second_from,
        (kafka_ts >= second_from) & (kafka_ts < third_from),
        kafka_ts >= third_from,
    )
    for batch_number, batch_filter in enumerate(batch_filters, 1):
        batch_df = readings_df.filter(batch_filter)
        silver.upsert_with_changes(
            batch_df, lake.silver, lake.silver_changes, f"batch-{batch_number}"
        )
    return lake.silver_changes.read()


SILVER_CHANGE_FEED_SQL = f"""
WITH offers AS (
    SELECT 0 AS batch_number, {sql.SILVER_COLUMNS} FROM silver_stored
    UNION ALL
    SELECT CASE WHEN kafka_timestamp < TIMESTAMPTZ '{SECOND_BATCH_FROM}' THEN 1
                WHEN kafka_timestamp < TIMESTAMPTZ '{THIRD_BATCH_FROM}' THEN 2
                ELSE 3 END AS batch_number, {sql.SILVER_COLUMNS}
    FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY {sql.OBSERVATION}, batch_number ORDER BY {sql.NEWEST_FIRST}
    ) = 1
), writes AS (
    SELECT * FROM offers
    WINDOW earlier AS (PARTITION BY {sql.OBSERVATION} ORDER BY batch_number
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 0 OR ({sql.VERSION}) > max(({sql.VERSION})) OVER earlier
), lives AS (
    SELECT *, row_number() OVER history = 1 AS is_new, lead(batch_number) OVER history AS ended_in
    FROM writes WINDOW history AS (PARTITION BY {sql.OBSERVATION} ORDER BY batch_number)
)
SELECT batch_number, CASE WHEN is_new THEN 'insert' ELSE 'update_after' END AS change_type,
       {sql.SILVER_COLUMNS}
FROM lives WHERE batch_number > 0
UNION ALL
SELECT ended_in, 'update_before', {sql.SILVER_COLUMNS} FROM lives WHERE ended_in IS NOT NULL
"""


def silver_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze log into a new silver table across a restart, and return the table."""
    lake = create_scratch_lake(spark)
    bronze_replay = Replay(
        load(spark, data_dir, "bronze_log"), "kafka_timestamp", lake.bronze
    )
    start_job = partial(
        silver.start_silver, lake.bronze, lake.silver, lake.checkpoint("silver")
    )
    replay_with_restart(start_job, bronze_replay)
    return lake.silver.read()


SILVER_UPSERT_JOB_SQL = (
    f"SELECT * FROM {sql.latest_observations(sql.valid_observations('bronze_log'))}"
)


def redrive_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair messages rejected for number formatting, upsert them into silver and return them."""
    table = create_scratch_lake(spark).silver
    bronze_df = load(spark, data_dir, "bronze_log")
    silver.upsert_observations(payloads.clean_observations(bronze_df), table)
    return silver.redrive_rejected(bronze_df, table)


_REPAIRED_NUMBERS = ", ".join(
    f"{sql.repaired_json_field('doc', path, sql_type)} AS {path.removeprefix('current.')}"
    for path, sql_type in {
        "latitude": "DOUBLE",
        "longitude": "DOUBLE",
        "elevation": "DOUBLE",
        "current.temperature_2m": "DOUBLE",
        "current.relative_humidity_2m": "INTEGER",
        "current.wind_speed_10m": "DOUBLE",
        "current.weather_code": "INTEGER",
    }.items()
)

REDRIVE_REJECTED_MESSAGES_SQL = f"""
WITH messages AS {sql.flatten_raw_rows(sql.DISTINCT_BRONZE)},
repaired AS (SELECT * REPLACE ({_REPAIRED_NUMBERS}) FROM (FROM messages WHERE NOT {sql.IS_VALID})),
versions AS (
    SELECT {sql.SILVER_COLUMNS}, false AS is_recovered FROM messages WHERE {sql.IS_VALID}
    UNION ALL SELECT {sql.SILVER_COLUMNS}, true FROM repaired WHERE {sql.IS_VALID}
)
SELECT {sql.SILVER_COLUMNS},
       CASE WHEN row_number() OVER (observation ORDER BY {sql.NEWEST_FIRST}) > 1 THEN 'superseded'
            WHEN bool_and(is_recovered) OVER observation THEN 'inserted'
            ELSE 'updated' END AS action
FROM versions WINDOW observation AS (PARTITION BY {sql.OBSERVATION})
QUALIFY is_recovered
"""


def silver_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full bronze log into silver twice, from fresh checkpoints, and return silver."""
    lake = create_scratch_lake(spark)
    lake.silver.write(load(spark, data_dir, "silver_stored"))
    lake.bronze.append(load(spark, data_dir, "bronze_log"))
    for run_name in ("first-replay", "second-replay"):
        silver.start_silver(
            lake.bronze, lake.silver, lake.checkpoint(run_name), AVAILABLE_NOW
        ).wait()
    return lake.silver.read()


SILVER_REPLAY_JOB_SQL = (
    f"SELECT * FROM {sql.merged_silver(sql.valid_observations('bronze_log'))}"
)


def continuous_topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze and silver streams concurrently as messages arrive, and return silver."""
    lake = create_scratch_lake(spark)
    lake.silver.write(load(spark, data_dir, "silver_stored"))
    topic_replay = Replay(
        load(spark, data_dir, "topic_messages"), "message_timestamp", lake.topic.log
    )
    with topic_to_silver(lake) as (bronze_job, silver_job):
        while topic_replay.portions_left:
            topic_replay.deliver()
            bronze_job.catch_up()
        silver_job.catch_up()
    return lake.silver.read()


CONTINUOUS_TOPIC_TO_SILVER_SQL = (
    f"SELECT * FROM {sql.merged_silver(sql.valid_observations(sql.DECODED_TOPIC))}"
)
