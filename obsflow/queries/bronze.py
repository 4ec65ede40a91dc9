"""Queries that load and maintain the bronze log."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from obsflow.operators import payloads
from obsflow.plans import bronze, ingest
from obsflow.plans.layers import create_scratch_lake
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load
from obsflow.sources.files import create_temp_dir
from obsflow.streaming.replay import Replay, replay_with_restart
from obsflow.streaming.runner import AVAILABLE_NOW
from obsflow.weather import OBSERVATION_KEY, KAFKA_POSITION_COLUMNS

BACKFILL_TIME = datetime(2026, 11, 3, 16, 20, tzinfo=UTC)


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Kafka messages into bronze rows."""
    return payloads.decode_envelope(load(spark, data_dir, "topic_messages"))


DECODE_ENVELOPE_SQL = f"SELECT * FROM {sql.DECODED_TOPIC}"


def bronze_append_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new bronze log, with a restart and an empty run; return the log."""
    lake = create_scratch_lake(spark)
    replay = Replay(
        load(spark, data_dir, "topic_messages"), "message_timestamp", lake.topic.log
    )
    start_stream = partial(
        bronze.start_bronze, lake.topic, lake.bronze, lake.checkpoint("bronze")
    )
    replay_with_restart(start_stream, replay)
    start_stream(AVAILABLE_NOW).wait()
    return lake.bronze.read()


BRONZE_APPEND_JOB_SQL = DECODE_ENVELOPE_SQL


def backfill_live_topic(
    spark: SparkSession, data_dir: str, backfill_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Backfill a populated topic from silver between two ingests; return bronze tagged by step."""
    lake = create_scratch_lake(spark)
    responses = load(spark, data_dir, "api_responses")
    is_before_backfill = col("received_at") < backfill_time
    publish_steps = (
        partial(
            ingest.publish_responses,
            responses.filter(is_before_backfill),
            failures=lake.failures,
        ),
        partial(ingest.republish_observations, load(spark, data_dir, "silver_stored")),
        partial(
            ingest.publish_responses,
            responses.filter(~is_before_backfill),
            failures=lake.failures,
        ),
    )
    start_stream = partial(
        bronze.start_bronze, lake.topic, lake.bronze, lake.checkpoint("bronze")
    )

    lake.topic.log.append(load(spark, data_dir, "topic_messages"))
    start_stream(AVAILABLE_NOW).wait()
    step_col = lit(0)
    for step_number, publish in enumerate(publish_steps, 1):
        first_offset = get(lit(lake.topic.end_offsets()), "kafka_partition")
        step_col = when(col("kafka_offset") >= first_offset, step_number).otherwise(
            step_col
        )
        publish(lake.topic)
        start_stream(AVAILABLE_NOW).wait()
    return payloads.flatten_observations(lake.bronze.read()).select(
        step_col.alias("publish_step"),
        *KAFKA_POSITION_COLUMNS,
        *OBSERVATION_KEY,
        "temperature_2m",
    )


def bronze_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the Kafka messages missing from the stored bronze log and return them."""
    bronze_log = create_scratch_lake(spark).bronze
    bronze_log.append(load(spark, data_dir, "bronze_log"))
    return bronze.catch_up(load(spark, data_dir, "topic_messages"), bronze_log)


BRONZE_CATCH_UP_SQL = f"""
SELECT *, coalesce(kafka_offset < (
    SELECT max(kafka_offset) FROM bronze_log WHERE kafka_partition = message.kafka_partition
), false) AS fills_hole
FROM {sql.DECODED_TOPIC} message ANTI JOIN bronze_log USING (kafka_partition, kafka_offset)
"""


def compact_bronze_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze into deduplicated daily partitions and report the rows kept and removed."""
    return bronze.compact(
        load(spark, data_dir, "bronze_log"), create_temp_dir(spark, "compacted")
    )


COMPACT_BRONZE_LOG_SQL = f"""
SELECT {sql.local_date("kafka_timestamp", "'UTC'")} AS log_date, kafka_partition,
       count(*) AS message_count,
       min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset,
       CAST(sum(coalesce(strlen(raw_json), 0)) AS BIGINT) AS payload_bytes,
       CAST(sum(copies - 1) AS BIGINT) AS removed_rows
FROM (SELECT *, count(*) AS copies FROM bronze_log GROUP BY ALL)
GROUP BY ALL
"""
