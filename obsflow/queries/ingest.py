"""Queries that validate and publish fetched payloads."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, least, lit, xxhash64

from obsflow import schemas
from obsflow.operators import payloads
from obsflow.plans import ingest
from obsflow.plans.fetch import FetchFailedError, WeatherService, recorded_responder
from obsflow.plans.layers import create_scratch_lake
from obsflow.plans.runs import run_polls
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load
from obsflow.weather import LOCATION_KEY, MEASUREMENTS, OBSERVATION_KEY

logger = logging.getLogger(__name__)


def ingest_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish responses that pass HTTP status and shape checks, and return the topic's messages."""
    lake = create_scratch_lake(spark)
    ingest.publish_responses(
        load(spark, data_dir, "api_responses"), lake.topic, lake.failures
    )
    messages = payloads.decode_envelope(lake.topic.read())
    return payloads.with_summary_fields(messages, "raw_json").select(
        "topic",
        col("kafka_key").alias("message_key"),
        col("raw_json").alias("message_json"),
        *LOCATION_KEY,
        "time_text",
        "temperature_2m",
    )


INGEST_PUBLISH_JOB_SQL = f"""
SELECT 'weather' AS topic, CAST(NULL AS VARCHAR) AS message_key, response_body AS message_json,
       {sql.json_field("response_body", "latitude", "DOUBLE")} AS latitude,
       {sql.json_field("response_body", "longitude", "DOUBLE")} AS longitude,
       {sql.json_field("response_body", "current.time", "VARCHAR")} AS time_text,
       {sql.json_field("response_body", "current.temperature_2m", "DOUBLE")} AS temperature_2m
FROM {sql.ACCEPTED_RESPONSES}
"""


def fetch_run_alerts_job(
    spark: SparkSession, data_dir: str, retries: int = WeatherService.retries
) -> DataFrame:
    """Poll against recorded responses, publish payloads and alerts, and return the run log."""
    lake = create_scratch_lake(spark)
    responses = load(spark, data_dir, "api_responses")
    polls = responses.select(*schemas.POLLS).distinct()
    responder = recorded_responder(responses, retries)
    try:
        run_polls(
            polls,
            responder,
            lake.topic,
            lake.alerts,
            lake.runs,
            lake.attempts,
            "recorded",
        )
    except FetchFailedError as exc:
        logger.error("%s", exc)
    return lake.runs.read()


FETCH_RUN_ALERTS_JOB_SQL = f"""
WITH answers AS (
    SELECT *, {sql.RESPONSE_OUTCOME} AS outcome, row_number() OVER (
        PARTITION BY scheduled_at, site_id, poll_id ORDER BY attempt, response_id
    ) AS request
    FROM api_responses
), polls AS (
    SELECT scheduled_at, min(request) FILTER (outcome = 'ok' AND request <= 3) AS accepted_at
    FROM answers GROUP BY scheduled_at, site_id, poll_id
)
SELECT scheduled_at, count(*) AS poll_count,
       CAST(sum(coalesce(accepted_at, 3)) AS BIGINT) AS request_count,
       count(accepted_at) AS published_count,
       poll_count - published_count AS alert_count,
       CASE WHEN alert_count = 0 THEN 'ok'
            WHEN published_count = 0 THEN 'failed' ELSE 'partial' END AS status
FROM polls GROUP BY scheduled_at
"""


def validate_payload_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the JSON structure of each response body and report any failure reason."""
    responses = load(spark, data_dir, "api_responses")
    validated = payloads.validate_payload_shape(responses, "response_body")
    return validated.select("response_id", "shape_ok", "problem", "missing_names")


VALIDATE_PAYLOAD_SHAPE_SQL = f"""
WITH parsed AS (
    SELECT response_id, {sql.try_parse_json("response_body")} AS doc,
           [name FOR name IN string_split('{sql.MEASUREMENTS}', ', ')
            IF NOT list_contains(json_keys({sql.try_parse_json("response_body")}, '$.current'), name)]
               AS missing
    FROM api_responses
), judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'not_json'
                   WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
                   WHEN json_type(doc, '$.current') IS DISTINCT FROM 'OBJECT' THEN 'no_current'
                   WHEN len(missing) > 0 THEN 'missing_names' END AS problem
    FROM parsed
)
SELECT response_id, problem IS NULL AS shape_ok, problem,
       CASE WHEN problem = 'missing_names' THEN array_to_string(missing, ',') END AS missing_names
FROM judged
"""


def gate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's validation outcome; only ``ok`` responses may be published."""
    outcomes = ingest.with_outcome(load(spark, data_dir, "api_responses"))
    return outcomes.select("response_id", "site_id", "outcome")


GATE_PAYLOADS_SQL = f"""
SELECT response_id, site_id, {sql.RESPONSE_OUTCOME} AS outcome FROM api_responses
"""


def gate_payload_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only runs whose payloads are all valid, and count the messages published per run."""
    lake = create_scratch_lake(spark)
    responses = load(spark, data_dir, "api_responses")
    run_results = ingest.publish_whole_runs(responses, lake.topic, lake.failures)
    # Messages with the same timestamp and body are indistinguishable, so allocate one per response.
    join_keys = ["message_timestamp", "body_hash"]
    topic_counts = (
        lake.topic.read()
        .groupBy("message_timestamp", xxhash64("message_value"))
        .count()
    )
    response_counts = (
        responses.filter(ingest.is_http_success())
        .groupBy("scheduled_at", "received_at", xxhash64("response_body"))
        .count()
        .toDF("scheduled_at", *join_keys, "offered")
        .join(run_results.select("scheduled_at", "passed"), "scheduled_at")
    )
    allocation_window = Window.partitionBy(join_keys).orderBy(
        desc("passed"), "scheduled_at"
    )
    remaining = (
        col("stored") - F.sum("offered").over(allocation_window) + col("offered")
    )
    published_counts = (
        response_counts.join(topic_counts.toDF(*join_keys, "stored"), join_keys)
        .withColumn("count", greatest(least("offered", remaining), lit(0)))
        .groupBy("scheduled_at")
        .agg(F.sum("count").alias("count"))
    )
    return run_results.join(published_counts, "scheduled_at", "left").select(
        "scheduled_at",
        "payload_count",
        "failing_count",
        "passed",
        coalesce("count", lit(0)).alias("published_count"),
        "first_failing_id",
    )


GATE_PAYLOAD_RUNS_SQL = f"""
SELECT scheduled_at,
       count(*) FILTER (http_status < 400) AS payload_count,
       count(*) FILTER (fails) AS failing_count,
       failing_count = 0 AS passed,
       CASE WHEN passed THEN payload_count ELSE 0 END AS published_count,
       min(response_id) FILTER (fails) AS first_failing_id
FROM (SELECT *, {sql.RESPONSE_OUTCOME} IN ('json', 'shape') AS fails FROM api_responses)
GROUP BY scheduled_at
"""


def encode_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each silver observation as a JSON payload."""
    message = payloads.encode_json_payload().cast("string").alias("message_json")
    return load(spark, data_dir, "silver_stored").select(*OBSERVATION_KEY, message)


def republish_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all of silver as payloads, and return the messages with their parsed values."""
    topic = create_scratch_lake(spark).topic
    ingest.republish_observations(load(spark, data_dir, "silver_stored"), topic)
    return payloads.flatten_observations(payloads.decode_envelope(topic.read())).select(
        *schemas.PLACE,
        "weather_time",
        *MEASUREMENTS,
        payloads.has_measurement_keys("raw_json", ["weather_code"]).alias(
            "has_code_member"
        ),
        col("raw_json").alias("message_json"),
    )
