"""Data quality audits of the lake's layers and feed health checks."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.analytics import feed_health, payload_audit
from obsflow.operators import checks
from obsflow.plans.audit import audit_layers
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load
from obsflow.weather import WEATHER, TIMEZONE


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in bronze and silver."""
    bronze = load(spark, data_dir, "bronze_log")
    silver = load(spark, data_dir, "silver_stored")
    return checks.layer_row_counts({"bronze": bronze, "silver": silver})


LAYER_ROW_COUNTS_SQL = """
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_log
UNION ALL SELECT 'silver', count(*) FROM silver_stored
"""


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest gold rows."""
    return checks.ordered_preview(
        load(spark, data_dir, "gold_stored"), WEATHER.hourly_key
    )


ORDERED_PREVIEW_SQL = (
    f"SELECT * FROM gold_stored ORDER BY hour_start, {sql.LOCATION} LIMIT 20"
)


def silver_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per layer, plus silver's earliest rows and duplicate keys."""
    return audit_layers(
        load(spark, data_dir, "bronze_log"), load(spark, data_dir, "silver_stored")
    )


SILVER_AUDIT_JOB_SQL = f"""
SELECT 'bronze_rows' AS section, CAST(1 AS BIGINT) AS line_number, count(*) AS row_count
FROM bronze_log
UNION ALL BY NAME
SELECT 'silver_rows' AS section, 1 AS line_number, count(*) AS row_count FROM silver_stored
UNION ALL BY NAME
SELECT 'preview' AS section,
       row_number() OVER (ORDER BY weather_time, {sql.LOCATION}) AS line_number,
       {sql.OBSERVATION}, {sql.MEASUREMENTS}
FROM silver_stored QUALIFY line_number <= 20
UNION ALL BY NAME
SELECT 'duplicate' AS section,
       row_number() OVER (ORDER BY weather_time, {sql.LOCATION}) AS line_number,
       count(*) AS row_count, {sql.OBSERVATION}
FROM silver_stored GROUP BY {sql.OBSERVATION} HAVING count(*) > 1
"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate observation keys in the readings."""
    return feed_health.duplicate_observations(load(spark, data_dir, "readings"))


DUPLICATE_KEYS_SQL = f"""
SELECT {sql.OBSERVATION}, count(*) AS row_count,
       count(DISTINCT (kafka_partition, kafka_offset)) AS message_count,
       count(DISTINCT ({sql.MEASUREMENTS})) AS variant_count
FROM readings GROUP BY ALL HAVING count(*) > 1
"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down bronze rows per broker hour into duplicate, rejected, superseded and silver."""
    return feed_health.layer_reconciliation(load(spark, data_dir, "bronze_log"))


LAYER_RECONCILIATION_SQL = f"""
WITH messages AS (SELECT *, count(*) AS copies FROM bronze_log GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY is_valid, {sql.OBSERVATION} ORDER BY {sql.NEWEST_FIRST}
    ) AS place
    FROM (SELECT *, {sql.IS_VALID} AS is_valid FROM {sql.flatten_raw_rows("messages")})
)
SELECT {sql.floor_time("kafka_timestamp")} AS broker_hour,
       CAST(sum(copies) AS BIGINT) AS raw_rows,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (NOT is_valid) AS rejected_rows,
       count(*) FILTER (is_valid AND place > 1) AS superseded_rows,
       count(*) FILTER (is_valid AND place = 1) AS silver_rows
FROM ranked GROUP BY ALL
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Kafka offset ranges missing from bronze."""
    return feed_health.offset_gaps(load(spark, data_dir, "bronze_log"))


OFFSET_GAPS_SQL = f"""
SELECT kafka_partition,
       lag(kafka_offset) OVER in_order + 1 AS first_missing,
       kafka_offset - 1 AS last_missing,
       kafka_offset - lag(kafka_offset) OVER in_order - 1 AS missing_count,
       lag(kafka_timestamp) OVER in_order AS before_timestamp,
       kafka_timestamp AS after_timestamp
FROM {sql.DISTINCT_BRONZE}
WINDOW in_order AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bronze's consumer lag per Kafka partition."""
    messages = load(spark, data_dir, "topic_messages")
    return feed_health.consumer_lag(messages, load(spark, data_dir, "bronze_log"))


CONSUMER_LAG_SQL = """
WITH marked AS (
    SELECT *, kafka_offset IS NOT NULL AND coalesce(kafka_offset > stored_offset, true) AS waits
    FROM topic_messages
    FULL JOIN (
        SELECT kafka_partition, max(kafka_offset) AS stored_offset FROM bronze_log GROUP BY ALL
    ) USING (kafka_partition)
)
SELECT kafka_partition, max(kafka_offset) AS broker_offset, max(stored_offset) AS stored_offset,
       count(*) FILTER (waits) AS backlog_messages,
       CAST(coalesce(sum(octet_length(message_value)) FILTER (waits), 0) AS BIGINT)
           AS backlog_bytes,
       min(message_timestamp) FILTER (waits) AS oldest_waiting
FROM marked GROUP BY kafka_partition
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types present in the payloads to detect schema drift."""
    return payload_audit.payload_schema_drift(load(spark, data_dir, "bronze_log"))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH messages AS (
    SELECT kafka_timestamp, {sql.try_parse_json("raw_json")} AS doc FROM {sql.DISTINCT_BRONZE}
), members AS (
    SELECT 'root' AS parent, kafka_timestamp, entry.key, entry.type
    FROM messages, json_each(doc) entry WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT 'current', kafka_timestamp, entry.key, entry.type
    FROM messages, json_each(doc, '$.current') entry WHERE json_type(doc, '$.current') = 'OBJECT'
)
SELECT parent, key AS member_name,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'float'
                 WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                 ELSE lower(type) END AS json_type,
       count(*) AS message_count,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen,
       CASE parent
           WHEN 'root' THEN key IN ('latitude', 'longitude', 'timezone', 'elevation', 'current')
           ELSE key IN ('time', 'interval', 'temperature_2m', 'relative_humidity_2m',
                        'wind_speed_10m', 'weather_code') END AS known
FROM members GROUP BY ALL
"""


def event_time_audit(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE, strict: bool = False
) -> DataFrame:
    """Find messages whose event time is unparseable, or wrong because their zone is ignored."""
    return payload_audit.event_time_audit(
        load(spark, data_dir, "bronze_log"), zone, strict
    )


EVENT_TIME_AUDIT_SQL = f"""
SELECT kafka_partition, kafka_offset,
       CASE WHEN weather_time IS NULL THEN 'unreadable' ELSE 'other_zone' END AS problem,
       time_text, weather_time AS feed_time,
       {sql.event_time("time_text", "zone.name")} AS own_zone_time
FROM {sql.flatten_raw_rows(sql.DISTINCT_BRONZE)} LEFT JOIN pg_timezone_names() zone ON zone.name = timezone
WHERE time_text IS NOT NULL AND (feed_time IS NULL OR own_zone_time <> feed_time)
"""


def lateness_bound_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that a watermark delay of 15, 60, 360 or 1440 minutes would drop."""
    return feed_health.lateness_bound_losses(load(spark, data_dir, "readings"))


LATENESS_BOUND_LOSSES_SQL = f"""
WITH messages AS (
    SELECT kafka_partition,
           max(epoch_us(weather_time)) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset)
               - epoch_us(weather_time) AS lateness,
           row_number() OVER (PARTITION BY {sql.OBSERVATION} ORDER BY {sql.NEWEST_FIRST}) = 1
               AS wins
    FROM {sql.DISTINCT_READINGS}
)
SELECT kafka_partition, bound_minutes, count(*) AS message_count,
       count(*) FILTER (lateness / 60e6 > bound_minutes) AS late_count,
       count(*) FILTER (lateness / 60e6 > bound_minutes AND wins) AS late_winner_count
FROM (SELECT *, unnest([15, 60, 360, 1440]) AS bound_minutes FROM messages) GROUP BY ALL
"""


def observation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than an hour per location across silver and the readings combined."""
    readings = load(spark, data_dir, "readings")
    silver = load(spark, data_dir, "silver_stored")
    return feed_health.observation_gaps(readings.unionByName(silver))


OBSERVATION_GAPS_SQL = f"""
WITH steps AS (
    SELECT {sql.LOCATION},
           lag(weather_time) OVER (PARTITION BY {sql.LOCATION} ORDER BY weather_time) AS gap_start,
           weather_time AS gap_end
    FROM (SELECT {sql.OBSERVATION} FROM readings UNION SELECT {sql.OBSERVATION} FROM silver_stored)
)
SELECT *, epoch_us(gap_end) // 3600000000 - epoch_us(gap_start) // 3600000000 - 1 AS empty_hours
FROM steps WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""


def location_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, duplication, freshness and out-of-order messages per location."""
    return feed_health.location_feed_health(load(spark, data_dir, "readings"))


LOCATION_FEED_HEALTH_SQL = f"""
WITH messages AS (
    SELECT *, max(weather_time) OVER (PARTITION BY {sql.LOCATION} ORDER BY {sql.VERSION}) AS front
    FROM {sql.DISTINCT_READINGS}
)
SELECT {sql.LOCATION}, count(*) AS message_count,
       count(DISTINCT weather_time) AS observation_count,
       min(weather_time) AS first_time, max(weather_time) AS last_time,
       max(weather_time) < (SELECT max(weather_time) FROM readings) - INTERVAL 60 MINUTE AS stale,
       count(*) FILTER (weather_time < front) AS out_of_order_count
FROM messages GROUP BY {sql.LOCATION}
"""
