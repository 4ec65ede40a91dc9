"""Queries that replay captured tables through streaming views in micro-batches, with a restart."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load
from obsflow.sources.files import create_temp_dir
from obsflow.streaming import monitors, observations
from obsflow.streaming.replay import Replay, replay_with_restart
from obsflow.streaming.view import StreamView

_ARRIVAL_TIMES = {
    "api_responses": "received_at",
    "topic_messages": "message_timestamp",
    "readings": "kafka_timestamp",
}


def _replay_stream(
    spark: SparkSession, data_dir: str, view: StreamView, *tables: str
) -> DataFrame:
    replays = [
        Replay(
            load(spark, data_dir, table),
            _ARRIVAL_TIMES[table],
            columns=view.input_columns,
        )
        for table in tables
    ]
    streams = [replay.log.read_stream() for replay in replays]
    replay_with_restart(lambda mode: view.start(*streams, mode=mode), *replays)
    return view.read()


def stream_hourly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly metrics from the readings stream."""
    view = observations.HourlyGold(spark, create_temp_dir(spark, "hourly-gold"))
    return _replay_stream(spark, data_dir, view, "readings")


STREAM_HOURLY_GOLD_SQL = f"SELECT * FROM {sql.aggregate_hourly(sql.LATEST_READINGS)}"


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest observation for each location in the readings stream."""
    view = observations.CurrentConditions(
        spark, create_temp_dir(spark, "current-conditions")
    )
    return _replay_stream(spark, data_dir, view, "readings")


STREAM_CURRENT_CONDITIONS_SQL = f"""
SELECT * FROM readings
QUALIFY row_number() OVER (
    PARTITION BY {sql.LOCATION} ORDER BY weather_time DESC, {sql.NEWEST_FIRST}
) = 1
"""


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings stream, regardless of how late duplicates arrive."""
    view = observations.DistinctReadings(
        spark, create_temp_dir(spark, "distinct-readings")
    )
    return _replay_stream(spark, data_dir, view, "readings")


STREAM_DROP_REPEATS_SQL = (
    f"SELECT DISTINCT {sql.OBSERVATION}, {sql.MEASUREMENTS} FROM readings"
)


def stream_wind_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-wind alerts that remain after all readings and corrections are processed."""
    view = observations.WindAlerts(spark, create_temp_dir(spark, "wind-alerts"))
    return _replay_stream(spark, data_dir, view, "readings")


STREAM_WIND_ALERTS_SQL = f"""
SELECT {sql.LOCATION}, {sql.floor_time("weather_time", 15)} - to_minutes(back) AS window_start,
       count(*) AS windy_count, max(wind_speed_10m) AS max_wind_speed
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {sql.LATEST_READINGS})
WHERE isfinite(wind_speed_10m) AND wind_speed_10m >= 50 GROUP BY ALL
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each location's messages, splitting on gaps longer than 90 minutes."""
    view = observations.FeedSessions(spark, create_temp_dir(spark, "feed-sessions"))
    return _replay_stream(spark, data_dir, view, "readings")


STREAM_FEED_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, kafka_timestamp - INTERVAL 90 MINUTE > lag(kafka_timestamp) OVER (
        PARTITION BY {sql.LOCATION} ORDER BY kafka_timestamp
    ) AS opens
    FROM {sql.DISTINCT_READINGS}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY {sql.LOCATION} ORDER BY kafka_timestamp
    ) AS session_number
    FROM marked
)
SELECT {sql.LOCATION}, min(kafka_timestamp) AS session_start, max(kafka_timestamp) AS session_end,
       count(*) AS message_count, max(weather_time) AS latest_weather_time
FROM numbered GROUP BY {sql.LOCATION}, session_number
"""


def stream_quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, unparsed and rejected topic messages per five-minute window."""
    view = monitors.QualityCounters(spark, create_temp_dir(spark, "quality-counters"))
    return _replay_stream(spark, data_dir, view, "topic_messages")


STREAM_QUALITY_COUNTERS_SQL = f"""
SELECT {sql.floor_time("kafka_timestamp", 5)} AS window_start, count(*) AS message_count,
       count(*) FILTER ({sql.IS_VALID}) AS valid_count,
       count(*) FILTER (NOT is_object) AS unparsed_count,
       count(*) FILTER (is_object AND NOT {sql.IS_VALID}) AS rejected_count
FROM {sql.flatten_raw_rows(sql.DECODED_TOPIC)} GROUP BY ALL
"""


def stream_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each accepted response reached the topic within five minutes."""
    view = monitors.DeliveryCheck(spark, create_temp_dir(spark, "delivery-check"))
    return _replay_stream(spark, data_dir, view, "api_responses", "topic_messages")


STREAM_DELIVERY_CHECK_SQL = f"""
WITH accepted AS (SELECT *, response_body AS raw_json FROM {sql.ACCEPTED_RESPONSES}),
messages AS {sql.flatten_raw_rows(sql.DECODED_TOPIC)}
SELECT response_id, site_id, EXISTS (
    SELECT 1 FROM messages m
    WHERE m.latitude = r.latitude AND m.longitude = r.longitude AND m.time_text = r.time_text
      AND abs(epoch_us(m.kafka_timestamp) - epoch_us(r.received_at)) <= 300000000
) AS delivered
FROM {sql.flatten_raw_rows("accepted")} r
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND time_text IS NOT NULL
"""


def stream_site_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retries and failed requests per site and hour from the response stream."""
    sites_df = load(spark, data_dir, "poll_sites")
    view = monitors.SiteApiHealth(
        spark, create_temp_dir(spark, "site-api-health"), sites=sites_df
    )
    return _replay_stream(spark, data_dir, view, "api_responses")


STREAM_SITE_API_HEALTH_SQL = f"""
SELECT site_id, {sql.floor_time("received_at")} AS hour_start, site_name,
       count(*) AS response_count,
       count(*) FILTER (attempt > 1) AS retry_count,
       count(*) FILTER (http_status IS NULL) AS network_error_count,
       count(*) FILTER (http_status >= 400) AS http_error_count,
       max(received_at) FILTER (http_status < 400) AS last_answer_at
FROM api_responses LEFT JOIN poll_sites USING (site_id) GROUP BY ALL
"""


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each poll's final outcome after retries from the response stream."""
    view = monitors.PollOutcomes(spark, create_temp_dir(spark, "poll-outcomes"))
    return _replay_stream(spark, data_dir, view, "api_responses")


POLL_OUTCOMES_SQL = f"""
WITH attempts AS (
    SELECT *, {sql.RESPONSE_OUTCOME} AS outcome,
           row_number() OVER (PARTITION BY poll_id ORDER BY attempt, response_id) AS place
    FROM api_responses
)
SELECT poll_id, response_id, site_id, received_at, outcome, count(*) OVER poll AS attempt_count
FROM attempts WINDOW poll AS (PARTITION BY poll_id)
QUALIFY place = coalesce(min(place) FILTER (outcome = 'ok') OVER poll, max(place) OVER poll)
"""
