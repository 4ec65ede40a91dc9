"""Revision history and point-in-time queries over the readings."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.analytics import history
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load


def observation_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's revisions with their validity intervals (SCD Type 2)."""
    return history.revision_history(load(spark, data_dir, "readings"))


OBSERVATION_REVISION_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, ({sql.MEASUREMENTS}) IS DISTINCT FROM lag(({sql.MEASUREMENTS})) OVER (
        PARTITION BY {sql.OBSERVATION} ORDER BY {sql.VERSION}
    ) AS opens
    FROM {sql.DISTINCT_READINGS}
), numbered AS (
    SELECT *, CAST(count(*) FILTER (opens) OVER (
        PARTITION BY {sql.OBSERVATION} ORDER BY {sql.VERSION}
    ) AS INTEGER) AS revision
    FROM marked
), revisions AS (
    SELECT {sql.OBSERVATION}, revision, {sql.MEASUREMENTS},
           count(*) AS message_count, min(kafka_timestamp) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY {sql.OBSERVATION} ORDER BY revision) AS valid_to
FROM revisions
"""


def conditions_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's latest known conditions as of every hour boundary."""
    return history.conditions_as_known(load(spark, data_dir, "readings"))


CONDITIONS_AS_KNOWN_SQL = f"""
WITH hours AS (
    SELECT {sql.LOCATION}, to_timestamp(3600 * unnest(generate_series(
        (min(epoch_us(kafka_timestamp)) + 3599999999) // 3600000000,
        max(epoch_us(kafka_timestamp)) // 3600000000
    ))) AS as_of
    FROM readings GROUP BY {sql.LOCATION}
)
SELECT {sql.LOCATION}, as_of, weather_time, {sql.MEASUREMENTS}, kafka_timestamp
FROM hours JOIN readings USING ({sql.LOCATION})
WHERE kafka_timestamp <= as_of
QUALIFY row_number() OVER (
    PARTITION BY {sql.LOCATION}, as_of ORDER BY weather_time DESC, {sql.NEWEST_FIRST}
) = 1
"""
