"""Approximate distributions and counts of the readings."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.analytics import sketches
from obsflow.analytics.selection import get_latest_versions
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load
from obsflow.sources.files import create_temp_dir


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily 5th, 50th and 95th percentiles of each measurement."""
    return sketches.metric_quantiles(
        get_latest_versions(load(spark, data_dir, "readings"))
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between event time and message arrival, per broker hour."""
    return sketches.arrival_delay(load(spark, data_dir, "readings"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct location and observation counts."""
    summary_table = sketches.daily_summary_table(
        spark, create_temp_dir(spark, "daily-summaries")
    )
    summary_table.write(sketches.daily_summaries(load(spark, data_dir, "readings")))
    return sketches.distinct_counts(summary_table.read())


def heavy_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter locations that each account for more than 0.2% of the readings."""
    return sketches.heavy_hitter_locations(load(spark, data_dir, "readings"))


HEAVY_LOCATIONS_SQL = f"""
SELECT {sql.LOCATION}, count(*) AS row_estimate, (SELECT count(*) FROM readings) AS total_rows
FROM readings GROUP BY {sql.LOCATION} HAVING count(*) > 0.002 * (SELECT count(*) FROM readings)
"""
