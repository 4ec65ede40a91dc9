"""Aggregations by local hour, day and grid cell."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.analytics import rollups
from obsflow.analytics.selection import get_latest_versions
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load
from obsflow.weather import TIMEZONE


def hourly_metrics_own_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics in each silver observation's own time zone."""
    return rollups.hourly_metrics_own_zone(load(spark, data_dir, "silver_stored"))


HOURLY_METRICS_OWN_ZONE_SQL = f"""
WITH zoned AS (
    SELECT silver_stored.*, coalesce(zone.name, 'Africa/Tunis') AS zone_name
    FROM silver_stored LEFT JOIN pg_timezone_names() zone ON zone.name = timezone
)
SELECT hour_start, {sql.LOCATION}, zone_name,
       {sql.wall_clock_text("hour_start", "zone_name")} AS local_hour, {sql.metrics()}
FROM (SELECT *, {sql.local_hour("weather_time", "zone_name")} AS hour_start FROM zoned)
GROUP BY ALL
"""


def daily_rollup(spark: SparkSession, data_dir: str, zone: str = TIMEZONE) -> DataFrame:
    """Aggregate gold hourly metrics by location and local day."""
    return rollups.daily_rollup(load(spark, data_dir, "gold_stored"), zone)


def _weighted_mean_sql(column: str) -> str:
    not_nan = f"FILTER (NOT isnan({column}))"
    return f"sum({column} * observation_count) {not_nan} / sum(observation_count) {not_nan} AS {column}"


DAILY_ROLLUP_SQL = f"""
SELECT {sql.local_date("hour_start")} AS local_date, {sql.LOCATION},
       {_weighted_mean_sql("avg_temperature")},
       min(min_temperature) FILTER (NOT isnan(min_temperature)) AS min_temperature,
       max(max_temperature) FILTER (NOT isnan(max_temperature)) AS max_temperature,
       {_weighted_mean_sql("avg_humidity")},
       {_weighted_mean_sql("avg_wind_speed")},
       max(max_wind_speed) FILTER (NOT isnan(max_wind_speed)) AS max_wind_speed,
       CAST(sum(observation_count) AS BIGINT) AS observation_count, count(*) AS hour_count
FROM gold_stored GROUP BY ALL
"""


def degree_days(
    spark: SparkSession, data_dir: str, base: float = 18.0, zone: str = TIMEZONE
) -> DataFrame:
    """Compute daily heating and cooling degree days per location, relative to ``base``."""
    return rollups.degree_days(load(spark, data_dir, "gold_stored"), base, zone)


DEGREE_DAYS_SQL = f"""
SELECT {sql.local_date("hour_start")} AS local_date, {sql.LOCATION},
       avg(greatest(18 - avg_temperature, 0)) AS heating_degree_days,
       avg(greatest(avg_temperature - 18, 0)) AS cooling_degree_days, count(*) AS hour_count
FROM {sql.PLAUSIBLE_GOLD} GROUP BY ALL
"""


def grid_cell_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature readings hourly by one-degree cell, by ten-degree cell and globally."""
    return rollups.grid_cell_rollup(
        get_latest_versions(load(spark, data_dir, "readings"))
    )


GRID_CELL_ROLLUP_SQL = f"""
SELECT {sql.floor_time("weather_time")} AS hour_start, cell_degrees,
       CASE cell_degrees WHEN 360 THEN -90
           ELSE CAST(floor(latitude / cell_degrees) AS INTEGER) * cell_degrees END AS cell_south,
       CASE cell_degrees WHEN 360 THEN -180
           ELSE CAST(floor(longitude / cell_degrees) AS INTEGER) * cell_degrees END AS cell_west,
       count(*) AS observation_count, count(DISTINCT ({sql.LOCATION})) AS location_count,
       avg(temperature_2m) AS avg_temperature, min(temperature_2m) AS min_temperature,
       max(temperature_2m) AS max_temperature
FROM (SELECT *, unnest([1, 10, 360]) AS cell_degrees FROM {sql.filter_valid_coordinates(sql.PLAUSIBLE_READINGS)})
GROUP BY ALL
"""


def daily_weather_codes(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Return the most frequent weather code per location and day, with counts by category."""
    return rollups.daily_weather_codes(load(spark, data_dir, "silver_stored"), zone)


DAILY_WEATHER_CODES_SQL = f"""
WITH dated AS (SELECT *, {sql.local_date("weather_time")} AS local_date FROM silver_stored),
counted AS (
    SELECT *, count(weather_code) OVER (PARTITION BY local_date, {sql.LOCATION}, weather_code)
        AS frequency
    FROM dated
)
SELECT local_date, {sql.LOCATION},
       first(weather_code ORDER BY frequency DESC, weather_code DESC) AS prevailing_code,
       max(weather_code) AS highest_code,
       count(*) FILTER (weather_code BETWEEN 0 AND 3) AS dry_count,
       count(*) FILTER (weather_code BETWEEN 45 AND 48) AS fog_count,
       count(*) FILTER (weather_code BETWEEN 51 AND 99) AS wet_count,
       count(*) - dry_count - fog_count - wet_count AS unknown_count
FROM counted GROUP BY local_date, {sql.LOCATION}
"""


def daily_extreme_locations(
    spark: SparkSession, data_dir: str, top: int = 10, zone: str = TIMEZONE
) -> DataFrame:
    """Rank each day's hottest, coldest and windiest locations."""
    return rollups.daily_extreme_locations(
        load(spark, data_dir, "gold_stored"), top, zone
    )


DAILY_EXTREME_LOCATIONS_SQL = f"""
WITH entries AS (
    SELECT *, 'hottest' AS category, max_temperature AS extreme_value, -1 AS sign
    FROM gold_stored WHERE {sql.is_plausible("max_temperature")}
    UNION ALL
    SELECT *, 'coldest', min_temperature, 1
    FROM gold_stored WHERE {sql.is_plausible("min_temperature")}
    UNION ALL
    SELECT *, 'windiest', max_wind_speed, -1 FROM gold_stored WHERE isfinite(max_wind_speed)
), peaks AS (
    SELECT *, {sql.local_date("hour_start")} AS local_date FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY local_date, category, {sql.LOCATION} ORDER BY sign * extreme_value, hour_start
    ) = 1
)
SELECT local_date, category,
       CAST(row_number() OVER (
           PARTITION BY local_date, category ORDER BY sign * extreme_value, {sql.LOCATION}
       ) AS INTEGER) AS ranking,
       {sql.LOCATION}, extreme_value, hour_start
FROM peaks QUALIFY ranking <= 10
"""


def hour_of_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hourly temperature in gold with the median for its location and hour of day."""
    return rollups.hour_of_day_anomalies(load(spark, data_dir, "gold_stored"))


HOUR_OF_DAY_ANOMALIES_SQL = f"""
SELECT hour_start, {sql.LOCATION}, avg_temperature, count(*) OVER peers AS peer_count,
       median(avg_temperature) OVER peers AS usual_temperature,
       avg_temperature - median(avg_temperature) OVER peers AS anomaly
FROM {sql.PLAUSIBLE_GOLD}
WINDOW peers AS (PARTITION BY {sql.LOCATION}, hour(timezone('UTC', hour_start)))
QUALIFY peer_count >= 3
"""
