"""Queries for per-location time series analysis and sensor fault detection."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.analytics import sensors, timeseries
from obsflow.analytics.selection import get_latest_versions
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load

_IN_TIME_ORDER = f"in_order AS (PARTITION BY {sql.LOCATION} ORDER BY weather_time)"


def _runs_sql(relation: str, columns: str) -> str:
    """Return a subquery that numbers runs of equal ``columns``, splitting on gaps over an hour."""
    return f"""(
        SELECT *, count(*) FILTER (opens) OVER (
            PARTITION BY {sql.LOCATION} ORDER BY weather_time
        ) AS run
        FROM (
            SELECT *, ({columns}) IS DISTINCT FROM lag(({columns})) OVER in_order
                OR weather_time > lag(weather_time) OVER in_order + INTERVAL 60 MINUTE AS opens
            FROM {relation} WINDOW {_IN_TIME_ORDER}
        )
    )"""


def rolling_24h_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 24-hour metrics and the temperature 24 hours earlier for each silver row."""
    metrics_df = timeseries.rolling_metrics(load(spark, data_dir, "silver_stored"))
    return metrics_df.withColumnRenamed("temperature_before", "temperature_day_before")


ROLLING_24H_METRICS_SQL = f"""
SELECT {sql.OBSERVATION}, {sql.metrics("OVER last_day")},
       first(temperature_2m) OVER day_before AS temperature_day_before
FROM silver_stored
WINDOW last_day AS (
    PARTITION BY {sql.LOCATION} ORDER BY epoch_us(weather_time)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
), day_before AS (
    PARTITION BY {sql.LOCATION} ORDER BY epoch_us(weather_time)
    RANGE BETWEEN 86400000000 PRECEDING AND 86400000000 PRECEDING
)
"""


def resample_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperature readings to 15-minute intervals, interpolating across short gaps."""
    return timeseries.resample_temperature(
        get_latest_versions(load(spark, data_dir, "readings"))
    )


RESAMPLE_QUARTER_HOURS_SQL = f"""
WITH kept AS (
    SELECT {sql.LOCATION}, epoch_us(weather_time) AS micros, temperature_2m AS degrees
    FROM {sql.PLAUSIBLE_READINGS}
), slots AS (
    SELECT {sql.LOCATION},
           900000000 * unnest(generate_series(min(micros) // 900000000, max(micros) // 900000000))
               AS micros
    FROM kept GROUP BY {sql.LOCATION}
)
SELECT s.latitude, s.longitude, to_timestamp(s.micros // 1000000) AS slot_time,
       CASE WHEN a.micros = s.micros THEN a.degrees
            ELSE a.degrees + (b.degrees - a.degrees) * (s.micros - a.micros) / (b.micros - a.micros)
            END AS temperature_2m,
       a.micros <> s.micros AS interpolated
FROM slots s
ASOF JOIN kept a ON a.latitude = s.latitude AND a.longitude = s.longitude AND a.micros <= s.micros
ASOF JOIN kept b ON b.latitude = s.latitude AND b.longitude = s.longitude AND b.micros >= s.micros
WHERE b.micros - a.micros <= 7200000000
"""


def weather_code_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each location's consecutive readings with the same weather code into episodes."""
    return timeseries.weather_code_episodes(
        get_latest_versions(load(spark, data_dir, "readings"))
    )


WEATHER_CODE_EPISODES_SQL = f"""
WITH coded AS (SELECT * FROM {sql.LATEST_READINGS} WHERE weather_code IS NOT NULL)
SELECT {sql.LOCATION}, min(weather_time) AS start_time, max(weather_time) AS end_time,
       weather_code, count(*) AS observation_count,
       max(wind_speed_10m) FILTER (NOT isnan(wind_speed_10m)) AS max_wind_speed
FROM {_runs_sql("coded", "weather_code")} GROUP BY {sql.LOCATION}, run, weather_code
"""


def smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing with a one-hour half-life to the temperature readings."""
    return timeseries.smoothed_temperature(
        get_latest_versions(load(spark, data_dir, "readings"))
    )


SMOOTHED_TEMPERATURE_SQL = f"""
WITH RECURSIVE kept AS MATERIALIZED (
    SELECT {sql.OBSERVATION}, temperature_2m, row_number() OVER in_order AS place,
           pow(0.5, (epoch_us(weather_time) - lag(epoch_us(weather_time)) OVER in_order) / 3600e6)
               AS weight
    FROM {sql.PLAUSIBLE_READINGS} WINDOW {_IN_TIME_ORDER}
), steps AS (
    SELECT *, temperature_2m AS smoothed FROM kept WHERE place = 1
    UNION ALL
    SELECT k.*, k.weight * s.smoothed + (1 - k.weight) * k.temperature_2m
    FROM steps s JOIN kept k
      ON k.latitude = s.latitude AND k.longitude = s.longitude AND k.place = s.place + 1
)
SELECT {sql.OBSERVATION}, temperature_2m, smoothed FROM steps
"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver temperatures that are out of range or spike relative to both adjacent rows."""
    return sensors.temperature_spikes(load(spark, data_dir, "silver_stored"))


TEMPERATURE_SPIKES_SQL = f"""
WITH series AS (
    SELECT {sql.OBSERVATION}, temperature_2m, 'spike' AS reason,
           lag(temperature_2m) OVER in_order AS previous_temperature,
           lead(temperature_2m) OVER in_order AS next_temperature
    FROM silver_stored WHERE {sql.is_plausible("temperature_2m")}
    WINDOW {_IN_TIME_ORDER}
    QUALIFY lag(weather_time) OVER in_order >= weather_time - INTERVAL 60 MINUTE
        AND lead(weather_time) OVER in_order <= weather_time + INTERVAL 60 MINUTE
)
SELECT * FROM series
WHERE round(temperature_2m - greatest(previous_temperature, next_temperature), 6) > 8
   OR round(least(previous_temperature, next_temperature) - temperature_2m, 6) > 8
UNION ALL
SELECT {sql.OBSERVATION}, temperature_2m, 'range', NULL, NULL
FROM silver_stored WHERE NOT {sql.is_plausible("temperature_2m")}
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least two hours in which a location's sensor values stayed constant."""
    return sensors.stuck_sensor_runs(load(spark, data_dir, "silver_stored"))


_SENSOR_VALUES = "temperature_2m, relative_humidity_2m, wind_speed_10m"

STUCK_SENSOR_RUNS_SQL = f"""
SELECT {sql.LOCATION}, min(weather_time) AS start_time, max(weather_time) AS end_time,
       {_SENSOR_VALUES}, count(*) AS observation_count
FROM {_runs_sql("silver_stored", _SENSOR_VALUES)}
GROUP BY {sql.LOCATION}, run, {_SENSOR_VALUES}
HAVING end_time >= start_time + INTERVAL 2 HOUR
"""


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's temperature baseline, using iterative sigma clipping of outliers."""
    return sensors.clipped_temperature_baseline(load(spark, data_dir, "silver_stored"))


CLIPPED_TEMPERATURE_BASELINE_SQL = f"""
WITH RECURSIVE passes AS (
    SELECT {sql.LOCATION}, count(*) AS finite_count, list(temperature_2m) AS kept, false AS settled
    FROM silver_stored WHERE isfinite(temperature_2m) GROUP BY {sql.LOCATION}
    UNION ALL
    SELECT {sql.LOCATION}, finite_count, rest, len(rest) = len(kept)
    FROM (
        SELECT *, [value FOR value IN kept IF abs(value - mean) <= 3 * deviation + 1e-9] AS rest
        FROM (
            SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation
            FROM passes WHERE NOT settled
        )
    )
)
SELECT {sql.LOCATION}, len(kept) AS kept_count, finite_count - len(kept) AS discarded_count,
       list_avg(kept) AS mean_temperature, list_stddev_pop(kept) AS sd_temperature,
       list_min(kept) AS min_temperature, list_max(kept) AS max_temperature
FROM passes WHERE settled
"""
