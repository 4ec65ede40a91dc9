"""Queries that train and apply the models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from obsflow.analytics.selection import get_latest_versions
from obsflow.models import clusters, conditions, fits, forecast, outliers
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load
from obsflow.weather import OBSERVATION_KEY, TIMEZONE

# Default cutoffs between the training and backtest periods.
FORECAST_SPLIT = datetime(2026, 10, 25, tzinfo=UTC)
RAIN_SPLIT = datetime(2026, 10, 31, tzinfo=UTC)


def forecast_next_hour_temperature(
    spark: SparkSession, data_dir: str, train_before: datetime = FORECAST_SPLIT
) -> DataFrame:
    """Train a next-hour temperature model on gold before the cutoff and backtest on the rest."""
    return forecast.backtest_forecast(
        load(spark, data_dir, "gold_stored"), train_before
    )


def rain_next_hour(
    spark: SparkSession, data_dir: str, train_before: datetime = RAIN_SPLIT
) -> DataFrame:
    """Train on silver before the cutoff and score the rest for next-hour precipitation probability."""
    return conditions.rain_next_hour(
        load(spark, data_dir, "silver_stored"), train_before
    )


def impute_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a weather code classifier on silver and predict codes for readings not in silver."""
    silver = load(spark, data_dir, "silver_stored")
    readings = get_latest_versions(load(spark, data_dir, "readings"))
    return conditions.impute_weather_code(
        silver, readings.join(silver, list(OBSERVATION_KEY), "anti")
    )


def climate_clusters(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster gold locations by temperature, humidity and wind."""
    return clusters.climate_clusters(load(spark, data_dir, "gold_stored"), count)


def unusual_observation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's outlier score and the measurement that contributes most to it."""
    return outliers.unusual_observation_scores(
        get_latest_versions(load(spark, data_dir, "readings"))
    )


def diurnal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a diurnal temperature cycle to each location's readings."""
    return fits.diurnal_cycle_fit(
        get_latest_versions(load(spark, data_dir, "readings"))
    )


DIURNAL_CYCLE_FIT_SQL = f"""
WITH terms AS (
    SELECT {sql.LOCATION}, temperature_2m AS y, hour(timezone('UTC', weather_time)) AS hour_of_day,
           2 * pi() * (epoch_us(weather_time) % 86400000000) / 86400e6 AS x,
           cos(x) AS c, sin(x) AS s
    FROM {sql.PLAUSIBLE_READINGS}
), fitted AS (
    SELECT {sql.LOCATION}, var_pop(c) * var_pop(s) - pow(covar_pop(c, s), 2) AS determinant,
           (covar_pop(c, y) * var_pop(s) - covar_pop(s, y) * covar_pop(c, s)) / determinant
               AS cos_term,
           (covar_pop(s, y) * var_pop(c) - covar_pop(c, y) * covar_pop(c, s)) / determinant
               AS sin_term,
           avg(y) - cos_term * avg(c) - sin_term * avg(s) AS base_temperature
    FROM terms GROUP BY {sql.LOCATION} HAVING count(DISTINCT hour_of_day) >= 12
)
SELECT {sql.LOCATION}, count(*) AS observation_count, base_temperature, cos_term, sin_term,
       sqrt(avg(pow(y - base_temperature - cos_term * c - sin_term * s, 2))) AS rmse
FROM terms JOIN fitted USING ({sql.LOCATION}) GROUP BY ALL
"""


def elevation_lapse_model(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Regress silver temperatures on elevation per local day and one-degree grid cell."""
    return fits.elevation_lapse_model(load(spark, data_dir, "silver_stored"), zone=zone)


ELEVATION_LAPSE_MODEL_SQL = f"""
SELECT {sql.local_date("weather_time")} AS local_date,
       CAST(floor(latitude) AS INTEGER) AS cell_south,
       CAST(floor(longitude) AS INTEGER) AS cell_west, count(*) AS observation_count,
       regr_intercept(temperature_2m, elevation / 1000) AS sea_level_temperature,
       regr_slope(temperature_2m, elevation / 1000) AS degrees_per_km
FROM {sql.filter_valid_coordinates("silver_stored")}
WHERE {sql.is_plausible("temperature_2m")} AND isfinite(elevation)
GROUP BY ALL HAVING max(elevation) - min(elevation) >= 10
"""
