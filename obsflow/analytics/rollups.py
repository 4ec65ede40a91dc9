"""Rollups in other time zones and at coarser temporal and spatial grains than the gold table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    isnan,
    isnotnull,
    lit,
    max_by,
    median,
    pmod,
    row_number,
    struct,
    when,
)

from obsflow.analytics.selection import is_plausible_temperature
from obsflow.functions import clock
from obsflow.functions.clock import HOUR
from obsflow.functions.columns import is_finite
from obsflow.functions.geo import is_on_earth
from obsflow.functions.zones import resolve_zone
from obsflow.operators.rollup import metric_columns
from obsflow.weather import (
    DRY_CODES,
    FOG_CODES,
    LOCATION_KEY,
    METRICS,
    WEATHER,
    WET_CODES,
    TIMEZONE,
)


def hourly_metrics_own_zone(
    observations: DataFrame, default_zone: str = TIMEZONE
) -> DataFrame:
    """Aggregate hourly metrics in each observation's time zone, falling back to ``default_zone``.

    An hour that is repeated when clocks go back produces two rows with the same ``local_hour``.
    """
    group_columns = ["hour_start", *LOCATION_KEY, "zone_name"]
    zone = col("zone")
    zone_name = when(zone.isNotNull(), col("timezone")).otherwise(default_zone)
    return (
        observations.withColumn("zone", resolve_zone("timezone"))
        .withColumns(
            {"zone_name": zone_name, "zone": coalesce(zone, lit(default_zone))}
        )
        .withColumn("hour_start", clock.truncate_to_hour("weather_time", zone))
        .groupBy(*group_columns, zone)
        .agg(*metric_columns(WEATHER))
        .select(
            *group_columns,
            clock.format_wall_clock("hour_start", zone).alias("local_hour"),
            *METRICS,
        )
    )


def daily_rollup(gold: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Roll up gold by local day, weighting means by observation count and ignoring null and NaN."""

    def nan_to_null(name: str) -> Column:
        return when(~isnan(name), col(name))

    def weighted_mean(name: str) -> Column:
        weight = when(nan_to_null(name).isNotNull(), col("observation_count"))
        return (F.sum(col(name) * weight) / F.sum(weight)).alias(name)

    return gold.groupBy(
        clock.local_date("hour_start", zone).alias("local_date"), *LOCATION_KEY
    ).agg(
        weighted_mean("avg_temperature"),
        F.min(nan_to_null("min_temperature")).alias("min_temperature"),
        F.max(nan_to_null("max_temperature")).alias("max_temperature"),
        weighted_mean("avg_humidity"),
        weighted_mean("avg_wind_speed"),
        F.max(nan_to_null("max_wind_speed")).alias("max_wind_speed"),
        F.sum("observation_count").alias("observation_count"),
        F.count("*").alias("hour_count"),
    )


def degree_days(
    gold: DataFrame, base_temperature: float = 18, zone: str = TIMEZONE
) -> DataFrame:
    """Compute heating and cooling degree days per location and local day.

    These are the mean degrees below and above ``base_temperature``, a proxy for energy demand.
    Hours are weighted equally, and ``hour_count`` counts those with a plausible temperature.
    """
    degrees_above_base = col("avg_temperature") - base_temperature
    return (
        gold.filter(is_plausible_temperature("avg_temperature"))
        .groupBy(
            clock.local_date("hour_start", zone).alias("local_date"), *LOCATION_KEY
        )
        .agg(
            avg(greatest(-degrees_above_base, lit(0.0))).alias("heating_degree_days"),
            avg(greatest(degrees_above_base, lit(0.0))).alias("cooling_degree_days"),
            F.count("*").alias("hour_count"),
        )
    )


def _map_cell(degrees: int) -> Column:
    """Return the location's grid cell of size ``degrees``. A 360-degree cell covers the globe."""
    if degrees == 360:
        south, west = lit(-90), lit(-180)
    else:
        south, west = (
            floor(name) - pmod(floor(name), lit(degrees)) for name in LOCATION_KEY
        )
    return struct(
        lit(degrees).alias("cell_degrees"),
        south.cast("int").alias("cell_south"),
        west.cast("int").alias("cell_west"),
    )


def grid_cell_rollup(
    observations: DataFrame, cell_sizes: tuple[int, ...] = (1, 10, 360)
) -> DataFrame:
    """Aggregate plausible temperatures per UTC hour and grid cell, for each of ``cell_sizes``.

    Pre-aggregating by location turns the distinct count of locations into a plain count.
    """
    location_stats = (
        observations.filter(
            is_plausible_temperature("temperature_2m") & is_on_earth(LOCATION_KEY)
        )
        .groupBy(
            clock.floor_time("weather_time", HOUR).alias("hour_start"), *LOCATION_KEY
        )
        .agg(
            F.count("*").alias("observations"),
            F.sum("temperature_2m").alias("total"),
            F.min("temperature_2m").alias("lowest"),
            F.max("temperature_2m").alias("highest"),
        )
    )
    return (
        location_stats.select("*", inline(array(*map(_map_cell, cell_sizes))))
        .groupBy("hour_start", "cell_degrees", "cell_south", "cell_west")
        .agg(
            F.sum("observations").alias("observation_count"),
            F.count("*").alias("location_count"),
            (F.sum("total") / F.sum("observations")).alias("avg_temperature"),
            F.min("lowest").alias("min_temperature"),
            F.max("highest").alias("max_temperature"),
        )
    )


def daily_weather_codes(observations: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Return the most frequent code, highest code and category counts per location and local day."""
    code = col("weather_code")
    count = col("count")
    category = (
        when(code.between(*DRY_CODES), "dry")
        .when(code.between(*FOG_CODES), "fog")
        .when(code.between(*WET_CODES), "wet")
        .otherwise("unknown")
    )
    day = clock.local_date("weather_time", zone).alias("local_date")
    return (
        observations.groupBy(day, *LOCATION_KEY, code)
        .count()
        .withColumn("kind", category)
        .groupBy("local_date", *LOCATION_KEY)
        .agg(
            max_by(code, struct(code.isNotNull(), count, code)).alias(
                "prevailing_code"
            ),
            F.max(code).alias("highest_code"),
            *(
                F.sum(when(col("kind") == name, count).otherwise(0)).alias(
                    f"{name}_count"
                )
                for name in ("dry", "fog", "wet", "unknown")
            ),
        )
    )


def daily_extreme_locations(
    gold: DataFrame, top_n: int = 10, zone: str = TIMEZONE
) -> DataFrame:
    """Rank the ``top_n`` hottest, coldest and windiest locations per local day, with peak hours."""

    def find_peak(column: str, is_valid: Column, sign: int) -> Column:
        # The most extreme value has the lowest score in every category.
        score = (col(column) * sign).alias("score")
        candidate = struct(score, "hour_start", col(column).alias("extreme_value"))
        return F.min(when(is_valid, candidate))

    category_aggs = {
        "hottest": find_peak(
            "max_temperature", is_plausible_temperature("max_temperature"), -1
        ),
        "coldest": find_peak(
            "min_temperature", is_plausible_temperature("min_temperature"), 1
        ),
        "windiest": find_peak("max_wind_speed", is_finite("max_wind_speed"), -1),
    }
    peaks = (
        gold.groupBy(
            clock.local_date("hour_start", zone).alias("local_date"), *LOCATION_KEY
        )
        .agg(*(agg.alias(name) for name, agg in category_aggs.items()))
        .unpivot(["local_date", *LOCATION_KEY], list(category_aggs), "category", "peak")
        .filter(isnotnull("peak"))
    )
    partition_columns = ["local_date", "category"]
    ranking = row_number().over(
        Window.partitionBy(*partition_columns).orderBy("peak.score", *LOCATION_KEY)
    )
    return (
        peaks.withColumn("ranking", ranking)
        .filter(col("ranking") <= top_n)
        .select(
            *partition_columns,
            "ranking",
            *LOCATION_KEY,
            "peak.extreme_value",
            "peak.hour_start",
        )
    )


def hour_of_day_anomalies(gold: DataFrame, min_samples: int = 3) -> DataFrame:
    """Compare each hourly temperature with the location's median for that UTC hour of the day.

    Gold has one row per location and hour, so each median is computed over one value per day.
    """
    hour_of_day = pmod(clock.period_number("hour_start", HOUR), lit(24))
    baseline_window = Window.partitionBy(*LOCATION_KEY, hour_of_day)
    return (
        gold.filter(is_plausible_temperature("avg_temperature"))
        .select(
            "hour_start",
            *LOCATION_KEY,
            "avg_temperature",
            F.count("*").over(baseline_window).alias("peer_count"),
            median("avg_temperature").over(baseline_window).alias("usual_temperature"),
        )
        .filter(col("peer_count") >= min_samples)
        .withColumn("anomaly", col("avg_temperature") - col("usual_temperature"))
    )
