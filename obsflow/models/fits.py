"""Fit least-squares models for all groups in a single aggregation.

Each fit is solved in closed form from central moments. Spark computes these with partial
aggregation, so a group's rows never need to be shuffled to one partition.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    cos,
    count,
    covar_pop,
    floor,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    sin,
    unix_micros,
    var_pop,
)

from obsflow.analytics.selection import is_plausible_temperature
from obsflow.functions.clock import DAY, HOUR, local_date, micros, period_number
from obsflow.functions.columns import is_finite
from obsflow.functions.geo import is_on_earth
from obsflow.weather import LOCATION_KEY, TIMEZONE


def diurnal_cycle_fit(observations: DataFrame, min_hours_of_day: int = 12) -> DataFrame:
    """Regress temperature on the cosine and sine of UTC time of day per location, with an intercept.

    Locations observed in fewer than ``min_hours_of_day`` distinct hours of the day are excluded.
    """
    angle = pmod(unix_micros("weather_time"), lit(micros(DAY))) * (
        math.tau / micros(DAY)
    )
    hour_of_day = pmod(period_number("weather_time", HOUR), lit(24)).cast("int")
    y = col("temperature_2m")
    c = col("c")
    s = col("s")
    moments = (
        observations.filter(is_plausible_temperature("temperature_2m"))
        .withColumns({"c": cos(angle), "s": sin(angle)})
        .groupBy(*LOCATION_KEY)
        .agg(
            count("*").alias("observation_count"),
            bit_or(call_function("shiftleft", lit(1), hour_of_day)).alias("hours_seen"),
            *(avg(term).alias(f"mean_{name}") for name, term in zip("ycs", (y, c, s))),
            *(var_pop(term).alias(name * 2) for name, term in zip("ycs", (y, c, s))),
            covar_pop(c, s).alias("cs"),
            covar_pop(c, y).alias("cy"),
            covar_pop(s, y).alias("sy"),
        )
        .filter(bit_count("hours_seen") >= min_hours_of_day)
    )
    coefficients = moments.selectExpr(
        "*",
        "try_divide(cy * ss - sy * cs, cc * ss - cs * cs) AS cos_term",
        "try_divide(sy * cc - cy * cs, cc * ss - cs * cs) AS sin_term",
    )
    return coefficients.selectExpr(
        *LOCATION_KEY,
        "observation_count",
        "mean_y - cos_term * mean_c - sin_term * mean_s AS base_temperature",
        "cos_term",
        "sin_term",
        "sqrt(greatest(yy - cos_term * cy - sin_term * sy, 0)) AS rmse",
    )


def elevation_lapse_model(
    observations: DataFrame, min_relief_metres: float = 10, zone: str = TIMEZONE
) -> DataFrame:
    """Fit a linear regression of temperature on elevation per local day and 1-degree grid cell."""
    elevation_km = col("elevation") / 1000
    return (
        observations.filter(
            is_plausible_temperature("temperature_2m")
            & is_finite("elevation")
            & is_on_earth(LOCATION_KEY)
        )
        .groupBy(
            local_date("weather_time", zone).alias("local_date"),
            floor("latitude").cast("int").alias("cell_south"),
            floor("longitude").cast("int").alias("cell_west"),
        )
        .agg(
            count("*").alias("observation_count"),
            regr_intercept("temperature_2m", elevation_km).alias(
                "sea_level_temperature"
            ),
            regr_slope("temperature_2m", elevation_km).alias("degrees_per_km"),
            (F.max("elevation") - F.min("elevation")).alias("relief"),
        )
        .filter(col("relief") >= min_relief_metres)
        .drop("relief")
    )
