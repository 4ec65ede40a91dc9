"""Coordinate and distance functions for a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

from obsflow.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

Point = tuple[ColumnOrName, ColumnOrName]
"""A (latitude, longitude) pair in degrees."""


def is_on_earth(point: Point) -> Column:
    """Check that latitude is in [-90, 90] and longitude in [-180, 180]. NaN is invalid."""
    latitude, longitude = map(as_column, point)
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(start: Point, end: Point) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    (start_lat, start_lon), (end_lat, end_lon) = map(as_column, start), map(
        as_column, end
    )
    lat_term = F.pow(sin(radians(end_lat - start_lat) / 2), 2)
    lon_term = F.pow(sin(radians(end_lon - start_lon) / 2), 2)
    haversine = lat_term + cos(radians(start_lat)) * cos(radians(end_lat)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_km(point: Point) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z, which are continuous at the antimeridian and poles."""
    latitude, longitude = map(radians, point)
    axis_distance = EARTH_RADIUS_KM * cos(latitude)
    return (
        axis_distance * cos(longitude),
        axis_distance * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
