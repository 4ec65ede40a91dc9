"""Spatial proximity queries over locations and sites."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.analytics import neighbours
from obsflow.analytics.neighbours import NEIGHBOUR_KM
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load


def _nearby_pairs_sql(first: str, second: str, km: float) -> str:
    """Build a distance join pairing two tables' distinct locations ``a`` and ``b`` within ``km``."""
    return f"""(
        SELECT a.latitude AS latitude_a, a.longitude AS longitude_a,
               b.latitude AS latitude_b, b.longitude AS longitude_b,
               {sql.distance_km("a", "b")} AS km
        FROM (SELECT DISTINCT {sql.LOCATION} FROM {sql.filter_valid_coordinates(first)}) a
        JOIN (SELECT DISTINCT {sql.LOCATION} FROM {sql.filter_valid_coordinates(second)}) b
          ON b.latitude BETWEEN a.latitude - {km / 100} AND a.latitude + {km / 100}
        WHERE km <= {km}
    )"""


_AT_A = "a.latitude = latitude_a AND a.longitude = longitude_a"
_AT_B = "b.latitude = latitude_b AND b.longitude = longitude_b"


def _connected_components_sql(nodes: str, edges: str) -> str:
    """Build a recursive CTE ``labels`` mapping each node to the minimum ``id`` in its component."""
    return f"""labels (id, label) USING KEY (id) AS (
        SELECT id, id FROM {nodes}
        UNION ALL
        SELECT link.target, min(changed.label)
        FROM labels changed
        JOIN {edges} link ON link.source = changed.id
        JOIN recurring.labels known ON known.id = link.target
        WHERE changed.label < known.label GROUP BY link.target
    )"""


def neighbour_temperature_check(
    spark: SparkSession, data_dir: str, km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Compare each hourly temperature in gold with the median of its neighbours within ``km``."""
    return neighbours.neighbour_temperature_check(
        load(spark, data_dir, "gold_stored"), km
    )


NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH kept AS (SELECT * FROM gold_stored WHERE isfinite(avg_temperature))
SELECT a.hour_start, a.latitude, a.longitude, a.avg_temperature, count(*) AS neighbour_count,
       median(b.avg_temperature) AS neighbour_median,
       round(abs(a.avg_temperature - neighbour_median), 6) > 8 AS suspect
FROM {_nearby_pairs_sql("kept", "kept", 25)}
JOIN kept a ON {_AT_A} JOIN kept b ON {_AT_B} AND b.hour_start = a.hour_start
WHERE (latitude_a, longitude_a) <> (latitude_b, longitude_b)
GROUP BY a.hour_start, a.latitude, a.longitude, a.avg_temperature HAVING count(*) >= 3
"""


def neighbour_correlation(
    spark: SparkSession, data_dir: str, km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Compute the temperature correlation for each pair of locations within ``km``."""
    return neighbours.neighbour_correlation(load(spark, data_dir, "gold_stored"), km)


NEIGHBOUR_CORRELATION_SQL = f"""
WITH kept AS (SELECT *, avg_temperature AS degrees FROM {sql.PLAUSIBLE_GOLD})
SELECT latitude_a, longitude_a, latitude_b, longitude_b, count(*) AS hour_count,
       CASE WHEN least(max(a.degrees) - min(a.degrees), max(b.degrees) - min(b.degrees)) >= 1e-6
            THEN corr(a.degrees, b.degrees) END AS correlation,
       avg(a.degrees - b.degrees) AS mean_difference
FROM {_nearby_pairs_sql("kept", "kept", 25)}
JOIN kept a ON {_AT_A} JOIN kept b ON {_AT_B} AND b.hour_start = a.hour_start
WHERE (latitude_a, longitude_a) < (latitude_b, longitude_b)
GROUP BY ALL HAVING count(*) >= 24
"""


def site_nearest_location(
    spark: SparkSession, data_dir: str, km: float = 50.0
) -> DataFrame:
    """Join each site to the latest observation of its nearest silver location within ``km``."""
    sites = load(spark, data_dir, "poll_sites")
    silver = load(spark, data_dir, "silver_stored")
    return neighbours.site_nearest_location(sites, silver, km)


SITE_NEAREST_LOCATION_SQL = f"""
WITH latest AS (
    SELECT * FROM silver_stored
    QUALIFY weather_time = max(weather_time) OVER (PARTITION BY {sql.LOCATION})
)
SELECT site_id, b.latitude, b.longitude, CAST(round(km * 1000) AS BIGINT) AS distance_m,
       b.weather_time, b.temperature_2m
FROM poll_sites a
LEFT JOIN {_nearby_pairs_sql("poll_sites", "latest", 50)} ON {_AT_A}
LEFT JOIN latest b ON {_AT_B}
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY distance_m, b.latitude, b.longitude) = 1
"""


def site_hourly_interpolation(
    spark: SparkSession, data_dir: str, km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Estimate hourly site temperatures by inverse distance weighting of locations within ``km``."""
    sites = load(spark, data_dir, "poll_sites")
    gold = load(spark, data_dir, "gold_stored")
    return neighbours.site_hourly_interpolation(sites, gold, km)


SITE_HOURLY_INTERPOLATION_SQL = f"""
WITH kept AS {sql.PLAUSIBLE_GOLD}
SELECT site_id, hour_start, count(*) AS source_count,
       sum(avg_temperature / pow(greatest(km, 0.1), 2)) / sum(1 / pow(greatest(km, 0.1), 2))
           AS temperature
FROM {_nearby_pairs_sql("poll_sites", "kept", 25)}
JOIN poll_sites a ON {_AT_A} JOIN kept b ON {_AT_B}
GROUP BY ALL
"""


def storm_systems(
    spark: SparkSession, data_dir: str, km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Group high-wind gold rows into storm systems: connected components in space and time."""
    return neighbours.storm_systems(load(spark, data_dir, "gold_stored"), km)


STORM_SYSTEMS_SQL = f"""
WITH RECURSIVE windy AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour_start, {sql.LOCATION}) AS id
    FROM {sql.filter_valid_coordinates("gold_stored")} WHERE isfinite(max_wind_speed) AND max_wind_speed >= 50
), links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM {_nearby_pairs_sql("windy", "windy", 25)} JOIN windy a ON {_AT_A} JOIN windy b ON {_AT_B}
    WHERE abs(epoch(a.hour_start) - epoch(b.hour_start)) <= 3600
), {_connected_components_sql("windy", "links")}
SELECT w.hour_start, w.latitude, w.longitude, origin.hour_start AS origin_hour,
       origin.latitude AS origin_latitude, origin.longitude AS origin_longitude,
       count(*) OVER (PARTITION BY label) AS member_count,
       max(w.max_wind_speed) OVER (PARTITION BY label) AS peak_wind
FROM windy w JOIN labels USING (id) JOIN windy origin ON origin.id = label
"""


def merge_nearby_locations(
    spark: SparkSession, data_dir: str, km: float = 1.0
) -> DataFrame:
    """Map each location in the readings to a canonical location to resolve coordinate drift."""
    return neighbours.merge_nearby_locations(load(spark, data_dir, "readings"), km)


MERGE_NEARBY_LOCATIONS_SQL = f"""
WITH RECURSIVE places AS MATERIALIZED (
    SELECT {sql.LOCATION},
           row_number() OVER (ORDER BY count(DISTINCT weather_time) DESC, {sql.LOCATION}) AS id
    FROM {sql.filter_valid_coordinates("readings")} GROUP BY {sql.LOCATION}
), links AS MATERIALIZED (
    SELECT a.id AS source, b.id AS target
    FROM {_nearby_pairs_sql("places", "places", 1)} JOIN places a ON {_AT_A} JOIN places b ON {_AT_B}
), {_connected_components_sql("places", "links")}
SELECT p.latitude, p.longitude, canonical.latitude AS canonical_latitude,
       canonical.longitude AS canonical_longitude, count(*) OVER (PARTITION BY label) AS group_size
FROM places p JOIN labels USING (id) JOIN places canonical ON canonical.id = label
"""
