"""Spatial reports that compare, match and cluster nearby locations and sites."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    least,
    max_by,
    sqrt,
    struct,
    timestamp_micros,
    when,
)

from obsflow.analytics.selection import is_plausible_temperature
from obsflow.functions.clock import HOUR, micros, period_number
from obsflow.functions.columns import is_finite
from obsflow.operators.neighbourhoods import (
    Tile,
    summarise_neighbourhoods,
    weekly_series,
)
from obsflow.operators.reuse import KEY_HASH, materialize, repartition_by_key_hash
from obsflow.operators.skew import salted_join
from obsflow.operators.spatial import cluster_by_proximity, join_nearest
from obsflow.weather import LOCATION_KEY, STRONG_WIND_KMH

NEIGHBOUR_KM = 25.0

_POINT_A = ("latitude_a", "longitude_a")
_POINT_B = ("latitude_b", "longitude_b")


def _hour_start() -> Column:
    return timestamp_micros(col("hour") * micros(HOUR)).alias("hour_start")


def neighbour_temperature_check(
    gold: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    min_neighbours: int = 3,
    max_difference: float = 8,
) -> DataFrame:
    """Compare each hourly temperature with the median of other locations within ``radius_km``."""

    def compute_medians(tile: Tile) -> Iterator[dict[str, np.ndarray]]:
        """Sort each hour once, then find each centre's median using cumulative neighbour counts."""
        n_series = len(tile.places)
        sort_indices = np.argsort(tile.values.T)
        sorted_values = np.take_along_axis(tile.values.T, sort_indices, 1)
        bucket_size = min(math.isqrt(n_series), 255)
        # Map missing values and the last bucket's padding to a sentinel that is never a neighbour.
        sort_indices = np.where(np.isnan(sorted_values), n_series, sort_indices)
        sort_indices = np.pad(
            sort_indices,
            [(0, 0), (0, -n_series % bucket_size)],
            constant_values=n_series,
        )
        for block in tile.blocks():
            neighbour_mask = np.pad(
                (block.is_near & ~block.is_own).T.copy(), [(0, 1), (0, 0)]
            )
            bucketed_mask = neighbour_mask[
                sort_indices.reshape(len(sort_indices), -1, bucket_size)
            ].view(np.uint8)
            cumulative_counts = bucketed_mask.sum(axis=2, dtype=np.uint8).cumsum(
                axis=1, dtype=int
            )
            is_eligible = np.isfinite(block.own_values.T) & (
                cumulative_counts[:, -1] >= max(min_neighbours, 1)
            )
            hour, centre = np.nonzero(is_eligible)
            cumulative_counts = cumulative_counts[hour, :, centre]
            median = 0
            for rank in (
                (cumulative_counts[:, -1:] - 1) // 2,
                cumulative_counts[:, -1:] // 2,
            ):
                bucket = (cumulative_counts <= rank).sum(axis=1)
                bucket_cumsum = bucketed_mask[hour, bucket, :, centre].cumsum(
                    axis=1, dtype=int
                )
                bucket_cumsum += (
                    np.take_along_axis(cumulative_counts, bucket[:, np.newaxis], 1)
                    - bucket_cumsum[:, -1:]
                )
                median += (
                    sorted_values[
                        hour, bucket * bucket_size + (bucket_cumsum <= rank).sum(axis=1)
                    ]
                    / 2
                )
            yield {
                "centre": block.numbers[centre],
                "hour": tile.hours[hour],
                "avg_temperature": block.own_values[centre, hour],
                "neighbour_count": cumulative_counts[:, -1],
                "neighbour_median": median,
            }

    value_schema = {
        "avg_temperature": "double",
        "neighbour_count": "bigint",
        "neighbour_median": "double",
    }
    series = weekly_series(gold.filter(is_finite("avg_temperature")), "avg_temperature")
    neighbour_stats = summarise_neighbourhoods(
        series.drop("entries"),
        series,
        radius_km,
        compute_medians,
        {"hour": "bigint", **value_schema},
    )
    difference = F.round(F.abs(col("avg_temperature") - col("neighbour_median")), 6)
    is_suspect = (difference > max_difference).alias("suspect")
    return neighbour_stats.select(
        _hour_start(), *LOCATION_KEY, *value_schema, is_suspect
    )


def _weekly_moments(gold: DataFrame, radius_km: float) -> DataFrame:
    """Compute central moments per location pair and week, over the hours present in both series."""

    def compute_pair_moments(
        tile: Tile, centre: int, centre_values: np.ndarray, is_near: np.ndarray
    ) -> dict:
        delta_lat, delta_lon = (tile.places - tile.centres[centre]).T
        (neighbour_indices,) = np.nonzero(
            is_near & ((delta_lat > 0) | ((delta_lat == 0) & (delta_lon > 0)))
        )
        neighbour_indices = neighbour_indices[
            np.isfinite(tile.values[neighbour_indices]) @ np.isfinite(centre_values)
        ]
        neighbour_values = tile.values[neighbour_indices]
        overlap_mask = np.isfinite(centre_values + neighbour_values)
        columns = dict(zip(_POINT_B, tile.places[neighbour_indices].T))
        columns |= {
            "centre": np.full(len(neighbour_indices), centre),
            "hours": overlap_mask.sum(axis=1),
        }
        deviations = {}
        for side, values in (("a", centre_values), ("b", neighbour_values)):
            values = np.where(overlap_mask, values, np.nan)
            mean = np.sum(values, axis=1, where=overlap_mask) / columns["hours"]
            deviations[side] = np.where(overlap_mask, values - mean[:, np.newaxis], 0)
            columns[f"mean_{side}"] = mean
            columns[f"low_{side}"] = np.fmin.reduce(values, axis=1)
            columns[f"high_{side}"] = np.fmax.reduce(values, axis=1)
        for first, second in ("aa", "bb", "ab"):
            columns[first + second] = np.einsum(
                "ij,ij->i", deviations[first], deviations[second]
            )
        return columns

    def compute_tile_moments(tile: Tile) -> Iterator[dict[str, np.ndarray]]:
        for block in tile.blocks():
            for centre_args in zip(block.numbers, block.own_values, block.is_near):
                yield compute_pair_moments(tile, *centre_args)

    stat_columns = [
        f"{name}_{side}" for side in "ab" for name in ("mean", "low", "high")
    ]
    schema = {
        "hours": "bigint",
        **dict.fromkeys([*_POINT_B, *stat_columns, "aa", "bb", "ab"], "double"),
    }
    series = weekly_series(gold, "avg_temperature")
    moments = summarise_neighbourhoods(
        series.drop("entries"), series, radius_km, compute_tile_moments, schema
    )
    return moments.withColumnsRenamed(dict(zip(LOCATION_KEY, _POINT_A)))


def neighbour_correlation(
    gold: DataFrame, radius_km: float = NEIGHBOUR_KM, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly temperatures for location pairs within ``radius_km``."""
    moments = repartition_by_key_hash(
        _weekly_moments(
            gold.filter(is_plausible_temperature("avg_temperature")), radius_km
        ),
        _POINT_A + _POINT_B,
    )
    pair_window = Window.partitionBy(KEY_HASH, *_POINT_A, *_POINT_B)
    hours = col("hours")

    def compute_mean_offset(side: str) -> Column:
        mean = col(f"mean_{side}")
        return mean - F.sum(hours * mean).over(pair_window) / F.sum(hours).over(
            pair_window
        )

    def combine_moments(first: str, second: str) -> Column:
        return F.sum(
            col(first + second) + hours * col(f"off_{first}") * col(f"off_{second}")
        )

    temperature_ranges = (F.max(f"high_{side}") - F.min(f"low_{side}") for side in "ab")
    correlation = combine_moments("a", "b") / sqrt(
        combine_moments("a", "a") * combine_moments("b", "b")
    )
    mean_difference = F.sum(hours * (col("mean_a") - col("mean_b"))) / F.sum(hours)
    return (
        moments.withColumns({f"off_{side}": compute_mean_offset(side) for side in "ab"})
        .groupBy(KEY_HASH, *_POINT_A, *_POINT_B)
        .agg(
            F.sum(hours).alias("hour_count"),
            when(least(*temperature_ranges) >= 1e-6, correlation).alias("correlation"),
            mean_difference.alias("mean_difference"),
        )
        .filter(col("hour_count") >= min_hours)
        .drop(KEY_HASH)
    )


def site_nearest_location(
    sites: DataFrame, observations: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Left join each site to the latest observation of its nearest location within ``radius_km``."""
    latest = observations.groupBy(*LOCATION_KEY).agg(
        F.max("weather_time").alias("weather_time"),
        max_by("temperature_2m", "weather_time").alias("temperature_2m"),
    )
    site_coordinates = sites.select("site_id", *LOCATION_KEY).toDF("site_id", *_POINT_A)
    nearest = join_nearest(
        site_coordinates.select(*_POINT_A).distinct(),
        _POINT_A,
        materialize(latest, "latest"),
        LOCATION_KEY,
        radius_km,
    )
    return site_coordinates.join(nearest, list(_POINT_A), "left").select(
        "site_id", *LOCATION_KEY, "distance_m", "weather_time", "temperature_2m"
    )


def site_hourly_interpolation(
    sites: DataFrame,
    gold: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    min_distance_km: float = 0.1,
) -> DataFrame:
    """Interpolate hourly temperature at each site using inverse squared distance weighting."""

    def compute_weighted_means(tile: Tile) -> Iterator[dict[str, np.ndarray]]:
        valid_mask = np.isfinite(tile.values).astype(float)
        values = np.nan_to_num(tile.values)
        for block in tile.blocks():
            weights = (
                block.is_near * np.maximum(block.distance_km, min_distance_km) ** -2
            )
            source_counts = block.is_near @ valid_mask
            indices = centre, hour = np.nonzero(source_counts)
            yield {
                "centre": block.numbers[centre],
                "hour": tile.hours[hour],
                "source_count": source_counts[indices].astype(int),
                "temperature": (weights @ values)[indices]
                / (weights @ valid_mask)[indices],
            }

    value_schema = {"source_count": "bigint", "temperature": "double"}
    series = weekly_series(
        gold.filter(is_plausible_temperature("avg_temperature")), "avg_temperature"
    )
    estimates = summarise_neighbourhoods(
        sites.select("site_id", *LOCATION_KEY),
        series,
        radius_km,
        compute_weighted_means,
        {"hour": "bigint", **value_schema},
    )
    return estimates.select("site_id", _hour_start(), *value_schema)


def storm_systems(
    gold: DataFrame, radius_km: float = NEIGHBOUR_KM, threshold: float = STRONG_WIND_KMH
) -> DataFrame:
    """Label each high-wind location-hour with its storm's origin, size and peak wind speed.

    Storms are connected components of high-wind rows, linked within ``radius_km`` and one hour.
    """
    member_key = ["hour_start", *LOCATION_KEY]
    high_wind_rows = gold.filter(
        is_finite("max_wind_speed") & (col("max_wind_speed") >= threshold)
    )
    clustered = cluster_by_proximity(
        high_wind_rows.select(*member_key, "max_wind_speed"),
        LOCATION_KEY,
        radius_km,
        period_number("hour_start", HOUR),
    )
    members = materialize(clustered, "storm-members")
    storms = members.groupBy("group").agg(
        F.min(struct(*member_key)).alias("origin"),
        count("*").alias("n_rows"),
        F.max("max_wind_speed").alias("peak_wind"),
    )
    return salted_join(members, materialize(storms, "storms"), "group").select(
        *member_key,
        col("origin.hour_start").alias("origin_hour"),
        *(col(f"origin.{name}").alias(f"origin_{name}") for name in LOCATION_KEY),
        col("n_rows").alias("member_count"),
        "peak_wind",
    )


def merge_nearby_locations(readings: DataFrame, radius_km: float = 1) -> DataFrame:
    """Map each location to its cluster's canonical location, the one with the most observations.

    Clusters are connected components of locations linked within ``radius_km``.
    """
    locations = readings.groupBy(*LOCATION_KEY).agg(
        count_distinct("weather_time").alias("times")
    )
    clustered = cluster_by_proximity(
        materialize(locations, "locations"), LOCATION_KEY, radius_km
    )
    members = materialize(clustered, "location-groups")
    clusters = members.groupBy("group").agg(
        F.min(struct(-col("times"), *LOCATION_KEY)).alias("canonical"),
        count("*").alias("n_rows"),
    )
    return salted_join(
        members, materialize(clusters, "canonical-locations"), "group"
    ).select(
        *LOCATION_KEY,
        *(col(f"canonical.{name}").alias(f"canonical_{name}") for name in LOCATION_KEY),
        col("n_rows").alias("group_size"),
    )
