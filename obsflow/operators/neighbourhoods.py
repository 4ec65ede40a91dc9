"""Spatial neighbourhood aggregations over hourly time series.

In a dense area, a plain join would produce a row per location pair and hour. Instead, Spark
cogroups a tile of centres with a week of nearby series, loaded as one array shared by all of the
tile's centres, so no pairs are shuffled. Dense areas are partitioned across tasks by hour, down
to a single hour, since an exact median needs all of that hour's values. They are also
partitioned by centre, but only into O(log n) partitions because that replicates the series.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from obsflow.functions.clock import HOUR, period_number
from obsflow.functions.columns import floor_div
from obsflow.functions.geo import EARTH_RADIUS_KM
from obsflow.operators.reuse import materialize
from obsflow.operators.skew import get_shuffle_partitions
from obsflow.operators.spatial import CUBE, with_cube, explode_to_search_cubes
from obsflow.schemas import Schema, to_ddl
from obsflow.weather import LOCATION_KEY

CENTRES_PER_TILE = 64

# A week of data for this many series uses under 100 MB per task.
SERIES_PER_TILE = 20_000

_BLOCK_BYTES = 2**26
_WEEK_HOURS = 168
_TILE = (CUBE, "week", "_centre_part", "_hour_part")


class CentreBatch(NamedTuple):
    """A batch of a tile's centres. Pairwise matrices have a row per centre and a column per series.

    Attributes:
        numbers: Indices of these centres within the tile.
        distance_km: Distance from each centre to each series.
        is_near: Mask of the series within the search radius, including the centre's own.
        is_own: Mask of the series whose coordinates exactly match the centre's.
        own_values: Each centre's own series; all NaN if it has none.
    """

    numbers: np.ndarray
    distance_km: np.ndarray
    is_near: np.ndarray
    is_own: np.ndarray
    own_values: np.ndarray


class Tile(NamedTuple):
    """A group of centres and up to a week of every series that may be within ``km`` of them.

    Attributes:
        centres: Latitude and longitude of each centre.
        places: Latitude and longitude of each series.
        hours: The hours covered, as hours since the epoch.
        values: Matrix with a row per series and a column per hour; NaN for missing values.
    """

    centres: np.ndarray
    places: np.ndarray
    hours: np.ndarray
    values: np.ndarray
    km: float

    def blocks(self) -> Iterator[CentreBatch]:
        """Yield batches of centres, sized to fit in memory at one byte per centre and value."""
        batch_size = max(
            1, _BLOCK_BYTES // (len(self.places) * max(len(self.hours), 64))
        )
        for start in range(0, len(self.centres), batch_size):
            centres = self.centres[start : start + batch_size, np.newaxis]
            distance = _distance_km(centres, self.places)
            is_own = (centres == self.places).all(2)
            own_values = np.where(
                is_own.any(axis=1, keepdims=True), self.values[is_own.argmax(1)], np.nan
            )
            yield CentreBatch(
                start + np.arange(len(own_values)),
                distance,
                distance <= self.km,
                is_own,
                own_values,
            )


SummaryFn = Callable[[Tile], Iterable[Mapping[str, np.ndarray]]]
"""Aggregates a tile into columnar batches whose ``centre`` column holds each row's centre index.

Define it as a nested function so that executors do not need the package installed.
"""


def weekly_series(hourly: DataFrame, value: str) -> DataFrame:
    """Collect rows keyed by location and ``hour_start`` into one row per location and ``week``."""
    hour = period_number("hour_start", HOUR)
    entry = struct(hour.alias("hour"), col(value).alias("value"))
    by_week = hourly.groupBy(*LOCATION_KEY, floor_div(hour, _WEEK_HOURS).alias("week"))
    return materialize(
        by_week.agg(collect_list(entry).alias("entries")), "weekly-series"
    )


def _extract_coordinates(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in LOCATION_KEY])


def _extract_hours_and_values(series: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    entries = series["entries"].combine_chunks()
    hour, value = (field.to_numpy() for field in entries.flatten().flatten())
    hours, hour_indices = np.unique(hour, return_inverse=True)
    values = np.full((len(series), len(hours)), np.nan)
    values[entries.value_parent_indices().to_numpy(), hour_indices] = value
    return hours, values


def _distance_km(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    hav_lat, hav_lon = np.moveaxis(np.sin(np.radians(second - first) / 2) ** 2, -1, 0)
    cos_lat_product = np.cos(np.radians(first[..., 0])) * np.cos(
        np.radians(second[..., 0])
    )
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.sqrt(np.minimum(hav_lat + cos_lat_product * hav_lon, 1)))
    )


def _summarise_tile(
    summary: SummaryFn, km: float, centres: pa.Table, series: pa.Table
) -> pa.Table:
    hours, values = _extract_hours_and_values(series)
    if not centres or not values.size:
        return pa.table({})
    tile = Tile(
        _extract_coordinates(centres), _extract_coordinates(series), hours, values, km
    )
    result = pa.concat_tables(map(pa.table, summary(tile))).combine_chunks()
    for name in centres.drop_columns(_TILE).column_names:
        result = result.append_column(name, centres[name].take(result["centre"]))
    return result.drop_columns("centre")


def _assign_tiles(centres: DataFrame, series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add the ``_TILE`` key columns to centres and series already assigned to cubes.

    A centre is paired with each hour of its cube's series in exactly one tile.
    """
    join_key = [CUBE, "week"] if "week" in centres.columns else [CUBE]
    centre_parts = col("_centre_parts")
    hour_parts = col("_hour_parts")
    hour_parts_expr = least(ceil(F.count("*") / SERIES_PER_TILE), lit(_WEEK_HOURS))
    partition_counts = (
        centres.groupBy(join_key)
        .agg(ceil(log2(F.count("*") / CENTRES_PER_TILE + 1)).alias("_centre_parts"))
        .join(
            series.groupBy(CUBE, "week").agg(hour_parts_expr.alias("_hour_parts")),
            join_key,
        )
    )

    def explode_range(count: Column) -> Column:
        return explode(sequence(lit(0), count - 1))

    def is_in_hour_partition(entry: Column) -> Column:
        return pmod(entry["hour"], hour_parts) == col("_hour_part")

    entries = when(hour_parts > 1, F.filter("entries", is_in_hour_partition)).otherwise(
        col("entries")
    )
    tiled_centres = (
        centres.join(partition_counts, join_key)
        .withColumn("_centre_part", pmod(xxhash64(*centres.columns), centre_parts))
        .withColumn("_hour_part", explode_range(hour_parts))
    )
    tiled_series = (
        series.join(partition_counts, [CUBE, "week"])
        .withColumn("_hour_part", explode_range(hour_parts))
        .withColumn("entries", entries)
        .withColumn("_centre_part", explode_range(centre_parts))
    )
    return tiled_centres.drop(centre_parts, hour_parts), tiled_series.drop(
        centre_parts, hour_parts
    )


def summarise_neighbourhoods(
    centres: DataFrame, series: DataFrame, km: float, summary: SummaryFn, schema: Schema
) -> DataFrame:
    """Apply ``summary`` to the series within ``km`` of each centre, keeping the centre's columns.

    ``series`` comes from :func:`weekly_series`, and ``schema`` is the output schema of
    ``summary``, which receives each hour once, with all of its values. If ``centres`` has a
    ``week`` column, each centre is restricted to the hours of that week.
    """
    tiled = _assign_tiles(
        with_cube(centres, LOCATION_KEY, km),
        explode_to_search_cubes(series, LOCATION_KEY, km),
    )
    # Tiles are small but compute-heavy, so Spark must not coalesce partitions by size.
    grouped_centres, grouped_series = (
        df.repartition(get_shuffle_partitions(df), *_TILE)
        .toDF(*df.columns)
        .groupBy(*_TILE)
        for df in tiled
    )
    # Pickle this module by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return grouped_centres.cogroup(grouped_series).applyInArrow(
        partial(_summarise_tile, summary, km),
        to_ddl({**dict(centres.drop("week").dtypes), **schema}),
    )
