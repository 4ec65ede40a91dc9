"""Compare grid-based distance operators and connected components with brute-force results."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    spark_partition_id,
    timestamp_seconds,
)

from obsflow.analytics.neighbours import neighbour_temperature_check
from obsflow.operators import neighbourhoods, spatial
from obsflow.operators.components import label_components
from obsflow.operators.neighbourhoods import summarise_neighbourhoods, weekly_series
from obsflow.operators.spatial import (
    cluster_by_proximity,
    join_nearest,
    join_within_distance,
)
from obsflow.queries.catalog import all_queries, get_equivalent_sql
from obsflow.weather import LOCATION_KEY
from tests.building import NAN, after_noon, make_df, gold, make_gold_row, collect_rows
from tests.comparing import assert_matches_sql, connect

POINT_SCHEMA = {
    "id": "int",
    "latitude": "double",
    "longitude": "double",
    "step": "bigint",
}
OTHER_LOCATION_KEY = ("other_latitude", "other_longitude")
INVALID_COORDINATES = [(NAN, 0.0), (90.01, 0.0), (0.0, -180.01)]


def generate_points(seed: int, km: float, count: int = 45) -> list[dict]:
    """Generate points near the origin, the antimeridian and a pole, followed by invalid points.

    Each cluster spans a few multiples of ``km``.
    """
    rng, degrees = Random(seed), km / 111

    def jitter(centre: float) -> float:
        return centre + rng.uniform(-3, 3) * degrees

    coords = [(jitter(0), jitter(0)) for _ in range(count)]
    coords += [(jitter(-42), (jitter(180) + 180) % 360 - 180) for _ in range(count)]
    coords += [(90 - abs(jitter(0)), rng.uniform(-180, 180)) for _ in range(count)]
    coords += [
        (90.0, 0.0),
        (90.0, 77.0),
        (-42.0, 180.0),
        (-42.0, -180.0),
        *INVALID_COORDINATES,
    ]
    return [
        dict(zip(POINT_SCHEMA, (index, *coord, rng.randrange(4))))
        for index, coord in enumerate(coords)
    ]


def drop_invalid_points(points: list[dict]) -> list[dict]:
    return points[: -len(INVALID_COORDINATES)]


def distance_km(first: dict, second: dict) -> float:
    def to_unit_vector(point: dict) -> tuple:
        lat, lon = (math.radians(point[name]) for name in LOCATION_KEY)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(first), to_unit_vector(second)) / 2)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return set(components.values())


def group_by_label(rows: list[dict], label_column: str) -> set[frozenset]:
    ids_by_label = defaultdict(set)
    for row in rows:
        ids_by_label[str(row[label_column])].add(row["id"])
    return set(map(frozenset, ids_by_label.values()))


def make_other_points_df(spark, points):
    return (
        make_df(spark, POINT_SCHEMA, points)
        .select(*LOCATION_KEY, "id")
        .toDF(*OTHER_LOCATION_KEY, "other_id")
    )


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(neighbourhoods, "CENTRES_PER_TILE", 2)
    monkeypatch.setattr(neighbourhoods, "SERIES_PER_TILE", 2)
    monkeypatch.setattr(neighbourhoods, "_BLOCK_BYTES", 1)


@pytest.mark.parametrize("km", [1, 25, 500])
def test_join_within_distance_returns_each_pair_once(spark, km):
    left = generate_points(1, km)
    right = generate_points(2, km)
    pairs_df = join_within_distance(
        make_df(spark, POINT_SCHEMA, left),
        LOCATION_KEY,
        make_other_points_df(spark, right),
        OTHER_LOCATION_KEY,
        km,
        8,
    )
    assert [
        (row["id"], row["other_id"]) for row in collect_rows(pairs_df, "id", "other_id")
    ] == [
        (a["id"], b["id"])
        for a in drop_invalid_points(left)
        for b in drop_invalid_points(right)
        if distance_km(a, b) <= km
    ]


def test_neighbourhoods_are_complete_when_split_into_tiles(spark, small_tiles):
    centres = generate_points(1, 25)
    candidates = generate_points(2, 25)
    # Each candidate has a single value, its id, in one of four weeks around the epoch.
    epoch_hour = col("step") * 168 - 169
    hourly_df = make_df(spark, POINT_SCHEMA, candidates).withColumns(
        {
            "hour_start": timestamp_seconds(epoch_hour * 3600),
            "value": col("id").cast("double"),
        }
    )

    def sum_neighbour_values(tile):
        for block in tile.blocks():
            centre_idx, hour_idx = np.nonzero(block.is_near @ np.isfinite(tile.values))
            total = (block.is_near @ np.nan_to_num(tile.values))[centre_idx, hour_idx]
            yield {
                "centre": block.numbers[centre_idx],
                "hour": tile.hours[hour_idx],
                "total": total,
            }

    series_df = weekly_series(hourly_df, "value")
    schema = {"hour": "bigint", "total": "double"}
    result_df = summarise_neighbourhoods(
        make_df(spark, POINT_SCHEMA, centres),
        series_df,
        60,
        sum_neighbour_values,
        schema,
    )
    expected = Counter()
    for a, b in product(drop_invalid_points(centres), drop_invalid_points(candidates)):
        if distance_km(a, b) <= 60:
            expected[a["id"], b["step"] * 168 - 169] += b["id"]
    rows = collect_rows(result_df, "id", "hour")
    assert [((row["id"], row["hour"]), row["total"]) for row in rows] == sorted(
        expected.items()
    )


@pytest.mark.parametrize(
    "name",
    [
        "neighbour_temperature_check",
        "neighbour_correlation",
        "site_hourly_interpolation",
    ],
)
def test_results_are_independent_of_tile_size(
    spark, awkward_dataset, small_tiles, name
):
    query = all_queries()[name]
    result_df = query(spark, awkward_dataset)
    assert_matches_sql(result_df, get_equivalent_sql(query), connect(awkward_dataset))


def test_series_replication_is_bounded_in_dense_areas(spark):
    dense_df = spark.range(4000).selectExpr("id", "0 AS _cube", "0 AS week")
    series_df = dense_df.withColumn(
        "entries", expr("array(struct(0L AS hour, 1D AS value))")
    )
    centres_df, replicated_df = neighbourhoods._assign_tiles(dense_df, series_df)
    assert (
        centres_df.select("_centre_part").distinct().count() > 4
        and replicated_df.count() <= 6 * 4000
    )


def test_neighbour_medians_are_exact_in_dense_areas(spark):
    rng = Random(6)
    locations = [
        {"latitude": rng.uniform(0, 0.5), "longitude": rng.uniform(0, 0.5)}
        for _ in range(200)
    ]
    rows = [
        make_gold_row(
            **location,
            hour_start=after_noon(hours=hour),
            avg_temperature=float(rng.randrange(99)),
        )
        for location, hour in product(locations, range(3))
        if rng.random() < 0.8
    ]
    actual = collect_rows(neighbour_temperature_check(gold(spark, *rows)))
    assert len(actual) == len(rows)
    for row in actual:
        same_hour = (
            other for other in rows if other["hour_start"] == row["hour_start"]
        )
        values = [
            other["avg_temperature"]
            for other in same_hour
            if 0 < distance_km(row, other) <= 25
        ]
        assert (row["neighbour_count"], row["neighbour_median"]) == (
            len(values),
            np.median(values),
        )


def test_dense_clusters_just_beyond_radius_are_compared_across_tasks(
    spark, monkeypatch
):
    # Two diagonal lines just over 1 km apart, whose bounding boxes are less than 1 km apart.
    coords = [
        (n / 2e5 + side * 0.0066, side * 0.0066 - n / 2e5)
        for side in (0, 1)
        for n in range(400)
    ]
    points = [
        dict(zip(POINT_SCHEMA, (index, *coord, 0)))
        for index, coord in enumerate(coords)
    ]
    original_join = spatial.tiled_join
    task_counts = []

    def spy_tiled_join(left, right, key, tile_rows, any_match):
        joined_df = original_join(left, right, key, tile_rows).withColumn(
            "task", spark_partition_id()
        )
        task_counts.extend(
            row[1]
            for row in joined_df.groupBy(key).agg(count_distinct("task")).collect()
        )
        return original_join(left, right, key, tile_rows, any_match)

    monkeypatch.setattr(spatial, "TILE_ROWS", 32)
    monkeypatch.setattr(spatial, "tiled_join", spy_tiled_join)
    clustered = collect_rows(
        cluster_by_proximity(make_df(spark, POINT_SCHEMA, points), LOCATION_KEY, 1)
    )
    assert group_by_label(clustered, "group") == {
        frozenset(range(400)),
        frozenset(range(400, 800)),
    }
    assert max(task_counts) > 1


@pytest.mark.parametrize("search_rows", [1, 1000], ids=["widening", "at once"])
def test_join_nearest_matches_brute_force(spark, search_rows):
    left = generate_points(3, 100)
    right = generate_points(4, 25)
    nearest_df = join_nearest(
        make_df(spark, POINT_SCHEMA, left),
        LOCATION_KEY,
        make_other_points_df(spark, right),
        OTHER_LOCATION_KEY,
        50,
        search_rows,
    )
    expected = {}
    for a in drop_invalid_points(left):
        candidates = [
            (round(km * 1000), b["latitude"], b["longitude"])
            for b in drop_invalid_points(right)
            if (km := distance_km(a, b)) <= 50
        ]
        if candidates:
            expected[a["id"]] = min(candidates)
    actual = collect_rows(nearest_df)
    assert len(actual) == len(expected)
    assert {
        row["id"]: (row["distance_m"], *map(row.get, OTHER_LOCATION_KEY))
        for row in actual
    } == expected


@pytest.mark.parametrize("stepped, count", [(False, 30), (True, 70)])
def test_proximity_clusters_match_connected_components(spark, stepped, count):
    points = generate_points(5, 25, count)
    df = make_df(spark, POINT_SCHEMA, points)
    clustered_df = cluster_by_proximity(
        df, LOCATION_KEY, 25, df["step"] if stepped else None
    )
    edges = [
        (a["id"], b["id"])
        for a, b in combinations(drop_invalid_points(points), 2)
        if distance_km(a, b) <= 25 and (abs(a["step"] - b["step"]) <= 1 or not stepped)
    ]
    expected = find_connected_components(
        (point["id"] for point in drop_invalid_points(points)), edges
    )
    assert group_by_label(collect_rows(clustered_df), "group") == expected


def test_label_components_handles_long_chain_star_and_isolated_nodes(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (300, leaf) for leaf in range(301, 340)
    ]
    edges += [(400, 400), (1, 0)]
    nodes_df = make_df(
        spark, {"id": "int", "node": "int"}, ({"id": n, "node": n} for n in range(410))
    )
    edges_df = make_df(
        spark, {"a": "int", "b": "int"}, ({"a": a, "b": b} for a, b in edges)
    )
    labelled = collect_rows(label_components(nodes_df, "node", edges_df))
    assert group_by_label(labelled, "node") == find_connected_components(
        range(410), edges
    )
