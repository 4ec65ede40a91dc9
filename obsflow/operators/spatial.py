"""Distance joins and proximity clustering, implemented as equi-joins on a spatial grid.

The grid uses 3D Cartesian cubes instead of degrees, so the antimeridian and the poles need no
special handling. NaN or out-of-range coordinates never match.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    exists,
    explode,
    expr,
    floor,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from obsflow.functions.geo import (
    EARTH_RADIUS_KM,
    Point,
    cartesian_km,
    chord_km,
    distance_km,
    is_on_earth,
)
from obsflow.operators.components import label_components
from obsflow.operators.reuse import PersistFn, holding, materialize
from obsflow.operators.skew import get_shuffle_partitions, tiled_join

CUBE = "_cube"
TILE_ROWS = 512

# Approximate number of candidates within the initial radius of a nearest-neighbour search.
SEARCH_ROWS = 256

_AXES = ("x", "y", "z")
# A cube's three indices are packed into one bigint, 21 bits each.
_STRIDES = (2**42, 2**21, 1)
_SMALLEST_EDGE_KM = EARTH_RADIUS_KM / (2**20 - 2)
# Safety margin that keeps every grid bound valid despite floating-point error.
_SLACK = 1 + 1e-6


def _cube(point: Point, edge_km: float, offset: float = 0.0) -> Column:
    if edge_km < _SMALLEST_EDGE_KM:
        raise ValueError("Distances below about ten metres are too fine for the grid")
    indices = (floor(axis / edge_km + offset) for axis in cartesian_km(point))
    return sum(index * stride for index, stride in zip(indices, _STRIDES))


def _explode_to_nearby_cubes(df: DataFrame, point: Point, edge_km: float) -> DataFrame:
    """Explode each row to the eight cubes that cover all points within half an edge of it."""
    cube_offsets = [
        sum(corner) for corner in product(*((0, stride) for stride in _STRIDES))
    ]
    return (
        df.withColumn("_corner", _cube(point, edge_km, offset=-0.5))
        .withColumn(
            CUBE, explode(array(*(col("_corner") + offset for offset in cube_offsets)))
        )
        .drop("_corner")
    )


def _cube_edge_km(radius_km: float) -> float:
    return 2 * chord_km(radius_km) * _SLACK


def with_cube(df: DataFrame, point: Point, radius_km: float) -> DataFrame:
    """Add the ``CUBE`` containing each point, on a grid sized for ``radius_km`` searches."""
    return df.filter(is_on_earth(point)).withColumn(
        CUBE, _cube(point, _cube_edge_km(radius_km))
    )


def explode_to_search_cubes(df: DataFrame, point: Point, radius_km: float) -> DataFrame:
    """Explode each row to every ``CUBE`` that may contain a point within ``radius_km``."""
    return _explode_to_nearby_cubes(
        df.filter(is_on_earth(point)), point, _cube_edge_km(radius_km)
    )


def join_within_distance(
    left: DataFrame,
    left_point: Point,
    right: DataFrame,
    right_point: Point,
    radius_km: float,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Join each left row to all right rows within ``radius_km`` and add ``distance_km``.

    The inputs must not share column names. Pass distinct locations and join their data afterwards.
    """
    probes = explode_to_search_cubes(left, left_point, radius_km)
    targets = with_cube(right, right_point, radius_km)
    return (
        tiled_join(probes, targets, [CUBE], tile_rows)
        .withColumn("distance_km", distance_km(left_point, right_point))
        .filter(col("distance_km") <= radius_km)
        .drop(CUBE)
    )


def _search_radii(
    right: DataFrame, point: Point, max_radius_km: float, search_rows: int
) -> list[float]:
    """Return radii growing 4x up to ``max_radius_km``, with the first sized for the densest area."""
    cube_counts = (
        right.filter(is_on_earth(point))
        .groupBy(_cube(point, 2 * chord_km(max_radius_km)))
        .count()
    )
    candidate_count = cube_counts.select(F.max("count")).first()[0] or 0
    radii = [max_radius_km]
    while candidate_count > search_rows and radii[0] / 4 > _SMALLEST_EDGE_KM:
        radii.insert(0, radii[0] / 4)
        candidate_count /= 16
    return radii


def join_nearest(
    left: DataFrame,
    left_point: Point,
    right: DataFrame,
    right_point: Point,
    max_radius_km: float,
    search_rows: int = SEARCH_ROWS,
) -> DataFrame:
    """Inner-join each left row to its nearest right row within ``max_radius_km``.

    Adds ``distance_m``, rounded to the metre. Ties are broken by the right columns in ascending
    order. If right rows are dense, the search starts with a small radius and expands it only for
    unmatched left rows.
    """
    distance_m = F.round(col("distance_km") * 1000).cast("bigint").alias("distance_m")

    def find_nearest(probes: DataFrame, radius_km: float) -> DataFrame:
        pairs = join_within_distance(probes, left_point, right, right_point, radius_km)
        nearest = F.min(struct(distance_m, *right.columns)).alias("_best")
        return (
            pairs.groupBy(*left.columns).agg(nearest).select(*left.columns, "_best.*")
        )

    matched_dfs, unmatched_df = [], left
    for radius_km in _search_radii(right, right_point, max_radius_km, search_rows)[:-1]:
        # A row just outside the radius could round to the same distance as one on the boundary.
        confirmed_df = find_nearest(unmatched_df, radius_km).filter(
            col("distance_m") < radius_km * 1000 - 1
        )
        matched_dfs.append(materialize(confirmed_df, "nearest"))
        unmatched_df = unmatched_df.join(matched_dfs[-1], left.columns, "left_anti")
    return reduce(
        lambda first, second: first.union(second),
        matched_dfs,
        find_nearest(unmatched_df, max_radius_km),
    )


def _point_of(anchor: Column) -> Point:
    return anchor["latitude"], anchor["longitude"]


def _summarise_grid_cells(points: DataFrame) -> DataFrame:
    """Compute the bounding box, anchors (points touching the box) and graph node per cell and step.

    Consecutive steps of a cell are always connected, so they share one node.
    """
    anchors = [
        agg_fn(struct("latitude", "longitude"), f"at.{axis}")
        for axis, agg_fn in product(_AXES, (min_by, max_by))
    ]
    cells = points.groupBy("cell", "step").agg(
        struct(*(F.min(f"at.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(f"at.{axis}").alias(axis) for axis in _AXES)).alias("high"),
        array_distinct(array(*anchors)).alias("anchors"),
    )
    streak_id = col("step") - row_number().over(
        Window.partitionBy("cell").orderBy("step")
    )
    return cells.withColumn("node", struct("cell", streak_id.alias("spell")))


def _boxes_within(
    first: tuple[str, str], second: tuple[str, str], radius_km: float
) -> Column:
    """Check whether two bounding boxes, given as (low, high) column names, are within ``radius_km``."""
    gaps = (
        expr(
            f"greatest({first[0]}.{axis} - {second[1]}.{axis}, {second[0]}.{axis} - {first[1]}.{axis}, 0)"
        )
        for axis in _AXES
    )
    return sum(F.pow(gap, 2) for gap in gaps) <= (chord_km(radius_km) * _SLACK) ** 2


def _find_candidate_cell_pairs(
    cells: DataFrame, radius_km: float, cell_edge_km: float
) -> DataFrame:
    """Return cell pairs ``a``, ``b`` that may be linked, marked ``certain`` if anchors are in range."""
    # Along each axis, points in two linked cells are at most two cell edges plus one link apart.
    edge_km = 2 * (chord_km(radius_km) + 2 * cell_edge_km) * _SLACK
    a_point, b_point = (_point_of(col(f"{side}.anchors")[0]) for side in "ab")
    # The cell data is small but CPU-intensive, so a scan alone would create too few tasks.
    repartitioned_df = cells.repartition(get_shuffle_partitions(cells), "cell", "step")
    probes = _explode_to_nearby_cubes(
        repartitioned_df.select(struct("*").alias("a")), a_point, edge_km
    ).withColumn("_step", explode(array("a.step", col("a.step") + 1)))
    targets = cells.select(struct("*").alias("b")).withColumns(
        {CUBE: _cube(b_point, edge_km), "_step": col("b.step")}
    )
    anchors_in_range = exists(
        "a.anchors",
        lambda a: exists(
            "b.anchors", lambda b: distance_km(_point_of(a), _point_of(b)) <= radius_km
        ),
    )
    return (
        probes.join(targets, [CUBE, "_step"])
        .filter("a.cell < b.cell OR (a.cell > b.cell AND a.step < b.step)")
        .filter(_boxes_within(("a.low", "a.high"), ("b.low", "b.high"), radius_km))
        .withColumn("certain", anchors_in_range)
        .select(
            *(col(side).dropFields("anchors").alias(side) for side in "ab"), "certain"
        )
    )


def _confirm_links(
    unconfirmed_pairs: DataFrame,
    points: DataFrame,
    radius_km: float,
    persist: PersistFn,
) -> DataFrame:
    """Return graph edges for the cell pairs that have two points within ``radius_km``.

    Only points near the other cell's bounding box are compared, each stopping at its first match.
    Comparisons are tiled, so two dense cells just out of range are spread across many tasks.
    """

    def get_candidate_points(side: str, other_side: str) -> DataFrame:
        in_cell = expr(f"cell = {side}.cell AND step = {side}.step")
        return persist(
            unconfirmed_pairs.join(points, in_cell)
            .filter(
                _boxes_within(
                    ("at", "at"), (f"{other_side}.low", f"{other_side}.high"), radius_km
                )
            )
            .select(
                array("a.cell", "a.step", "b.cell", "b.step").alias("pair"),
                struct("latitude", "longitude").alias(f"{side}_point"),
                col("a.node").alias(f"{side}_from"),
                col("b.node").alias(f"{side}_to"),
            )
            .distinct()
        )

    in_range = (
        distance_km(_point_of(col("a_point")), _point_of(col("b_point"))) <= radius_km
    )
    linked_df = tiled_join(
        get_candidate_points("a", "b"),
        get_candidate_points("b", "a"),
        ["pair"],
        TILE_ROWS,
        in_range,
    )
    return linked_df.select(col("a_from").alias("a"), col("a_to").alias("b"))


def cluster_by_proximity(
    df: DataFrame, point: Point, radius_km: float, step: Column | None = None
) -> DataFrame:
    """Add a ``group`` column that identifies each row's connected component.

    Two rows are linked if they are within ``radius_km`` and their integer ``step``, if
    given, differs by at most one. Rows with invalid coordinates are dropped.

    Grid cells are small enough that all their points are linked, so the graph is built on cells.
    This bounds the number of edges per node regardless of point density.
    """
    cell_edge_km = chord_km(radius_km) / math.sqrt(3) / _SLACK
    indexed_df = df.filter(is_on_earth(point)).withColumns(
        {"_cell": _cube(point, cell_edge_km), "_step": lit(0) if step is None else step}
    )
    points = indexed_df.select(
        col("_cell").alias("cell"),
        col("_step").alias("step"),
        *point,
        struct(*(axis.alias(name) for axis, name in zip(cartesian_km(point), _AXES))),
    ).toDF("cell", "step", "latitude", "longitude", "at")

    cells = materialize(_summarise_grid_cells(points), "cells")
    nodes = cells.selectExpr("cell AS _cell", "step AS _step", "node AS group")
    with holding(df.sparkSession, "cell-pairs") as persist:
        pairs = persist(_find_candidate_cell_pairs(cells, radius_km, cell_edge_km))
        edges = pairs.filter("certain").selectExpr("a.node AS a", "b.node AS b")
        if not (unconfirmed_pairs := pairs.filter("NOT certain")).isEmpty():
            edges = edges.union(
                _confirm_links(unconfirmed_pairs, points, radius_km, persist)
            )
        components = label_components(nodes, "group", edges)
    return indexed_df.join(components, ["_cell", "_step"]).select(*df.columns, "group")
