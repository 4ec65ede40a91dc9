"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

An extra coordinate maps all candidates onto a sphere, reducing maximum inner product search to
nearest neighbour search (Bachrach et al., RecSys 2014). Queries and candidates are assigned to
their nearest pivot. Per-cell statistics bound the distance to a query cell's neighbours, and each
candidate is replicated only to the groups of query cells for which it may be within that bound.
Each group is processed in tiles of bounded size, so skewed cells are split across tasks.

Pruning is effective on clustered vectors but does not help on uniformly distributed
high-dimensional ones. It only affects which pairs are compared: scores are exact integers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from obsflow.functions.columns import is_finite
from obsflow.llm.batches import slice_batches
from obsflow.llm.frames import materialize
from obsflow.operators.skew import get_shuffle_partitions

# Tolerance well above the rounding error of distances on the unit sphere.
_SLACK = 1e-6

# Smallest tile (queries, candidates) that justifies a task, and maximum vector components per side.
_LEAST_TILE = (1024, 8192)
_SIDE_COMPONENTS = 2**22

_SAMPLE_PER_PIVOT = 8
_SCORES_AT_ONCE = 2**22
_EXCLUDED = np.iinfo(np.int64).min
_TILE = ("group", "query_block", "data_block")
_PLACES = "query_cell long, query_distance double, data_cell long, data_distance double"


def quantize(embedding: str, scale: int = 256) -> Column:
    """Multiply each component by ``scale`` and floor it; return null if any is null or non-finite."""
    is_valid = forall(embedding, lambda x: is_finite(x.cast("double")).eqNullSafe(True))
    return when(
        is_valid, F.transform(embedding, lambda x: floor(scale * x.cast("double")))
    )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(sq_distances.clip(0))


@dataclass(frozen=True)
class _SphericalTransform:
    """Maps vectors to points so that ranking by distance matches ranking by inner product."""

    width: int
    radius: float

    def points(self, vectors: pa.Array | pa.ChunkedArray, role: str) -> np.ndarray:
        matrix = _to_padded_matrix(vectors, self.width).astype(float)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if role == "query":
            return np.hstack([matrix / norms.clip(1), np.zeros_like(norms)])
        extra_coord = np.sqrt((1 - (norms / self.radius) ** 2).clip(0))
        return np.hstack([matrix / self.radius, extra_coord])


def _choose_pivots(
    rows: DataFrame, transform: _SphericalTransform, role: str, n_pivots: int
) -> np.ndarray:
    """Select pivots from a bounded sample by farthest-first traversal, to cover every cluster."""
    shuffled = (
        rows.filter(f"is_{role}").orderBy(xxhash64("vec_id", "vector")).select("vector")
    )
    sample = transform.points(
        shuffled.limit(n_pivots * _SAMPLE_PER_PIVOT).toArrow()["vector"], role
    )
    pivots = []
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < n_pivots and min_distances.max() > 0:
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _assign_cells(
    rows: DataFrame, transform: _SphericalTransform, pivots: dict[str, np.ndarray]
) -> DataFrame:
    """Add a unique row id and, for each role, the row's Voronoi cell and distance to its pivot."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for role, role_pivots in pivots.items():
                distances = _distances(
                    transform.points(batch["vector"], role), role_pivots
                )
                batch = batch.append_column(
                    f"{role}_cell", pa.array(distances.argmin(axis=1))
                )
                batch = batch.append_column(
                    f"{role}_distance", pa.array(distances.min(axis=1))
                )
            yield batch

    assigned = rows.mapInArrow(assign_batches, f"{rows.schema.toDDL()}, {_PLACES}")
    return materialize(
        assigned.withColumn("number", monotonically_increasing_id()), "voronoi-cells"
    )


def _summarise_cells(
    cells: DataFrame, n_cells: int, n_nearest: int
) -> tuple[np.ndarray, ...]:
    """Return each cell's size, radius and ``n_nearest`` smallest distances to its pivot."""
    sizes = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, size, radius in (
        cells.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    nearest = np.full((n_cells, n_nearest), np.inf)
    rank_col = (
        row_number().over(Window.partitionBy("cell").orderBy("distance")).alias("rank")
    )
    ranked = cells.select("cell", rank_col, "distance").filter(col("rank") <= n_nearest)
    for cell, rank, distance in ranked.collect() if n_nearest else []:
        nearest[cell, rank - 1] = distance
    return sizes, radii, nearest


def choose_tile_size(
    n_queries: int, n_data: int, width: int, tasks: int
) -> tuple[int, int]:
    """Return the number of queries and candidates that a task compares at a time.

    Each row is replicated once per block of the other side, so a fixed tile size would make the
    shuffle quadratic in the input size. Instead, tiles grow until there is one per task, provided
    each side fits in memory. For a given area, a square tile requires the fewest rows.
    """
    side = math.isqrt(n_queries * n_data // tasks)
    max_side = _SIDE_COMPONENTS // (width + 1) + 1
    query_size, data_size = (
        min(max(side, min_side), max_side) for min_side in _LEAST_TILE
    )
    return query_size, data_size


def _group_cells(
    pivots: np.ndarray, sizes: np.ndarray, group_size: int
) -> Iterator[np.ndarray]:
    """Yield groups of neighbouring query cells with at most ``group_size`` queries in total.

    A cell that exceeds the limit forms its own group.
    """
    remaining = np.flatnonzero(sizes)
    while remaining.size:
        remaining = remaining[
            np.argsort(
                _distances(pivots[remaining[-1:]], pivots[remaining])[0], kind="stable"
            )
        ]
        n_cells = max(
            1, np.searchsorted(np.cumsum(sizes[remaining]), group_size, "right")
        )
        yield remaining[:n_cells]
        remaining = remaining[n_cells:]


def _plan_tiles(
    sides: dict[str, DataFrame],
    pivots: dict[str, np.ndarray],
    k: int,
    tile: tuple[int, int],
) -> dict[str, list[tuple]]:
    """Build each side's routing table: cell, minimum pivot distance, group and block counts."""
    n_queries, query_radii, _ = _summarise_cells(
        sides["query"], len(pivots["query"]), 0
    )
    # Use k + 1 because the nearest candidates may include the query's own row.
    n_data, data_radii, nearest = _summarise_cells(
        sides["data"], len(pivots["data"]), k + 1
    )
    pivot_distances = _distances(pivots["query"], pivots["data"])
    kth_bounds = np.array(
        [
            np.partition(row[:, None] + nearest, k, axis=None)[k]
            for row in pivot_distances
        ]
    )
    min_distances = pivot_distances - (kth_bounds + 2 * query_radii + _SLACK)[:, None]

    routes = {"query": [], "data": []}
    for group, query_cells in enumerate(
        _group_cells(pivots["query"], n_queries, tile[0])
    ):
        thresholds = min_distances[query_cells].min(axis=0)
        data_cells = np.flatnonzero(thresholds <= data_radii).tolist()
        counts = n_queries[query_cells].sum(), n_data[data_cells].sum()
        n_blocks = [
            math.ceil(count / block_size) for count, block_size in zip(counts, tile)
        ]
        routes["query"] += [
            (cell, 0.0, group, *n_blocks) for cell in query_cells.tolist()
        ]
        routes["data"] += [
            (cell, float(thresholds[cell]), group, *n_blocks) for cell in data_cells
        ]
    return routes


def _to_tiles(side: DataFrame, routes: list[tuple], own: str, other: str) -> DataFrame:
    """Hash each routed row to one ``own`` block and replicate it across all ``other`` blocks."""
    schema = "cell long, least double, group long, query_blocks long, data_blocks long"
    routing_table = broadcast(side.sparkSession.createDataFrame(routes, schema))
    return (
        side.join(routing_table, "cell")
        .filter("distance >= least")
        .withColumn(f"{own}_block", pmod(xxhash64("number"), f"{own}_blocks"))
        .withColumn(
            f"{other}_block", explode(sequence(lit(0), col(f"{other}_blocks") - 1))
        )
        .select(*_TILE, "number", "vec_id", "vector")
    )


def _top_k_in_tile(
    queries: pa.Table, data: pa.Table, width: int, largest: float, k: int
) -> pa.Table:
    # Doubles are much faster than integers, and exact while every sum stays below 2**53.
    dtype = float if largest < 2**52 else np.int64
    # Sort so that argmax breaks ties by the smallest id.
    data = data.sort_by("vec_id")
    candidates = _to_padded_matrix(data["vector"], width).T.astype(dtype)
    vec_ids = data["vec_id"].to_numpy()
    row_ids = data["number"].to_numpy()
    results = [np.empty((4, 0), np.int64)]
    for batch in queries.to_batches(_SCORES_AT_ONCE // (len(data) + 1) + 1):
        scores = (
            _to_padded_matrix(batch["vector"], width).astype(dtype) @ candidates
        ).astype(np.int64)
        scores[batch["number"].to_numpy()[:, None] == row_ids] = _EXCLUDED
        for _ in range(min(k, len(data))):
            best_idx = np.arange(len(batch)), scores.argmax(axis=1)
            hits = np.stack(
                [
                    batch["number"],
                    batch["vec_id"],
                    vec_ids[best_idx[1]],
                    scores[best_idx],
                ]
            )
            results.append(hits[:, scores[best_idx] != _EXCLUDED])
            scores[best_idx] = _EXCLUDED
    return pa.table(
        dict(zip(("number", "query_id", "vec_id", "score"), np.hstack(results)))
    )


def _replicate_to_tiles(
    rows: DataFrame,
    transform: _SphericalTransform,
    n_pivots: dict[str, int],
    k: int,
    tile: tuple[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and candidates, each replicated to the tiles that require it."""
    pivots = {
        role: _choose_pivots(rows, transform, role, count)
        for role, count in n_pivots.items()
    }
    assigned = _assign_cells(rows, transform, pivots)
    sides = {
        role: assigned.filter(f"is_{role}").selectExpr(
            "number",
            "vec_id",
            "vector",
            f"{role}_cell AS cell",
            f"{role}_distance AS distance",
        )
        for role in pivots
    }
    routes = _plan_tiles(sides, pivots, k, tile)
    return (
        _to_tiles(sides["query"], routes["query"], "query", "data"),
        _to_tiles(sides["data"], routes["data"], "data", "query"),
    )


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    is_candidate: Column | None = None,
    max_pivots: int = 512,
    tile: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the top ``k`` candidates by inner product for each query.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and an integer array ``vector``; see :func:`quantize`. Every row is
    a candidate unless filtered out by ``is_candidate``, and self-matches are excluded. Ties are
    broken by the smaller id. Each side has at most ``max_pivots`` pivots, which bounds the data
    collected or broadcast. ``tile`` is the approximate number of queries and candidates that a
    task compares at a time, and defaults to the result of :func:`choose_tile_size`.

    Rows are skipped if their id, vector or any component is null, or if their squared norm does
    not fit in 63 bits. Short and empty vectors are zero-padded. Duplicate rows are separate queries
    and candidates, and can match each other. A query with fewer than ``k`` candidates returns all
    of them. Empty input produces empty output.
    """
    if min(k, max_pivots, *(tile or ())) < 1:
        raise ValueError("k, max_pivots and the tile's sides must be positive")
    sq_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    rows = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        col("vector").cast("array<long>").alias("vector"),
        is_query.alias("is_query"),
        (lit(True) if is_candidate is None else is_candidate).alias("is_data"),
    ).filter(col("vec_id").isNotNull() & (sq_norm < 2.0**63))
    width, max_sq_norm, n_queries, n_data = rows.agg(
        F.max(F.size("vector")),
        F.max(sq_norm),
        count_if("is_query"),
        count_if("is_data"),
    ).first()
    if not (n_queries and n_data):
        return rows.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    def search_tile(queries: pa.Table, data: pa.Table) -> pa.Table:
        return _top_k_in_tile(queries, data, width, max_sq_norm, k)

    tile = tile or choose_tile_size(
        n_queries, n_data, width, get_shuffle_partitions(rows)
    )
    transform = _SphericalTransform(width, math.sqrt(max_sq_norm) or 1.0)
    counts = {"query": n_queries, "data": n_data}
    n_pivots = {
        role: min(max_pivots, 2 * math.isqrt(count)) for role, count in counts.items()
    }
    # Tiles are small but compute-heavy, so AQE must not coalesce these partitions by size.
    queries, data = (
        side.repartition(get_shuffle_partitions(side), *_TILE)
        .toDF(*side.columns)
        .groupBy(*_TILE)
        for side in _replicate_to_tiles(rows, transform, n_pivots, k, tile)
    )
    schema = "number long, query_id long, vec_id long, score long"
    rank_window = Window.partitionBy("number").orderBy(desc("score"), "vec_id")
    return (
        queries.cogroup(data)
        .applyInArrow(search_tile, schema)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )
