"""Test the Voronoi join against a brute-force nearest neighbor search."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from obsflow.llm import nearest
from obsflow.llm.nearest import quantize, choose_tile_size, top_inner_products
from tests.llm.corpus import table, tally, collect_tuples, with_clashing_columns


def find_neighbors_brute_force(rows, k):
    valid_rows = [
        (vec_id, v)
        for vec_id, v in rows
        if vec_id is not None and v is not None and None not in v
    ]
    for query_index, (query_id, query) in enumerate(valid_rows):
        if query_id % 10 == 0:
            candidates = valid_rows[:query_index] + valid_rows[query_index + 1 :]
            ranked = sorted(
                (-sum(a * b for a, b in zip(query, v)), vec_id)
                for vec_id, v in candidates
            )
            yield from (
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
            )


def assert_matches_brute_force(spark, rows, k=5, **options):
    vectors_df = with_clashing_columns(
        table(spark, "vec_id long, vector array<long>", rows)
    )
    neighbors_df = top_inner_products(vectors_df, col("vec_id") % 10 == 0, k, **options)
    assert tally(neighbors_df) == Counter(find_neighbors_brute_force(rows, k))


def test_search_is_exact_with_low_replication_for_clustered_vectors(spark, monkeypatch):
    rng, tiled_dfs = np.random.default_rng(0), []
    centroids = 1000 * np.vstack([np.eye(6), -np.eye(6)])
    points = centroids[rng.integers(12, size=3000)] + rng.normal(0, 15, (3000, 6))
    to_tiles = nearest._to_tiles
    monkeypatch.setattr(
        nearest,
        "_to_tiles",
        lambda *args: tiled_dfs.append(to_tiles(*args)) or tiled_dfs[-1],
    )
    assert_matches_brute_force(
        spark, list(enumerate(points.astype(int).tolist())), tile=(30, 200)
    )
    queries_df, data_df = tiled_dfs
    assert data_df.count() < 0.3 * 3000 * queries_df.select("group").distinct().count()


def test_search_is_exact_with_ties_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-3, 4, (400, 4)) * rng.integers(1, 50, (400, 1))
    rows = list(enumerate(points.tolist() + [[150, 150, 0, 0]] * 200))
    rows += [
        (1000, [0, 0, 0, 0]),
        (1010, []),
        (1020, [5]),
        (1030, None),
        (1040, [1, None, 1, 1]),
    ]
    rows += [
        (-10, [1, 2, 3, 4, 5]),
        (-10, [1, 2, 3, 4, 5]),
        (None, [999, 999, 999, 999]),
    ]
    assert_matches_brute_force(spark, rows, tile=(8, 64))


def test_tile_size_scales_with_input_to_keep_replication_constant():
    def count_tiles(n_data):
        n_queries = n_data // 50
        query_tile_size, data_tile_size = choose_tile_size(
            n_queries, n_data, width=64, tasks=1000
        )
        return math.ceil(n_queries / query_tile_size), math.ceil(
            n_data / data_tile_size
        )

    assert count_tiles(2_000_000) == count_tiles(10_000_000) == (5, 224)


@pytest.mark.parametrize("width", [0, 64, 4096])
def test_tile_memory_is_bounded_for_large_inputs(width):
    assert (
        8 * (width + 1) * max(choose_tile_size(10**9, 10**11, width, tasks=1000))
        < 2**26
    )


def test_scores_are_independent_of_batch_size(monkeypatch):
    vectors = np.random.default_rng(2).integers(-3, 4, (50, 4)).tolist()
    tile = pa.table({"number": range(50), "vec_id": range(50), "vector": vectors})

    def compute_top_k():
        neighbors = nearest._top_k_in_tile(tile, tile, width=4, largest=36, k=3)
        return sorted(tuple(row.values()) for row in neighbors.to_pylist())

    expected = compute_top_k()
    monkeypatch.setattr(nearest, "_SCORES_AT_ONCE", 120)
    assert compute_top_k() == expected and len(expected) == 150


def test_scores_beyond_double_precision_are_exact(spark):
    assert_matches_brute_force(
        spark, [(n, [2**30 + 1, n % 7, 2**30 - 1]) for n in range(30)], k=3
    )


@pytest.mark.parametrize("rows", [[], [(1, [1])], [(0, [1])], [(0, []), (1, [])]])
def test_returns_available_neighbors_when_fewer_than_k(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_only_finite_vectors_are_quantized(spark):
    embeddings = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = table(spark, "embedding array<float>", zip(embeddings), tasks=1)
    assert collect_tuples(df.select(quantize("embedding"))) == list(
        zip([[128, -1], [], *[None] * 4])
    )
