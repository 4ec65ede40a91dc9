"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from obsflow.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
    tally,
    collect_tuples,
    with_clashing_columns,
    words_of,
)


def reference_simhash(text):
    words = words_of(ascii_lower(text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def cluster_by_distance(fingerprints, max_distance=2):
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


@pytest.fixture(scope="module")
def rows():
    edited_texts = [
        f"{generate_text(n % 4, 600)} {generate_text(n, n // 4)}" for n in range(60)
    ]
    return [
        (100 - n, text, "a") for n, text in enumerate(edited_texts)
    ] + make_edge_case_documents()


def cluster_documents_brute_force(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, _ in rows]
    groups = cluster_by_distance({bits for _, bits in fingerprints})

    def get_min_doc_id(group):
        return min(
            (n for n, bits in fingerprints if bits in group and n is not None),
            default=None,
        )

    return Counter(
        (n, f"{bits:016x}", get_min_doc_id(groups[bits])) for n, bits in fingerprints
    )


def test_groups_match_brute_force(spark, rows):
    expected = cluster_documents_brute_force(rows)
    assert (
        max(Counter(group for _, group in {row[1:] for row in expected}).values()) > 3
    )
    groups_df = near_duplicate_groups(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert tally(groups_df, "doc_id", "fingerprint", "component_id") == expected


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        (doc_id, bits)
        for doc_id, bits, component_id in cluster_documents_brute_force(rows)
        if doc_id == component_id
    }
    actual = [
        (n, f"{reference_simhash(text):016x}")
        for n, text in collect_tuples(deduplicated_df, "doc_id", "text")
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("limit, n_blocks", [(2, 8), (3, 4)])
def test_dense_cluster_is_connected_by_bounded_number_of_valid_edges(
    spark, limit, n_blocks
):
    rng = random.Random(3)
    flip_masks = {
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), n % 6)) for n in range(1200)
    }
    fingerprints = [mask - 2**63 for mask in flip_masks]
    edges = collect_tuples(
        link_fingerprints(table(spark, "bits long", zip(fingerprints)), limit, n_blocks)
    )
    assert all(hamming_distance(*edge) <= limit for edge in edges)
    assert len(edges) < len(block_masks(n_blocks, limit)) * len(fingerprints)
    assert find_connected_components(fingerprints, edges) == cluster_by_distance(
        fingerprints, limit
    )


def test_every_bit_pair_is_excluded_by_some_mask():
    masks = block_masks(8, 2)
    for bit_a, bit_b in combinations(range(64), 2):
        assert any(mask & (1 << bit_a | 1 << bit_b) == 0 for mask in masks)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
