"""Test the bounds that prune most alignments in the exhaustive search. All texts are synthetic."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from obsflow.llm.batches import ROW_KEY
from obsflow.llm.chaining import (
    LcsIndex,
    align_chain,
    align_through,
    lcs_length,
    lcs_lengths_through,
)
from obsflow.llm.frames import workspace
from obsflow.llm.minimizers import kmer_hashes
from obsflow.llm.shards import ValueRuns, Shard, in_order
from obsflow.llm.sweep import (
    _OPEN,
    _PROBE,
    _select_disjoint_positions,
    _ShardSweep,
    _merge_seed_counts,
    find_additional_passages,
    pack_shards,
)
from tests.llm.corpus import table, collect_tuples


def encode_texts(*texts):
    return np.concatenate(texts).astype(np.uint32).tobytes()


def search(sources, texts):
    """Find passages copied from one shard of earlier sources, using every seed as an open probe."""
    sizes = [len(source) for source in sources]
    rows = [
        (range(len(sources)), sizes, encode_texts(*sources), None, None, None, None)
    ]
    for doc_id, text in enumerate(texts, len(sources)):
        flags = bytes([_OPEN | _PROBE]) * (len(text) - 2)
        rows.append((None, None, encode_texts(text), doc_id, 0, 0, flags))
    return [
        (row[0], *passage)
        for row, passage in _ShardSweep(50, 0.8, 3).search(iter(rows))
    ]


def generate_repeated_tokens(rng):
    return [
        token for _ in range(6) for token in [rng.randrange(3)] * rng.randint(1, 30)
    ]


def test_prunes_sources_whose_shared_words_are_too_far_apart(monkeypatch):
    near_misses = [[7] * 30 + [100 + n] * 40 + [7] * 30 for n in range(200)]
    original_method = _ShardSweep._alike
    excerpt_counts = []

    def count_excerpts(sweep, tokens, ngrams, excerpts, is_open):
        excerpt_counts.append(len(excerpts))
        return original_method(sweep, tokens, ngrams, excerpts, is_open)

    monkeypatch.setattr(_ShardSweep, "_alike", count_excerpts)
    assert search([*near_misses, [7] * 60], [[7] * 60]) == [(201, 0, 60, 200, 0, 60, 0)]
    assert excerpt_counts == [1]


@pytest.mark.parametrize("seed", range(30))
def test_pruning_has_no_false_negatives_on_repetitive_text(seed):
    rng = random.Random(seed)
    text = generate_repeated_tokens(rng)
    source = generate_repeated_tokens(rng)
    has_passage = any(
        any(align_through(text, source, (text_pos, source_pos), 50, 0.8))
        for text_pos in range(len(text) - 2)
        for source_pos in range(len(source) - 2)
        if text[text_pos : text_pos + 3] == source[source_pos : source_pos + 3]
    )
    assert bool(search([source], [text])) == has_passage


def test_matches_inside_long_runs_are_not_aligned_individually(monkeypatch):
    align_chain_spy = Mock(wraps=align_chain)
    align_through_spy = Mock(wraps=align_through)
    monkeypatch.setattr("obsflow.llm.sweep.align_chain", align_chain_spy)
    monkeypatch.setattr("obsflow.llm.sweep.align_through", align_through_spy)
    passages = search([[1] * 28 + [2] * 28], [[1] * 900 + [2] * 900])
    assert (1, 872, 928, 0, 0, 56, 0) in passages
    assert align_chain_spy.call_count + align_through_spy.call_count < 300


def test_search_sorts_only_queried_seeds(monkeypatch):
    sort_spy = Mock(wraps=in_order)
    monkeypatch.setattr("obsflow.llm.shards.in_order", sort_spy)
    sources = list(np.arange(20_000).reshape(-1, 100))
    assert search(sources, [sources[7]]) == [(200, 0, 100, 7, 0, 100, 0)]
    assert sum(call.args[1].size for call in sort_spy.call_args_list) < 6000


@pytest.mark.parametrize("table_bits", [2**9, 2**26])
def test_lcs_bound_never_prunes_a_match_with_a_passage(monkeypatch, table_bits):
    monkeypatch.setattr("obsflow.llm.chaining._TABLE_BITS", table_bits)
    rng, outcomes = random.Random(5), Counter()
    for _ in range(60):
        text = generate_repeated_tokens(rng)
        source = generate_repeated_tokens(rng)
        lcs_index = LcsIndex(text, source)
        for _ in range(20):
            match = text_pos, source_pos = rng.randrange(len(text)), rng.randrange(
                len(source)
            )
            sides = (text[:text_pos], source[:source_pos]), (
                text[text_pos:],
                source[source_pos:],
            )
            assert lcs_index.around(*match) == tuple(
                lcs_length(*side) for side in sides
            )
            has_passage = any(align_through(text, source, match, 30, 0.8))
            outcomes[has_passage, lcs_index.allow(*match, 30, 0.8)] += 1
    assert outcomes[True, True] and outcomes[False, False] and not outcomes[True, False]


@pytest.mark.parametrize("width", [1, 2, 3, 7])
def test_selects_disjoint_positions_greedily_from_left(width):
    rng = np.random.default_rng(width)
    for density in np.linspace(0, 1, 30):
        mask, expected = rng.random(200) < density, []
        for pos in np.flatnonzero(mask):
            if not expected or pos >= expected[-1] + width:
                expected.append(pos)
        assert _select_disjoint_positions(mask, width).tolist() == expected


def test_seed_counting_handles_large_counts_and_extreme_doc_ids():
    shards = [
        (0, [-(2**63), 2**63 - 1], [3, 302], encode_texts([1, 2, 3], [7] * 302)),
        (1, [5], [3], encode_texts([7] * 3)),
    ]
    totals = _merge_seed_counts(_ShardSweep(50, 0.8, 3).tally(iter(shards), 1))
    assert [sorted(np.frombuffer(levels, np.int8)) for *_, levels in totals] == [
        [-1, 9],
        [-9],
    ]


def test_passages_are_independent_of_batch_size(monkeypatch):
    rng = random.Random(1)
    sources, texts = (
        [generate_repeated_tokens(rng) for _ in range(12)] for _ in range(2)
    )
    expected = search(sources, texts)
    monkeypatch.setattr("obsflow.llm.shards._STEP_NUMBERS", 7)
    monkeypatch.setattr("obsflow.llm.sweep._PARTY_WORDS", 300)
    assert expected and search(sources, texts) == expected


def test_shard_sorts_seeds_and_excludes_those_spanning_documents():
    words = np.random.default_rng(1).integers(5, size=300)
    shard = Shard([4, 9], [100, 200], encode_texts(words), 3)
    hashes = kmer_hashes(words, 3)
    expected = sorted((hashes[pos], pos) for pos in range(298) if pos not in (98, 99))
    assert list(zip(shard.seeds, shard.places)) == expected


def test_single_pass_lcs_lengths_match_per_position_results():
    rng = random.Random(2)
    for _ in range(50):
        text, source = generate_repeated_tokens(rng), generate_repeated_tokens(rng)
        text_pos, source_positions = rng.randrange(len(text)), sorted(
            rng.sample(range(len(source)), 5)
        )
        assert lcs_lengths_through(text, source, text_pos, source_positions) == [
            lcs_length(text[:text_pos], source[:source_pos])
            + lcs_length(text[text_pos:], source[source_pos:])
            for source_pos in source_positions
        ]


@pytest.mark.parametrize("n_sought", [20, 5000])
def test_lookup_matches_brute_force_for_small_and_large_key_sets(n_sought):
    rng = np.random.default_rng(3)
    keys = rng.integers(2**62, size=5000)
    values = np.sort(rng.choice(keys, 5000))
    lookup_keys = keys[:n_sought]
    expected = [
        (i, n) for i, key in enumerate(lookup_keys) if (n := (values == key).sum())
    ]
    assert list(zip(*ValueRuns(values).look_up(lookup_keys))) == expected


def test_batched_regions_match_per_document_regions(monkeypatch):
    rng = np.random.default_rng(4)
    sizes = rng.integers(50, 300, size=60)
    shard = Shard(range(60), sizes, encode_texts(np.arange(sizes.sum())), 3)
    is_shared = rng.random(sizes.sum()) < rng.random(60).repeat(sizes) + 0.2
    levels = (rng.integers(1, 9, size=sizes.sum()) * is_shared).astype(np.int8)
    levels[shard.bounds[1:] - 1] = levels[shard.bounds[1:] - 2] = 0
    spans = [[(0, 127 + n)] if size > 200 else [] for n, size in enumerate(sizes)]

    def compute_regions():
        regions = _ShardSweep(50, 0.8, 3)._probed(shard, levels, spans)
        return [(start, flags.tobytes()) for start, _, flags, _ in regions]

    batched_regions = compute_regions()
    monkeypatch.setattr("obsflow.llm.shards._STEP_NUMBERS", 1)
    assert batched_regions and compute_regions() == batched_regions


def test_finds_sources_in_every_shard_block(spark):
    texts = [[*range(45), *range(100 * n, 100 * n + 15)] for n in range(1, 136)]
    source_by_copy = {131: 5, 132: 60, 133: 61, 134: 130}
    for copy_id, source_id in source_by_copy.items():
        texts[copy_id] = texts[source_id]
    rows = [(n, (n, 0), encode_texts(text)) for n, text in enumerate(texts)]
    # Add the copies' rare seeds to earlier shards so that no source is in the first shards probed.
    decoy_text = [
        word
        for source_id in source_by_copy.values()
        for word in [*texts[source_id][40:], *[99] * 30]
    ]
    rows += [(n, (n, 0), encode_texts(decoy_text)) for n in range(-3, 0)]
    shards_df = pack_shards(table(spark, f"part int, {ROW_KEY}, codes binary", rows))
    known_passages_df = table(spark, f"{ROW_KEY}, start_word long, stop_word long", [])
    with workspace(spark, "test") as materialize:
        passages_df = find_additional_passages(
            materialize(shards_df), known_passages_df, 50, 0.8, materialize
        ).filter("row.doc_id >= 0")
        assert (
            dict(collect_tuples(passages_df, "row.doc_id", "passage.source_doc_id"))
            == source_by_copy
        )
