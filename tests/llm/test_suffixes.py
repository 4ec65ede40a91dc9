"""Test suffix sorting against Python's sort, and substring deduplication against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import size

from obsflow.llm.suffix_sort import DIFFERENCE_COVERS, SuffixSorter
from obsflow.llm.suffixes import remove_repeated_strings
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    tally,
    collect_tuples,
    with_clashing_columns,
)


def deduplicate_substrings_brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    substring_counts = Counter(
        text[n : n + length] for _, text in texts for n in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removal_mask), len(
            re.findall(b"\1+", removal_mask)
        ), kept_bytes


def assert_matches_brute_force(spark, rows, length, **kwargs):
    deduplicated_df = remove_repeated_strings(
        with_clashing_columns(make_documents_df(spark, rows)), length, **kwargs
    )
    result_df = deduplicated_df.select(
        "doc_id", "n_bytes", "n_removed", size("spans"), "kept_bytes"
    )
    assert tally(result_df) == Counter(deduplicate_substrings_brute_force(rows, length))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("depth", [1, 2, 5, 6, 13, 50, 113, 114, 400])
def test_suffixes_are_sorted_within_their_buckets(depth):
    rng = random.Random(depth)
    block = bytes(rng.choices(b"\x00a\xff ", k=450))
    edited_blocks = (
        block[:pos] + b"b" + block[pos + 1 :] for pos in rng.sample(range(450), 12)
    )
    text = b"".join([block, bytes(600), *edited_blocks, b"ab" * 300, block])
    suffixes = np.arange(len(text) - depth + 1)
    keys = [
        (text[start + depth - 1] % 3, text[start : start + depth]) for start in suffixes
    ]
    order, differs_from_prev = SuffixSorter(text, depth).sort(
        suffixes, np.array([key[0] for key in keys])
    )
    ordered_keys = [keys[index] for index in order]
    assert ordered_keys == sorted(keys)
    assert differs_from_prev.tolist() == [
        a != b for a, b in zip([None, *ordered_keys], ordered_keys)
    ]


def test_substring_deduplication_matches_brute_force(spark):
    boilerplate = generate_text(1, 200).encode("ascii", "ignore").decode()
    long_text = generate_text(2, 30_000)
    chunk_boundary_text = long_text.encode()[65_300:65_800].decode(errors="ignore")
    texts = [
        *(f"{marker}{boilerplate[:399]}{marker}" for marker in "12"),
        *(f"{marker}{boilerplate[500:900]}{marker}" for marker in "34"),
        "x" * 400,
        "y" * 401,
        "ab" * 40_000,
        f"{generate_text(3, 80)} between {generate_text(3, 80)}",
        generate_text(4, 70)[:200],
        generate_text(4, 70)[200:],
        generate_text(4, 70),
        long_text,
        chunk_boundary_text,
    ]
    rows = [(n, text, "a") for n, text in enumerate(texts)] + make_edge_case_documents()
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("length", [9, 400])
def test_splitting_oversized_buckets_preserves_results(spark, length):
    rng = random.Random(5)
    passage = generate_text(5, 100)
    excerpts = (passage[rng.randrange(150) : -rng.randrange(1, 150)] for _ in range(60))
    rows = [
        (n, f"{generate_text(n % 50, 70)}{excerpt}{generate_text(100 + n, 70)}", "a")
        for n, excerpt in enumerate(excerpts)
    ]
    assert_matches_brute_force(spark, rows, length, bucket_bytes=1)


def test_removing_part_of_multibyte_character_leaves_valid_text(spark):
    rows = [(1, "<éshared>", "a"), (2, "(©shared)", "a"), (3, None, "a")]
    deduplicated_df = remove_repeated_strings(make_documents_df(spark, rows), length=7)
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "text", "kept_bytes")) == [
        (1, "<>", b"<\xc3>"),
        (2, "()", b"(\xc2)"),
        (3, None, b""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(make_documents_df(spark, [])).isEmpty()
