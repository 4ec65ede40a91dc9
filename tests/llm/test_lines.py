"""Test line deduplication against a Python reference, and its Bloom filters on known duplicates."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import explode

from obsflow.llm import bloom
from obsflow.llm.lines import drop_repeated_lines
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
    tally,
    collect_tuples,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def deduplicate_lines_brute_force(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    docs_by_line = defaultdict(set)
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            docs_by_line[normalize(line)].add((doc_id is None, doc_id))
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(normalize(x)) < 10 or min(docs_by_line[normalize(x)])[1] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    boilerplate = [
        "All rights kept",
        " all RIGHTS kept\r",
        "ninechars",
        "ten chars!",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        "",
    ]
    lines = boilerplate * 10 + [generate_text(n, 4) for n in range(400)]
    generated_docs = [
        (n, "\n".join(rng.choices(lines, k=n % 9 + 1)), "a") for n in range(120)
    ]
    return [
        *generated_docs,
        (500, "only here twice\nonly here twice", "a"),
        *make_edge_case_documents(),
    ]


@pytest.mark.parametrize("max_filter_bytes", [2**26, 0], ids=["broadcast", "joined"])
def test_line_deduplication_matches_brute_force(spark, rows, max_filter_bytes):
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_repeated_lines(docs_df, max_filter_bytes=max_filter_bytes)
    assert tally(deduplicated_df, *RESULT_COLUMNS, "dropped") == Counter(
        (*row, "dropped") for row in deduplicate_lines_brute_force(rows)
    )


def test_bloom_false_positives_do_not_drop_lines(spark, rows, monkeypatch):
    def make_saturated_filter(layout, _shards):
        return np.full(layout.n_bytes // 8, 2**64 - 1, np.uint64)

    monkeypatch.setattr(bloom.TwiceSeen, "collect", make_saturated_filter)
    assert tally(
        drop_repeated_lines(make_documents_df(spark, rows)), *RESULT_COLUMNS
    ) == Counter(deduplicate_lines_brute_force(rows))


def test_bloom_filter_finds_all_duplicates_with_low_false_positive_rate(spark):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 600_000)
    arrays = [*np.split(hashes, 60), hashes[:20_000], hashes[20_000:30_000]]
    hashes_df = table(spark, "hashes array<long>", zip(arrays), tasks=4)
    layout = bloom.TwiceSeen.sized_for(630_000)
    shards = layout.build(hashes_df)
    in_filter = layout.contains(layout.collect(shards), hashes.view(np.uint64))
    assert (
        layout.n_shards > 1
        and in_filter[:30_000].all()
        and in_filter[30_000:].mean() < 0.01
    )
    probes_df = hashes_df.select(explode("hashes").alias("hash"))
    assert set(collect_tuples(layout.where_contained(shards, probes_df))) == set(
        zip(hashes[in_filter].tolist())
    )


@pytest.mark.parametrize("max_filter_bytes", [2**26, 0])
def test_empty_input_returns_no_rows(spark, max_filter_bytes):
    assert drop_repeated_lines(
        make_documents_df(spark, []), max_filter_bytes=max_filter_bytes
    ).isEmpty()
