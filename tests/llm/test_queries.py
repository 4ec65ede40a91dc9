"""Test the corpus queries on captured tables against SQL or brute-force references."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from obsflow.llm import queries
from obsflow.llm.tokenizing import default_tokenizer_path
from tests.comparing import assert_matches_sql, connect
from tests.llm import test_quality, test_simhash, test_suffixes, test_warc
from tests.llm.corpus import tally, collect_tuples


@pytest.fixture(scope="module")
def rows(spark, small_dataset):
    return collect_tuples(
        queries.load(spark, small_dataset, "documents"), "doc_id", "text", "source"
    )


@pytest.mark.parametrize("name", ["nearest_embeddings", "deduplicated_lines"])
def test_query_matches_reference_sql(spark, medium_dataset, name):
    query = getattr(queries, name)
    sql = getattr(queries, f"{name.upper()}_SQL")
    assert_matches_sql(query(spark, medium_dataset), sql, connect(medium_dataset))


def test_quality_verdicts(spark, small_dataset, rows):
    verdicts = collect_tuples(queries.quality_verdicts(spark, small_dataset))
    expected_counts = [
        (doc_id, *test_quality.compute_expected_counts(text))
        for doc_id, text, _ in rows
    ]
    assert sorted(row[:8] for row in verdicts) == sorted(
        (*row, not row[-1]) for row in expected_counts
    )


def test_packed_pieces(spark, small_dataset, rows):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    packed_lengths = Counter()
    token_ids = {
        n: tokenizer.encode(text, add_special_tokens=False).ids + [1]
        for n, text, _ in rows
    }
    for doc_id, start, length, crc, *_ in sorted(
        collect_tuples(queries.packed_pieces(spark, small_dataset))
    ):
        assert start == packed_lengths[doc_id]
        assert crc == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        packed_lengths[doc_id] += length
    assert packed_lengths == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }


def test_repeated_strings(spark, small_dataset, rows):
    deduplicated = test_suffixes.deduplicate_substrings_brute_force(rows, 400)
    expected = Counter(
        (*counts, sha256(kept_bytes).hexdigest())
        for *counts, kept_bytes in deduplicated
    )
    assert tally(queries.repeated_strings(spark, small_dataset)) == expected


def test_near_duplicates(spark, small_dataset, rows):
    groups_df = queries.near_duplicates(spark, small_dataset)
    assert tally(
        groups_df, "doc_id", "fingerprint", "component_id"
    ) == test_simhash.cluster_documents_brute_force(rows)


def test_archived_pages(spark, small_dataset):
    pages = collect_tuples(
        queries.load(spark, small_dataset, "pages"), "page_id", "html"
    )
    max_id_by_html = {html: page_id for page_id, html in sorted(pages)}
    expected = [
        (page_id, len(html.encode()), test_warc.compute_payload_digest(html.encode()))
        + (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in sorted(pages)
    ]
    assert (
        sorted(
            row[:5]
            for row in collect_tuples(queries.archived_pages(spark, small_dataset))
        )
        == expected
    )
