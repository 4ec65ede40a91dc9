"""Test Poisson resampling against the expected distribution and target source weights."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from obsflow.llm.mixing import mix_sources, poisson_table, source_rates
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_documents_df,
    make_edge_case_documents,
    tally,
    collect_tuples,
    with_clashing_columns,
)


def poisson_pmf(rate: float, count: int) -> float:
    return math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))


@pytest.fixture(scope="module")
def skewed(spark):
    sources = ["web"] * 8000 + ["books"] * 1500 + ["code"] * 400 + [None] * 100
    return make_documents_df(
        spark, ((n, "x" * (5 + n % 7), source) for n, source in enumerate(sources))
    )


@pytest.mark.parametrize("rate", [1e-6, 0.3, 1.0, 17.5, 2500.0])
def test_poisson_table_matches_exact_cdf(rate):
    min_count, cdf = poisson_table(rate)
    expected_cdf = np.cumsum(
        [poisson_pmf(rate, count) for count in range(min_count + len(cdf))]
    )
    assert cdf == pytest.approx(expected_cdf[min_count:], abs=1e-9)


def test_mixture_matches_weights_with_poisson_copy_counts(skewed):
    mixed_rows = collect_tuples(
        mix_sources(skewed, {"web": 2, "books": 1, None: 1}, epochs=2),
        "doc_id",
        "text",
        "source",
    )
    shares = Counter()
    for _, text, source in mixed_rows:
        shares[source] += len(text) / 160_000
    assert shares == pytest.approx({"web": 0.5, "books": 0.25, None: 0.25}, abs=0.02)
    copy_counts = Counter(doc_id for doc_id, _, _ in mixed_rows)
    histogram = Counter(copy_counts[doc_id] for doc_id in range(8000))
    for count in range(6):
        assert histogram[count] / 8000 == pytest.approx(
            poisson_pmf(1.25, count), abs=0.02
        )


def test_default_weights_downsample_large_sources(skewed):
    rates = {
        source: size_and_rate
        for source, *size_and_rate in collect_tuples(
            source_rates(skewed), "source", "size", "rate"
        )
    }
    assert rates["web"][1] < 1 < rates["books"][1] < rates["code"][1] < rates[None][1]
    assert sum(size * rate for size, rate in rates.values()) == pytest.approx(
        80_000, abs=10
    )


def test_global_shuffle_order_depends_only_on_seed(skewed):
    mixed_rows = collect_tuples(mix_sources(skewed), "shuffle_key", "doc_id", "copy")
    assert mixed_rows == sorted(mixed_rows)
    assert (
        abs(np.corrcoef(range(len(mixed_rows)), [row[1] for row in mixed_rows])[0, 1])
        < 0.05
    )
    assert (
        collect_tuples(
            mix_sources(skewed.repartition(3)), "shuffle_key", "doc_id", "copy"
        )
        == mixed_rows
    )
    assert (
        collect_tuples(mix_sources(skewed, seed=1), "shuffle_key", "doc_id", "copy")
        != mixed_rows
    )


def test_tiny_source_can_be_upsampled_thousands_of_times(spark):
    docs_df = make_documents_df(spark, [(1, "x", "rare"), (2, "x" * 9999, "common")])
    copies = sorted(
        collect_tuples(
            mix_sources(docs_df, {"rare": 1, "common": 1}).filter("doc_id = 1"), "copy"
        )
    )
    assert copies == [(n,) for n in range(len(copies))] and 4700 < len(copies) < 5300


def test_preserves_edge_case_rows(spark):
    docs_df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_documents())
    )
    mixed_df = mix_sources(docs_df, epochs=30, size=lit(1))
    counts = tally(mixed_df, "doc_id", "text", "source")
    assert (
        counts.keys() == set(make_edge_case_documents())
        and counts[make_edge_case_documents()[7]] % 2 == 0
    )
    first_row = mixed_df.first()
    assert all(first_row[name] == name for name in CLASHING_NAMES if name != "copy")


def test_empty_or_unweighted_input_returns_no_rows_and_negative_weight_raises(
    spark, skewed
):
    assert mix_sources(make_documents_df(spark, [])).isEmpty()
    assert mix_sources(skewed, {"absent": 1}).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(skewed, {"web": -1})
