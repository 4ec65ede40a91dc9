"""Test quality metrics against a Python reference, and host filtering on synthetic hosts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from obsflow.llm.quality import (
    drop_low_quality,
    fit_beta_prior,
    extract_host,
    evaluate_documents,
    compute_document_metrics,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    table,
    tally,
    collect_tuples,
    with_clashing_columns,
    words_of,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(start, start + 8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a\n", "b ", "A ", "#|\t", "\n", " \r\n"]
    texts = ["".join(rng.choices(parts[: 2 + n % 7], k=n)) for n in range(150)]
    texts += [
        f"{generate_text(1, 15)} {generate_text(2, n)} {generate_text(1, 15)}"
        for n in (69, 70, 71)
    ]
    rows = [
        (n, text, f"host{n}") for n, text in enumerate(texts)
    ] + make_edge_case_documents()
    evaluated_df = evaluate_documents(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert tally(evaluated_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (n, *compute_expected_counts(text)) for n, text, _ in rows
    )


def test_host_rejection_requires_sufficient_sample_size(spark):
    hosts = {f"https://site{n}.example/page": (40, n % 8) for n in range(30)}
    hosts |= {
        "http://www.Spam.example:80/": (60, 50),
        "unlucky.example": (3, 2),
        None: (60, 50),
    }
    rows = [
        (
            len(hosts) * page + n,
            generate_text(page, 30) + " #|#|#|#" * (page < n_failed),
            address,
        )
        for n, (address, (n_pages, n_failed)) in enumerate(hosts.items())
        for page in range(n_pages)
    ]
    evaluated_df = evaluate_documents(make_documents_df(spark, rows))
    assert tally(evaluated_df.filter("NOT kept"), "host") == {("spam.example",): 60}
    failure_rates = dict(collect_tuples(evaluated_df, "host", "host_failure_rate"))
    assert (
        0.12
        < failure_rates["unlucky.example"]
        < 0.5
        < failure_rates["spam.example"]
        < 50 / 60
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, doc_counts.size))
    hosts_df = table(
        spark, "n_docs long, n_failed long", zip(doc_counts, failure_counts)
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[], [(5, 1)], [(1, 0), (1, 1)], [(4, 0), (9, 0)], [(4, 4), (9, 0)]]
)
def test_fit_beta_prior_handles_degenerate_input(spark, hosts):
    assert min(fit_beta_prior(table(spark, "n_docs long, n_failed long", hosts))) >= 0


def test_extracts_host_from_urls_and_hostnames(spark):
    expected_hosts = {
        "HTTPS://me@WWW.A.example:8/x?y": "a.example",
        " src1 ": "src1",
        "http://[::1]/": "[::1]",
        None: "",
    }
    addresses_df = table(spark, "address string", zip(expected_hosts))
    assert (
        dict(
            collect_tuples(addresses_df.select("address", extract_host(col("address"))))
        )
        == expected_hosts
    )


def test_drop_low_quality_leaves_passing_rows_unchanged(spark):
    rows = [(n, text, None) for n, text, _ in make_edge_case_documents()]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert tally(filtered_df, "doc_id", "text", "source") == Counter(
        r for r in rows if not compute_expected_counts(r[1])[-1]
    )
    assert drop_low_quality(make_documents_df(spark, [])).isEmpty()


def test_metrics_plan_avoids_udfs_shuffles_and_repeated_tokenization(
    spark, small_dataset, capsys
):
    compute_document_metrics(
        spark.read.parquet(f"{small_dataset}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
    assert plan.count("regexp_extract_all(coalesce(text") <= 2
