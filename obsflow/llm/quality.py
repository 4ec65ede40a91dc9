"""Rule-based quality filtering for documents and their hosts.

Rules catch only some bad pages, but a host whose pages mostly fail is rarely worth keeping at
all. A raw failure rate could reject a host for a single bad page, so rates are smoothed towards
the corpus mean with a beta prior fitted across all hosts. Everything here runs in the JVM.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from obsflow.functions.columns import let, concat_matching_names
from obsflow.llm.frames import (
    row_key,
    materialize,
    unwrap_documents,
    workspace,
    wrap_documents,
)
from obsflow.operators.skew import salted_join, repartition_if_small

# A document that fails a base rule is rejected regardless of its host.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
}

# These are weaker signals and only contribute to the host's failure rate.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_HOST_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)
_WINDOW_WORDS = 8

# Minimum within-host correlation. Caps the prior's weight at about 1 / this value, in documents.
_MIN_CORRELATION = 1e-4


def _count_covered_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows. Sorting makes equal windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_window, next_window = (
                get(sorted_windows, index + step)["window"] for step in (-1, 1)
            )
            return entry["window"].eqNullSafe(prev_window) | entry["window"].eqNullSafe(
                next_window
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def compute_union_length(starts: Column) -> Column:
        # Count each window's words up to the next start. For the last window, least ignores the null.
        lengths = transform(
            starts, lambda start, index: least(get(starts, index + 1) - start, width)
        )
        return aggregate(lengths, lit(0), lambda acc, words: acc + words)

    width = lit(_WINDOW_WORDS)
    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    return let(
        let(sort_array(indexed_windows), find_duplicate_starts), compute_union_length
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate windows, skipping the exact count if all window hashes differ."""

    def map_windows(func: Callable[[Column], Column]) -> Column:
        starts = sequence(lit(1), n_windows)
        return transform(
            starts, lambda start: func(F.slice(words, start, _WINDOW_WORDS))
        )

    n_windows = size(words) - (_WINDOW_WORDS - 1)
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(map_windows(xxhash64))) == n_windows, 0)
        .otherwise(
            _count_covered_words(map_windows(lambda window: concat_ws(" ", window)))
        )
    )


def _word_counts(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    return struct(
        size(lines).cast("long").alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )


def extract_host(address: Column) -> Column:
    """Extract the lowercase host from a URL or hostname, without ``www.``; empty if missing."""
    return coalesce(regexp_extract(lower(trim(address)), _HOST_PATTERN, 1), lit(""))


def compute_document_metrics(docs: DataFrame, address: str = "source") -> DataFrame:
    """Compute the metrics used by quality rules, with each document's ``row`` key and ``host``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_lines``
    counts non-blank lines, ``n_dup_lines`` counts those that duplicate an earlier line, and
    ``n_repeat_words`` counts words in eight-word windows that occur more than once in the text.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    metrics = docs.select(
        row_key(),
        extract_host(col(address).cast("string")).alias("host"),
        let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), _word_counts).alias(
            "words"
        ),
        let(lines, _line_counts).alias("lines"),
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
    )
    return metrics.select("row", "host", "words.*", "lines.*", "n_symbols")


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to ``n_failed`` out of ``n_docs`` using the method of moments.

    The within-host correlation is estimated from the variance of host rates in excess of sampling
    noise (Kleinman, JASA 1973). If it cannot be estimated, the prior's weight is two documents.
    """
    n = col("n_docs").cast("double")
    failed = col("n_failed").cast("double")
    n_hosts, total_docs, sum_squares, total_failed, moment = hosts.agg(
        count("*"), F.sum(n), F.sum(n * n), F.sum(failed), F.sum(failed * failed / n)
    ).first()
    if not n_hosts:
        return 1.0, 1.0
    mean, strength = total_failed / total_docs, 2.0
    variance = mean * (1 - mean)
    denominator = total_docs - sum_squares / total_docs - (n_hosts - 1)
    if n_hosts > 1 and total_docs > n_hosts and variance > 0:
        correlation = (
            (moment - total_failed * mean) / variance - (n_hosts - 1)
        ) / denominator
        strength = 1 / min(max(correlation, _MIN_CORRELATION), 1.0) - 1
    return mean * strength, (1 - mean) * strength


def _fails_any_rule(rules: Mapping[str, str]) -> Column:
    return reduce(or_, map(expr, rules.values()), lit(False))


def evaluate_hosts(
    metrics: DataFrame, rules: Mapping[str, str], max_failure_rate: float = 0.5
) -> DataFrame:
    """Return each host's failures per rule, smoothed ``host_failure_rate`` and ``host_rejected``.

    The empty host groups unrelated documents, so it is excluded from the prior and never rejected.
    """
    rule_counts = (
        count_if(expr(predicate)).alias(name) for name, predicate in rules.items()
    )
    counts = metrics.groupBy("host").agg(
        count("*").alias("n_docs"),
        count_if(_fails_any_rule(rules)).alias("n_failed"),
        struct(*rule_counts).alias("failures"),
    )
    has_host = col("host") != ""
    with workspace(metrics.sparkSession, "host-counts") as persist:
        hosts = persist(counts)
        alpha, beta = fit_beta_prior(hosts.filter(has_host))
        rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
        result_cols = {
            "host_failure_rate": rate,
            "host_rejected": has_host & (rate > max_failure_rate),
        }
        return materialize(hosts.withColumns(result_cols), "host-verdicts")


def evaluate_documents(
    docs: DataFrame,
    address: str = "source",
    base_rules: Mapping[str, str] = BASE_RULES,
    host_rules: Mapping[str, str] = HOST_RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the metrics, failed rules, host evaluation and ``kept`` flag for each input row.

    A document is kept unless it fails a base rule or its host's smoothed failure rate (over all
    rules) exceeds ``max_failure_rate``. Rules are SQL predicates on the output of
    :func:`compute_document_metrics`, and ``address`` names the column of URLs or hostnames.

    Null and empty texts have zero words, and long texts are not truncated. A null or blank address
    has no host, so only the base rules apply. Duplicate rows are each counted and get the same
    result, and ids may be null. A rate equal to the threshold passes. Empty input returns an empty
    result.
    """
    inputs = repartition_if_small(
        docs.select("doc_id", "text", col(address).alias("address"))
    )
    metrics = materialize(
        compute_document_metrics(inputs, "address"), "document-counts"
    )
    hosts = evaluate_hosts(
        metrics, {**base_rules, **host_rules}, max_failure_rate
    ).select(
        "host", col("n_docs").alias("n_rows"), "host_failure_rate", "host_rejected"
    )
    failure_flags = {
        name: expr(predicate)
        for name, predicate in {**base_rules, **host_rules}.items()
    }
    return salted_join(metrics, hosts, "host").select(
        "row.doc_id",
        *metrics.columns,
        concat_matching_names(failure_flags).alias("failed_rules"),
        _fails_any_rule(base_rules).alias("base_failed"),
        "host_failure_rate",
        "host_rejected",
        (~_fails_any_rule(base_rules) & ~col("host_rejected")).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Drop rows rejected by :func:`evaluate_documents` under ``settings``, keeping all columns."""
    rejected = evaluate_documents(docs, **settings).filter("NOT kept").select("row")
    return unwrap_documents(
        wrap_documents(docs, row_key()).join(
            materialize(rejected, "rejected"), "row", "left_anti"
        )
    )
