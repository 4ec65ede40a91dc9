"""Resample sources to target mixture weights using Poisson replication.

A source of size ``S`` with target share ``w`` in a mixture of size ``M`` is sampled at rate
``w * M / S``. Each document's copy count is drawn from a Poisson distribution with that mean, using
inverse transform sampling on a hash of the document. Documents are sampled independently, and the
counts are deterministic across task retries.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from obsflow.llm.batches import map_rows
from obsflow.llm.frames import row_key, materialize, workspace
from obsflow.operators.skew import salted_join, get_shuffle_partitions

# Maximum number of copies of a single document written by one task.
_COPIES_PER_TASK = 1024

_TARGET_COLUMNS = ("target_share", "rate")
_POISSON_TABLE_SCHEMA = (
    "origin struct<source: string>, n_rows long, target_share double, rate double, least long, "
    "cdf array<double>"
)


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled and the Poisson CDF starting at that count.

    The truncated tails have less probability mass than the resolution of a 53-bit uniform value.
    """
    if rate <= 0:
        return 0, np.ones(1)
    half_width = 10 * math.sqrt(rate) + 20
    min_count = max(0, math.floor(rate - half_width))
    counts = np.arange(min_count + 1, math.ceil(rate + half_width) + 1)
    log_mass = np.concatenate([[0.0], np.cumsum(np.log(rate / counts))])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return min_count, cumulative / cumulative[-1]


def _with_poisson_tables(sources: Iterator[tuple]) -> Iterator[tuple]:
    for source, n_rows, _, target_share, rate in sources:
        yield (source,), n_rows, target_share, rate, *poisson_table(rate)


def _hash_to_uniform(hash_col: Column) -> Column:
    """Convert the 53 high bits of a hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(2**53)


def _source_weight(
    weights: Mapping[str | None, float] | None, exponent: float
) -> Column:
    if weights is None:
        return F.pow("size", lit(exponent))
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())).cast("array<double>"),
    )
    weight = coalesce(try_element_at(weight_map, "source"), lit(0.0))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(weight)


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.7,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute ``n_rows``, ``size``, ``target_share`` and sampling ``rate`` for each ``source``.

    See :func:`mix_sources` for the arguments.
    """
    size = octet_length("text") if size is None else size
    with workspace(docs.sparkSession, "source-sizes") as persist:
        sources = persist(
            docs.select(
                col("source").cast("string"), greatest(size, lit(1)).alias("size")
            )
            .groupBy("source")
            .agg(count("*").alias("n_rows"), F.sum("size").cast("double").alias("size"))
            .withColumn("weight", _source_weight(weights, exponent))
        )
        total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
        share = col("weight") / (total_weight or 1.0)
        rate = share * epochs * (total_size or 0.0) / col("size")
        rates = sources.withColumns({"target_share": share, "rate": rate}).drop(
            "weight"
        )
        return materialize(rates, "source-rates")


def _explode_copies(rows: DataFrame, max_copies: int) -> DataFrame:
    """Explode each row into ``n_copies`` rows indexed by ``copy``.

    Large copy counts are split across tasks.
    """
    last_copy = col("n_copies") - 1
    chunk_starts = explode(sequence(lit(0), last_copy, lit(_COPIES_PER_TASK)))
    rows = rows.filter(last_copy >= 0).withColumn("start", chunk_starts)
    if max_copies > _COPIES_PER_TASK:
        rows = rows.repartition(get_shuffle_partitions(rows), "draw", "start")
    chunk_end = least(col("start") + (_COPIES_PER_TASK - 1), last_copy)
    return rows.withColumn("copy", explode(sequence("start", chunk_end)))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.7,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and shuffle the result.

    ``weights`` gives relative shares by source; omitted sources get zero weight. By default, each
    source is weighted by its size raised to ``exponent``, which downweights large sources. ``size``
    is the document size expression and defaults to the text length in bytes. The expected output
    size is ``epochs`` times the input size. The result has the input columns and, if ``annotate``
    is set, ``copy`` (0-based), ``shuffle_key`` and the source's ``target_share`` and ``rate``. It
    is sorted by the shuffle key within and across partitions.

    A null source is treated as a separate source, keyed by None in ``weights``. Null or empty text
    has size 1. Each row is replicated individually, so rows with the same id and text, including
    nulls, get the same counts and keys. The result is empty if the input is empty or none of its
    sources has a positive weight.
    """
    if not 0 <= epochs < math.inf:
        raise ValueError("epochs must be finite and not negative")
    rates = source_rates(docs, weights, exponent, epochs, size)
    tables = materialize(
        map_rows(rates, _with_poisson_tables, _POISSON_TABLE_SCHEMA), "poisson-tables"
    )
    max_copies = tables.agg(F.max(col("least") + F.size("cdf"))).first()[0] or 0

    join_key = struct(col("source").cast("string").alias("source")).alias("origin")
    temp_cols = [f"column_{i}" for i in range(len(docs.columns))]
    rows = docs.select("*", join_key, xxhash64(lit(seed), row_key()))
    rows = rows.toDF(*temp_cols, "origin", "draw")
    joined = salted_join(rows, tables, "origin", spread_by=["draw"])
    cdf_index = F.size(
        F.filter("cdf", lambda prob: prob <= _hash_to_uniform(col("draw")))
    )
    joined = joined.withColumn("n_copies", col("least") + cdf_index).drop("cdf")
    copies = _explode_copies(joined, max_copies).select(
        *temp_cols,
        *_TARGET_COLUMNS,
        "copy",
        _hash_to_uniform(xxhash64("draw", "copy")).alias("shuffle_key"),
    )
    # Uniform keys keep equal-width range partitions balanced without a global sort's sampling pass.
    n_partitions = get_shuffle_partitions(docs)
    partitioned = copies.repartitionById(
        n_partitions, (col("shuffle_key") * n_partitions).cast("int")
    )
    extra_cols = ["copy", "shuffle_key", *_TARGET_COLUMNS] if annotate else []
    rename_map = {
        alias: name
        for alias, name in zip(temp_cols, docs.columns)
        if name.lower() not in extra_cols
    }
    shuffled = partitioned.sortWithinPartitions("shuffle_key").select(
        *rename_map, *extra_cols
    )
    return shuffled.toDF(*rename_map.values(), *extra_cols)
