"""Window operations over series that may be too large for a single task.

A window partitioned by key alone sorts all rows of a key in one task. These operators split each
series into ordered chunks, process the chunks in parallel, and combine only one or two rows per
chunk across the series. Results never depend on the chunk size.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from obsflow.functions.clock import micros, micros_between, period_number, shift
from obsflow.operators.reuse import (
    KEY_HASH,
    PersistFn,
    materialize,
    repartition_by_key_hash,
)
from obsflow.operators.skew import get_shuffle_partitions

CHUNK = "_chunk"
CHUNK_SPAN = timedelta(hours=6)

Aggregations = Mapping[str, Callable[[str], Column]]
"""Maps column names to aggregates that can be reapplied to partial results, such as sum or max."""

# monotonically_increasing_id() stores the row offset within a partition in this many low bits.
_ROW_BITS = 33


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_chunk(df: DataFrame, chunk: Column) -> DataFrame:
    """Add a non-null chunk ID for joining rows to their per-chunk aggregates."""
    # A nullable join key would add a filter to one side and prevent shuffle reuse.
    return df.withColumn(CHUNK, coalesce(chunk, lit(0)))


def with_balanced_chunks(
    df: DataFrame,
    order: Sequence[str],
    num_chunks: int | None = None,
    then: Callable[[DataFrame], DataFrame] = lambda chunked: chunked,
) -> DataFrame:
    """Add a chunk ID by range partitioning on ``order``, dividing distinct rows evenly.

    Unlike fixed time buckets, this handles skewed input, such as timestamps from a stuck clock.
    Range boundaries are sampled, so the result is materialised, after applying ``then``, to
    ensure that every consumer sees the same chunks.
    """
    # Chunks are later hash-partitioned, which only balances with several chunks per task.
    partitioned = df.repartitionByRange(
        num_chunks or 4 * get_shuffle_partitions(df), *order
    )
    return materialize(
        then(partitioned.withColumn(CHUNK, spark_partition_id())), "chunks"
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    key: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    summarised: DataFrame | None = None,
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows, or null for its first row.

    ``chunk`` must be non-decreasing in ``order``. Passing a struct that starts with the ordering
    columns makes this equivalent to ``lag``. If given, ``summarised`` is a cheaper source for the
    per-chunk maxima and must produce the same values as ``df``.
    """
    chunked = with_chunk(df, chunk)
    preceding_chunks = preceding_frame(Window.partitionBy(*key).orderBy(CHUNK))
    preceding_chunk_max = (
        (chunked if summarised is None else with_chunk(summarised, chunk))
        .groupBy(*key, CHUNK)
        .agg(F.max(value).alias("_chunk_max"))
        .select(
            *key, CHUNK, F.max("_chunk_max").over(preceding_chunks).alias("_carried")
        )
    )
    preceding_rows = preceding_frame(Window.partitionBy(*key, CHUNK).orderBy(*order))
    return (
        chunked.withColumn(output_col, F.max(value).over(preceding_rows))
        .join(preceding_chunk_max, [*key, CHUNK])
        .select(*df.columns, greatest(output_col, "_carried").alias(output_col))
    )


def with_lag_and_lead(
    df: DataFrame,
    value_col: str,
    key: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    chunk_span: timedelta = CHUNK_SPAN,
) -> DataFrame:
    """Add the lag and lead of ``value_col`` as ``previous`` and ``next``, if within ``max_gap``.

    Rows near a chunk boundary are replicated to the adjacent chunk, so one shuffle is enough.
    """
    overlapping_chunks = sequence(
        period_number(shift(time_col, -max_gap), chunk_span),
        period_number(shift(time_col, max_gap), chunk_span),
    )
    window = Window.partitionBy(*key, CHUNK).orderBy(time_col)

    def get_adjacent_value(offset_fn: Callable[[str], Column]) -> Column:
        is_within_gap = F.abs(
            micros_between(time_col, offset_fn(time_col).over(window))
        ) <= micros(max_gap)
        return when(is_within_gap, offset_fn(value_col).over(window))

    return (
        df.withColumn(CHUNK, explode(overlapping_chunks))
        .withColumns(
            {"previous": get_adjacent_value(lag), "next": get_adjacent_value(lead)}
        )
        .filter(col(CHUNK) == period_number(time_col, chunk_span))
        .drop(CHUNK)
    )


def merge_intervals(
    intervals: DataFrame,
    key: Sequence[str],
    max_gap: timedelta,
    aggregations: Aggregations,
    match_cols: Sequence[str] = (),
    different: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's consecutive intervals, defined by ``start_time`` and ``end_time``.

    An interval extends the previous one if the gap is at most ``max_gap``, all ``match_cols`` are
    equal and every column in ``different`` differs. Intervals must not overlap. Each key is
    sorted in a single task, so pass only a few intervals per key and time period.
    """
    window = Window.partitionBy(*key).orderBy("start_time")
    extends_previous = micros_between(
        lag("end_time").over(window), "start_time"
    ) <= micros(max_gap)
    for name in match_cols:
        extends_previous &= lag(name).over(window).eqNullSafe(col(name))
    for name in different:
        extends_previous &= lag(name).over(window) != col(name)
    return (
        intervals.withColumn("_opens", when(extends_previous, 0).otherwise(1))
        .withColumn("_run", F.sum("_opens").over(cumulative_frame(window)))
        .groupBy(*key, "_run", *match_cols)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
        )
        .drop("_run")
    )


def collapse_runs(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    match_cols: Sequence[str],
    max_gap: timedelta,
    aggregations: Aggregations,
    chunk_span: timedelta = CHUNK_SPAN,
    min_duration: timedelta = timedelta(0),
) -> DataFrame:
    """Collapse consecutive rows with equal ``match_cols``, at most ``max_gap`` apart, into runs.

    Returns the key, ``match_cols``, ``start_time``, ``end_time`` and aggregates of each maximal
    run lasting at least ``min_duration``. Runs are first detected within chunks. Only a chunk's
    first and last runs can cross a boundary, so only those are merged across chunks.
    """
    chunk_key = [KEY_HASH, *key, CHUNK]
    window = Window.partitionBy(*chunk_key).orderBy("start_time")
    is_first, is_last = (
        offset_fn("start_time").over(window).isNull() for offset_fn in (lag, lead)
    )
    is_boundary = col("_at_edge")
    meets_min_duration = micros_between("start_time", "end_time") >= micros(
        min_duration
    )
    point_intervals = (
        repartition_by_key_hash(
            df.withColumn(CHUNK, period_number(time_col, chunk_span)), [*key, CHUNK]
        )
        .withColumns({"start_time": col(time_col), "end_time": col(time_col)})
        .withColumn("_at_edge", is_first | is_last)
    )
    runs = (
        merge_intervals(
            point_intervals,
            chunk_key,
            max_gap,
            {**aggregations, "_at_edge": F.max},
            match_cols,
        )
        .filter(is_boundary | meets_min_duration)
        .withColumn("_inside", when(~is_boundary, col(CHUNK)))
    )
    merge_key = [*key, "_inside"]
    merged_runs = merge_intervals(
        repartition_by_key_hash(runs, merge_key),
        [KEY_HASH, *merge_key],
        max_gap,
        aggregations,
        match_cols,
        different=[CHUNK],
    )
    return merged_runs.filter(meets_min_duration).drop(KEY_HASH, "_inside")


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    persist: PersistFn | None = None,
) -> DataFrame:
    """Add a global 1-based row number without moving all rows to a single partition.

    The order is arbitrary if ``order`` is empty. The intermediate result is stored with
    ``persist`` if given, and otherwise materialised until the application ends.
    """
    indexed = df.orderBy(*order) if order else df
    indexed = indexed.withColumn(output_col, monotonically_increasing_id())
    indexed = persist(indexed) if persist else materialize(indexed, "numbered")
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    row_offset = col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return indexed.withColumn(
        output_col, lit(list(partition_starts))[partition_id] + row_offset
    )
