"""Revision history and point-in-time views, including versions the last-write-wins merge drops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
)

from obsflow.functions.clock import HOUR, ceil_time, micros
from obsflow.operators.series import CHUNK, with_balanced_chunks, cumulative_frame
from obsflow.operators.skew import split_hot_keys
from obsflow.weather import LOCATION_KEY, MEASUREMENTS, OBSERVATION_KEY, VERSION_COLUMNS

HOT_OBSERVATION_ROWS = 10_000


def _compute_revisions(
    messages: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Compute revisions per ``partition_columns`` group. Duplicates share a rank and count once."""
    group_window = Window.partitionBy(*partition_columns)
    version_window = group_window.orderBy(*VERSION_COLUMNS)
    revision_starts = (
        messages.withColumns(
            {
                "rank": dense_rank().over(version_window),
                "before": lag("values").over(version_window),
            }
        )
        .withColumn("end_rank", F.max("rank").over(group_window) + 1)
        .filter(~col("values").eqNullSafe(col("before")))
    )
    next_rank = coalesce(lead("rank").over(version_window), col("end_rank"))
    return revision_starts.select(
        *partition_columns,
        row_number().over(version_window).alias("revision"),
        "values",
        (next_rank - col("rank")).cast("bigint").alias("message_count"),
        col("kafka_timestamp").alias("valid_from"),
        lead("kafka_timestamp").over(version_window).alias("valid_to"),
    )


def _compute_revisions_chunked(messages: DataFrame, n_chunks: int | None) -> DataFrame:
    """Compute revisions for hot observation keys by splitting their versions into chunks.

    Per-chunk summaries give the offset to add to each chunk's revision numbers. A revision that
    spans chunks gets the same number in each, and its partial results are merged.
    """
    chunk_key = [*OBSERVATION_KEY, CHUNK]
    partial_revisions = with_balanced_chunks(
        messages.distinct(),
        OBSERVATION_KEY + VERSION_COLUMNS,
        n_chunks,
        then=lambda df: _compute_revisions(df, chunk_key),
    )
    chunk_window = Window.partitionBy(*OBSERVATION_KEY).orderBy(CHUNK)
    continues_revision = col("first_values").eqNullSafe(
        lag("last_values").over(chunk_window)
    )
    chunk_offsets = (
        partial_revisions.groupBy(*chunk_key)
        .agg(
            F.max("revision").alias("pieces"),
            min_by("values", "revision").alias("first_values"),
            max_by("values", "revision").alias("last_values"),
            F.min("valid_from").alias("start"),
        )
        .withColumn("opened", col("pieces") - continues_revision.cast("int"))
        .select(
            *chunk_key,
            (
                F.sum("opened").over(cumulative_frame(chunk_window)) - col("pieces")
            ).alias("shift"),
            lead("start").over(chunk_window).alias("next_start"),
        )
    )
    return (
        partial_revisions.join(chunk_offsets, chunk_key)
        .groupBy(
            *OBSERVATION_KEY,
            (col("revision") + col("shift")).cast("int").alias("revision"),
        )
        .agg(
            min_by("values", CHUNK).alias("values"),
            F.sum("message_count").alias("message_count"),
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_start"), CHUNK).alias("valid_to"),
        )
    )


def revision_history(
    readings: DataFrame, hot_rows: int = HOT_OBSERVATION_ROWS, chunks: int | None = None
) -> DataFrame:
    """Return each observation's revisions with their validity intervals (SCD Type 2).

    Reverting to earlier values starts a new revision. Observations with more than ``hot_rows``
    rows are split across tasks to mitigate skew.
    """
    messages = readings.select(
        *OBSERVATION_KEY, *VERSION_COLUMNS, struct(*MEASUREMENTS).alias("values")
    )
    regular_messages, hot_messages = split_hot_keys(messages, OBSERVATION_KEY, hot_rows)
    history = _compute_revisions(regular_messages, OBSERVATION_KEY)
    if hot_messages is not None:
        history = history.unionByName(_compute_revisions_chunked(hot_messages, chunks))
    return history.select(
        *OBSERVATION_KEY,
        "revision",
        "values.*",
        "message_count",
        "valid_from",
        "valid_to",
    )


def conditions_as_known(readings: DataFrame) -> DataFrame:
    """Return each location's latest known observation as of every hour boundary in its feed.

    Messages are pre-aggregated to one candidate per hour, so the number of rows sorted per
    location depends on the length of its history rather than its message volume.
    """
    known_from = unix_micros(ceil_time("kafka_timestamp", HOUR)).alias("known_from")
    candidates = readings.groupBy(known_from, *LOCATION_KEY).agg(
        F.max(struct("weather_time", *VERSION_COLUMNS, *MEASUREMENTS)).alias(
            "candidate"
        ),
        F.max(unix_micros("kafka_timestamp")).alias("last_sent"),
    )
    location_window = Window.partitionBy(*LOCATION_KEY).orderBy("known_from")
    validity_intervals = candidates.withColumns(
        {
            "known": F.max("candidate").over(cumulative_frame(location_window)),
            "known_until": coalesce(
                lead("known_from").over(location_window) - 1, "last_sent"
            ),
        }
    )
    hours = sequence("known_from", "known_until", lit(micros(HOUR)))
    return (
        validity_intervals.filter("known_from <= known_until")
        .withColumn("hour", explode(hours))
        .select(
            *LOCATION_KEY,
            timestamp_micros("hour").alias("as_of"),
            *(
                f"known.{name}"
                for name in ("weather_time", *MEASUREMENTS, "kafka_timestamp")
            ),
        )
    )
