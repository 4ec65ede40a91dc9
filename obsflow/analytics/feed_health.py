"""Reports on feed completeness, ordering and duplication."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    struct,
    when,
)

from obsflow.analytics.selection import get_latest_versions
from obsflow.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    micros,
    micros_between,
    period_number,
)
from obsflow.functions.columns import floor_div
from obsflow.functions.offsets import (
    BLOCK,
    OFFSETS_PER_BLOCK,
    count_messages,
    offset_block,
)
from obsflow.operators.payloads import flatten_observations
from obsflow.operators.quality import is_valid
from obsflow.operators.reuse import (
    KEY_HASH,
    broadcast_if_small,
    build_lookup_table,
    materialize,
    repartition_by_key_hash,
)
from obsflow.operators.series import (
    CHUNK,
    preceding_frame,
    with_balanced_chunks,
    with_preceding_max,
)
from obsflow.operators.skew import split_hot_keys
from obsflow.plans.bronze import last_offsets
from obsflow.weather import (
    LOCATION_KEY,
    MEASUREMENTS,
    OBSERVATION_KEY,
    KAFKA_POSITION_COLUMNS,
    VERSION_COLUMNS,
    WEATHER,
)

# Sort Kafka partitions in chunks of this many offsets, so one partition can use the whole cluster.
OFFSET_CHUNK_SIZE = 2**15

# Skew threshold: a single task can sort this many rows for a location in well under a second.
HOT_LOCATION_ROWS = 50_000


def duplicate_observations(readings: DataFrame) -> DataFrame:
    """Return duplicated observations with counts of rows, messages and measurement variants."""
    # Two distinct counts plus a plain count would expand the rows 3x; grouping sets only 2x.
    grouping_sets = [
        (*OBSERVATION_KEY, *KAFKA_POSITION_COLUMNS),
        (*OBSERVATION_KEY, *MEASUREMENTS),
    ]
    is_message = isnotnull("kafka_offset")
    return (
        readings.groupingSets(
            grouping_sets, *OBSERVATION_KEY, *KAFKA_POSITION_COLUMNS, *MEASUREMENTS
        )
        .count()
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.sum(when(is_message, col("count"))).alias("row_count"),
            count_if(is_message).alias("message_count"),
            count_if(~is_message).alias("variant_count"),
        )
        .filter(col("row_count") > 1)
    )


def layer_reconciliation(raw_rows: DataFrame) -> DataFrame:
    """Count the raw rows that are duplicates, rejected, superseded or in silver, per broker hour.

    Versions are ordered by broker time first, so an observation's latest version falls in the
    last broker hour it appears in. Counts per observation and hour are therefore sufficient:
    payloads are parsed once and messages do not need to be ranked.
    """
    passes_rules = is_valid(WEATHER.rules)
    flattened = flatten_observations(raw_rows).select(
        floor_time("kafka_timestamp", HOUR).alias("broker_hour"),
        *(when(passes_rules, col(name)).alias(name) for name in OBSERVATION_KEY),
        *KAFKA_POSITION_COLUMNS,
    )
    counts = flattened.groupBy("broker_hour", *OBSERVATION_KEY).agg(
        count("*").alias("rows"),
        count_distinct(*KAFKA_POSITION_COLUMNS).alias("messages"),
    )
    message_count = col("messages")
    is_rejected = isnull("weather_time")
    last_hour = F.max("broker_hour").over(Window.partitionBy(*OBSERVATION_KEY))
    silver_count = (~is_rejected & (col("broker_hour") == last_hour)).cast("int")
    superseded_count = when(is_rejected, 0).otherwise(message_count - col("winners"))
    return (
        counts.withColumn("winners", silver_count)
        .groupBy("broker_hour")
        .agg(
            F.sum("rows").alias("raw_rows"),
            F.sum(col("rows") - message_count).alias("repeated_rows"),
            F.sum(when(is_rejected, message_count).otherwise(0)).alias("rejected_rows"),
            F.sum(superseded_count).alias("superseded_rows"),
            F.sum("winners").alias("silver_rows"),
        )
    )


def _first_last_message_aggs() -> list[Column]:
    """Build aggregates for the offset and time of a group's ``first`` and ``last`` message."""
    return [
        struct(
            offset_agg("kafka_offset").alias("offset"),
            time_agg("kafka_timestamp", "kafka_offset").alias("time"),
        ).alias(name)
        for name, offset_agg, time_agg in (
            ("first", F.min, min_by),
            ("last", F.max, max_by),
        )
    ]


def offset_gaps(raw_rows: DataFrame, chunk: int = OFFSET_CHUNK_SIZE) -> DataFrame:
    """Find missing offset ranges between the stored offsets of each Kafka partition.

    A contiguous block of offsets is sorted as a single range. Only blocks with gaps are
    re-read and sorted at the message level.
    """
    messages = raw_rows.withColumn("offset_block", offset_block())
    is_contiguous = (
        count_messages() == F.max("kafka_offset") - F.min("kafka_offset") + 1
    )
    blocks = materialize(
        messages.groupBy(*BLOCK).agg(
            *_first_last_message_aggs(), is_contiguous.alias("whole")
        ),
        "blocks",
    )
    blocks_with_gaps = broadcast_if_small(blocks.filter("NOT whole").select(*BLOCK))
    message_ranges = (
        messages.join(blocks_with_gaps, list(BLOCK), "left_semi")
        .groupBy(*KAFKA_POSITION_COLUMNS)
        .agg(*_first_last_message_aggs())
    )
    columns = ["kafka_partition", "first", "last"]
    offset_ranges = with_preceding_max(
        blocks.filter("whole").select(columns).union(message_ranges.select(columns)),
        "previous",
        col("last"),
        key=["kafka_partition"],
        order=["first.offset"],
        chunk=floor_div(
            "first.offset", math.ceil(chunk / OFFSETS_PER_BLOCK) * OFFSETS_PER_BLOCK
        ),
        summarised=blocks,
    )
    previous_offset = col("previous.offset")
    next_offset = col("first.offset")
    return offset_ranges.filter(previous_offset + 1 < next_offset).select(
        "kafka_partition",
        (previous_offset + 1).alias("first_missing"),
        (next_offset - 1).alias("last_missing"),
        (next_offset - previous_offset - 1).alias("missing_count"),
        col("previous.time").alias("before_timestamp"),
        col("first.time").alias("after_timestamp"),
    )


def consumer_lag(messages: DataFrame, raw_rows: DataFrame) -> DataFrame:
    """Report each Kafka partition's backlog beyond the highest offset stored in the raw log."""
    stored_offsets = build_lookup_table(
        last_offsets(raw_rows).withColumnRenamed("last_offset", "stored_offset")
    )
    # Add a null-offset row for every stored partition, so idle partitions are reported too.
    message_sizes = messages.select(
        *KAFKA_POSITION_COLUMNS,
        "message_timestamp",
        octet_length("message_value").alias("size"),
    ).unionByName(stored_offsets.select("kafka_partition"), allowMissingColumns=True)
    offset = col("kafka_offset")
    is_pending = coalesce(offset > col("stored_offset"), offset.isNotNull())
    return (
        message_sizes.join(stored_offsets, "kafka_partition", "left")
        .groupBy("kafka_partition")
        .agg(
            F.max(offset).alias("broker_offset"),
            F.max("stored_offset").alias("stored_offset"),
            count_if(is_pending).alias("backlog_messages"),
            F.sum(coalesce(when(is_pending, col("size")), lit(0))).alias(
                "backlog_bytes"
            ),
            F.min(when(is_pending, col("message_timestamp"))).alias("oldest_waiting"),
        )
    )


def lateness_bound_losses(
    readings: DataFrame,
    delays_minutes: Sequence[int] = (15, 60, 360, 1440),
    chunk: int = OFFSET_CHUNK_SIZE,
) -> DataFrame:
    """Count the messages and latest versions each watermark delay would drop, per Kafka partition.

    Lateness is how far a message's event time lags the maximum seen so far in its partition.
    """
    columns = [*KAFKA_POSITION_COLUMNS, "weather_time"]
    latest_versions = get_latest_versions(readings).select(
        *columns, lit(True).alias("wins")
    )
    messages = (
        readings.select(*columns, lit(False).alias("wins"))
        .union(latest_versions)
        .groupBy(*columns)
        .agg(F.max("wins").alias("wins"))
    )
    with_max_event_time = with_preceding_max(
        messages,
        "front",
        col("weather_time"),
        key=["kafka_partition"],
        order=["kafka_offset"],
        chunk=floor_div("kafka_offset", chunk),
        summarised=readings,
    )

    def count_dropped(delay_minutes: int) -> Column:
        is_late = micros_between("weather_time", "front") > micros(
            delay_minutes * MINUTE
        )
        return struct(
            lit(delay_minutes).alias("bound_minutes"),
            count("*").alias("message_count"),
            count_if(is_late).alias("late_count"),
            count_if(is_late & col("wins")).alias("late_winner_count"),
        )

    return (
        with_max_event_time.groupBy("kafka_partition")
        .agg(array(*map(count_dropped, delays_minutes)).alias("losses"))
        .select("kafka_partition", inline("losses"))
    )


def observation_gaps(observations: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between a location's consecutive observations.

    Such a gap cannot fit within a clock hour, so only each hour's first and last time are sorted.
    """
    hourly_bounds = observations.groupBy(
        *LOCATION_KEY, period_number("weather_time", HOUR).alias("hour")
    ).agg(
        F.min("weather_time").alias("first_time"),
        F.max("weather_time").alias("last_time"),
    )
    location_window = Window.partitionBy(*LOCATION_KEY).orderBy("hour")
    intervals = hourly_bounds.select(
        *LOCATION_KEY,
        lag("last_time").over(location_window).alias("gap_start"),
        col("first_time").alias("gap_end"),
        (col("hour") - lag("hour").over(location_window) - 1).alias("empty_hours"),
    )
    return intervals.filter(micros_between("gap_start", "gap_end") > micros(HOUR))


def _aggregate_feed_health(messages: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate health metrics from deduplicated messages.

    Requires a ``front`` column holding the maximum event time of the preceding messages.
    """
    return messages.groupBy(*group_columns).agg(
        count("*").alias("message_count"),
        count_distinct("weather_time").alias("observation_count"),
        F.min("weather_time").alias("first_time"),
        F.max("weather_time").alias("last_time"),
        count_if(col("weather_time") < col("front")).alias("out_of_order_count"),
    )


def location_feed_health(
    readings: DataFrame,
    stale_after: timedelta = HOUR,
    hot_rows: int = HOT_LOCATION_ROWS,
    chunks: int | None = None,
) -> DataFrame:
    """Report volume, duplication, freshness and out-of-order messages per location.

    Locations with more than ``hot_rows`` rows are split across tasks to mitigate skew.
    """
    regular_readings, hot_readings = split_hot_keys(
        readings.select(*OBSERVATION_KEY, *VERSION_COLUMNS), LOCATION_KEY, hot_rows
    )
    event_time = col("weather_time")
    preceding_window = preceding_frame(
        Window.partitionBy(KEY_HASH, *LOCATION_KEY).orderBy(*VERSION_COLUMNS)
    )
    messages = repartition_by_key_hash(regular_readings, LOCATION_KEY).distinct()
    health = _aggregate_feed_health(
        messages.withColumn("front", F.max(event_time).over(preceding_window)),
        KEY_HASH,
        *LOCATION_KEY,
    ).drop(KEY_HASH)
    if hot_readings is not None:
        chunked = with_balanced_chunks(
            hot_readings.distinct(), LOCATION_KEY + VERSION_COLUMNS, chunks
        )
        messages = with_preceding_max(
            chunked, "front", event_time, LOCATION_KEY, VERSION_COLUMNS, col(CHUNK)
        )
        health = health.union(_aggregate_feed_health(messages, *LOCATION_KEY))

    global_max_time = readings.select(F.max(event_time)).scalar()
    is_stale = micros_between("last_time", global_max_time) > micros(stale_after)
    return health.select(
        *health.columns[:-1], is_stale.alias("stale"), "out_of_order_count"
    )
