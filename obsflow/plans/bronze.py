"""Bronze layer: ingest topic messages into the raw log, and backfill and compact it."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, octet_length

from obsflow import schemas
from obsflow.functions.clock import local_date
from obsflow.functions.offsets import BLOCK, count_messages, offset_block
from obsflow.operators.payloads import decode_envelope
from obsflow.operators.reuse import MAX_BROADCAST_KEYS, build_lookup_table, materialize
from obsflow.sources.logs import AppendLog
from obsflow.sources.tables import KeyedTable, Partitioning
from obsflow.sources.topics import Topic
from obsflow.streaming.runner import (
    NO_TRIGGER_DELAY,
    CONTINUOUS,
    StreamJob,
    validate_run_mode,
    run_stream,
)
from obsflow.weather import KAFKA_POSITION_COLUMNS


def start_bronze(
    topic: Topic,
    bronze: AppendLog,
    checkpoint: str,
    mode: str = CONTINUOUS,
    interval: timedelta = NO_TRIGGER_DELAY,
) -> StreamJob:
    """Append every topic message to the raw log, unparsed and exactly once.

    Each batch is written to a segment named after it, so replaying it after a crash is idempotent.
    """
    validate_run_mode(mode)
    messages = decode_envelope(topic.read_stream())
    return run_stream(messages, bronze.append, checkpoint, mode, interval)


def last_offsets(messages: DataFrame) -> DataFrame:
    """Return the highest offset in each Kafka partition as ``last_offset``."""
    return messages.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("last_offset")
    )


def catch_up(messages: DataFrame, bronze: AppendLog) -> DataFrame:
    """Backfill messages whose partition and offset are not in the log, e.g. after checkpoint loss.

    Returns the appended rows; ``fills_hole`` flags those below their partition's last stored offset.
    """
    existing_df = bronze.read()
    first_offsets = messages.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset")
    )
    offset_bounds = build_lookup_table(
        first_offsets.join(last_offsets(existing_df), "kafka_partition")
    )
    # The log retains far more history than the broker, so shuffle only the overlapping offsets.
    existing_offsets = (
        existing_df.join(offset_bounds, "kafka_partition")
        .filter(col("kafka_offset") >= col("first_offset"))
        .select(*KAFKA_POSITION_COLUMNS)
        .distinct()
    )
    appended_df = bronze.append(
        decode_envelope(messages).join(
            existing_offsets, list(KAFKA_POSITION_COLUMNS), "left_anti"
        )
    )
    fills_gap = coalesce(col("kafka_offset") < col("last_offset"), lit(False))
    return appended_df.join(offset_bounds, "kafka_partition", "left").select(
        *schemas.BRONZE, fills_gap.alias("fills_hole")
    )


def deduplicate_by_offset(
    raw_df: DataFrame, max_blocks: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return one row per Kafka partition and offset.

    Duplicates occur in contiguous ranges after checkpoint loss. Affected blocks are found from the
    offsets alone, and only their payloads are shuffled unless there are more than ``max_blocks``.
    """
    messages = raw_df.withColumn("offset_block", offset_block())
    block_key = list(BLOCK)
    blocks = messages.groupBy(block_key).agg(
        (count("*") > count_messages()).alias("has_copies")
    )
    affected_blocks = materialize(
        blocks.filter("has_copies").select(block_key), "doubled-blocks"
    )
    if affected_blocks.count() > max_blocks:
        return raw_df.dropDuplicates(list(KAFKA_POSITION_COLUMNS))
    unique_df, affected_df = (
        messages.join(broadcast(affected_blocks), block_key, how)
        for how in ("anti", "semi")
    )
    return unique_df.unionByName(
        affected_df.dropDuplicates(list(KAFKA_POSITION_COLUMNS))
    ).select(*raw_df.columns)


def compact(raw_df: DataFrame, path: str, since: date | None = None) -> DataFrame:
    """Deduplicate the raw log by Kafka position and write it to ``path``, partitioned by UTC date.

    Overwrites the date partitions present in ``raw_df``, from ``since`` onwards if given.
    Returns statistics for the written log and the number of duplicates removed, per date and
    Kafka partition.
    """
    date_filter = lit(True)
    if since:
        date_filter = col("kafka_timestamp") >= datetime.combine(since, time.min, UTC)
    raw_df = raw_df.filter(date_filter)
    log_date = local_date("kafka_timestamp", "UTC")
    compacted_table = KeyedTable(
        raw_df.sparkSession,
        path,
        schemas.BRONZE,
        KAFKA_POSITION_COLUMNS,
        Partitioning("log_date", log_date),
    )
    compacted_table.write(deduplicate_by_offset(raw_df), in_pieces=False)

    group_keys = [log_date.alias("log_date"), "kafka_partition"]
    stats_df = (
        compacted_table.read()
        .filter(date_filter)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("message_count"),
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
            F.sum(coalesce(octet_length("raw_json"), lit(0))).alias("payload_bytes"),
        )
    )
    return stats_df.join(
        raw_df.groupBy(*group_keys).count(), ["log_date", "kafka_partition"]
    ).select(
        *stats_df.columns, (col("count") - col("message_count")).alias("removed_rows")
    )
