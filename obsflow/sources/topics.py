"""Message topics backed by Kafka or by a directory with the same schema."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from copy import copy
from typing import Protocol, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, get, lit, struct, when

from obsflow import schemas
from obsflow.functions.columns import floor_div
from obsflow.operators.reuse import holding
from obsflow.operators.series import with_row_number
from obsflow.sources import files
from obsflow.sources.logs import AppendLog
from obsflow.weather import TOPIC

# Require acks from all in-sync replicas, make retries idempotent, and time out after ten seconds.
_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.request.timeout.ms": "9000",
    "kafka.delivery.timeout.ms": "10000",
}

# Start from the earliest offset and split large partition backlogs across tasks.
_CONSUMER_OPTIONS = {"startingOffsets": "earliest", "maxRecordsPerPartition": 1_000_000}

# Maps this project's column names to the Kafka connector's.
_KAFKA_COLUMNS = {
    "message_key": "key",
    "message_value": "value",
    "topic": "topic",
    "kafka_partition": "partition",
    "kafka_offset": "offset",
    "message_timestamp": "timestamp",
    "timestamp_type": "timestampType",
}


class Topic(Protocol):
    """Interface for publishing unkeyed messages and reading them as ``schemas.MESSAGES`` rows."""

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish each row's ``message_value``, raising if any cannot be delivered.

        Implementations may use ``idempotency_key`` to skip a repeated call.
        """

    def read(self) -> DataFrame:
        """Return the messages currently in the topic."""

    def read_stream(self) -> DataFrame:
        """Stream messages starting from the earliest offset."""

    def backlog(self, checkpoint: str) -> AbstractContextManager[Self]:
        """Provide a topic to drain within the context. It may omit already processed messages."""


class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str = TOPIC,
        max_batch_messages: int | None = None,
    ):
        self.spark = spark
        self.name = name
        self._servers = {"kafka.bootstrap.servers": bootstrap_servers}
        self._limit = (
            {"maxOffsetsPerTrigger": max_batch_messages} if max_batch_messages else {}
        )

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> None:
        """Publish messages from the executors. Kafka assigns partitions and offsets."""
        writer = messages.select(col("message_value").alias("value")).write
        writer.save(
            format="kafka", topic=self.name, **self._servers, **_PRODUCER_OPTIONS
        )

    def read(self) -> DataFrame:
        """Return the messages still retained by the broker."""
        return self._load(self.spark.read)

    def read_stream(self) -> DataFrame:
        """Stream messages from the earliest offset, or resume from a checkpoint."""
        return self._load(self.spark.readStream, **self._limit)

    def backlog(self, checkpoint: str) -> AbstractContextManager[Self]:
        """Provide this topic unchanged, since checkpointed offsets skip processed messages."""
        return nullcontext(self)

    def _load(self, reader, **options) -> DataFrame:
        options.update(self._servers, subscribe=self.name, **_CONSUMER_OPTIONS)
        df = reader.load(format="kafka", **options)
        return df.select(
            *(col(source).alias(alias) for alias, source in _KAFKA_COLUMNS.items())
        )


def _get_free_position(rank: Column, end_offsets: Sequence[int]) -> Column:
    """Return the unused position at zero-based ``rank``, ordered by offset and then partition."""
    position = lit(None)
    for base_offset in sorted(set(end_offsets)):
        eligible = [
            partition for partition, end in enumerate(end_offsets) if end <= base_offset
        ]
        index = rank - sum(
            base_offset - end_offsets[partition] for partition in eligible
        )
        round_robin_position = struct(
            get(lit(eligible), (index % len(eligible)).cast("int")).alias(
                "kafka_partition"
            ),
            (floor_div(index, len(eligible)) + base_offset).alias("kafka_offset"),
        )
        position = when(index >= 0, round_robin_position).otherwise(position)
    return position


class FolderTopic:
    """A topic stored as a Parquet log, for deployments and backfills without a broker.

    Each message goes to the partition with the lowest end offset, so offsets are consecutive
    within a partition and later messages have higher versions. The log can be seeded with a copy
    of a Kafka topic, in which case its offsets are continued. Concurrent publishers are not
    supported. The optional ``message_timestamp`` and ``message_id`` columns set the broker
    timestamp and the order within one call. The timestamp defaults to the current time.
    """

    partitions = 8

    def __init__(self, spark: SparkSession, path: str, name: str = TOPIC):
        self.name = name
        self.log = AppendLog(spark, path, schemas.MESSAGES)
        self._last_call = f"{path}/_last_call"

    def publish(self, messages: DataFrame, idempotency_key: str | None = None) -> None:
        """Append messages atomically. A call with a repeated ``idempotency_key`` is a no-op."""
        if idempotency_key and self.log.find(idempotency_key):
            return
        segment = idempotency_key or uuid4().hex
        end_offsets = self.end_offsets()
        files.write_note(self.log.spark, self._last_call, [segment, *end_offsets])
        order_by = [
            name
            for name in ("message_timestamp", "message_id")
            if name in messages.columns
        ]
        position = _get_free_position(col("number") - 1, end_offsets)
        envelope = {
            "message_key": lit(None).cast("binary"),
            "topic": lit(self.name),
            "kafka_partition": position["kafka_partition"],
            "kafka_offset": position["kafka_offset"],
            "timestamp_type": lit(0),
        }
        if "message_timestamp" not in order_by:
            envelope["message_timestamp"] = current_timestamp()
        with holding(self.log.spark, "messages") as materialize:
            numbered_df = with_row_number(messages, "number", order_by, materialize)
            self.log.append(numbered_df.withColumns(envelope), segment)

    def read(self) -> DataFrame:
        """Return all messages published so far."""
        return self.log.read()

    def read_stream(self) -> DataFrame:
        """Stream existing messages, followed by new ones as they are published."""
        return self.log.read_stream()

    @contextmanager
    def backlog(self, checkpoint: str) -> Iterator[Self]:
        """Yield a copy of this topic that reads from the log's backlog."""
        backlog_topic = copy(self)
        with self.log.backlog(checkpoint) as backlog_topic.log:
            yield backlog_topic

    def end_offsets(self) -> list[int]:
        """Return the next offset for each partition that this topic publishes to.

        Uses the last publish's starting offsets and segment, falling back to a full scan.
        """
        zero_offsets = [0] * self.partitions
        if not files.exists(self.log.spark, self.log.path):
            return zero_offsets
        segment, *start_offsets = files.read_json_metadata(
            self.log.spark, self._last_call, [""]
        )
        if len(start_offsets) != self.partitions:
            stored_df, start_offsets = self.read(), zero_offsets
        elif not (stored_df := self.log.find(segment)):
            return start_offsets
        in_range_df = stored_df.filter(
            col("kafka_partition").between(0, self.partitions - 1)
        )
        ends = dict(
            in_range_df.groupBy("kafka_partition")
            .agg(F.max("kafka_offset") + 1)
            .collect()
        )
        return [
            ends.get(partition, offset)
            for partition, offset in enumerate(start_offsets)
        ]
