"""Base class for materialized views maintained by a streaming query."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from obsflow.feed import Feed
from obsflow.plans.layers import Layout
from obsflow.schemas import Schema
from obsflow.sources.tables import KeyedTable
from obsflow.streaming.runner import NO_TRIGGER_DELAY, CONTINUOUS, StreamJob, run_stream
from obsflow.weather import WEATHER


@dataclass
class StreamView(ABC):
    """A materialized view that stores its tables and checkpoint under one directory.

    Views have no watermark, so late data is never dropped. Each batch looks up its keys in the
    ``layout`` partitions it affects, so large feeds should partition by hour rather than by day.
    """

    spark: SparkSession
    path: str
    _: KW_ONLY
    feed: Feed = WEATHER
    layout: Layout = Layout()

    input_columns = ("*",)
    output_mode = "append"

    def start(
        self,
        *streams: DataFrame,
        mode: str = CONTINUOUS,
        interval: timedelta = NO_TRIGGER_DELAY,
    ) -> StreamJob:
        """Start processing the input streams, resuming from the view's checkpoint."""
        return run_stream(
            self.prepare(*streams),
            lambda batch, _batch_name: self.apply(batch),
            f"{self.path}/checkpoint",
            mode,
            interval,
            self.output_mode,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream.select(*self.input_columns)

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the view's tables from one prepared micro-batch. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's contents as of the last processed batch."""

    def _table(
        self, name: str, schema: Schema, key: Sequence[str], time_column: str
    ) -> KeyedTable:
        """Return a table under this view's path, partitioned by UTC period of ``time_column``."""
        return self.layout.table(
            self.spark, f"{self.path}/{name}", schema, key, time_column, "UTC"
        )
