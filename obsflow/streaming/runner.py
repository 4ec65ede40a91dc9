"""Lifecycle management for checkpointed micro-batch streaming queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

CONTINUOUS = "continuous"
AVAILABLE_NOW = "available-now"
RUN_MODES = (CONTINUOUS, AVAILABLE_NOW)

NO_TRIGGER_DELAY = timedelta(0)

BatchHandler = Callable[[DataFrame, str], object]
"""Takes a micro-batch and its name. After a crash, the same batch is retried with the same name."""


def batch_number(batch_name: str) -> int:
    """Return the numeric suffix of a batch name."""
    return int(batch_name.rpartition("-")[2])


def validate_run_mode(mode: str) -> None:
    """Raise ``ValueError`` if ``mode`` is not a supported run mode."""
    if mode not in RUN_MODES:
        raise ValueError(f"The run mode must be {' or '.join(RUN_MODES)}, not {mode!r}")


class StreamJob:
    """A running streaming query. When used as a context manager, it stops the query on exit.

    If the batch handler fails, ``catch_up`` and ``wait`` re-raise the original exception.
    """

    def __init__(self, writer: DataStreamWriter, handler: BatchHandler):
        self._handle = handler
        self._busy = threading.Lock()
        self._stopping = False
        self._failure: Exception | None = None
        self.query = writer.foreachBatch(self._run_batch).start()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batch names are stable across restarts
        # and unique across checkpoints.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with self._busy:
            if self._stopping:
                raise InterruptedError(
                    "The stream is stopping; its next run takes this batch"
                )
            try:
                self._handle(batch, f"{query_id}-{batch_id:09d}")
            except Exception as error:
                self._failure = error
                raise

    @contextmanager
    def _handler_errors(self) -> Iterator[None]:
        try:
            yield
        except StreamingQueryException:
            if self._failure:
                raise self._failure from None
            raise

    def catch_up(self) -> None:
        """Block until all input that arrived before this call has been processed."""
        with self._handler_errors():
            # Wait twice: a poll that started before the input arrived can end the first wait.
            self.query.processAllAvailable()
            self.query.processAllAvailable()

    def wait(self, seconds: float | None = None) -> bool:
        """Block until the query terminates or ``seconds`` elapse. Return whether it terminated."""
        with self._handler_errors():
            self.query.awaitTermination(seconds)
        return not self.query.isActive

    def stop(self) -> None:
        """Stop the query after the current batch finishes, to avoid interrupting a write."""
        self._stopping = True
        with self._busy:
            pass
        self.query.stop()

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *error) -> None:
        self.stop()


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    mode: str = CONTINUOUS,
    interval: timedelta = NO_TRIGGER_DELAY,
    output_mode: str = "append",
) -> StreamJob:
    """Start a query that passes each micro-batch to ``handler``, resuming from ``checkpoint``.

    ``continuous`` runs micro-batches until stopped, at most one per ``interval``.
    ``available-now`` terminates after processing the input available at startup.
    """
    validate_run_mode(mode)
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if mode == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval.total_seconds():f} seconds")
    return StreamJob(writer, handler)
