"""Replay of captured tables through streaming jobs, for backfills and restart testing."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from obsflow.sources.files import create_temp_dir
from obsflow.sources.logs import AppendLog
from obsflow.streaming.runner import AVAILABLE_NOW, CONTINUOUS, StreamJob


class Replay:
    """Replays every row of a table, unchanged, in chunks covering equal arrival time ranges.

    Rows are appended to ``log``. If no log is given, the selected ``columns`` are written to a new
    log in a temporary directory. ``arrival_column`` must not contain nulls.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_column: str,
        log: AppendLog | None = None,
        columns: Sequence[str] = ("*",),
        num_chunks: int = 3,
    ):
        spark = df.sparkSession
        schema = dict(df.select(*columns).dtypes)
        self.log = log or AppendLog(spark, create_temp_dir(spark, "replay"), schema)
        micros = unix_micros(arrival_column)
        first, last = (
            value or 0 for value in df.select(F.min(micros), F.max(micros)).first()
        )
        boundaries = [
            timestamp_micros(lit(first + (last + 1 - first) * index // num_chunks))
            for index in range(num_chunks + 1)
        ]
        self._waiting = [
            df.filter((col(arrival_column) >= start) & (col(arrival_column) < end))
            for start, end in zip(boundaries, boundaries[1:])
        ]

    @property
    def portions_left(self) -> int:
        """The number of chunks left to replay."""
        return len(self._waiting)

    def deliver(self) -> None:
        """Append the next chunk to the log."""
        self.log.append(self._waiting.pop(0))

    def in_transit(self) -> AbstractContextManager:
        """Stage the next chunk and commit it to the log when the context exits."""
        return self.log.pending(self._waiting.pop(0))


def replay_with_restart(start_job: Callable[[str], StreamJob], *inputs: Replay) -> None:
    """Run a job over replayed inputs, restarting it before the last chunk.

    ``start_job`` starts the job in a given run mode. The job first runs continuously, with each
    chunk staged while the previous one is processed. It is stopped before the last chunk is
    committed, then resumes from its checkpoint to process the rest. All inputs must have the same
    number of chunks.
    """
    for replay in inputs:
        replay.deliver()
    with start_job(CONTINUOUS) as job:
        while inputs[0].portions_left:
            with ExitStack() as stack:
                for replay in inputs:
                    stack.enter_context(replay.in_transit())
                job.catch_up()
                if not inputs[0].portions_left:
                    job.stop()
    start_job(AVAILABLE_NOW).wait()
