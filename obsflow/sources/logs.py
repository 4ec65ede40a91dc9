"""Append-only logs that support batch and streaming reads."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from copy import copy
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from obsflow.operators.reuse import materialize
from obsflow.schemas import Schema, to_ddl
from obsflow.sources import files

# Maximum segments per shard. Shard 0 is the log root; later shards are its shelf-N subdirectories.
SHELF_SEGMENTS = 256
_SHELF_PREFIX = "shelf-"


class AppendLog:
    """A directory of immutable Parquet segments, each published atomically.

    Spark's streaming file sink would hide files added by batch jobs and skip batches after a
    checkpoint is lost. Named segments let streaming and batch jobs share a log.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        max_batch_files: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.max_batch_files = max_batch_files
        self._followed = path

    def append(self, df: DataFrame, segment: str | None = None) -> DataFrame:
        """Append ``df`` as one segment and return the stored segment.

        An existing segment with the same name is left unchanged, so retries are idempotent.
        """
        if segment and (existing_df := self.find(segment)):
            return existing_df
        segment_dir = self._new_folder(segment or uuid4().hex)
        files.publish_folder(df.select(*self.schema), segment_dir)
        return files.read_parquet(self.spark, self.schema, segment_dir)

    def find(self, segment: str) -> DataFrame | None:
        """Read the named segment, or return ``None`` if it does not exist."""
        for shard in range(self._last_shelf(), -1, -1):
            if files.exists(
                self.spark, segment_dir := f"{self._shelf(shard)}/{segment}"
            ):
                return files.read_parquet(self.spark, self.schema, segment_dir)
        return None

    def pending(self, df: DataFrame) -> AbstractContextManager:
        """Stage ``df`` and append it when the context exits without an error."""
        return files.pending_folder(
            df.select(*self.schema), self._new_folder(uuid4().hex)
        )

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the log does not exist."""
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return files.read_parquet(self.spark, self.schema, *paths)

    def read_stream(self) -> DataFrame:
        """Stream the existing rows, followed by new rows as they are appended."""
        files.make_folder(self.spark, self.path)
        reader = self._stream_reader().schema(to_ddl(self.schema))
        return reader.parquet(self._followed, recursiveFileLookup=True)

    @contextmanager
    def backlog(self, checkpoint_dir: str) -> Iterator[Self]:
        """Yield a view of the log whose stream skips shards fully consumed by earlier runs.

        The caller must drain the stream inside the context. A stream lists all its files on every
        run, so without pruning the listing cost would grow with the log's history.
        """
        offset_path = f"{checkpoint_dir}/first-unread-shelf"
        unread_log = copy(self)
        first_shard = files.read_json_metadata(self.spark, offset_path, 0)
        last_shard = self._last_shelf()
        if first_shard:
            shard_ids = ",".join(map(str, range(first_shard, last_shard + 1)))
            unread_log._followed = f"{self.path}/{_SHELF_PREFIX}{{{shard_ids}}}"
        yield unread_log
        if last_shard > first_shard:
            files.write_note(self.spark, offset_path, last_shard)

    def _last_shelf(self) -> int:
        shard_dirs = files.glob_modification_times(
            self.spark, self.path, f"{_SHELF_PREFIX}*"
        )
        return max(
            (int(name.removeprefix(_SHELF_PREFIX)) for name in shard_dirs), default=0
        )

    def _shelf(self, shard: int) -> str:
        return f"{self.path}/{_SHELF_PREFIX}{shard}" if shard else self.path

    def _new_folder(self, segment: str) -> str:
        last_shard = self._last_shelf()
        is_full = (
            len(
                files.glob_modification_times(
                    self.spark, self._shelf(last_shard), "[^_.]*"
                )
            )
            >= SHELF_SEGMENTS
        )
        return f"{self._shelf(last_shard + is_full)}/{segment}"

    def _stream_reader(self) -> DataStreamReader:
        options = (
            {"maxFilesPerTrigger": self.max_batch_files} if self.max_batch_files else {}
        )
        return self.spark.readStream.options(**options)


class DeltaLog(AppendLog):
    """An append-only log backed by a Delta table. Requires the Delta JARs and extensions.

    Streams discover new rows from the transaction log instead of listing the whole segment
    directory for every micro-batch.
    """

    table_format = "delta"

    def append(self, df: DataFrame, segment: str | None = None) -> DataFrame:
        """Append ``df`` in one commit and return its rows.

        ``segment`` has the form ``<app_id>-<version>``, with an increasing version. Delta ignores
        versions already committed for that app ID, so retries are idempotent.
        """
        df, txn_options = df.select(*self.schema), {}
        if segment:
            app_id, _, version = segment.rpartition("-")
            txn_options = {"txnAppId": app_id, "txnVersion": int(version)}
        else:
            # If df is derived from this log, recomputing it after the append gives different rows.
            df = materialize(df, "appended")
        df.write.save(self.path, self.table_format, "append", **txn_options)
        return df

    @contextmanager
    def pending(self, df: DataFrame) -> Iterator[None]:
        """Append ``df`` when the context exits without an error."""
        yield
        self.append(df)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the log does not exist."""
        if not files.exists(self.spark, self.path):
            return files.read_parquet(self.spark, self.schema)
        return self.spark.read.load(self.path, self.table_format)

    def read_stream(self) -> DataFrame:
        """Stream the existing rows, followed by new rows as they are appended."""
        if not files.exists(self.spark, self.path):
            self.read().write.save(self.path, self.table_format, "ignore")
        return self._stream_reader().load(self.path, self.table_format)
