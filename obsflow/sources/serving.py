"""Serving table that exposes gold data by local hour to external consumers."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, lit, substring

from obsflow import schemas
from obsflow.functions.clock import parse_wall_clock
from obsflow.functions.compare import has_changed
from obsflow.operators.merge import (
    is_insert_or_update,
    classify_merge_actions,
    latest_per_key,
)
from obsflow.operators.reuse import cached, staged
from obsflow.sources import files
from obsflow.weather import LOCATION_KEY, METRICS

PRIMARY_KEY = ("local_hour", *LOCATION_KEY)
REQUIRED = ("observation_count", "updated_at")

_ROW = {**schemas.SERVING, "export_id": "bigint"}
_STORED_ROW = {**_ROW, "commit_number": "bigint"}

# Tiered compaction: every 16th commit compacts the previous 15, every 256th the previous 255, etc.
_FOLD = 16
_FOLD_LEVELS = 7


class ServingTable(Protocol):
    """A table that applies each export atomically."""

    def read(self) -> DataFrame:
        """Return the current row for each primary key."""

    def upsert(self, df: DataFrame, export_id: int) -> int:
        """Stage and merge ``df``, and return the affected row count.

        ``df`` must match ``schemas.STAGING`` and satisfy the table's constraints. New keys are
        inserted, and existing rows are updated only if a metric changed. Any error leaves the
        table unchanged.
        """


def _get_active_commits(last_commit: int) -> list[int]:
    """Return the commits not yet compacted into a later one as of ``last_commit``."""
    steps = (_FOLD**level for level in range(_FOLD_LEVELS))
    tiers = (
        range(last_commit - last_commit % (step * _FOLD) + step, last_commit + 1, step)
        for step in steps
    )
    return [number for tier in tiers for number in tier]


class FolderServingTable:
    """A file-based serving table for deployments without a database.

    Each export commits by publishing one directory of inserted and updated rows, partitioned by
    date, and reads existing files only for the dates it covers. The latest commit determines the
    current row for each primary key. Commits are compacted into later ones, so a million exports
    leave fewer than 80 directories to read. Superseded commits are no longer needed but are never
    deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise ValueError("The serving table's path is not set")
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``export_id`` that last wrote it, if any."""
        commit_dirs = [
            self._folder(number) for number in _get_active_commits(self._last_commit())
        ]
        return self._current(commit_dirs).select(*_ROW)

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``, which must match ``schemas.SERVING``."""
        self._commit(df.withColumn("export_id", lit(None).cast("bigint")), number=1)

    def upsert(self, df: DataFrame, export_id: int) -> int:
        """Stage a fresh copy of ``df``, merge it atomically and return the affected row count."""
        next_commit = self._last_commit() + 1
        observation = Observation()
        dates_agg = concat_ws(",", collect_set(substring("hour_text", 1, 10))).alias(
            "days"
        )
        with staged(
            df.select(*schemas.STAGING).observe(observation, dates_agg), self.path
        ) as staging_df:
            pattern = f"local_date={{{observation.get['days']}}}"
            partition_dirs = [
                f"{commit_dir}/{partition}"
                for commit_dir in map(
                    self._folder, _get_active_commits(next_commit - 1)
                )
                for partition in files.glob_modification_times(
                    self.spark, commit_dir, pattern
                )
            ]
            source_df = staging_df.withColumns(
                {
                    "local_hour": parse_wall_clock("hour_text"),
                    "export_id": lit(export_id).cast("bigint"),
                }
            )
            classified_df = classify_merge_actions(
                self._current(partition_dirs),
                source_df,
                PRIMARY_KEY,
                has_changed(METRICS),
            )
            with cached(
                classified_df.filter(is_insert_or_update()).select(*_ROW)
            ) as changes_df:
                if affected_count := changes_df.count():
                    self._commit(changes_df, next_commit)
        return affected_count

    def _commit(self, df: DataFrame, number: int) -> None:
        """Publish ``df`` as commit ``number``, failing if a concurrent writer already used it."""
        commit_df = df.select(*_ROW, lit(number).cast("bigint").alias("commit_number"))
        if to_compact := set(_get_active_commits(number - 1)) - set(
            _get_active_commits(number)
        ):
            previous_df = files.read_parquet(
                self.spark, _STORED_ROW, *map(self._folder, to_compact)
            )
            commit_df = latest_per_key(
                commit_df.union(previous_df), PRIMARY_KEY, ["commit_number"]
            )
        output_df = commit_df.withColumn("local_date", col("local_hour").cast("date"))
        files.publish_folder(
            output_df.hint("rebalance", "local_date"),
            self._folder(number),
            "local_date",
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/commit-{number:09d}"

    def _last_commit(self) -> int:
        """Find the latest commit number by probing only active commits, highest tier first."""
        last_commit = 0
        for level in reversed(range(_FOLD_LEVELS)):
            while files.exists(self.spark, self._folder(last_commit + _FOLD**level)):
                last_commit += _FOLD**level
        return last_commit

    def _current(self, paths: Sequence[str]) -> DataFrame:
        committed_df = files.read_parquet(self.spark, _STORED_ROW, *paths)
        return latest_per_key(committed_df, PRIMARY_KEY, ["commit_number"])
