"""Partitioned tables with one row per key."""

import json
import math
import secrets
import time
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, count, islice
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    isnull,
    lit,
    pmod,
    struct,
    substring_index,
    translate,
    try_element_at,
    xxhash64,
)

from obsflow.functions.clock import format_wall_clock, local_date
from obsflow.functions.columns import ColumnOrName
from obsflow.functions.compare import SOURCE, has_changed, source, target
from obsflow.operators.merge import (
    ACTION,
    MATCHED,
    build_change_records,
    is_insert_or_update,
    classify_merge_actions,
)
from obsflow.operators.reuse import (
    MAX_BROADCAST_KEYS,
    cached,
    cached_unless_stored,
    holding,
    materialize,
)
from obsflow.operators.skew import (
    estimate_size_bytes,
    get_shuffle_partitions,
    small_splits,
)
from obsflow.schemas import Schema, to_ddl
from obsflow.session import temporary_setting
from obsflow.sources import files

# Up to this size, shuffling or rewriting existing data costs less than avoiding it.
SMALL_BYTES = 2**25

# Target row count per file group when writing new rows to a partition.
PIECE_ROWS = 1_000_000

# Up to this row count, file creation overhead dominates the write time.
_FEW_ROWS = 200_000

# Concurrent output file writers per task. Past this limit, Spark sorts the remaining rows.
_OPEN_FILES = 16
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

HOUR_FOLDER = "clock_hour"
DELTA_LOG = "_delta_log"

# Prefix of the staging directory where Spark keeps rewritten partitions until commit.
_STAGING_PREFIX = ".spark-staging-"

# The first file group is named after its partition. The rest append this separator and an index.
_PIECE_MARK = "~"
_PIECE = "_piece"

# Names both the column with a row's last-modified revision and the file with the latest revision.
_REVISION = "_revision"

# Retry backoff for readers waiting for a writer to finish its commit.
_PAUSES_SECONDS = (0.05, 0.1, 0.2, 0.5, 1, 2, 4, 8, 16)

Counts = Counter[str]
"""Row count per partition or file group."""

Sizes = Mapping[str, float]
"""Size in bytes of each existing file group."""


class ConcurrentModificationError(OSError):
    """Raised when a reader cannot get a consistent view of the table."""


@dataclass(frozen=True)
class Partitioning:
    """Partition column name and expression. Rows with the same key must get the same value."""

    name: str
    value: Column


def by_day(time: str, zone: str = "UTC") -> Partitioning:
    """Partition by the local date of ``time`` in the given time zone."""
    return Partitioning("day", local_date(time, zone))


def by_hour(time: str, zone: str = "UTC") -> Partitioning:
    """Partition by local hour, for feeds whose daily partitions are too large to scan."""
    local_hour = substring_index(format_wall_clock(time, zone), ":", 1)
    return Partitioning(HOUR_FOLDER, translate(local_hour, " ", "T"))


def partition_by_hash(key: Sequence[str], num_buckets: int) -> Partitioning:
    """Hash-partition into a fixed number of buckets, for keys without a time column."""
    return Partitioning("bucket", pmod(xxhash64(*key), lit(num_buckets)))


@dataclass(frozen=True)
class MergeResult:
    """Source, inserted and updated row counts of a merge, and the partitions its source covers.

    ``actions`` holds each source key with its ``action``, if requested.
    """

    offered: int = 0
    inserted: int = 0
    updated: int = 0
    partitions: frozenset[str] = frozenset()
    actions: DataFrame | None = None


def _get_file_group_partition(piece: str) -> str:
    return piece.partition(_PIECE_MARK)[0]


def _allocate_file_groups(
    partition: str, n_rows: int, existing: Collection[str] = ()
) -> list[str]:
    names = (
        f"{partition}{_PIECE_MARK}{index}" if index else partition for index in count()
    )
    available = (name for name in names if name not in existing)
    return list(islice(available, math.ceil(n_rows / PIECE_ROWS)))


def _choose_target_file_groups(partition: str, n_rows: int, sizes: Sizes) -> list[str]:
    """Return the partition's smallest file group if it has room for the inserts, or new groups."""
    candidates = (
        file_group
        for file_group in sizes
        if _get_file_group_partition(file_group) == partition
    )
    smallest = min(candidates, key=sizes.get, default=None)
    if smallest and sizes[smallest] <= SMALL_BYTES and n_rows <= PIECE_ROWS:
        return [smallest]
    return _allocate_file_groups(partition, n_rows, sizes)


def _select_broadcastable(counts: Mapping[str, int]) -> set[str]:
    """Select partitions or file groups by ascending row count, up to the broadcast key limit."""
    names = sorted(counts, key=lambda name: (counts[name], name))
    running_totals = accumulate(counts[name] for name in names)
    return {
        name
        for name, total in zip(names, running_totals)
        if total <= MAX_BROADCAST_KEYS
    }


class KeyedTable:
    """A partitioned Parquet table that applies changes by writing only the affected directories.

    A large partition is split into *file groups* (``pieces``), one directory each. A key stays in
    the file group it was first written to, so an update rewrites one group of bounded size, and
    corrections from a live feed are concentrated in the few most recent groups.

    Only one writer at a time is supported. Spark commits rewritten directories only after every
    task has succeeded, so a failed job or a lost executor leaves the table unchanged. The commit
    replaces one directory at a time: after a crash mid-commit, call :meth:`recover` and rerun the
    write. Use :class:`FormatTable` with Delta for atomic commits.
    """

    table_format = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self._partition_name = partitioning.name
        self._partition = partitioning.value.alias(partitioning.name)
        self._stored_schema = {**schema, _REVISION: "bigint"}
        self._layout_checked = False
        self._recovered = False

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def revision(self) -> int:
        """Return the revision, which increases with every completed write, or 0 if unknown."""
        return files.read_json_metadata(self.spark, f"{self.path}/{_REVISION}", 0)

    def read(self) -> DataFrame:
        """Return all current rows, or an empty DataFrame if the table does not exist.

        Files are listed between commits, so no directory is missed. The read fails if one is
        replaced before the DataFrame is evaluated; :meth:`read_beside_writer` retries in that case.
        """
        self._check_layout()
        df = self._between_swaps(
            lambda: self._load([self.path] if self.exists() else [])
        )
        return df.select(*self.schema)

    def read_beside_writer[T](self, job: Callable[[DataFrame], T]) -> T:
        """Run an idempotent job on all rows while another process may be merging into the table.

        If the job fails and the table has changed, retry with a snapshot of the modified file
        groups. A live feed touches few groups, so even a long job soon runs without conflicts.
        Snapshotting most of the table would take as long as the merge that rewrote it, so after
        such a merge the first retry reads the table directly.
        """
        hot_groups = set()
        for attempt, delay in enumerate(_PAUSES_SECONDS):
            mtimes = self._between_swaps(self._modification_times)
            try:
                if not hot_groups or (
                    attempt == 1 and 2 * len(hot_groups) > len(mtimes)
                ):
                    return job(self.read())
                with holding(self.spark, "snapshot") as take_snapshot:
                    snapshot_df = take_snapshot(
                        self._between_swaps(lambda: self._read_pieces(hot_groups))
                    )
                    stable_df = self._between_swaps(
                        lambda: self._read_pieces(mtimes.keys() - hot_groups)
                    )
                    return job(stable_df.union(snapshot_df).select(*self.schema))
            except Exception as error:
                changed = (
                    self._between_swaps(self._modification_times).items()
                    - mtimes.items()
                )
                if not changed:
                    raise
                hot_groups, last_error = hot_groups | dict(changed).keys(), error
                time.sleep(delay)
        raise ConcurrentModificationError(
            f"{self.path} changed during every attempt"
        ) from last_error

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions without listing files in any other partition."""
        self._check_layout()
        return self._read_pieces(self._sizes(partitions)).select(*self.schema)

    def read_groups(
        self, df: DataFrame, *group: ColumnOrName, merged: MergeResult | None = None
    ) -> DataFrame:
        """Read the rows that match ``df`` on the ``group`` columns. Groups must not span partitions.

        Pass ``merged``, the result of merging ``df`` into this table, to avoid recounting its rows.
        """
        if merged:
            partitions = merged.partitions
            n_rows = merged.offered
        else:
            partitions = self.partitions_of(df)
            n_rows = partitions.total()
        join_key = struct(*group)
        keys_df = df.select(join_key.alias("_wanted"))
        keys_df = (
            broadcast(keys_df) if n_rows <= MAX_BROADCAST_KEYS else keys_df.distinct()
        )
        return self.read_partitions(partitions).join(
            keys_df, join_key == col("_wanted"), "left_semi"
        )

    def read_written(self, after_revision: int = 0) -> DataFrame:
        """Stream rows changed after a revision. Rewriting their file group emits them again."""
        files.make_folder(self.spark, self.path)
        reader = self.spark.readStream.option("ignoreMissingFiles", True)
        df = reader.schema(to_ddl(self._stored_schema)).parquet(
            self.path, recursiveFileLookup=True
        )
        is_new = isnull(_REVISION) | (col(_REVISION) > after_revision)
        return df.filter(is_new).drop(_REVISION)

    def partitions_of(self, df: DataFrame) -> Counts:
        """Count the rows of ``df`` per table partition."""
        return Counter(dict(self._count_by_partition(df)))

    def write(self, df: DataFrame, in_pieces: bool = True) -> None:
        """Overwrite the partitions covered by ``df`` with its rows.

        Tables that are never merged into can set ``in_pieces=False`` to skip counting the rows.
        """
        self.recover()
        has_split_partitions = files.glob_modification_times(
            self.spark, self.path, f"*=*{_PIECE_MARK}*"
        )
        if not has_split_partitions and (
            not in_pieces or estimate_size_bytes(df) <= SMALL_BYTES
        ):
            self._replace(self._clustered(df, self._partition))
            return
        with cached_unless_stored(df):
            counts = self.partitions_of(df)
            file_group = self._choose_piece(
                {name: _allocate_file_groups(name, n) for name, n in counts.items()}
            )
            if stale_groups := self._sizes(counts).keys():
                stale_groups -= {
                    name for (name,) in df.select(file_group).distinct().collect()
                }
            self._replace(self._clustered(df, file_group, counts))
        for name in stale_groups:
            self._load([]).drop(_PIECE).write.parquet(self._folder(name), "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without checking for existing keys."""
        self._append(self._clustered(df, self._partition))

    def put(self, df: DataFrame) -> MergeResult:
        """Upsert ``df`` by key, updating only the rows whose values have changed."""
        return self.merge(
            df, has_changed([name for name in self.schema if name not in self.key])
        )

    def merge(
        self,
        source_df: DataFrame,
        update_condition: Column,
        kept: Column | None = None,
        record: Callable[[DataFrame], object] | None = None,
    ) -> MergeResult:
        """Insert new keys and update matched rows that satisfy ``update_condition``.

        ``source_df`` must have one row per key. The table is created if missing. Unchanged file
        groups are not rewritten, so rerunning a merge writes nothing. Pass ``kept``, the action to
        assign to skipped rows, to get every row's action in the result. The ``record`` callback
        receives the output of :func:`build_change_records` before any change is applied.
        """
        self.recover()
        with cached_unless_stored(source_df):
            # This first action computes the source, and each task buffers its input to deduplicate.
            with small_splits(source_df.sparkSession):
                source_counts = self.partitions_of(source_df)
            sizes = self._sizes(source_counts)
            inserted = Counter()
            updated = Counter()
            if not sizes and kept is None and not record:
                self._store_changes(
                    source_df.withColumn(_PIECE, lit(None)),
                    source_counts,
                    updated,
                    sizes,
                )
                return MergeResult(
                    source_counts.total(),
                    source_counts.total(),
                    0,
                    frozenset(source_counts),
                )

            target_df, actions_df = (
                self._possible_matches(source_df, source_counts, sizes),
                None,
            )
            passthrough_cols = [target(_PIECE)]
            if record:
                passthrough_cols.append(
                    struct(*map(target, self.schema)).alias(MATCHED)
                )
            classified_df = classify_merge_actions(
                target_df, source_df, self.key, update_condition, kept, passthrough_cols
            )
            with cached(
                classified_df.filter(is_insert_or_update())
                if kept is None
                else classified_df
            ) as classified_df:
                changes = classified_df.filter(is_insert_or_update())
                for partition, file_group, n_rows in self._count_by_partition(
                    changes, _PIECE
                ):
                    (updated if file_group else inserted)[
                        file_group or partition
                    ] = n_rows
                if kept is not None:
                    actions_df = materialize(
                        classified_df.select(*self.key, ACTION), "actions"
                    )
                if record:
                    record(build_change_records(changes, list(self.schema)))
                self._store_changes(changes, inserted, updated, sizes)
        totals = source_counts.total(), inserted.total(), updated.total()
        return MergeResult(*totals, frozenset(source_counts), actions_df)

    def append_missing(self, df: DataFrame) -> None:
        """Deduplicate ``df`` by key and append the rows whose key is not yet in the table.

        Existing files are not rewritten. Keys are compared null-safely, so they may contain nulls.
        """
        self.recover()
        with cached(df.select(*self.schema).dropDuplicates(self.key)) as new_df:
            source_counts = self.partitions_of(new_df)
            if sizes := self._sizes(source_counts):
                target_df = self._possible_matches(new_df, source_counts, sizes)
                join_condition = [
                    new_df[name].eqNullSafe(target_df[name]) for name in self.key
                ]
                new_df = new_df.join(target_df, join_condition, "left_anti")
            if source_counts:
                self._append(self._clustered(new_df, self._partition, source_counts))

    def recover(self) -> None:
        """Restore from staging any directory left missing by a writer that crashed mid-commit.

        Writers call this before computing changes from the existing rows.
        """
        if not self._recovered:
            for target_path, staged_path in self._unswapped().items():
                files.move(self.spark, staged_path, target_path)
            self._recovered = True

    def _unswapped(self) -> dict[str, str]:
        """Map each directory Spark has deleted to its staged, uncommitted replacement."""
        pending_moves = {}
        staging_mtimes = files.glob_modification_times(
            self.spark, self.path, f"{_STAGING_PREFIX}*"
        )
        for name in sorted(staging_mtimes, key=staging_mtimes.get):
            if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                for folder in files.glob_modification_times(
                    self.spark, f"{self.path}/{name}", "*=*"
                ):
                    if not files.exists(self.spark, f"{self.path}/{folder}"):
                        pending_moves[f"{self.path}/{folder}"] = (
                            f"{self.path}/{name}/{folder}"
                        )
        return pending_moves

    def _between_swaps[T](self, read_fn: Callable[[], T]) -> T:
        """Return the result of ``read_fn``, retrying with backoff if it overlaps a commit."""
        for delay in _PAUSES_SECONDS:
            mtime_before = files.get_modification_time(self.spark, self.path)
            result = read_fn()
            if (
                not self._unswapped()
                and files.get_modification_time(self.spark, self.path) == mtime_before
            ):
                return result
            time.sleep(delay)
        raise ConcurrentModificationError(
            f"A write to {self.path} is unfinished; if it died, run it again"
        )

    def _possible_matches(
        self, source_df: DataFrame, source_counts: Counts, sizes: Sizes
    ) -> DataFrame:
        """Return the existing rows that may share a key with ``source_df``.

        Spark cannot broadcast the preserved side of an outer or anti join, so even a tiny batch
        would shuffle whole partitions. Small key sets prefilter the target with a broadcast semi
        join. This is decided per partition, so late-arriving rows in a large batch do not cause
        a shuffle of historical partitions.
        """
        self._check_layout()
        broadcast_partitions = _select_broadcastable(
            {
                name: source_counts[name]
                for name in map(_get_file_group_partition, sizes)
            }
        )
        if not broadcast_partitions or sum(sizes.values()) <= SMALL_BYTES:
            return self._read_pieces(sizes)
        shuffle_groups = {
            file_group
            for file_group in sizes
            if _get_file_group_partition(file_group) not in broadcast_partitions
        }
        broadcastable_df = source_df.filter(
            self._partition.cast("string").isin(sorted(broadcast_partitions))
        )
        target_df = self._read_pieces(sizes.keys() - shuffle_groups)
        key_hash = xxhash64(*self.key)
        keys_df = broadcast(broadcastable_df.select(key_hash.alias("_wanted")))
        candidates_df = target_df.join(keys_df, key_hash == col("_wanted"), "left_semi")
        return (
            candidates_df.unionByName(self._read_pieces(shuffle_groups))
            if shuffle_groups
            else candidates_df
        )

    def _store_changes(
        self, changes: DataFrame, inserted: Counts, updated: Counts, sizes: Sizes
    ) -> None:
        """Write the file groups affected by inserts or updates."""
        if not (counts := inserted + updated):
            return
        target_groups = {
            partition: _choose_target_file_groups(partition, n, sizes)
            for partition, n in inserted.items()
        }
        upserts_df = self._clustered(
            changes, coalesce(_PIECE, self._choose_piece(target_groups)), counts
        )
        file_groups = sizes.keys() & set(updated).union(*target_groups.values())
        self._replace(
            upserts_df,
            self._unchanged(file_groups, changes, updated) if file_groups else None,
        )

    def _unchanged(
        self, file_groups: Collection[str], changes: DataFrame, updated: Counts
    ) -> DataFrame:
        """Return the rows in ``file_groups`` that are not updated by ``changes``.

        Only file groups with too many updated keys to broadcast are shuffled.
        """
        if not updated:
            return self._read_pieces(file_groups)
        broadcast_groups = _select_broadcastable(
            {file_group: updated[file_group] for file_group in file_groups}
        )
        dfs = []
        for subset in filter(
            None, (broadcast_groups, set(file_groups) - broadcast_groups)
        ):
            keys_df = changes.filter(col(_PIECE).isin(sorted(subset))).select(*self.key)
            keys_df = broadcast(keys_df) if subset is broadcast_groups else keys_df
            dfs.append(self._read_pieces(subset).join(keys_df, self.key, "left_anti"))
        return reduce(DataFrame.unionByName, dfs)

    def _choose_piece(self, target_groups: Mapping[str, Sequence[str]]) -> Column:
        """Assign each row to one of its partition's ``target_groups`` by key hash."""
        partition = self._partition.cast("string")
        if all(file_groups == [name] for name, file_groups in target_groups.items()):
            return partition
        groups_by_partition = from_json(
            lit(json.dumps(target_groups)), "map<string, array<string>>"
        )
        file_groups = try_element_at(groups_by_partition, partition)
        return get(file_groups, pmod(F.hash(*self.key), array_size(file_groups)))

    def _count_by_partition(self, df: DataFrame, *columns: str) -> list[tuple]:
        counts_df = df.groupBy(self._partition, *columns).count()
        partition_str = col(self._partition_name).cast("string")
        return counts_df.withColumn(self._partition_name, partition_str).collect()

    def _folder(self, piece: str) -> str:
        return f"{self.path}/{self._partition_name}={piece}"

    def _modification_times(self, pattern: str = "*") -> dict[str, int]:
        mtimes = files.glob_modification_times(
            self.spark, self.path, f"{self._partition_name}={pattern}"
        )
        return {name.partition("=")[2]: mtime for name, mtime in mtimes.items()}

    def _sizes(self, partitions: Collection[str]) -> Sizes:
        """Return the size in bytes of each existing file group in the given partitions."""
        file_groups = self._modification_times(
            f"{{{','.join(partitions)}}}{{,{_PIECE_MARK}*}}"
        )
        return dict(
            zip(
                file_groups,
                files.get_folder_sizes(
                    self.spark, list(map(self._folder, file_groups))
                ),
            )
        )

    def _read_pieces(self, file_groups: Collection[str]) -> DataFrame:
        return self._load(sorted(map(self._folder, file_groups)))

    def _load(self, folders: Sequence[str]) -> DataFrame:
        """Read the given directories, including each row's revision and file group."""
        path = col("_metadata.file_path") if folders else lit("")
        file_group = substring_index(substring_index(path, "=", -1), "/", 1)
        df = files.read_parquet(self.spark, self._stored_schema, *folders)
        return df.withColumn(_PIECE, file_group)

    def _clustered(
        self, df: DataFrame, folder: Column, counts: Counts | None = None
    ) -> DataFrame:
        """Repartition so a small output directory gets one file and a large one gets many tasks."""
        output_df = df.select(*self.schema, folder.alias(self._partition_name))
        if counts and counts.total() <= _FEW_ROWS:
            # Rebalancing would leave a single task creating every directory's file sequentially.
            num_tasks = min(len(counts), get_shuffle_partitions(df))
            return output_df.repartition(num_tasks, self._partition_name)
        return output_df.hint("rebalance", self._partition_name)

    def _replace(
        self, upserts_df: DataFrame, unchanged_df: DataFrame | None = None
    ) -> None:
        """Overwrite file groups with both inputs, assigning a new revision only to ``upserts_df``."""
        revision = max(self.revision() + 1, time.time_ns() // 1000)
        df = upserts_df.withColumn(_REVISION, lit(revision))
        if unchanged_df:
            df = df.unionByName(
                unchanged_df.withColumnRenamed(_PIECE, self._partition_name)
            )
        self._overwrite(df)
        files.write_note(self.spark, f"{self.path}/{_REVISION}", revision)

    def _overwrite(self, df: DataFrame) -> None:
        self.recover()
        self._recovered = False
        self._save(df, "overwrite", partitionOverwriteMode="dynamic")
        self._recovered = True

    def _append(self, df: DataFrame) -> None:
        self.recover()
        # Appends share a temp directory by default and would commit a crashed job's leftover files.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        self._save(df, "append", **attempt_options)

    def _save(self, df: DataFrame, mode: str, **options) -> None:
        """Write ``df`` using concurrent output file writers to avoid a sort.

        Each task writes to few directories, since its rows were read from or clustered by them.
        Spark does not know this, and by default would buffer all rows to sort them by partition.
        """
        self._check_layout()
        spark = df.sparkSession
        writer = df.write.partitionBy(self._partition_name)
        max_open_files = int(spark.conf.get(_OPEN_FILES_SETTING)) or _OPEN_FILES
        with temporary_setting(spark, _OPEN_FILES_SETTING, max_open_files):
            writer.save(self.path, self.table_format, mode, **options)

    def _check_layout(self) -> None:
        """Reject a table with a different partitioning or format, as a merge would miss its rows."""
        if self._layout_checked:
            return
        for name in files.list_names(self.spark, self.path):
            partitioning_mismatch = "=" in name and not name.startswith(
                f"{self._partition_name}="
            )
            if partitioning_mismatch or (
                name == DELTA_LOG and self.table_format != "delta"
            ):
                raise ValueError(f"{self.path} has another layout: it holds {name}")
        self._layout_checked = True


class FormatTable(KeyedTable):
    """A keyed table read through its format's own data source, as Delta requires.

    The format manages its files, so each partition is one file group and rows have no revision.
    Delta merges at row level in a single transaction, so reads can run concurrently with a write.
    """

    def __init__(self, *args, table_format: str):
        super().__init__(*args)
        self.table_format = table_format

    def read(self) -> DataFrame:
        """Return all current rows, or an empty DataFrame if the table does not exist."""
        return self._scan(lit(True)).select(*self.schema)

    def read_beside_writer[T](self, job: Callable[[DataFrame], T]) -> T:
        """Run a job on all rows, relying on the format for isolation from concurrent writes."""
        return job(self.read())

    def read_written(self, after_revision: int = 0) -> DataFrame:
        """Stream all rows from each file written to the table. The table must exist."""
        reader = self.spark.readStream.options(
            ignoreChanges=True, ignoreMissingFiles=True
        )
        return reader.load(self.path, self.table_format).select(*self.schema)

    def write(self, df: DataFrame, in_pieces: bool = True) -> None:
        """Overwrite the partitions covered by ``df`` with its rows."""
        self._overwrite(self._clustered(df, self._partition))

    def _store_changes(
        self, changes: DataFrame, inserted: Counts, updated: Counts, sizes: Sizes
    ) -> None:
        counts = inserted + updated
        upserts_df = self._clustered(changes, self._partition, counts)
        if updated and self.table_format == "delta":
            self._merge_into(upserts_df, counts)
        elif updated:
            unchanged_df = self._unchanged(counts, changes, updated)
            self._overwrite(
                upserts_df.union(unchanged_df.select(*self.schema, self._partition))
            )
        elif inserted:
            self._append(upserts_df)

    def _merge_into(self, upserts_df: DataFrame, partitions: Collection[str]) -> None:
        """Upsert with the format's MERGE INTO, rewriting only files that contain updated rows."""
        spark = upserts_df.sparkSession
        view = f"stored_{uuid4().hex}"
        merge_condition = col(f"{view}.{self._partition_name}").isin(sorted(partitions))
        for name in self.key:
            merge_condition &= source(name) == col(f"{view}.{name}")
        spark.read.load(self.path, self.table_format).createTempView(view)
        try:
            merge = upserts_df.alias(SOURCE).mergeInto(view, merge_condition)
            merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()
        finally:
            spark.catalog.dropTempView(view)

    def _sizes(self, partitions: Collection[str]) -> Sizes:
        """Assume any partition may exist and be large, since only the format knows the layout."""
        return dict.fromkeys(partitions, math.inf) if self.exists() else {}

    def _read_pieces(self, file_groups: Collection[str]) -> DataFrame:
        return self._scan(col(self._partition_name).isin(sorted(file_groups)))

    def _scan(self, condition: Column) -> DataFrame:
        self._check_layout()
        if not self.exists():
            return self._load([])
        df = self.spark.read.load(self.path, self.table_format).filter(condition)
        return df.select(
            *self.schema, col(self._partition_name).cast("string").alias(_PIECE)
        )
