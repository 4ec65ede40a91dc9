"""File and directory utilities built on the Hadoop FileSystem API."""

import json
import posixpath
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager, suppress
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from obsflow.schemas import Schema, to_ddl


def _path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve_path(spark: SparkSession, path: str):
    location = _path_class(spark)(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


@contextmanager
def _ignore_missing_path(file_system, location) -> Iterator[None]:
    """Suppress JVM errors caused by another process concurrently deleting the path."""
    try:
        yield
    except Py4JJavaError:
        if file_system.exists(location):
            raise


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, location = _resolve_path(spark, path)
    return file_system.exists(location)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, escaped URI, independent of the default file system."""
    file_system, location = _resolve_path(spark, path)
    return file_system.makeQualified(location).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, location = _resolve_path(spark, path)
    if not file_system.mkdirs(location):
        raise OSError(f"Cannot create {path}")


def list_names(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """List entry names starting with ``prefix``, newest first (empty if ``path`` is missing)."""
    file_system, location = _resolve_path(spark, path)
    if not file_system.exists(location):
        return []
    statuses = {
        status.getPath().getName(): status
        for status in file_system.listStatus(location)
    }
    names = (name for name in statuses if name.startswith(prefix))
    return sorted(names, key=lambda name: -statuses[name].getModificationTime())


def glob_modification_times(
    spark: SparkSession, path: str, pattern: str
) -> dict[str, int]:
    """Return modification times, keyed by name, for directory entries matching a glob pattern."""
    file_system, location = _resolve_path(spark, path)
    name_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    with _ignore_missing_path(file_system, location):
        if file_system.exists(location):
            statuses = file_system.listStatus(location, name_filter)
            return {
                status.getPath().getName(): status.getModificationTime()
                for status in statuses
            }
    return {}


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a directory's modification time (last entry added or removed), or None if missing."""
    file_system, location = _resolve_path(spark, path)
    if file_system.exists(location):
        return file_system.getFileStatus(location).getModificationTime()
    return None


def get_folder_sizes(spark: SparkSession, folders: Sequence[str]) -> list[int]:
    """Return each directory's recursive size in bytes. All must be on the same file system."""
    file_system = _resolve_path(spark, folders[0])[0] if folders else None
    locations = map(_path_class(spark), folders)
    return [
        file_system.getContentSummary(location).getLength() for location in locations
    ]


def read_json_metadata[T](spark: SparkSession, path: str, default: T) -> T:
    """Read metadata written by :func:`write_note`; return ``default`` if missing or incomplete."""
    file_system, location = _resolve_path(spark, path)
    if file_system.exists(location):
        with suppress(Py4JJavaError), closing(file_system.open(location)) as stream:
            return json.loads(stream.readUTF())
    return default


def write_note(spark: SparkSession, path: str, value: object) -> None:
    """Write a small JSON metadata value. Use only for values that can be recomputed if lost."""
    file_system, location = _resolve_path(spark, path)
    with closing(file_system.create(location)) as stream:
        stream.writeUTF(json.dumps(value))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, raising ``FileExistsError`` if the target exists."""
    file_system, location = _resolve_path(spark, target)
    if file_system.exists(location):
        raise FileExistsError(f"Another writer has created {target}")
    if not file_system.rename(_path_class(spark)(source), location):
        raise OSError(f"Cannot move {source} to {target}")


def read_parquet(spark: SparkSession, schema: Schema, *paths: str) -> DataFrame:
    """Read Parquet recursively with ``schema``; return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        null_columns = (
            lit(None).cast(sql_type).alias(name) for name, sql_type in schema.items()
        )
        return spark.range(1).select(*null_columns).limit(0)
    return spark.read.schema(to_ddl(schema)).parquet(*paths, recursiveFileLookup=True)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    return spark.read.text(path, wholetext=True).first().value


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Yield a unique path under ``parent`` that Spark readers ignore, and delete it on exit."""
    path = f"{parent}/_{purpose}-{uuid4().hex}"
    file_system, location = _resolve_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(location, True)


@contextmanager
def pending_folder(rows: DataFrame, path: str, *partition_by: str) -> Iterator[None]:
    """Write Parquet to a staging directory on entry and rename it to ``path`` on successful exit.

    Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, posixpath.dirname(path), "pending") as staging_dir:
        rows.write.partitionBy(*partition_by).parquet(staging_dir)
        yield
        move(spark, staging_dir, path)


def publish_folder(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Atomically write a new Parquet directory at ``path``."""
    with pending_folder(rows, path, *partition_by):
        pass


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file at ``path``."""
    with temporary_folder(spark, posixpath.dirname(path), "pending") as staging_dir:
        file_system, location = _resolve_path(spark, f"{staging_dir}/text")
        with closing(file_system.create(location)) as stream:
            stream.write(text.encode())
        move(spark, f"{staging_dir}/text", path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="obsflow-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    path = f"{_get_checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid4().hex}"
    make_folder(spark, path)
    file_system, location = _resolve_path(spark, path)
    file_system.deleteOnExit(location)
    return path
