"""Shared helpers for corpus operators: row keys and materialized intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from obsflow.functions.columns import let
from obsflow.operators.reuse import PersistFn
from obsflow.sources.files import create_temp_dir, temporary_folder

# Upstream shuffle files can be cleaned up once a table is written. Small Arrow batches keep
# Python worker memory low regardless of document length.
_WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary").alias("text")


def row_key() -> Column:
    """Build a join key that distinguishes documents even if their IDs are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_bytes()).alias("text_hash"),
    ).alias("row")


def wrap_documents(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``extra_cols`` to avoid name collisions."""
    return docs_df.select(struct("*").alias("doc"), *extra_cols)


def unwrap_documents(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``doc`` struct, appending ``result_cols`` or replacing same-named columns."""
    doc = col("doc")
    for name, value in result_cols.items():
        doc = doc.withField(name, value)
    return df.select(doc.alias("doc")).select("doc.*")


def byte_chunks(data: Column, chunk_size: int, overlap: int = 0) -> Column:
    """Split bytes into a non-empty array of chunks, each sharing ``overlap`` bytes with the next."""

    def split_chunks(payload: Column) -> Column:
        max_start = greatest(length(payload) - overlap, lit(1))
        starts = sequence(lit(1), max_start, lit(chunk_size))
        return transform(
            starts, lambda start: substring(payload, start, lit(chunk_size + overlap))
        )

    return let(data, split_chunks)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    original_conf = {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
    try:
        for name, value in _WRITE_SETTINGS.items():
            spark.conf.set(name, value)
        df.write.mode("append").parquet(path, compression="zstd")
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss."""
    return _write_and_reload(df, create_temp_dir(df.sparkSession, purpose))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[PersistFn]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    table_ids = count()
    with temporary_folder(spark, create_temp_dir(spark, purpose), "work") as temp_dir:
        yield lambda df: _write_and_reload(df, f"{temp_dir}/{next(table_ids)}")
