"""Partitioning and join helpers for data skew and low parallelism."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from obsflow.operators.reuse import materialize
from obsflow.session import temporary_setting

# On-disk sizes: the minimum input that justifies a task, and Spark's minimum split size.
_TASK_BYTES = 2**17
_SPLIT_BYTES = 2**22

# Maximum on-disk size for a task that buffers its input, which is about 10x larger in memory.
_HELD_BYTES = 2**23

# Lookup tables up to this size are broadcast.
_BROADCAST_BYTES = 2**20

# Maximum lookup table size per task for a shuffle hash join, since hash tables cannot spill.
_HASHED_BYTES = 2**25

# Lower bound on the target number of rows per salt bucket.
_LEAST_SALT_ROWS = 128


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate: on-disk size for a scan, an overestimate for a join."""
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition small inputs to parallelise expensive per-row work; large ones are not shuffled.

    Payloads compress so well that a file too small for Spark to split can be slow to parse.
    """
    if df.isStreaming:
        return df
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_cores, size_bytes // _TASK_BYTES)
    # Check the size first, because a large input has too many files to list.
    if (
        num_tasks > 1
        and 2 * size_bytes < num_tasks * _SPLIT_BYTES
        and 2 * len(df.inputFiles()) < num_tasks
    ):
        return df.repartition(num_tasks)
    return df


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size, for stages that sort or aggregate as they scan.

    Such tasks buffer their whole split, but Spark sizes splits by compressed bytes, which suits
    tasks that stream rows. Parquet row groups cannot be split, so a task buffers at least one.
    """
    current_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return temporary_setting(
        spark, "spark.sql.files.maxPartitionBytes", min(current_bytes, _HELD_BYTES)
    )


def split_hot_keys(
    df: DataFrame, key: Sequence[str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows of keys with at most ``limit`` rows, and hot-key rows (or ``None``).

    Intended for operators whose skew handling is too expensive to apply to every key.
    """
    counts = df.groupBy(*key).count()
    hot_keys = materialize(counts.filter(col("count") > limit).select(*key), "hot-keys")
    if hot_keys.isEmpty():
        return df, None
    return df.join(hot_keys, list(key), "left_anti"), df.join(
        hot_keys, list(key), "left_semi"
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in bytes. Arrays are assumed to be numeric."""
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(16),
        )
    if isinstance(kind, (StringType, BinaryType)):
        return zeroifnull(octet_length(value)).cast("long") + 16
    return 8 * zeroifnull(size(value)) + 16 if isinstance(kind, ArrayType) else lit(8)


def _salts(lookup: DataFrame, key: str, bucket_size: int) -> Column:
    """Return each key's salt count: a power of two giving under ``bucket_size`` rows per salt."""
    # Salting a key unnecessarily is harmless, and a dummy entry keeps the plan shape stable.
    hashes_by_salt_count = {2: [0]}
    hot_keys = lookup.filter(col("n_rows") >= bucket_size).select(
        xxhash64(key), "n_rows"
    )
    for key_hash, n_rows in hot_keys.collect():
        hashes_by_salt_count.setdefault(
            2 ** (n_rows // bucket_size).bit_length(), []
        ).append(key_hash)
    cases = (
        f"WHEN xxhash64(`{key}`) IN ({', '.join(map(str, hashes))}) THEN {salt_count}L"
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    return expr(f"CASE {' '.join(cases)} ELSE 1L END")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: Sequence[str] = (),
    hashed: bool = False,
) -> DataFrame:
    """Join ``df`` to a materialised lookup table with one row per key, salting hot keys.

    The lookup's ``n_rows`` column holds each key's row count in ``df``. A small lookup is
    broadcast. Otherwise a key is salted once it reaches a quarter of the average partition size,
    so at most four hashes are collected per shuffle partition. The salt is a hash of the
    ``spread_by`` columns, or of all columns by default. With ``hashed``, a shuffle hash join
    avoids sorting ``df``, provided each lookup partition fits in memory.
    """
    row_bytes = _estimate_value_bytes(struct(*lookup.columns), lookup.schema)
    lookup_bytes, total_rows = (
        value or 0 for value in lookup.agg(F.sum(row_bytes), F.sum("n_rows")).first()
    )
    use_broadcast = lookup_bytes <= _BROADCAST_BYTES
    num_buckets = 1 if use_broadcast else 4 * get_shuffle_partitions(df)
    salt_count = _salts(
        lookup, key, max(_LEAST_SALT_ROWS, total_rows // num_buckets + 1)
    )
    left = df.withColumn(
        "_salt", pmod(xxhash64(*(spread_by or df.columns)), salt_count)
    )
    right = lookup.withColumn("_salts", salt_count).select(
        *lookup.columns, explode(sequence(lit(0), col("_salts") - 1)).alias("_salt")
    )
    if (
        hashed
        and not use_broadcast
        and lookup_bytes <= _HASHED_BYTES * get_shuffle_partitions(df)
    ):
        right = right.hint("shuffle_hash")
    return left.join(
        broadcast(right) if use_broadcast else right, [key, "_salt"], how
    ).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    tile_rows: int,
    any_match: Column | None = None,
) -> DataFrame:
    """Inner join, spreading hot keys across tasks in tiles of about ``tile_rows`` rows per side.

    Adaptive query execution splits skewed joins by input size, so it misses keys where a few
    megabytes produce billions of matches. Rows within a side should be distinct.

    With ``any_match``, this becomes a semi-join with that extra condition: a left row stops at
    its first match in each tile and is returned once per matching tile.
    """

    def count_tiles(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*key).agg(ceil(count("*") / tile_rows).alias(f"{side}_tiles"))

    tile_counts = count_tiles(left, "_left").join(
        count_tiles(right, "_right"), list(key)
    )
    tile_key = [*key, "_left_tile", "_right_tile"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.join(tile_counts, list(key))
            .select(
                *df.columns,
                pmod(xxhash64(*df.columns), col(f"{side}_tiles")).alias(f"{side}_tile"),
                explode(sequence(lit(0), col(f"{other_side}_tiles") - 1)).alias(
                    f"{other_side}_tile"
                ),
            )
            .repartition(get_shuffle_partitions(df), *tile_key)
        )

    left = assign_tiles(left, "_left", "_right")
    right = assign_tiles(right, "_right", "_left").hint("merge")
    if any_match is None:
        return left.join(right, tile_key).drop("_left_tile", "_right_tile")
    same_tile = [col(f"_left.{name}") == col(f"_right.{name}") for name in tile_key]
    matched = left.alias("_left").join(
        right.alias("_right"), [*same_tile, any_match], "semi"
    )
    return matched.drop("_left_tile", "_right_tile")
