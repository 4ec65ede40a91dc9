"""Caching, materialisation and broadcast helpers that avoid recomputation."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode, xxhash64

from obsflow.sources.files import create_temp_dir, temporary_folder

PersistFn = Callable[[DataFrame], DataFrame]
"""Persists a DataFrame and returns the persisted copy."""

KEY_HASH = "_key_hash"

# Broadcasting this many rows with a few numeric columns takes tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block predicate pushdown on it.

    Spark pushes a filter below a projection by inlining the expression into every predicate.
    It cannot do that through a generator, so the value is produced by a single-row generator.
    """
    return rows.withColumn(name, explode(array(expr)))


def repartition_by_key_hash(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add and repartition by ``KEY_HASH``, so windows and aggregations on it share one shuffle.

    Spark normalises floating-point keys differently for windows and aggregations, so partitioning
    by the key alone would trigger another shuffle at every switch between the two.
    """
    return rows.withColumn(KEY_HASH, xxhash64(*key)).repartition(KEY_HASH)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lost blocks are recomputed from their lineage."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def cached_unless_stored(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache ``rows`` like :func:`cached`, unless they are read directly from Parquet.

    Rescanning the few columns that a step needs is far cheaper than caching all of them.
    """
    plan = node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() == "Project":
        node = node.child()
    is_parquet_scan = (
        node.nodeName() == "LogicalRelation" and node.relation().toString() == "parquet"
    )
    return (
        nullcontext(rows) if is_parquet_scan and plan.deterministic() else cached(rows)
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Count a narrow, materialised DataFrame and mark it for broadcast if within ``max_rows``."""
    return broadcast(rows) if rows.count() <= max_rows else rows


def build_lookup_table(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Materialise a narrow DataFrame and mark it for broadcast if within ``max_rows``."""
    return broadcast_if_small(materialize(rows, "lookup"), max_rows)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner
    accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = create_temp_dir(spark, purpose)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, parent: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but write under ``parent`` and delete the files on exit."""
    spark = rows.sparkSession
    with temporary_folder(spark, parent, "staging") as staging_dir:
        rows.write.parquet(f"{staging_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")


@contextmanager
def holding(spark: SparkSession, purpose: str) -> Iterator[PersistFn]:
    """Yield a function like :func:`materialize` whose files are all deleted on exit."""
    parent = create_temp_dir(spark, purpose)
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows, parent))
