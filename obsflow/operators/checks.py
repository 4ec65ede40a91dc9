"""Table-level data quality checks that report violations without raising errors."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

PREVIEW_ROWS = 20


def layer_row_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``layer`` name and ``row_count``."""
    counts = (
        df.select(lit(name).alias("layer"), F.count("*").alias("row_count"))
        for name, df in layers.items()
    )
    return reduce(lambda left, right: left.union(right), counts)


def ordered_preview(
    df: DataFrame, order_by: Sequence[str], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order_by``."""
    return df.orderBy(*order_by).limit(limit)


def format_table(df: DataFrame, limit: int = PREVIEW_ROWS) -> str:
    """Format the first ``limit`` rows as an aligned text table for logging."""
    string_cols = (
        coalesce(col(name).cast("string"), lit("null")) for name in df.columns
    )
    lines = [df.columns, *df.select(*string_cols).take(limit)]
    widths = [max(map(len, column)) for column in zip(*lines)]
    return "\n".join("  ".join(map(str.rjust, line, widths)) for line in lines)


def duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return keys that occur more than once, with ``row_count`` and any extra aggregates."""
    key_counts = df.groupBy(*key_cols).agg(F.count("*").alias("row_count"), *extra_aggs)
    return key_counts.filter(col("row_count") > 1)


def check_constraints(
    df: DataFrame,
    key_cols: Sequence[str],
    required_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count primary key and NOT NULL violations, optionally grouped by ``group_by``.

    Returns ``row_count``, ``null_<column>`` for each key and required column,
    ``duplicate_keys`` (fully non-null keys that occur more than once) and ``loadable``.
    """
    key_counts = df.groupBy(*group_by, *key_cols).agg(
        F.count("*").alias("_rows"),
        *(count_if(isnull(name)).alias(f"null_{name}") for name in required_cols),
    )
    is_duplicate = col("_rows") > 1
    for name in key_cols:
        is_duplicate &= isnotnull(name)
    violations = {
        **{f"null_{name}": when(isnull(name), col("_rows")) for name in key_cols},
        **{f"null_{name}": col(f"null_{name}") for name in required_cols},
        "duplicate_keys": is_duplicate.cast("int"),
    }
    counts = {"row_count": col("_rows"), **violations}
    totals = key_counts.groupBy(*group_by).agg(
        *(coalesce(F.sum(count), lit(0)).alias(name) for name, count in counts.items())
    )
    return totals.withColumn("loadable", sum(map(col, violations)) == 0)
