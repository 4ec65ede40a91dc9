"""Latest-record deduplication and upsert classification, as pure DataFrame functions.

Merge keys are never null, the target has one row per key, and merges never delete rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from obsflow.functions.compare import SOURCE, TARGET, source, target

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"

# Optional struct column on a classified row that holds the matching target row.
MATCHED = "_matched"


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest version.

    Spark keeps only each task's top row per key before the shuffle, so a hot key costs no
    more to shuffle than any other.
    """
    # Input is roughly in time order, so sorting by timestamp columns first is cheapest.
    dtypes = dict(df.dtypes)
    partition_cols = sorted(
        key, key=lambda name: not dtypes[name].startswith("timestamp")
    )
    window = Window.partitionBy(*partition_cols).orderBy(*map(desc, version_cols))
    ranked = df.withColumn("_rank", row_number().over(window))
    return ranked.filter(col("_rank") == 1).drop("_rank")


def join_source_to_target(
    target_df: DataFrame, source_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join ``source_df`` to ``target_df`` on ``key``, aliased as ``source`` and ``target``."""
    join_condition = [source(name) == target(name) for name in key]
    return source_df.alias(SOURCE).join(target_df.alias(TARGET), join_condition, how)


def classify_merge_actions(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    update_condition: Column,
    default_action: Column | None = None,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Add each source row's merge ``action``: ``inserted``, ``updated`` or ``default_action``.

    ``extra_cols`` are additional columns to select from the join.
    """
    action = (
        when(target(key[0]).isNull(), INSERTED)
        .when(update_condition, UPDATED)
        .otherwise(default_action)
    )
    return join_source_to_target(target_df, source_df, key, "left").select(
        source("*"), *extra_cols, action.alias(ACTION)
    )


def is_insert_or_update() -> Column:
    """Return a predicate matching rows classified as inserts or updates."""
    return col(ACTION).isin(INSERTED, UPDATED)


def build_change_records(upserts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build CDC records, tagged by ``change_type``, from upserted rows that include ``MATCHED``.

    A new key produces an ``insert``. An update produces an ``update_before`` with the old values
    and an ``update_after`` with the new ones.
    """

    def build_record(change_type: str, prefix: str = "") -> Column:
        values = (col(prefix + name).alias(name) for name in columns)
        return struct(lit(change_type).alias("change_type"), *values)

    insert = array(build_record("insert"))
    update = array(
        build_record("update_before", f"{MATCHED}."), build_record("update_after")
    )
    return upserts.select(
        inline(when(col(ACTION) == INSERTED, insert).otherwise(update))
    )


def with_actions(
    merged: DataFrame, actions: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each row's ``action`` to the merged table, defaulting to ``untouched``."""
    joined = merged.join(actions, list(key), "left")
    return joined.select(
        *merged.columns, coalesce(ACTION, lit("untouched")).alias(ACTION)
    )
