"""Gold layer: aggregate observations into the hourly metrics table."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from obsflow.feed import Feed
from obsflow.functions.clock import truncate_to_hour
from obsflow.functions.columns import ColumnOrName
from obsflow.functions.compare import has_changed, is_newer_version
from obsflow.operators.checks import format_table, ordered_preview
from obsflow.operators.merge import latest_per_key
from obsflow.operators.payloads import flatten_observations
from obsflow.operators.reuse import cached, holding
from obsflow.operators.rollup import hourly_metrics, stamp_updated_at, summarise_feed
from obsflow.operators.skew import small_splits
from obsflow.sources.tables import KeyedTable, MergeResult
from obsflow.streaming.changes import process_changed_groups
from obsflow.weather import WEATHER

logger = logging.getLogger(__name__)

# Floating-point means vary slightly with summation order. Differences below this are ignored.
TOLERANCE = 1e-9


def _hourly_group_keys(feed: Feed) -> list[ColumnOrName]:
    """Return the grouping keys that map observations to a gold row."""
    return [truncate_to_hour(feed.time, feed.zone), *feed.group]


def merge_hours(
    observations: DataFrame,
    gold: KeyedTable,
    run_time: datetime | None = None,
    feed: Feed = WEATHER,
    report: bool = False,
    record: Callable[[DataFrame], object] | None = None,
) -> MergeResult:
    """Aggregate complete hours of silver and upsert the metrics into gold, creating it if missing.

    ``updated_at`` is set to the run time only for new rows and rows with a changed metric. With
    ``report``, the result's ``actions`` label each hour ``inserted``, ``updated`` or ``unchanged``.
    ``record`` is passed to :meth:`KeyedTable.merge`.
    """
    return _merge_metrics(
        hourly_metrics(observations, feed), gold, run_time, feed, report, record
    )


def _merge_metrics(
    metrics_df: DataFrame,
    gold: KeyedTable,
    run_time: datetime | None,
    feed: Feed,
    report: bool = False,
    record: Callable[[DataFrame], object] | None = None,
) -> MergeResult:
    source_df = stamp_updated_at(metrics_df, run_time)
    unchanged_action = lit("unchanged") if report else None
    merge_result = gold.merge(
        source_df, has_changed(list(feed.metrics), TOLERANCE), unchanged_action, record
    )
    logger.info(
        "Gold: %d inserted, %d updated", merge_result.inserted, merge_result.updated
    )
    return merge_result


def build_gold(
    observations: DataFrame,
    gold: KeyedTable,
    run_time: datetime | None = None,
    feed: Feed = WEATHER,
) -> None:
    """Write hourly metrics for all observations in one pass, overwriting the affected partitions."""
    gold.write(stamp_updated_at(hourly_metrics(observations, feed), run_time))


def run_gold(
    silver: DataFrame,
    gold: KeyedTable,
    run_time: datetime | None = None,
    feed: Feed = WEATHER,
) -> MergeResult:
    """Refresh gold from all of silver and log the earliest gold rows."""
    merge_result = merge_hours(silver, gold, run_time, feed)
    log_earliest_rows(gold, feed)
    return merge_result


def log_earliest_rows(gold: KeyedTable, feed: Feed = WEATHER) -> None:
    """Log the earliest gold rows."""
    logger.info(
        "Earliest gold rows:\n%s",
        format_table(ordered_preview(gold.read(), feed.hourly_key)),
    )


def merge_hours_concurrently(
    silver: KeyedTable,
    gold: KeyedTable,
    run_time: datetime | None = None,
    feed: Feed = WEATHER,
) -> MergeResult:
    """Refresh gold from all of silver, tolerating concurrent streaming merges into silver.

    The metrics are materialized before gold is modified, so only the silver scan is ever retried
    and every merge step sees the same rows. Caching would not guarantee this: Spark refreshes a
    cache when the same application writes to the source directory.
    """
    with holding(gold.spark, "hours") as persist:
        with small_splits(silver.spark):
            metrics_df = silver.read_beside_writer(
                lambda df: persist(hourly_metrics(df, feed))
            )
        return _merge_metrics(metrics_df, gold, run_time, feed)


def update_gold(
    silver: KeyedTable,
    gold: KeyedTable,
    checkpoint: str,
    run_time: datetime | None = None,
    feed: Feed = WEATHER,
) -> None:
    """Update gold incrementally, recomputing only rows whose silver data changed since the last call."""
    merge_batch = partial(merge_hours, gold=gold, run_time=run_time, feed=feed)
    process_changed_groups(silver, checkpoint, _hourly_group_keys(feed), merge_batch)


def apply_late_data(
    observations: DataFrame,
    silver: KeyedTable,
    gold: KeyedTable,
    run_time: datetime | None = None,
    feed: Feed = WEATHER,
    record: Callable[[DataFrame], object] | None = None,
) -> MergeResult:
    """Upsert observations of any age into silver and recompute the affected gold hours.

    Min and max aggregates cannot be retracted, so those hours are recomputed from silver. They
    are derived from the input instead of silver's changes, so a rerun after a crash between the
    two merges still repairs them. ``record`` receives the before and after values of changed
    gold rows, as in :meth:`KeyedTable.merge`.
    """
    with cached(latest_per_key(observations, feed.key, feed.version)) as latest_df:
        merge_result = silver.merge(latest_df, is_newer_version(feed.version))
        affected_df = silver.read_groups(
            latest_df, *_hourly_group_keys(feed), merged=merge_result
        )
        return merge_hours(affected_df, gold, run_time, feed, record=record)


def hourly_metrics_from_raw(raw_df: DataFrame, feed: Feed = WEATHER) -> DataFrame:
    """Compute hourly metrics from raw rows, using the latest valid version of each observation."""
    return summarise_feed(flatten_observations(raw_df, zone=feed.zone), feed)


def rebuild_gold(
    raw_df: DataFrame,
    gold: KeyedTable,
    run_time: datetime | None = None,
    feed: Feed = WEATHER,
) -> None:
    """Overwrite the gold partitions covered by the full raw log, bypassing silver."""
    gold.write(stamp_updated_at(hourly_metrics_from_raw(raw_df, feed), run_time))
