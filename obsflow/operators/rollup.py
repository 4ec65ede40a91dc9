"""Hourly rollups of a feed's metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from obsflow.feed import Feed
from obsflow.functions.clock import truncate_to_hour
from obsflow.operators.merge import latest_per_key
from obsflow.operators.quality import filter_valid


def metric_columns(feed: Feed) -> list[Column]:
    """Return the feed's metrics as aliased aggregate expressions."""
    return [expr(agg_expr).alias(name) for name, agg_expr in feed.metrics.items()]


def with_hour(observations: DataFrame, feed: Feed) -> DataFrame:
    """Add ``hour_start``, the event time truncated to the hour in the feed's time zone."""
    return observations.withColumn("hour_start", truncate_to_hour(feed.time, feed.zone))


def hourly_metrics(observations: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate the feed's metrics for each hour and group that has observations."""
    return (
        with_hour(observations, feed)
        .groupBy(*feed.hourly_key)
        .agg(*metric_columns(feed))
    )


def summarise_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Drop invalid rows, deduplicate to the latest version per key and compute hourly metrics."""
    deduplicated = latest_per_key(filter_valid(df, feed.rules), feed.key, feed.version)
    return hourly_metrics(deduplicated, feed)


def stamp_updated_at(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Set ``updated_at`` to ``run_time`` (default: now). It is stable across task retries."""
    return df.withColumn("updated_at", lit(run_time or datetime.now().astimezone()))
