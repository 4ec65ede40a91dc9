"""Bronze-to-silver jobs that validate, deduplicate and upsert observations."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from obsflow import schemas
from obsflow.feed import Feed
from obsflow.functions.compare import has_changed, is_newer_version
from obsflow.operators.merge import ACTION, latest_per_key
from obsflow.operators.payloads import (
    clean_observations,
    flatten_observations,
    repair_numbers,
)
from obsflow.operators.quality import failed_rule_names, is_valid
from obsflow.operators.reuse import materialize
from obsflow.sources.logs import AppendLog
from obsflow.sources.tables import KeyedTable, MergeResult
from obsflow.streaming.runner import (
    NO_TRIGGER_DELAY,
    AVAILABLE_NOW,
    CONTINUOUS,
    StreamJob,
    batch_number,
    validate_run_mode,
    run_stream,
)
from obsflow.weather import KAFKA_POSITION_COLUMNS, WEATHER

logger = logging.getLogger(__name__)


def upsert_observations(
    observations: DataFrame,
    silver: KeyedTable,
    feed: Feed = WEATHER,
    report: bool = False,
    record: Callable[[DataFrame], object] | None = None,
) -> MergeResult:
    """Upsert valid observations into silver, keeping the latest version of each.

    A row is replaced only by a strictly newer version, so the final table does not depend on input
    order, duplicates or batching. An empty batch is a no-op.

    If ``report`` is set, the result's ``actions`` label each observation as ``inserted``,
    ``updated``, ``replayed`` (same as the stored version) or ``stale`` (older than the stored
    version). The ``record`` callback is passed to :meth:`KeyedTable.merge`.
    """
    latest = latest_per_key(observations, feed.key, feed.version)
    unchanged_action = (
        when(has_changed(feed.version), "stale").otherwise("replayed")
        if report
        else None
    )
    merge_result = silver.merge(
        latest, is_newer_version(feed.version), unchanged_action, record
    )
    logger.info(
        "Silver: %d inserted, %d updated", merge_result.inserted, merge_result.updated
    )
    return merge_result


def upsert_with_changes(
    observations: DataFrame,
    silver: KeyedTable,
    changes: AppendLog,
    batch_name: str,
    feed: Feed = WEATHER,
) -> MergeResult:
    """Upsert a batch into silver and log each changed row's before and after image to ``changes``.

    ``batch_name`` has the form ``<writer name>-<batch number>``. The changes are written
    atomically under that name before silver is modified, and are never rewritten. Retrying a
    batch after a crash at any point therefore neither loses nor duplicates change records.
    """

    def log_changes(changed_rows: DataFrame) -> None:
        changes.append(
            changed_rows.withColumn("batch_number", lit(batch_number(batch_name))),
            batch_name,
        )

    return upsert_observations(observations, silver, feed, record=log_changes)


def start_silver(
    bronze: AppendLog,
    silver: KeyedTable,
    checkpoint: str,
    mode: str = CONTINUOUS,
    feed: Feed = WEATHER,
    strict: bool = False,
    interval: timedelta = NO_TRIGGER_DELAY,
    changes: AppendLog | None = None,
) -> StreamJob:
    """Start a stream that upserts valid bronze messages into silver. Late data is never dropped.

    A new ``checkpoint`` replays the entire log into the table, which is safe. A message with an
    unparseable timestamp is rejected, or fails the stream if ``strict`` is set. If provided,
    ``changes`` receives each batch's change records; batch numbers start at 0 for each checkpoint.
    """
    validate_run_mode(mode)

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        observations = clean_observations(batch_df, feed, strict)
        if changes:
            upsert_with_changes(observations, silver, changes, batch_name, feed)
        else:
            upsert_observations(observations, silver, feed)

    return run_stream(bronze.read_stream(), upsert_batch, checkpoint, mode, interval)


def get_rejected_messages(bronze_df: DataFrame, feed: Feed = WEATHER) -> DataFrame:
    """Return the bronze rows that fail validation.

    ``failed_rules`` lists every violated rule, or is ``json`` if the payload is not a JSON object.
    """
    failed_rules = when(col("is_object"), failed_rule_names(feed.rules)).otherwise(
        "json"
    )
    return (
        flatten_observations(bronze_df, zone=feed.zone)
        .filter(~is_valid(feed.rules))
        .withColumn("failed_rules", failed_rules)
        .select(*schemas.QUARANTINE)
    )


def quarantine_rejected(
    bronze_df: DataFrame, quarantine: KeyedTable, feed: Feed = WEATHER
) -> None:
    """Append rejected messages to the quarantine table, skipping those already present."""
    quarantine.append_missing(get_rejected_messages(bronze_df, feed))


def quarantine_new_rejects(
    bronze: AppendLog, quarantine: KeyedTable, checkpoint: str, feed: Feed = WEATHER
) -> None:
    """Quarantine the invalid messages appended to bronze since the last call."""

    def quarantine_batch(batch_df: DataFrame, _batch_name: str) -> None:
        quarantine_rejected(batch_df, quarantine, feed)

    run_stream(bronze.read_stream(), quarantine_batch, checkpoint, AVAILABLE_NOW).wait()


def recover_observations(bronze_df: DataFrame, feed: Feed = WEATHER) -> DataFrame:
    """Return the deduplicated rejected messages that pass validation after :func:`repair_numbers`.

    Only rejected rows are reparsed, and only recovered rows are shuffled.
    """
    rejected = flatten_observations(bronze_df, zone=feed.zone).filter(
        ~is_valid(feed.rules)
    )
    recovered = repair_numbers(rejected).filter(is_valid(feed.rules))
    return recovered.select(*schemas.SILVER).dropDuplicates(
        list(KAFKA_POSITION_COLUMNS)
    )


def redrive_rejected(
    bronze_df: DataFrame, silver: KeyedTable, feed: Feed = WEATHER
) -> DataFrame:
    """Upsert recoverable rejected rows into silver with their original versions and return them.

    Each row's ``action`` is ``inserted``, ``updated``, ``superseded`` (silver or another recovered
    row has a newer version) or ``replayed`` (already merged by an earlier run).
    """
    recovered = materialize(recover_observations(bronze_df, feed), "recovered")
    merge_result = upsert_observations(recovered, silver, feed, report=True)
    latest_actions = (
        latest_per_key(recovered, feed.key, feed.version)
        .join(merge_result.actions.filter(col(ACTION) != "stale"), list(feed.key))
        .select(*KAFKA_POSITION_COLUMNS, ACTION)
    )
    return recovered.join(latest_actions, list(KAFKA_POSITION_COLUMNS), "left").select(
        *schemas.SILVER, coalesce(ACTION, lit("superseded")).alias(ACTION)
    )
