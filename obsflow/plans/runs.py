"""Scheduled runs that poll, publish and alert in one job."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, when

from obsflow.operators.reuse import cached
from obsflow.plans.fetch import FetchFailedError, Responder, poll_with_retries
from obsflow.plans.ingest import OK, to_messages, with_outcome
from obsflow.sources.logs import AppendLog
from obsflow.sources.topics import Topic

logger = logging.getLogger(__name__)

FAILED = "failed"


def _error_text() -> Column:
    """Build a failed attempt's error message, such as ``network timeout`` or ``http 503``."""
    status = when(col("outcome") == "http", col("http_status"))
    return concat_ws(" ", "outcome", status, "error_kind")


def _build_run_log(outcomes: DataFrame, is_exhausted: Column) -> DataFrame:
    """Aggregate to one row per run, counting polls by first attempt to avoid shuffling them."""
    counts = outcomes.groupBy("scheduled_at").agg(
        count_if(col("attempt") == 1).alias("poll_count"),
        count("*").alias("request_count"),
        count_if(col("outcome") == OK).alias("published_count"),
        count_if(is_exhausted).alias("alert_count"),
    )
    status = when(col("alert_count") == 0, OK).when(col("published_count") == 0, FAILED)
    return counts.withColumn("status", status.otherwise("partial"))


def run_polls(
    polls: DataFrame,
    responder: Responder,
    topic: Topic,
    alerts: AppendLog,
    runs: AppendLog,
    attempts: AppendLog,
    batch_name: str,
) -> DataFrame:
    """Execute the polls for one or more scheduled runs and return their run log rows.

    Network, HTTP status, JSON and schema failures are all retried, and every attempt is logged to
    ``attempts``. Each poll then either publishes its payload or writes an alert with its last
    error. A run is ``ok`` if it has no alerts, ``failed`` if it has only alerts, and ``partial``
    otherwise.

    Raises ``FetchFailedError`` if any run failed, but only after all writes complete, so a failure
    never blocks another poll or run. Rerunning with the same ``batch_name`` completes any
    unfinished work and is idempotent, except that messages may be sent to a broker again.
    """
    is_accepted = col("outcome") == OK
    is_exhausted = ~is_accepted & (col("attempt") > responder.retries)
    with cached(
        with_outcome(poll_with_retries(polls, responder, attempts, batch_name))
    ) as outcomes:
        alerts.append(
            outcomes.filter(is_exhausted).withColumn("last_error", _error_text()),
            batch_name,
        )
        topic.publish(to_messages(outcomes.filter(is_accepted)), batch_name)
        run_log = runs.append(_build_run_log(outcomes, is_exhausted), batch_name)

    totals = count_if(col("status") == FAILED), count("*"), F.sum("alert_count")
    n_failed, n_runs, n_alerts = run_log.select(*totals).first()
    if n_alerts:
        logger.warning("%d poll(s) got no payload; see %s", n_alerts, alerts.path)
    if n_failed:
        raise FetchFailedError(f"{n_failed} of {n_runs} run(s) got no payload at all")
    return run_log
