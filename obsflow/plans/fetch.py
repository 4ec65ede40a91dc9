"""Poll the weather service for every site."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    spark_partition_id,
    url_encode,
    when,
)

from obsflow import schemas
from obsflow.operators.reuse import materialize
from obsflow.plans.ingest import OK, gate_payloads, with_outcome
from obsflow.sources.logs import AppendLog
from obsflow.sources.web import HttpSession, Transport, request_urls
from obsflow.weather import MEASUREMENTS

logger = logging.getLogger(__name__)

# A poll ID packs the run's epoch minute and the site number; a response ID adds the attempt.
_SITE_BITS = 32
_ATTEMPT_BITS = 4


class FetchFailedError(RuntimeError):
    """Raised when too many sites have no valid payload after all attempts."""


@dataclass(frozen=True)
class WeatherService:
    """Endpoint, timeout, retry and concurrency settings for the weather service.

    At most ``tasks * threads`` requests are in flight. The default is one task per core.
    """

    url: str
    timeout_seconds: float = 10
    retries: int = 2
    retry_delay_seconds: float = 30
    tasks: int | None = None
    threads: int = 4
    transport: Transport = field(default_factory=HttpSession)

    def __post_init__(self):
        if not 0 <= self.retries < 2**_ATTEMPT_BITS - 1:
            raise ValueError(f"retries must be from 0 to {2**_ATTEMPT_BITS - 2}")


def _request_url(service: WeatherService) -> Column:
    query_params = {
        "latitude": col("latitude"),
        "longitude": col("longitude"),
        "current": lit(",".join(MEASUREMENTS)),
        "timezone": col("timezone"),
    }
    encoded_params = (
        concat(lit(f"{name}="), url_encode(value.cast("string")))
        for name, value in query_params.items()
    )
    separator = "&" if "?" in service.url else "?"
    return concat(lit(service.url + separator), concat_ws("&", *encoded_params))


@dataclass(frozen=True)
class Responder:
    """A source of poll responses and its retry policy.

    ``answer`` takes ``schemas.POLLS`` rows and an attempt number, and returns one
    ``schemas.RESPONSES`` row per poll.
    """

    answer: Callable[[DataFrame, int], DataFrame]
    retries: int
    retry_delay_seconds: float = 0


def live_responder(sites: DataFrame, service: WeatherService) -> Responder:
    """Create a responder that requests the current weather for each poll's site."""
    num_partitions = service.tasks or sites.sparkSession.sparkContext.defaultParallelism
    urls = sites.select("site_id", _request_url(service).alias("url"))

    def fetch_responses(polls: DataFrame, attempt: int) -> DataFrame:
        response_id = shiftleft("poll_id", _ATTEMPT_BITS) + attempt
        numbered_df = polls.withColumns(
            {"attempt": lit(attempt), "response_id": response_id}
        )
        requests = numbered_df.join(urls, "site_id").repartition(
            num_partitions, "poll_id"
        )
        return request_urls(
            requests, service.transport, service.timeout_seconds, service.threads
        )

    return Responder(fetch_responses, service.retries, service.retry_delay_seconds)


def recorded_responder(
    responses: DataFrame, retries: int = WeatherService.retries
) -> Responder:
    """Create a responder that replays recorded responses without delay, to simulate a retry policy.

    A poll's nth request gets its nth response, ordered by ``attempt`` and ``response_id``. Once
    those are exhausted, it gets a connection failure with a null ``response_id``.
    """
    attempt_window = Window.partitionBy(*schemas.POLLS).orderBy(
        "attempt", "response_id"
    )
    numbered_df = responses.withColumn("attempt", row_number().over(attempt_window))
    recorded_df = materialize(
        numbered_df.filter(col("attempt") <= retries + 1), "recorded"
    )

    def replay_responses(polls: DataFrame, attempt: int) -> DataFrame:
        joined_df = polls.join(
            recorded_df.filter(col("attempt") == attempt), list(schemas.POLLS), "left"
        )
        error_kind = when(isnull("response_id"), "connection").otherwise(
            col("error_kind")
        )
        return joined_df.withColumns(
            {
                "attempt": lit(attempt),
                "received_at": coalesce("received_at", "scheduled_at"),
                "error_kind": error_kind,
            }
        )

    return Responder(replay_responses, retries)


def run_name(scheduled_at: datetime) -> str:
    """Return the storage name of the run scheduled for the given minute."""
    return f"run-{_epoch_minute(scheduled_at)}"


def _epoch_minute(instant: datetime) -> int:
    return int(instant.timestamp()) // 60


def build_scheduled_polls(sites: DataFrame, scheduled_at: datetime) -> DataFrame:
    """Build one poll per site, with an ID unique to the site and scheduled minute."""
    num_partitions = sites.sparkSession.sparkContext.defaultParallelism
    # Sort so that site numbers are deterministic across task retries.
    sorted_sites = (
        sites.select("site_id")
        .repartition(num_partitions, "site_id")
        .sortWithinPartitions("site_id")
    )
    site_number = (
        monotonically_increasing_id() % 2**_SITE_BITS * num_partitions
        + spark_partition_id()
    )
    poll_id = site_number + (_epoch_minute(scheduled_at) << _SITE_BITS)
    return sorted_sites.withColumns(
        {"scheduled_at": lit(scheduled_at), "poll_id": poll_id}
    )


def poll_with_retries(
    polls: DataFrame, responder: Responder, response_log: AppendLog, run_id: str
) -> DataFrame:
    """Retry each poll until it gets a valid payload or runs out of retries; return a row per attempt.

    Attempts run in batches: all polls first, then the failed ones after a delay. Each batch is
    stored before validation, so no request is repeated by evaluating the responses or by
    rerunning with the same ``run_id``.
    """
    attempt_dfs = []
    for attempt in range(1, responder.retries + 2):
        if attempt_dfs:
            _, failed_df = gate_payloads(attempt_dfs[-1])
            if failed_df.isEmpty():
                break
            polls = failed_df.select(*schemas.POLLS)
            time.sleep(responder.retry_delay_seconds)
        attempt_df = responder.answer(polls, attempt)
        attempt_dfs.append(
            response_log.append(attempt_df, f"{run_id}-attempt-{attempt}")
        )
    return reduce(lambda acc, df: acc.union(df), attempt_dfs)


def fetch_observations(
    sites: DataFrame,
    service: WeatherService,
    response_log: AppendLog,
    scheduled_at: datetime,
) -> DataFrame:
    """Request every site's current weather, and store and return one row per attempt.

    Rerunning the same scheduled minute does not repeat any requests.
    """
    polls = build_scheduled_polls(sites, scheduled_at)
    responder = live_responder(sites, service)
    return poll_with_retries(polls, responder, response_log, run_name(scheduled_at))


def check_fetch(attempts: DataFrame, failing_share: float = 1.0) -> dict[str, int]:
    """Count a run's sites that have no valid payload after all attempts, grouped by last outcome.

    Raises ``FetchFailedError`` if any site failed and the failure rate is at least ``failing_share``.
    """
    last_outcomes = (
        with_outcome(attempts)
        .groupBy("poll_id")
        .agg(max_by("outcome", "attempt").alias("last"))
    )
    outcome_counts = dict(last_outcomes.groupBy("last").count().collect())
    success_count = outcome_counts.pop(OK, 0)
    failure_count = sum(outcome_counts.values())
    if failure_count:
        message = f"No payload for {failure_count} of {success_count + failure_count} site(s): {outcome_counts}"
        if failure_count >= failing_share * (success_count + failure_count):
            raise FetchFailedError(message)
        logger.warning(message)
    return outcome_counts
