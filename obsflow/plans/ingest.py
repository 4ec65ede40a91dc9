"""Validate fetched responses and publish them to the topic."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, when

from obsflow.operators.payloads import encode_json_payload, validate_payload_shape
from obsflow.operators.reuse import cached, materialize
from obsflow.operators.skew import repartition_if_small
from obsflow.sources.logs import AppendLog
from obsflow.sources.topics import Topic
from obsflow.streaming.runner import NO_TRIGGER_DELAY, CONTINUOUS, StreamJob, run_stream
from obsflow.weather import TIMEZONE

logger = logging.getLogger(__name__)

OK = "ok"
_MALFORMED_OUTCOMES = ("json", "shape")


class InvalidPayloadError(ValueError):
    """Raised when strict validation finds a malformed payload."""


def is_http_success() -> Column:
    """Check whether the HTTP status is below 400. Null if no response was received."""
    return col("http_status") < 400


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add ``outcome``: ``network``, ``http``, ``json``, ``shape`` or ``ok``.

    The status is checked first; error response bodies are never parsed.
    """
    outcome = (
        when(isnull("http_status"), "network")
        .when(~is_http_success(), "http")
        .when(col("shape_ok"), OK)
        .when(col("problem") == "not_json", "json")
        .otherwise("shape")
    )
    validated_df = validate_payload_shape(
        responses, when(is_http_success(), col("response_body"))
    )
    return validated_df.select(*responses.columns, outcome.alias("outcome"))


def _is_malformed() -> Column:
    """Check whether ``outcome`` indicates a payload that failed JSON or shape validation."""
    return col("outcome").isin(*_MALFORMED_OUTCOMES)


def _split_by_outcome(classified_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_valid = col("outcome") == OK
    return classified_df.filter(is_valid), classified_df.filter(~is_valid)


def gate_payloads(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into valid and failed DataFrames, each with an ``outcome`` column."""
    return _split_by_outcome(with_outcome(responses))


def to_messages(responses: DataFrame) -> DataFrame:
    """Convert response bodies to topic messages, to be published in the order received."""
    return responses.select(
        col("response_body").cast("binary").alias("message_value"),
        col("response_id").alias("message_id"),
        col("received_at").alias("message_timestamp"),
    )


def publish_responses(
    responses: DataFrame,
    topic: Topic,
    failures: AppendLog,
    delivery: str | None = None,
    strict: bool = False,
) -> dict[str, int]:
    """Publish the body of every valid response and return the count for each outcome.

    Failed fetches are stored in ``failures`` and do not block publishing. If ``strict``, any
    malformed payload fails the job before anything is written. Network and HTTP errors never do,
    since they say nothing about the feed's schema.
    """
    with cached(with_outcome(responses)) as classified_df:
        counts = dict(classified_df.groupBy("outcome").count().collect())
        failed_counts = {
            outcome: count for outcome, count in counts.items() if outcome != OK
        }
        valid_df, failed_df = _split_by_outcome(classified_df)
        if strict and (
            malformed_count := sum(
                counts.get(outcome, 0) for outcome in _MALFORMED_OUTCOMES
            )
        ):
            (first_malformed_id,) = (
                classified_df.filter(_is_malformed())
                .select(F.min("response_id"))
                .first()
            )
            raise InvalidPayloadError(
                f"Nothing published: {malformed_count} misshapen payload(s), first in response {first_malformed_id}"
            )
        if failed_counts:
            failures.append(failed_df, delivery)
            logger.info("Failed fetches, kept in %s: %s", failures.path, failed_counts)
        if OK in counts:
            topic.publish(to_messages(valid_df), delivery)
    logger.info("Published %d message(s)", counts.get(OK, 0))
    return counts


def publish_whole_runs(
    responses: DataFrame, topic: Topic, failures: AppendLog, delivery: str | None = None
) -> DataFrame:
    """Publish a scheduled run's payloads only if all are valid, and return one result per run.

    Network and HTTP errors do not affect whether a run passes. Malformed payloads
    are stored in ``failures``.
    """
    is_malformed = _is_malformed()
    with cached(with_outcome(responses)) as classified_df:
        run_stats = classified_df.groupBy("scheduled_at").agg(
            count_if(is_http_success()).alias("payload_count"),
            count_if(is_malformed).alias("failing_count"),
            (count_if(is_malformed) == 0).alias("passed"),
            F.min(when(is_malformed, col("response_id"))).alias("first_failing_id"),
        )
        run_results = materialize(run_stats, "run-verdicts")
        valid_df = classified_df.filter(is_http_success()).join(
            run_results.filter("passed"), "scheduled_at", "semi"
        )
        failures.append(classified_df.filter(is_malformed), delivery)
        topic.publish(to_messages(valid_df), delivery)
    return run_results


GATES = {
    "each": publish_responses,
    "strict": partial(publish_responses, strict=True),
    "whole-run": publish_whole_runs,
}


def start_ingest(
    responses: AppendLog,
    topic: Topic,
    failures: AppendLog,
    checkpoint: str,
    mode: str = CONTINUOUS,
    interval: timedelta = NO_TRIGGER_DELAY,
    gate: str = "each",
) -> StreamJob:
    """Stream responses from the log to the topic, publishing each batch once.

    ``gate`` sets how a malformed payload is handled: ``each`` rejects only that response,
    ``strict`` fails the job, and ``whole-run`` rejects all of that run's responses in the batch.
    A failed batch is retried on the next start, which may use a different gate.
    """
    publish = GATES[gate]
    return run_stream(
        responses.read_stream(),
        lambda batch_df, batch_name: publish(batch_df, topic, failures, batch_name),
        checkpoint,
        mode,
        interval,
    )


def republish_observations(
    observations: DataFrame, topic: Topic, zone: str = TIMEZONE
) -> None:
    """Republish stored observations as payloads to backfill another consumer of the topic."""
    topic.publish(
        repartition_if_small(observations).select(
            encode_json_payload(zone).alias("message_value")
        )
    )
