"""Streaming views that monitor API requests and topic messages."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from obsflow import schemas
from obsflow.functions.clock import HOUR, MINUTE, floor_time, period_number, shift
from obsflow.operators.payloads import (
    decode_envelope,
    flatten_observations,
    has_measurement_keys,
    with_summary_fields,
)
from obsflow.operators.quality import is_valid
from obsflow.operators.reuse import cached, staged
from obsflow.plans.ingest import OK, is_http_success, with_outcome
from obsflow.streaming.view import StreamView
from obsflow.weather import LOCATION_KEY


@dataclass(kw_only=True)
class QualityCounters(StreamView):
    """Counts of valid, unparsed and rejected messages per broker timestamp window.

    Checkpointed state holds one row of totals per window regardless of feed volume, so messages
    are not double-counted after a restart.
    """

    window: timedelta = 5 * MINUTE

    output_mode = "update"

    _COUNTERS = {
        "window_start": "timestamp",
        "message_count": "bigint",
        "valid_count": "bigint",
        "unparsed_count": "bigint",
        "rejected_count": "bigint",
    }

    def __post_init__(self):
        self._totals = self._table(
            "counters", self._COUNTERS, ["window_start"], "window_start"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        passes_rules = is_valid(self.feed.rules)
        is_parsed = col("is_object")
        return (
            flatten_observations(decode_envelope(stream), zone=self.feed.zone)
            .groupBy(floor_time("kafka_timestamp", self.window).alias("window_start"))
            .agg(
                count("*").alias("message_count"),
                count_if(passes_rules).alias("valid_count"),
                count_if(~is_parsed).alias("unparsed_count"),
                count_if(is_parsed & ~passes_rules).alias("rejected_count"),
            )
        )

    def apply(self, batch: DataFrame) -> None:
        # Stage the batch: Spark misses the cache for stateful batches and would update the
        # state again on every action.
        with staged(batch, self.path) as updated_counts:
            self._totals.put(updated_counts)

    def read(self) -> DataFrame:
        return self._totals.read()


@dataclass(kw_only=True)
class SiteApiHealth(StreamView):
    """Retry and failure counts per site and hour, enriched with the site name.

    Responses are stored deduplicated and re-aggregated for each site and hour in a batch.
    """

    sites: DataFrame

    input_columns = ("response_id", "site_id", "received_at", "attempt", "http_status")

    _KEY = ("site_id", "hour_start")
    _HEALTH = {
        "site_id": "bigint",
        "hour_start": "timestamp",
        "site_name": "string",
        "response_count": "bigint",
        "retry_count": "bigint",
        "network_error_count": "bigint",
        "http_error_count": "bigint",
        "last_answer_at": "timestamp",
    }

    def __post_init__(self):
        response_schema = {name: schemas.RESPONSES[name] for name in self.input_columns}
        self._responses = self._table(
            "responses", response_schema, ["response_id"], "received_at"
        )
        self._totals = self._table("health", self._HEALTH, self._KEY, "hour_start")

    def apply(self, batch: DataFrame) -> None:
        group_by = "site_id", floor_time("received_at", HOUR).alias("hour_start")
        self._responses.append_missing(batch)
        counts = (
            self._responses.read_groups(batch, *group_by)
            .groupBy(*group_by)
            .agg(
                count("*").alias("response_count"),
                count_if(col("attempt") > 1).alias("retry_count"),
                count_if(isnull("http_status")).alias("network_error_count"),
                count_if(~is_http_success()).alias("http_error_count"),
                F.max(when(is_http_success(), col("received_at"))).alias(
                    "last_answer_at"
                ),
            )
        )
        self._totals.put(
            counts.join(self.sites.select("site_id", "site_name"), "site_id", "left")
        )

    def read(self) -> DataFrame:
        return self._totals.read()


@dataclass(kw_only=True)
class PollOutcomes(StreamView):
    """The outcome of each poll's first successful attempt, or its last attempt if all failed.

    There are many polls with only a few attempts each, so every attempt is classified once and
    appended to a table. Existing rows are never rewritten, and the stream is stateless.
    """

    _ATTEMPT = {
        name: schemas.FAILED_RESPONSES[name]
        for name in (
            "attempt",
            "response_id",
            "site_id",
            "received_at",
            "outcome",
            "poll_id",
        )
    }

    def __post_init__(self):
        self._attempts = self._table(
            "attempts", self._ATTEMPT, ["response_id"], "received_at"
        )

    def apply(self, batch: DataFrame) -> None:
        self._attempts.append_missing(with_outcome(batch))

    def read(self) -> DataFrame:
        attempt = struct(*self._ATTEMPT).dropFields("poll_id")
        chosen_attempt = coalesce(
            F.min(when(col("outcome") == OK, attempt)), F.max(attempt)
        )
        return (
            self._attempts.read()
            .groupBy("poll_id")
            .agg(chosen_attempt.alias("deciding"), count("*").alias("attempt_count"))
            .select("poll_id", "deciding.*", "attempt_count")
            .drop("attempt")
        )


_DELIVERY_JOIN_KEYS = [*LOCATION_KEY, "time_text"]


def mark_delivered(
    responses: DataFrame, messages: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add ``delivered``: whether a message with the same keys has ``seen_at`` within ``tolerance``.

    Time buckets are twice the tolerance wide, so a response's interval starts in one bucket and
    ends in the next. Only the last message of the first bucket and the first message of the next
    need checking, so each response joins to at most one aggregated row, regardless of how many
    messages share its join keys.
    """
    bucket = period_number("seen_at", 2 * tolerance)
    seen_at = col("seen_at")
    bucket_summaries = (
        messages.withColumn("slot", explode(array(bucket, bucket - 1)))
        .groupBy(*_DELIVERY_JOIN_KEYS, "slot")
        .agg(
            F.max(when(col("slot") == bucket, seen_at)).alias("last_in_slot"),
            F.min(when(col("slot") < bucket, seen_at)).alias("first_in_next"),
        )
    )
    earliest = shift("seen_at", -tolerance)
    latest = shift("seen_at", tolerance)
    has_match = (col("last_in_slot") >= earliest) | (col("first_in_next") <= latest)
    return (
        responses.withColumn("slot", period_number(earliest, 2 * tolerance))
        .join(bucket_summaries, [*_DELIVERY_JOIN_KEYS, "slot"], "left")
        .select(*responses.columns, coalesce(has_match, lit(False)).alias("delivered"))
    )


@dataclass(kw_only=True)
class DeliveryCheck(StreamView):
    """Tracks whether each accepted response reached the topic within ``tolerance`` of its fetch.

    Takes two input streams, responses and topic messages. Either may lag by any amount: unmatched
    responses are rechecked whenever a batch contains rows with nearby timestamps.
    """

    tolerance: timedelta = 5 * MINUTE

    _SIGHTING = {**schemas.LOCATION, "time_text": "string", "seen_at": "timestamp"}
    _RESPONSE = {"response_id": "bigint", "site_id": "bigint", **_SIGHTING}
    _VERDICT = {**_RESPONSE, "delivered": "boolean"}

    def __post_init__(self):
        if 2 * self.tolerance > self.layout.span:
            raise ValueError(
                f"The tolerance must be at most half of one {self.layout.period}"
            )
        self._messages = self._table(
            "messages", self._SIGHTING, [*self._SIGHTING], "seen_at"
        )
        self._verdicts = self._table(
            "verdicts", self._VERDICT, ["response_id"], "seen_at"
        )

    def prepare(self, responses: DataFrame, messages: DataFrame) -> DataFrame:
        fetched_df = responses.filter(is_http_success()).selectExpr(
            "response_id",
            "site_id",
            "response_body AS raw_json",
            "received_at AS seen_at",
        )
        sent_df = decode_envelope(messages).selectExpr(
            "raw_json", "kafka_timestamp AS seen_at"
        )
        return fetched_df.unionByName(sent_df, allowMissingColumns=True)

    def apply(self, batch: DataFrame) -> None:
        is_message = isnull("response_id")
        events = (
            with_summary_fields(batch, "raw_json")
            .filter(" AND ".join(f"{name} IS NOT NULL" for name in _DELIVERY_JOIN_KEYS))
            .filter(is_message | has_measurement_keys("raw_json"))
            .select(*self._RESPONSE)
        )
        bounds = array(
            shift("seen_at", -self.tolerance), shift("seen_at", self.tolerance)
        )
        self._verdicts.recover()
        with cached(events):
            partitions = self._verdicts.partitions_of(
                events.select(explode(bounds).alias("seen_at"))
            )
            # A retried batch appends duplicate messages, which does not affect delivery status.
            self._messages.append(events.filter(is_message))
            pending_df = (
                self._verdicts.read_partitions(partitions)
                .filter("NOT delivered")
                .drop("delivered")
            )
            responses = events.filter(~is_message).unionByName(pending_df)
            messages = self._messages.read_partitions(partitions)
            # Spark splits a skewed join only if there is a shuffle between the join and a cache.
            self._verdicts.put(
                mark_delivered(responses, messages, self.tolerance).distinct()
            )

    def read(self) -> DataFrame:
        return self._verdicts.read().select("response_id", "site_id", "delivered")
