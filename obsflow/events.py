"""A user event feed that reuses the weather feed's operators."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from obsflow.feed import Feed, Rule
from obsflow.functions.clock import QUARTER_HOUR, as_utc, floor_time, format_wall_clock
from obsflow.operators.payloads import parse_json_payload
from obsflow.operators.rollup import summarise_feed

EVENTS = Feed(
    rules=(
        Rule("time", "event_time"),
        Rule("user", "user_id"),
        Rule("type", "event_type"),
        Rule("value", "value", low=-sys.float_info.max, high=sys.float_info.max),
        Rule("k", "k", low=0, high=100),
    ),
    key=("user_id", "event_type", "quarter_hour"),
    version=("event_time", "event_id", "value", "k"),
    time="event_time",
    group=("event_type",),
    metrics={
        "avg_value": "avg(value)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "avg_k": "avg(k)",
        "observation_count": "count(1)",
    },
    # Event times have no time zone. Parsing and formatting them as UTC avoids shifting them.
    zone="UTC",
)


def hourly_event_metrics(events: DataFrame, feed: Feed = EVENTS) -> DataFrame:
    """Compute hourly metrics by event type from each user's latest valid event per quarter hour."""
    parsed_events = (
        parse_json_payload(events, "props", {"k": "int"})
        .withColumn("k", col("payload.k"))
        .withColumn("event_time", as_utc("ts"))
        .withColumn("quarter_hour", floor_time("event_time", QUARTER_HOUR))
    )
    local_hour = format_wall_clock("hour_start", feed.zone).alias("local_hour")
    return summarise_feed(parsed_events, feed).select(
        local_hour, *feed.group, *feed.metrics
    )
