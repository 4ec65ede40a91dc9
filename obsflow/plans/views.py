"""Registry of a lake's streaming views and their source streams."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from obsflow.operators.payloads import clean_observations
from obsflow.plans.layers import Lake
from obsflow.streaming import monitors, observations
from obsflow.streaming.runner import NO_TRIGGER_DELAY, CONTINUOUS, StreamJob
from obsflow.streaming.view import StreamView


def _readings(lake: Lake) -> DataFrame:
    return clean_observations(lake.bronze.read_stream(), lake.feed)


def _responses(lake: Lake) -> DataFrame:
    return lake.responses.read_stream()


def _messages(lake: Lake) -> DataFrame:
    return lake.topic.read_stream()


VIEWS: dict[str, tuple[type[StreamView], list[Callable[[Lake], DataFrame]]]] = {
    "hourly-gold": (observations.HourlyGold, [_readings]),
    "current-conditions": (observations.CurrentConditions, [_readings]),
    "distinct-readings": (observations.DistinctReadings, [_readings]),
    "wind-alerts": (observations.WindAlerts, [_readings]),
    "feed-sessions": (observations.FeedSessions, [_readings]),
    "quality-counters": (monitors.QualityCounters, [_messages]),
    "site-api-health": (monitors.SiteApiHealth, [_responses]),
    "poll-outcomes": (monitors.PollOutcomes, [_responses]),
    "delivery-check": (monitors.DeliveryCheck, [_responses, _messages]),
}


def start_view(
    lake: Lake,
    name: str,
    mode: str = CONTINUOUS,
    interval: timedelta = NO_TRIGGER_DELAY,
    **settings,
) -> tuple[StreamView, StreamJob]:
    """Start the stream that maintains the named view in the lake's ``views`` directory.

    ``settings`` are passed to the view's constructor.
    """
    view_class, source_readers = VIEWS[name]
    path = f"{lake.root}/views/{name}"
    view = view_class(lake.spark, path, feed=lake.feed, layout=lake.layout, **settings)
    streams = (read_source(lake) for read_source in source_readers)
    return view, view.start(*streams, mode=mode, interval=interval)
