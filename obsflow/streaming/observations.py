"""Streaming views over flattened observations.

Keeping every observation in the state store would cause unbounded state growth. These views
store their state in time-partitioned tables instead, and recompute only the groups affected by
each batch. Nothing is written if a batch contains no changes.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from obsflow import schemas
from obsflow.functions.clock import HOUR, QUARTER_HOUR, floor_time, shift
from obsflow.functions.columns import is_finite
from obsflow.functions.compare import is_newer_version
from obsflow.operators.merge import latest_per_key
from obsflow.operators.reuse import cached
from obsflow.operators.series import merge_intervals
from obsflow.plans.gold import apply_late_data
from obsflow.plans.layers import gold_table, silver_table
from obsflow.sources.tables import KeyedTable, partition_by_hash
from obsflow.streaming.view import StreamView
from obsflow.weather import (
    LOCATION_KEY,
    MEASUREMENTS,
    OBSERVATION_KEY,
    KAFKA_POSITION_COLUMNS,
    STRONG_WIND_KMH,
    VERSION_COLUMNS,
)


def _select_silver_schema(columns: Sequence[str]) -> schemas.Schema:
    return {name: schemas.SILVER[name] for name in columns}


@dataclass(kw_only=True)
class HourlyGold(StreamView):
    """Hourly metrics in which corrected observations replace their earlier versions.

    A maximum cannot be retracted incrementally, so the hours affected by a batch are recomputed
    from the latest versions.
    """

    def __post_init__(self):
        self._silver = silver_table(
            self.spark, f"{self.path}/silver", self.feed, self.layout
        )
        self._gold = gold_table(self.spark, f"{self.path}/gold", self.feed, self.layout)

    def apply(self, batch: DataFrame) -> None:
        apply_late_data(batch, self._silver, self._gold, feed=self.feed)

    def read(self) -> DataFrame:
        return self._gold.read().drop("updated_at")


@dataclass(kw_only=True)
class CurrentConditions(StreamView):
    """The latest version of each location's most recent observation."""

    buckets: int = 8

    def __post_init__(self):
        partitioning = partition_by_hash(LOCATION_KEY, self.buckets)
        self._conditions = KeyedTable(
            self.spark,
            f"{self.path}/conditions",
            schemas.SILVER,
            LOCATION_KEY,
            partitioning,
        )

    def apply(self, batch: DataFrame) -> None:
        order_by = ("weather_time", *VERSION_COLUMNS)
        self._conditions.merge(
            latest_per_key(batch, LOCATION_KEY, order_by), is_newer_version(order_by)
        )

    def read(self) -> DataFrame:
        return self._conditions.read()


@dataclass(kw_only=True)
class DistinctReadings(StreamView):
    """An append-only table of readings, deduplicated by observation key and measurement values."""

    input_columns = (*OBSERVATION_KEY, *MEASUREMENTS)

    def __post_init__(self):
        columns = self.input_columns
        self._readings = self._table(
            "readings", _select_silver_schema(columns), columns, "weather_time"
        )

    def apply(self, batch: DataFrame) -> None:
        self._readings.append_missing(batch)

    def read(self) -> DataFrame:
        return self._readings.read()


@dataclass(kw_only=True)
class WindAlerts(StreamView):
    """Strong wind alerts per location, over one-hour windows that slide every 15 minutes.

    An alert invalidated by corrections stays in the stored table with a count of zero, so that
    downstream consumers can see the retraction.
    """

    threshold: float = STRONG_WIND_KMH

    input_columns = (*OBSERVATION_KEY, "wind_speed_10m", *VERSION_COLUMNS)

    _WINDOW = (*LOCATION_KEY, "window_start")
    _ALERT = {
        **schemas.LOCATION,
        "window_start": "timestamp",
        "windy_count": "bigint",
        "max_wind_speed": "double",
    }

    def __post_init__(self):
        self._winds = self._table(
            "winds",
            _select_silver_schema(self.input_columns),
            OBSERVATION_KEY,
            "weather_time",
        )
        self._alerts = self._table("alerts", self._ALERT, self._WINDOW, "window_start")

    def apply(self, batch: DataFrame) -> None:
        # Include adjacent hours, since a window can cross a partition boundary.
        affected_times = explode(
            array(*(shift("weather_time", hours * HOUR) for hours in (-1, 0, 1)))
        )
        with cached(
            latest_per_key(batch, OBSERVATION_KEY, VERSION_COLUMNS)
        ) as latest_df:
            self._winds.merge(latest_df, is_newer_version(VERSION_COLUMNS))
            self._alerts.recover()
            counts = self._recount(
                self._winds.partitions_of(
                    latest_df.select(affected_times.alias("weather_time"))
                )
            )
            self._alerts.put(
                counts.join(
                    self._in_windows(latest_df), list(self._WINDOW), "left_semi"
                )
            )

    def read(self) -> DataFrame:
        return self._alerts.read().filter("windy_count > 0")

    def _recount(self, partitions: Collection[str]) -> DataFrame:
        """Re-aggregate the windows in ``partitions`` that have strong wind or an existing alert."""
        wind = col("wind_speed_10m")
        readings = self._winds.read_partitions(partitions)
        windy_df = self._in_windows(
            readings.filter(is_finite(wind) & (wind >= self.threshold))
        )
        existing_alerts = self._alerts.read_partitions(partitions).select(*self._WINDOW)
        return (
            windy_df.unionByName(existing_alerts, allowMissingColumns=True)
            .groupBy(*self._WINDOW)
            .agg(count(wind).alias("windy_count"), F.max(wind).alias("max_wind_speed"))
        )

    @staticmethod
    def _in_windows(observations: DataFrame) -> DataFrame:
        last_start = floor_time("weather_time", QUARTER_HOUR)
        window_starts = (
            shift(last_start, -i * QUARTER_HOUR) for i in range(HOUR // QUARTER_HOUR)
        )
        return observations.withColumn("window_start", explode(array(*window_starts)))


@dataclass(kw_only=True)
class FeedSessions(StreamView):
    """Sessions per location in which consecutive messages are at most ``max_gap`` apart.

    The stream maintains a summary per location and hour. A single hour cannot contain two
    sessions, so sessions are derived by merging the summaries, and a late message that bridges
    two sessions does not require retracting any stored rows.
    """

    max_gap: timedelta = 1.5 * HOUR

    input_columns = (*OBSERVATION_KEY, *VERSION_COLUMNS)

    _HOUR = (*LOCATION_KEY, "broker_hour")
    _ACTIVITY = {
        **schemas.LOCATION,
        "broker_hour": "timestamp",
        "start_time": "timestamp",
        "end_time": "timestamp",
        "message_count": "bigint",
        "latest_weather_time": "timestamp",
    }

    def __post_init__(self):
        if self.max_gap < HOUR:
            raise ValueError("max_gap must be at least an hour")
        schema = _select_silver_schema(self.input_columns)
        self._messages = self._table(
            "messages", schema, KAFKA_POSITION_COLUMNS, "kafka_timestamp"
        )
        self._activity = self._table(
            "activity", self._ACTIVITY, self._HOUR, "broker_hour"
        )

    def apply(self, batch: DataFrame) -> None:
        hour = floor_time("kafka_timestamp", HOUR).alias("broker_hour")
        self._messages.append_missing(batch)
        messages = self._messages.read_groups(batch, *LOCATION_KEY, hour)
        self._activity.put(
            messages.groupBy(*LOCATION_KEY, hour).agg(
                F.min("kafka_timestamp").alias("start_time"),
                F.max("kafka_timestamp").alias("end_time"),
                count("*").alias("message_count"),
                F.max("weather_time").alias("latest_weather_time"),
            )
        )

    def read(self) -> DataFrame:
        aggregations = {"message_count": F.sum, "latest_weather_time": F.max}
        sessions = merge_intervals(
            self._activity.read(), LOCATION_KEY, self.max_gap, aggregations
        )
        return sessions.withColumnsRenamed(
            {"start_time": "session_start", "end_time": "session_end"}
        )
