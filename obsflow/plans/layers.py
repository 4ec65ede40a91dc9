"""Table definitions and storage locations for the lake's layers."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import timedelta

from pyspark.sql import SparkSession

from obsflow import schemas
from obsflow.feed import Feed
from obsflow.functions.clock import DAY, HOUR
from obsflow.sources import files
from obsflow.sources.logs import AppendLog, DeltaLog
from obsflow.sources.serving import FolderServingTable, ServingTable
from obsflow.sources.tables import (
    DELTA_LOG,
    HOUR_FOLDER,
    FormatTable,
    KeyedTable,
    by_day,
    by_hour,
)
from obsflow.sources.topics import FolderTopic, Topic
from obsflow.weather import KAFKA_POSITION_COLUMNS, WEATHER

PERIODS = {"day": by_day, "hour": by_hour}

_SETTINGS_FILE = "settings.json"
_LAKE_ENTRIES = {_SETTINGS_FILE, "responses", "topic", "bronze", "silver", "gold"}


@dataclass(frozen=True)
class Layout:
    """Storage layout for silver, gold and the views. It cannot change once a table is created.

    Attributes:
        period: Partition granularity, ``day`` or ``hour``, in the feed's time zone. A merge
            rewrites each partition in which it changes a row. All observations for a gold hour
            fall in the same partition.
        table_format: ``parquet``, or another Spark data source format such as ``delta``.
            With ``delta``, bronze is also stored as a Delta table.
    """

    period: str = "day"
    table_format: str = "parquet"

    def __post_init__(self):
        if self.period not in PERIODS:
            raise ValueError(
                f"The period must be {' or '.join(PERIODS)}, not {self.period!r}"
            )

    @property
    def span(self) -> timedelta:
        """The nominal duration of one partition period."""
        return HOUR if self.period == "hour" else DAY

    def table(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Schema,
        key_columns: Sequence[str],
        time_column: str,
        zone: str,
    ) -> KeyedTable:
        """Return a table with this layout, partitioned by the key column ``time_column``."""
        table_args = (
            spark,
            path,
            schema,
            key_columns,
            PERIODS[self.period](time_column, zone),
        )
        if self.table_format == "parquet":
            return KeyedTable(*table_args)
        return FormatTable(*table_args, table_format=self.table_format)


def raw_log(
    spark: SparkSession,
    path: str,
    layout: Layout = Layout(),
    max_batch_files: int | None = None,
) -> AppendLog:
    """Return the bronze log, which stores each raw message with its Kafka partition and offset."""
    log_class = DeltaLog if layout.table_format == "delta" else AppendLog
    return log_class(spark, path, schemas.BRONZE, max_batch_files)


def silver_table(
    spark: SparkSession, path: str, feed: Feed = WEATHER, layout: Layout = Layout()
) -> KeyedTable:
    """Return the silver table, which stores the latest valid version of each observation."""
    return layout.table(spark, path, schemas.SILVER, feed.key, feed.time, feed.zone)


def gold_table(
    spark: SparkSession, path: str, feed: Feed = WEATHER, layout: Layout = Layout()
) -> KeyedTable:
    """Return the gold table, which stores hourly metrics per location."""
    return layout.table(
        spark, path, schemas.GOLD, feed.hourly_key, "hour_start", feed.zone
    )


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quarantine table, which stores one row per message rejected by silver."""
    return KeyedTable(
        spark,
        path,
        schemas.QUARANTINE,
        KAFKA_POSITION_COLUMNS,
        by_day("kafka_timestamp"),
    )


def _load_stored_settings(spark: SparkSession, root: str) -> dict[str, str]:
    """Load the lake's settings file, or infer the settings from its tables if there is none."""
    if files.exists(spark, f"{root}/{_SETTINGS_FILE}"):
        return json.loads(files.read_text(spark, f"{root}/{_SETTINGS_FILE}"))
    names = files.list_names(spark, f"{root}/silver") or files.list_names(
        spark, f"{root}/gold"
    )
    inferred = {}
    if any(name.startswith(f"{HOUR_FOLDER}=") for name in names):
        inferred["period"] = "hour"
    if DELTA_LOG in names:
        inferred["table_format"] = "delta"
    return inferred


def resolve_lake_settings(
    spark: SparkSession, root: str, **requested: str | None
) -> tuple[Feed, Layout]:
    """Resolve the feed and layout of the lake at ``root``.

    A new lake uses the requested ``zone``, ``period`` and ``table_format``. An existing lake keeps
    its stored settings and rejects conflicting values, because the settings determine which
    partition a row is looked up in.
    """
    settings = _load_stored_settings(spark, root)
    for name, value in requested.items():
        if value and settings.setdefault(name, value) != value:
            raise ValueError(
                f"The {name} of the lake at {root} is {settings[name]}, not {value}"
            )
    return replace(WEATHER, zone=settings.pop("zone", WEATHER.zone)), Layout(**settings)


class Lake:
    """All layers under one root directory. Nothing is created until a job writes to it.

    The topic and serving table are also file-based, unless a ``KafkaTopic`` or a
    ``JdbcServingTable`` is provided. ``max_batch_files`` limits the number of bronze files per
    micro-batch, so that replaying a long history proceeds in resumable steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: Feed = WEATHER,
        layout: Layout = Layout(),
        topic: Topic | None = None,
        serving: ServingTable | None = None,
        max_batch_files: int | None = None,
    ):
        self.spark = spark
        self.root = root
        self.feed = feed
        self.layout = layout
        self.responses = AppendLog(spark, f"{root}/responses", schemas.RESPONSES)
        self.failures = AppendLog(
            spark, f"{root}/failed_responses", schemas.FAILED_RESPONSES
        )
        self.attempts = AppendLog(spark, f"{root}/attempts", schemas.RESPONSES)
        self.alerts = AppendLog(spark, f"{root}/alerts", schemas.ALERTS)
        self.runs = AppendLog(spark, f"{root}/runs", schemas.RUNS)
        self.topic = topic or FolderTopic(spark, f"{root}/topic")
        self.bronze = raw_log(spark, f"{root}/bronze", layout, max_batch_files)
        self.quarantine = quarantine_table(spark, f"{root}/quarantine")
        self.silver = silver_table(spark, f"{root}/silver", feed, layout)
        self.silver_changes = AppendLog(
            spark, f"{root}/silver_changes", schemas.SILVER_CHANGES
        )
        self.gold = gold_table(spark, f"{root}/gold", feed, layout)
        self.serving = serving or FolderServingTable(spark, f"{root}/serving")

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Lake | None":
        """Open the lake at ``root`` with its stored settings, or return None if none exists."""
        if _LAKE_ENTRIES.isdisjoint(files.list_names(spark, root)):
            return None
        return cls(spark, root, *resolve_lake_settings(spark, root))

    def record_settings(self) -> None:
        """Save the time zone and layout if not already saved, so later runs can omit them."""
        path = f"{self.root}/{_SETTINGS_FILE}"
        if not files.exists(self.spark, path):
            settings = {"zone": self.feed.zone, **asdict(self.layout)}
            files.write_text_atomically(
                self.spark, path, json.dumps(settings, indent=2)
            )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return f"{self.root}/checkpoints/{stream_name}"


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in shared temporary storage that lasts until the application exits."""
    return Lake(spark, files.create_temp_dir(spark, "lake"))
