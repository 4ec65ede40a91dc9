"""Builders for small test inputs. All payloads, sites and values are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from obsflow import schemas

NAN = float("nan")
INFINITY = float("inf")

# Noon in Tunis.
NOON = datetime(2026, 9, 22, 11, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def after_noon(**duration: float) -> datetime:
    """Return ``NOON`` plus the given duration."""
    return NOON + timedelta(**duration)


def make_arrow_table(schema: schemas.Schema, rows: Iterable[dict]) -> pa.Table:
    fields = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def make_values_df(spark: SparkSession, sql_type: str, values: Iterable) -> DataFrame:
    """Create a DataFrame with a ``value`` column and a sequential ``id``."""
    rows = ({"id": index, "value": value} for index, value in enumerate(values))
    return make_df(spark, {"id": "int", "value": sql_type}, rows)


def collect_rows(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in order_by]
    )


def collect_values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column, sorted by ``order_by`` or, by default, by its own values."""
    return [row[column] for row in collect_rows(df, *(order_by or [column]))]


def list_data_files(path: str) -> set[Path]:
    """List Parquet files recursively. Spark gives a rewritten file a new name."""
    return set(Path(path).rglob("*.parquet"))


def make_payload(**changes) -> str:
    """Build a JSON payload from valid defaults and field overrides. Pass ``...`` to omit a field."""
    location = {
        "latitude": 36.8,
        "longitude": 10.1,
        "timezone": "Africa/Tunis",
        "elevation": 10.0,
    }
    current = {
        "time": "2026-09-22T12:15",
        "temperature_2m": 20.0,
        "relative_humidity_2m": 60,
        "wind_speed_10m": 4.0,
        "weather_code": 1,
    }
    payload = {**location, "current": current}
    for name, value in changes.items():
        fields = current if name in current else payload
        fields[name] = value
        if value is ...:
            del fields[name]
    return json.dumps(payload)


def make_bronze_row(offset: int, raw_json: str | None, **changes) -> dict:
    kafka_position = {"topic": "weather", "kafka_partition": 0, "kafka_offset": offset}
    return {"raw_json": raw_json, **kafka_position, "kafka_timestamp": NOON, **changes}


def make_bronze_df(
    spark: SparkSession, payloads: Iterable[str | None], first_offset: int = 0
) -> DataFrame:
    rows = (
        make_bronze_row(offset, payload)
        for offset, payload in enumerate(payloads, first_offset)
    )
    return make_df(spark, schemas.BRONZE, rows)


def make_message(offset: int, payload: str | None, **changes) -> dict:
    return {
        "message_value": None if payload is None else payload.encode(),
        "topic": "weather",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "message_timestamp": NOON,
        "timestamp_type": 0,
        **changes,
    }


def reading(offset: int, **changes) -> dict:
    return {
        "latitude": 36.8,
        "longitude": 10.1,
        "timezone": "Africa/Tunis",
        "elevation": 10.0,
        "weather_time": NOON,
        "temperature_2m": 20.0,
        "relative_humidity_2m": 60,
        "wind_speed_10m": 4.0,
        "weather_code": 1,
        "topic": "weather",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": NOON,
        **changes,
    }


def readings(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.SILVER, rows)


def make_gold_row(**changes) -> dict:
    return {
        "hour_start": NOON,
        "latitude": 36.8,
        "longitude": 10.1,
        "avg_temperature": 20.0,
        "min_temperature": 20.0,
        "max_temperature": 20.0,
        "avg_humidity": 60.0,
        "avg_wind_speed": 4.0,
        "max_wind_speed": 4.0,
        "observation_count": 1,
        "updated_at": NOON,
        **changes,
    }


def gold(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.GOLD, rows)


def make_response(response_id: int, body: str | None, **changes) -> dict:
    return {
        "response_id": response_id,
        "poll_id": response_id,
        "site_id": 1,
        "scheduled_at": NOON,
        "attempt": 1,
        "received_at": after_noon(seconds=response_id),
        "http_status": 200,
        "response_body": body,
        **changes,
    }


def responses(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.RESPONSES, rows)
