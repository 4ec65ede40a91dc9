"""Schemas for each layer, as mappings from column name to SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a Spark DDL string, usable on its own or inside ``struct<...>``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


LOCATION = {"latitude": "double", "longitude": "double"}
PLACE = {**LOCATION, "timezone": "string", "elevation": "double"}
MEASUREMENTS = {
    "temperature_2m": "double",
    "relative_humidity_2m": "int",
    "wind_speed_10m": "double",
    "weather_code": "int",
}
POSITION = {"topic": "string", "kafka_partition": "int", "kafka_offset": "bigint"}
LINEAGE = {**POSITION, "kafka_timestamp": "timestamp"}

CURRENT = {"time": "string", "interval": "int", **MEASUREMENTS}
PAYLOAD = {**PLACE, "current": f"struct<{to_ddl(CURRENT)}>"}

SITES = {
    "site_id": "bigint",
    "site_name": "string",
    **LOCATION,
    "timezone": "string",
    "poll_minutes": "int",
}
RESPONSES = {
    "response_id": "bigint",
    "poll_id": "bigint",
    "site_id": "bigint",
    "scheduled_at": "timestamp",
    "attempt": "int",
    "received_at": "timestamp",
    "http_status": "int",
    "error_kind": "string",
    "response_body": "string",
}
FAILED_RESPONSES = {**RESPONSES, "outcome": "string"}
POLLS = {"scheduled_at": "timestamp", "site_id": "bigint", "poll_id": "bigint"}
ALERTS = {**POLLS, "attempt": "int", "last_error": "string"}
RUNS = {
    "scheduled_at": "timestamp",
    "poll_count": "bigint",
    "request_count": "bigint",
    "published_count": "bigint",
    "alert_count": "bigint",
    "status": "string",
}
MESSAGES = {
    "message_key": "binary",
    "message_value": "binary",
    **POSITION,
    "message_timestamp": "timestamp",
    "timestamp_type": "int",
}
BRONZE = {"kafka_key": "string", "raw_json": "string", **LINEAGE}
QUARANTINE = {
    "kafka_partition": "int",
    "kafka_offset": "bigint",
    "kafka_timestamp": "timestamp",
    "raw_json": "string",
    "failed_rules": "string",
}
SILVER = {**PLACE, "weather_time": "timestamp", **MEASUREMENTS, **LINEAGE}
SILVER_CHANGES = {"batch_number": "int", "change_type": "string", **SILVER}

_HOURLY = {
    **LOCATION,
    "avg_temperature": "double",
    "min_temperature": "double",
    "max_temperature": "double",
    "avg_humidity": "double",
    "avg_wind_speed": "double",
    "max_wind_speed": "double",
    "observation_count": "bigint",
    "updated_at": "timestamp",
}
GOLD = {"hour_start": "timestamp", **_HOURLY}
STAGING = {"hour_text": "string", **_HOURLY}
STAGED_EXPORTS = {"export_id": "bigint", **STAGING}
SERVING = {"local_hour": "timestamp_ntz", **_HOURLY}

EVENTS = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "event_type": "string",
    "value": "double",
    "props": "string",
}
