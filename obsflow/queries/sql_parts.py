"""DuckDB SQL fragments shared across queries."""

LOCATION = "latitude, longitude"
OBSERVATION = "latitude, longitude, weather_time"
VERSION = "kafka_timestamp, kafka_offset, kafka_partition"
NEWEST_FIRST = "kafka_timestamp DESC, kafka_offset DESC, kafka_partition DESC"
MEASUREMENTS = "temperature_2m, relative_humidity_2m, wind_speed_10m, weather_code"
PAYLOAD_COLUMNS = (
    f"latitude, longitude, timezone, elevation, weather_time, {MEASUREMENTS}"
)
SILVER_COLUMNS = (
    f"{PAYLOAD_COLUMNS}, topic, kafka_partition, kafka_offset, kafka_timestamp"
)

METRIC_NAMES = (
    "avg_temperature",
    "min_temperature",
    "max_temperature",
    "avg_humidity",
    "avg_wind_speed",
    "max_wind_speed",
    "observation_count",
)
METRIC_COLUMNS = ", ".join(METRIC_NAMES)

HAS_REQUIRED = """(
    latitude IS NOT NULL AND longitude IS NOT NULL AND timezone IS NOT NULL
    AND elevation IS NOT NULL AND weather_time IS NOT NULL AND temperature_2m IS NOT NULL
)"""
IS_IN_RANGE = (
    "coalesce(relative_humidity_2m BETWEEN 0 AND 100 AND wind_speed_10m >= 0, false)"
)
IS_VALID = f"({HAS_REQUIRED} AND {IS_IN_RANGE})"

DECODED_TOPIC = """(
    SELECT decode(message_key) AS kafka_key, decode(message_value) AS raw_json, topic,
           kafka_partition, kafka_offset, message_timestamp AS kafka_timestamp
    FROM topic_messages
)"""
DISTINCT_BRONZE = "(SELECT DISTINCT * FROM bronze_log)"
DISTINCT_READINGS = "(SELECT DISTINCT * FROM readings)"


def metrics(over_clause: str = "") -> str:
    """Return SQL for the seven metrics as aggregates, or window functions given ``over_clause``."""
    return f"""
        avg(temperature_2m) {over_clause} AS avg_temperature,
        min(temperature_2m) {over_clause} AS min_temperature,
        max(temperature_2m) {over_clause} AS max_temperature,
        avg(relative_humidity_2m) {over_clause} AS avg_humidity,
        avg(wind_speed_10m) {over_clause} AS avg_wind_speed,
        max(wind_speed_10m) {over_clause} AS max_wind_speed,
        count(*) {over_clause} AS observation_count"""


def floor_time(timestamp: str, minutes: int = 60) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``minutes`` in UTC."""
    return f"to_timestamp(epoch_us({timestamp}) // {minutes * 60_000_000} * {minutes * 60})"


def local_hour(timestamp: str, timezone: str = "'Africa/Tunis'") -> str:
    """Return SQL that truncates a timestamp to the start of its local hour in ``timezone``."""
    local_time = f"timezone({timezone}, {timestamp})"
    return f"({timestamp} - ({local_time} - date_trunc('hour', {local_time})))"


def local_date(timestamp: str, timezone: str = "'Africa/Tunis'") -> str:
    """Return SQL for a timestamp's local date in ``timezone``."""
    return f"CAST(timezone({timezone}, {timestamp}) AS DATE)"


def wall_clock_text(timestamp: str, timezone: str = "'Africa/Tunis'") -> str:
    """Return SQL that formats a timestamp as a local time string in ``timezone``."""
    return f"CAST(timezone({timezone}, {timestamp}) AS VARCHAR)"


def try_parse_json(json_text: str) -> str:
    """Return SQL that passes valid JSON through and yields null for malformed input."""
    return f"(CASE WHEN json_valid({json_text}) THEN {json_text} END)"


def json_field(doc: str, path: str, sql_type: str) -> str:
    """Return SQL for a JSON field as DOUBLE, INTEGER or VARCHAR (null on a type mismatch)."""
    json_types = {
        "DOUBLE": "'DOUBLE', 'BIGINT', 'UBIGINT'",
        "INTEGER": "'BIGINT', 'UBIGINT'",
        "VARCHAR": "'VARCHAR'",
    }[sql_type]
    return f"""(CASE WHEN json_type({doc}, '$.{path}') IN ({json_types})
        THEN TRY_CAST(json_extract_string({doc}, '$.{path}') AS {sql_type}) END)"""


def repaired_json_field(doc: str, path: str, sql_type: str) -> str:
    """Return SQL for a DOUBLE or INTEGER JSON field, coercing quoted numbers and whole floats."""
    field_text = f"json_extract_string({doc}, '$.{path}')"
    number = rf"""coalesce({json_field(doc, path, "DOUBLE")}, CASE
        WHEN regexp_full_match({field_text}, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
        THEN TRY_CAST({field_text} AS DOUBLE) END)"""
    if sql_type == "DOUBLE":
        return number
    return (
        f"(CASE WHEN {number} = floor({number}) THEN TRY_CAST({number} AS INTEGER) END)"
    )


def event_time(time_text: str, timezone: str = "'Africa/Tunis'") -> str:
    """Return SQL that parses an event time string into a timestamp (null if invalid)."""
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d"
    return rf"""(CASE
        WHEN regexp_full_match({time_text}, '{datetime_pattern}(:\d\d)?')
            THEN timezone({timezone}, TRY_CAST({time_text} AS TIMESTAMP))
        WHEN regexp_full_match({time_text}, '{datetime_pattern}:\d\d(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST({time_text} AS TIMESTAMPTZ) END)"""


def has_valid_shape(json_text: str) -> str:
    """Return a predicate checking that a payload has the measurement fields required to publish."""
    required_keys = ", ".join(f"'{name}'" for name in MEASUREMENTS.split(", "))
    return f"coalesce(list_has_all(json_keys({try_parse_json(json_text)}, '$.current'), [{required_keys}]), false)"


def flatten_raw_rows(relation: str) -> str:
    """Return a subquery that adds payload fields, ``time_text`` and ``is_object`` to raw rows."""
    return f"""(
        SELECT *, {event_time("time_text")} AS weather_time
        FROM (
            SELECT *,
                   coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
                   {json_field("doc", "latitude", "DOUBLE")} AS latitude,
                   {json_field("doc", "longitude", "DOUBLE")} AS longitude,
                   json_extract_string(doc, '$.timezone') AS timezone,
                   {json_field("doc", "elevation", "DOUBLE")} AS elevation,
                   {json_field("doc", "current.time", "VARCHAR")} AS time_text,
                   {json_field("doc", "current.temperature_2m", "DOUBLE")} AS temperature_2m,
                   {json_field("doc", "current.relative_humidity_2m", "INTEGER")}
                       AS relative_humidity_2m,
                   {json_field("doc", "current.wind_speed_10m", "DOUBLE")} AS wind_speed_10m,
                   {json_field("doc", "current.weather_code", "INTEGER")} AS weather_code
            FROM (SELECT *, {try_parse_json("raw_json")} AS doc FROM {relation})
        )
    )"""


def valid_observations(relation: str) -> str:
    """Return a subquery that flattens raw rows and keeps the valid observations."""
    return (
        f"(SELECT {SILVER_COLUMNS} FROM {flatten_raw_rows(relation)} WHERE {IS_VALID})"
    )


def latest_observations(relation: str) -> str:
    """Return a subquery that deduplicates observations, keeping the latest version of each."""
    return f"""(
        SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {OBSERVATION} ORDER BY {NEWEST_FIRST}) = 1
    )"""


def merged_silver(source: str) -> str:
    """Return a subquery for silver after a latest-wins upsert. Ties keep the existing row."""
    return f"""(
        SELECT {SILVER_COLUMNS}
        FROM (
            SELECT {SILVER_COLUMNS}, 0 AS side FROM silver_stored
            UNION ALL SELECT {SILVER_COLUMNS}, 1 FROM {source}
        )
        QUALIFY row_number() OVER (PARTITION BY {OBSERVATION} ORDER BY {NEWEST_FIRST}, side) = 1
    )"""


def aggregate_hourly(relation: str) -> str:
    """Return a subquery that aggregates the seven metrics by hour and location."""
    return f"""(
        SELECT {local_hour("weather_time")} AS hour_start, {LOCATION}, {metrics()}
        FROM {relation} GROUP BY ALL
    )"""


def metrics_differ(left: str, right: str, tolerance: float = 0.0) -> str:
    """Return a predicate checking whether any metric differs between two aliased rows."""
    conditions = (
        f"""({left}.{name} IS DISTINCT FROM {right}.{name}
            AND NOT coalesce(abs({left}.{name} - {right}.{name}) <= {tolerance}, false))"""
        for name in METRIC_NAMES
    )
    return f"({' OR '.join(conditions)})"


def is_plausible(temperature: str) -> str:
    """Return a predicate checking that a temperature is physically plausible.

    ``isfinite`` is needed because Parquet statistics can let NaN pass a plain range filter.
    """
    return f"(isfinite({temperature}) AND {temperature} BETWEEN -90 AND 60)"


def filter_valid_coordinates(relation: str) -> str:
    """Return a subquery that keeps rows with a finite, in-range latitude and longitude."""
    return f"""(
        SELECT * FROM {relation}
        WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
    )"""


def distance_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance in kilometres between two aliased rows."""
    return f"""(2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2)))))"""


LATEST_READINGS = latest_observations("readings")
PLAUSIBLE_READINGS = (
    f"(SELECT * FROM {LATEST_READINGS} WHERE {is_plausible('temperature_2m')})"
)
PLAUSIBLE_GOLD = f"(SELECT * FROM gold_stored WHERE {is_plausible('avg_temperature')})"
ACCEPTED_RESPONSES = f"""(
    SELECT * FROM api_responses WHERE http_status < 400 AND {has_valid_shape("response_body")}
)"""
RESPONSE_OUTCOME = f"""(CASE
    WHEN http_status IS NULL THEN 'network'
    WHEN http_status >= 400 THEN 'http'
    WHEN {try_parse_json("response_body")} IS NULL THEN 'json'
    WHEN NOT {has_valid_shape("response_body")} THEN 'shape'
    ELSE 'ok' END)"""
