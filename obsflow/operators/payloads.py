"""Conversion between JSON payloads and flat observations, for both batch and streaming input."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    nullif,
    rint,
    struct,
    translate,
    when,
)

from obsflow import schemas
from obsflow.feed import Feed
from obsflow.functions.clock import format_wall_clock, parse_event_time
from obsflow.functions.columns import ColumnOrName, concat_matching_names
from obsflow.functions.jsontext import (
    checked_object,
    encode_json,
    parse_first_pass,
    is_json,
    reparse_if_needed,
    parse_object,
    string_value,
)
from obsflow.operators.quality import filter_valid
from obsflow.operators.reuse import with_column_no_pushdown
from obsflow.operators.skew import repartition_if_small
from obsflow.weather import MEASUREMENTS, WEATHER, TIMEZONE

_SUMMARY_FIELDS_SCHEMA = {
    **schemas.LOCATION,
    "timezone": "string",
    "current": f"struct<time variant, {schemas.to_ddl(schemas.MEASUREMENTS)}>",
}
_FIELD_NAMES_SCHEMA = {"current": "map<string,string>"}

_NUMERIC_PLACE_FIELDS = (*schemas.LOCATION, "elevation")
_NUMBERS_AS_TEXT_SCHEMA = {
    **dict.fromkeys(_NUMERIC_PLACE_FIELDS, "string"),
    "current": f"struct<{schemas.to_ddl(dict.fromkeys(MEASUREMENTS, 'string'))}>",
}
_JSON_NUMBER = r"\A-?(0|[1-9]\d*+)(\.\d++)?([eE][+-]?\d++)?\z"


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Convert broker messages to bronze rows: key and value as strings, plus the log position."""
    return messages.select(
        col("message_key").cast("string").alias("kafka_key"),
        col("message_value").cast("string").alias("raw_json"),
        *schemas.POSITION,
        col("message_timestamp").alias("kafka_timestamp"),
    )


def parse_json_payload(
    df: DataFrame,
    json_col: ColumnOrName = "raw_json",
    schema: schemas.Schema = schemas.PAYLOAD,
) -> DataFrame:
    """Parse ``json_col`` into a ``payload`` struct; null unless it is a well-formed JSON object."""
    parsed = with_column_no_pushdown(
        repartition_if_small(df), "payload", parse_first_pass(json_col, schema)
    )
    parsed = with_column_no_pushdown(
        parsed, "payload", reparse_if_needed(col("payload"), json_col, schema)
    )
    return parsed.withColumn("payload", checked_object(col("payload")))


def flatten_observations(
    df: DataFrame,
    json_col: ColumnOrName = "raw_json",
    zone: str = TIMEZONE,
    strict: bool = False,
) -> DataFrame:
    """Add ``is_object`` and the nine payload fields as typed columns, without dropping rows.

    An unparseable timestamp becomes null, or fails the job if ``strict`` is set.
    """
    weather_time = parse_event_time("payload.current.time", zone, strict)
    return with_column_no_pushdown(
        parse_json_payload(df, json_col), "weather_time", weather_time
    ).select(
        *df.columns,
        col("payload").isNotNull().alias("is_object"),
        *(f"payload.{name}" for name in schemas.PLACE),
        "weather_time",
        *(f"payload.current.{name}" for name in MEASUREMENTS),
    )


def clean_observations(
    bronze_df: DataFrame, feed: Feed = WEATHER, strict: bool = False
) -> DataFrame:
    """Flatten bronze messages and keep the valid observations, without deduplicating."""
    flattened = flatten_observations(bronze_df, zone=feed.zone, strict=strict)
    return filter_valid(flattened, feed.rules).select(*schemas.SILVER)


def repair_numbers(
    flattened: DataFrame, json_col: ColumnOrName = "raw_json"
) -> DataFrame:
    """Recover numeric fields of flattened rows that are null only because of their formatting.

    Strings containing exactly a JSON number are cast to numbers, and whole values such as
    ``60.0`` are accepted as integers. Padded digits, a quoted ``NaN`` and fractional values in
    integer columns stay null.
    """
    paths = {name: name for name in _NUMERIC_PLACE_FIELDS}
    paths |= {name: f"current.{name}" for name in MEASUREMENTS}

    def repair_column(name: str) -> Column:
        raw_value = col(f"payload.{paths[name]}")
        number = when(raw_value.rlike(_JSON_NUMBER), raw_value.try_cast("double"))
        if schemas.SILVER[name] == "int":
            number = when(number == rint(number), number.try_cast("int"))
        return coalesce(name, number)

    parsed = parse_json_payload(flattened, json_col, _NUMBERS_AS_TEXT_SCHEMA)
    return parsed.withColumns({name: repair_column(name) for name in paths}).drop(
        "payload"
    )


def with_summary_fields(df: DataFrame, json_col: ColumnOrName) -> DataFrame:
    """Add the payload's location, time and measurement fields without validating them.

    ``time_text`` is the raw time value, or null if it is not a JSON string.
    """
    return parse_json_payload(df, json_col, _SUMMARY_FIELDS_SCHEMA).select(
        *df.columns,
        "payload.latitude",
        "payload.longitude",
        "payload.timezone",
        string_value(col("payload.current.time")).alias("time_text"),
        *(f"payload.current.{name}" for name in MEASUREMENTS),
    )


def has_measurement_keys(
    json_col: ColumnOrName, names: Sequence[str] = MEASUREMENTS
) -> Column:
    """Check that ``current`` has a key for each of ``names``, which must also exist as columns.

    A non-null value implies its key exists, so ``json_col`` is reparsed only if a value is null.
    """
    has_values = reduce(and_, map(isnotnull, names))
    missing = array_except(
        lit(list(names)),
        map_keys(parse_object(json_col, _FIELD_NAMES_SCHEMA)["current"]),
    )
    return has_values | array_size(missing).eqNullSafe(0)


def validate_payload_shape(df: DataFrame, json_col: ColumnOrName) -> DataFrame:
    """Validate the payload structure, adding ``shape_ok``, ``problem`` and ``missing_names``.

    A payload can be published if it is a JSON object whose ``current`` field is an object with
    all four measurement keys. The values are not checked and may be null.
    """
    current = col("payload.current")
    missing = concat_matching_names(
        {name: ~map_contains_key(current, name) for name in MEASUREMENTS}
    )
    failure_reason = (
        when(
            isnull("payload"),
            when(is_json(json_col), "not_object").otherwise("not_json"),
        )
        .when(current.isNull(), "no_current")
        .when(col("missing_names").isNotNull(), "missing_names")
    )
    parsed = parse_json_payload(df, json_col, _FIELD_NAMES_SCHEMA)
    with_missing_names = parsed.withColumn("missing_names", nullif(missing, lit("")))
    return with_column_no_pushdown(
        with_missing_names, "problem", failure_reason
    ).select(
        *df.columns, isnull("problem").alias("shape_ok"), "problem", "missing_names"
    )


def encode_json_payload(zone: str = TIMEZONE) -> Column:
    """Serialise a flat observation to an equivalent UTF-8 JSON payload."""
    iso_time = translate(format_wall_clock("weather_time", zone), " ", "T")
    current = struct(iso_time.alias("time"), *MEASUREMENTS)
    double_cols = [
        name for name, sql_type in schemas.SILVER.items() if sql_type == "double"
    ]
    return encode_json(struct(*schemas.PLACE, current.alias("current")), double_cols)
