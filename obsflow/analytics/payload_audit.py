"""Payload audits for schema drift and time errors masked by the fixed schema and time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from obsflow import schemas
from obsflow.functions.clock import parse_event_time
from obsflow.functions.jsontext import (
    normalize_numbers,
    tag_strings,
    tag_name,
    tagged_members,
    tagged_type,
    untag_name,
)
from obsflow.functions.offsets import BLOCK, count_messages, offset_block
from obsflow.functions.zones import resolve_zone
from obsflow.operators.payloads import with_summary_fields
from obsflow.operators.reuse import with_column_no_pushdown
from obsflow.operators.skew import repartition_if_small
from obsflow.weather import KAFKA_POSITION_COLUMNS, TIMEZONE


def payload_schema_drift(raw_rows: DataFrame) -> DataFrame:
    """List every field name and JSON type found at the payload root or under ``current``.

    ``known`` indicates whether the field name is in the fixed schema. Payloads that differ
    only in their numbers are grouped first, so few of them need to be parsed.
    """
    summary_aggs = [
        F.sum("message_count").alias("message_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    payload_shapes = (
        repartition_if_small(raw_rows)
        .withColumns(
            {"shape": normalize_numbers("raw_json"), "offset_block": offset_block()}
        )
        .groupBy("shape", *BLOCK)
        .agg(
            count_messages().alias("message_count"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
        .groupBy("shape")
        .agg(*summary_aggs)
    )
    parsed = with_column_no_pushdown(
        payload_shapes, "root", tagged_members(tag_strings("shape"))
    )
    current_field = get(
        F.filter("root", lambda field: field["key"] == tag_name("current")), 0
    )
    fields_by_parent = create_map(
        lit("root"), col("root"), lit("current"), tagged_members(current_field["value"])
    )
    fields = parsed.select(
        "*", explode(fields_by_parent).alias("parent", "members")
    ).select("*", inline("members"))

    def is_in_schema(parent: str, schema: schemas.Schema) -> Column:
        return (col("parent") == parent) & col("member_name").isin(*schema)

    return (
        fields.groupBy(
            "parent",
            untag_name("key").alias("member_name"),
            tagged_type(col("value")).alias("json_type"),
        )
        .agg(*summary_aggs)
        .withColumn(
            "known",
            is_in_schema("root", schemas.PAYLOAD)
            | is_in_schema("current", schemas.CURRENT),
        )
    )


def event_time_audit(
    raw_rows: DataFrame, zone: str = TIMEZONE, strict: bool = False
) -> DataFrame:
    """Find messages with an unparseable event time or a time zone mismatch.

    ``problem`` is ``unreadable`` if parsing fails, or ``other_zone`` if the payload's own zone
    gives a different instant. With ``strict``, execution fails on the first unparseable time.
    """
    messages = with_summary_fields(raw_rows, "raw_json").filter(isnotnull("time_text"))
    messages = with_column_no_pushdown(
        messages, "feed_time", parse_event_time("time_text", zone, strict)
    )
    messages = with_column_no_pushdown(
        messages, "other_zone", nullif(resolve_zone("timezone"), lit(zone))
    )
    own_zone_time = when(
        isnotnull("feed_time") & isnotnull("other_zone"),
        parse_event_time("time_text", col("other_zone")),
    )
    problem = when(isnull("feed_time"), "unreadable").when(
        col("own_zone_time") != col("feed_time"), "other_zone"
    )
    return (
        with_column_no_pushdown(messages, "own_zone_time", own_zone_time)
        .select(
            *KAFKA_POSITION_COLUMNS,
            problem.alias("problem"),
            "time_text",
            "feed_time",
            "own_zone_time"
        )
        .filter(isnotnull("problem"))
        .distinct()
    )
