"""Approximate aggregations using fixed-size sketches built map-side, before the shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from obsflow.analytics.selection import deduplicate_messages
from obsflow.functions.clock import HOUR, floor_time, local_date, micros_between
from obsflow.functions.columns import is_finite
from obsflow.sources.tables import KeyedTable, Partitioning
from obsflow.weather import LOCATION_KEY, OBSERVATION_KEY, TIMEZONE

# 2**14 HyperLogLog registers take 16 kB and estimate distinct counts with a 0.8% standard error.
_HLL_BITS = 14


def _aggregate_with_percentiles(
    grouped,
    value_col: str,
    percentiles: tuple[int, ...],
    accuracy: int,
    *exact_aggs: Column,
):
    """Compute ``exact_aggs`` and a ``pNN`` column per percentile, with rank error 1/``accuracy``."""
    estimates = percentile_approx(value_col, [p / 100 for p in percentiles], accuracy)
    columns = {f"p{p:02d}": col("_all")[index] for index, p in enumerate(percentiles)}
    return (
        grouped.agg(*exact_aggs, estimates.alias("_all"))
        .withColumns(columns)
        .drop("_all")
    )


def metric_quantiles(
    observations: DataFrame, zone: str = TIMEZONE, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles of finite temperature, humidity and wind values per local date."""
    metrics = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m"]
    with_date = observations.withColumn("local_date", local_date("weather_time", zone))
    unpivoted = with_date.unpivot("local_date", metrics, "metric", "value")
    grouped = unpivoted.filter(is_finite("value")).groupBy("local_date", "metric")
    count = F.count("*").alias("value_count")
    return _aggregate_with_percentiles(grouped, "value", (5, 50, 95), accuracy, count)


def arrival_delay(readings: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate percentiles of observation-to-Kafka latency, in seconds, per broker hour."""
    grouped = (
        deduplicate_messages(readings, "weather_time", "kafka_timestamp")
        .withColumn("delay", micros_between("weather_time", "kafka_timestamp") / 1e6)
        .groupBy(floor_time("kafka_timestamp", HOUR).alias("broker_hour"))
    )
    exact_aggs = (
        F.count("*").alias("message_count"),
        F.max("delay").alias("max_delay"),
    )
    return _aggregate_with_percentiles(
        grouped, "delay", (50, 90, 99), accuracy, *exact_aggs
    )


def daily_summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores :func:`daily_summaries`. Writes upsert by day."""
    schema = {
        "period": "string",
        "row_count": "bigint",
        "locations": "binary",
        "observations": "binary",
    }
    return KeyedTable(
        spark, path, schema, ["period"], Partitioning("day", col("period"))
    )


def daily_summaries(readings: DataFrame) -> DataFrame:
    """Compute row counts and HLL sketches of locations and observations per UTC broker date."""
    period = local_date("kafka_timestamp", "UTC").alias("period")
    summaries = readings.groupBy(period).agg(
        F.count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(*LOCATION_KEY), _HLL_BITS).alias("locations"),
        hll_sketch_agg(xxhash64(*OBSERVATION_KEY), _HLL_BITS).alias("observations"),
    )
    return summaries.withColumn("period", col("period").cast("string"))


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct locations and observations per day and overall (period ``all``)."""
    overall = summaries.select(
        lit("all").alias("period"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        hll_union_agg("locations").alias("locations"),
        hll_union_agg("observations").alias("observations"),
    )
    return summaries.unionByName(overall).select(
        "period",
        "row_count",
        hll_sketch_estimate("locations").alias("location_estimate"),
        hll_sketch_estimate("observations").alias("observation_estimate"),
    )


def heavy_hitter_locations(readings: DataFrame, share: float = 0.002) -> DataFrame:
    """Return the locations that account for more than ``share`` of all rows.

    Map-side partial aggregation makes exact counts no more expensive than a sketch.
    """
    total_rows = readings.select(F.count("*")).scalar()
    return (
        readings.groupBy(*LOCATION_KEY)
        .agg(F.count("*").alias("row_estimate"))
        .withColumn("total_rows", total_rows)
        .filter(col("row_estimate") > share * col("total_rows"))
    )
