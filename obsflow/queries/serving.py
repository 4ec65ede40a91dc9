"""Queries that export gold to the serving table and run end-to-end refreshes."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from obsflow.functions import compare
from obsflow.functions.clock import wall_clock
from obsflow.operators.merge import join_source_to_target
from obsflow.plans import export
from obsflow.plans.layers import create_scratch_lake
from obsflow.plans.refresh import refresh_layers, refresh_with_report
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load
from obsflow.queries.gold import FIRST_RUN, RUN_INTERVAL
from obsflow.queries.ingest import GATE_PAYLOAD_RUNS_SQL
from obsflow.sources.serving import PRIMARY_KEY, FolderServingTable
from obsflow.weather import METRICS, WEATHER, TIMEZONE

logger = logging.getLogger(__name__)

# The first refresh processes responses received before this cutoff.
FIRST_REFRESH_UNTIL = datetime(2026, 11, 3, 16, 20, tzinfo=UTC)


def _load_serving_table(spark: SparkSession, data_dir: str) -> FolderServingTable:
    table = create_scratch_lake(spark).serving
    table.create(load(spark, data_dir, "serving_stored"))
    return table


def _read_with_hour_text(table: FolderServingTable) -> DataFrame:
    return table.read().withColumn("local_hour", col("local_hour").cast("string"))


def format_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert gold to database staging rows, formatting the hour as a local time string."""
    return export.to_staging_rows(load(spark, data_dir, "gold_stored"))


FORMAT_WALL_CLOCK_SQL = f"""
SELECT {sql.wall_clock_text("hour_start")} AS hour_text, * EXCLUDE (hour_start) FROM gold_stored
"""

_GOLD_BY_TEXT = (
    f"(SELECT * RENAME (hour_text AS local_hour) FROM ({FORMAT_WALL_CLOCK_SQL}))"
)
_SERVING_BY_TEXT = """(
    SELECT * REPLACE (CAST(local_hour AS VARCHAR) AS local_hour) FROM serving_stored
)"""


def has_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each gold row already in the serving table, flag whether an export would update it."""
    gold = load(spark, data_dir, "gold_stored")
    source = gold.withColumn("local_hour", wall_clock("hour_start", TIMEZONE))
    return join_source_to_target(
        load(spark, data_dir, "serving_stored"), source, PRIMARY_KEY, "inner"
    ).select(
        *map(compare.source, WEATHER.hourly_key),
        compare.has_changed(METRICS).alias("has_changed"),
    )


HAS_CHANGED_SQL = f"""
SELECT g.hour_start, g.latitude, g.longitude, {sql.metrics_differ("g", "s")} AS has_changed
FROM gold_stored g JOIN serving_stored s
  ON timezone('Africa/Tunis', g.hour_start) = s.local_hour
 AND g.latitude = s.latitude AND g.longitude = s.longitude
"""


def serving_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold to the stored serving table and return the table with affected rows flagged."""
    table = _load_serving_table(spark, data_dir)
    export.export_gold(load(spark, data_dir, "gold_stored"), table)
    serving = _read_with_hour_text(table)
    return serving.withColumn("affected", isnotnull("export_id")).drop("export_id")


SERVING_EXPORT_JOB_SQL = f"""
WITH changes AS (
    SELECT g.* FROM {_GOLD_BY_TEXT} g
    LEFT JOIN {_SERVING_BY_TEXT} s USING (local_hour, {sql.LOCATION})
    WHERE {sql.metrics_differ("g", "s")}
)
SELECT *, true AS affected FROM changes
UNION ALL
SELECT *, false FROM {_SERVING_BY_TEXT} ANTI JOIN changes USING (local_hour, {sql.LOCATION})
"""


def check_serving_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each serving table constraint per staged export."""
    return export.check_staged_rows(
        load(spark, data_dir, "staged_exports"), "export_id"
    )


CHECK_SERVING_CONSTRAINTS_SQL = """
WITH marked AS (
    SELECT *,
           coalesce(strftime(TRY_CAST(hour_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = hour_text,
                    false) AS good_hour,
           row_number() OVER (PARTITION BY export_id, hour_text, latitude, longitude) AS copy
    FROM staged_exports
)
SELECT export_id, count(*) AS row_count,
       count(*) FILTER (NOT good_hour) AS bad_hour,
       count(*) - count(latitude) AS null_latitude,
       count(*) - count(longitude) AS null_longitude,
       count(*) - count(observation_count) AS null_observation_count,
       count(*) - count(updated_at) AS null_updated_at,
       count(latitude + longitude) FILTER (good_hour AND copy = 2) AS duplicate_keys,
       bad_hour + null_latitude + null_longitude + null_observation_count + null_updated_at
           + duplicate_keys = 0 AS loadable
FROM marked GROUP BY export_id
"""


def apply_staged_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each staged export atomically, in order, and return the serving table."""
    table = _load_serving_table(spark, data_dir)
    export.apply_staged_exports(load(spark, data_dir, "staged_exports"), table)
    return _read_with_hour_text(table)


APPLY_STAGED_EXPORTS_SQL = f"""
WITH offers AS (
    SELECT *, CAST(NULL AS BIGINT) AS export_id FROM {_SERVING_BY_TEXT}
    UNION ALL
    SELECT * EXCLUDE (export_id), export_id FROM staged_exports
    WHERE export_id IN (SELECT export_id FROM ({CHECK_SERVING_CONSTRAINTS_SQL}) WHERE loadable)
), writes AS (
    SELECT * FROM offers
    QUALIFY ({sql.METRIC_COLUMNS}) IS DISTINCT FROM lag(({sql.METRIC_COLUMNS})) OVER (
        PARTITION BY local_hour, {sql.LOCATION} ORDER BY export_id NULLS FIRST
    )
)
SELECT * FROM writes
QUALIFY row_number() OVER (
    PARTITION BY local_hour, {sql.LOCATION} ORDER BY export_id DESC NULLS LAST
) = 1
"""


def wall_clock_collisions(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Paris"
) -> DataFrame:
    """Try to export gold in the given time zone and return the key collisions that block it."""
    gold = load(spark, data_dir, "gold_stored")
    try:
        export.export_gold(gold, create_scratch_lake(spark).serving, zone)
    except export.ExportRefusedError as exc:
        logger.info("%s", exc)
    return export.find_wall_clock_collisions(gold, zone)


WALL_CLOCK_COLLISIONS_SQL = f"""
SELECT {sql.wall_clock_text("hour_start", "'Europe/Paris'")} AS local_hour, {sql.LOCATION},
       count(*) AS row_count, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       CAST(sum(observation_count) AS BIGINT) AS observation_count
FROM gold_stored GROUP BY ALL HAVING count(*) > 1
"""


def gold_serving_drift(
    spark: SparkSession, data_dir: str, zone: str = TIMEZONE
) -> DataFrame:
    """Reconcile the serving table against gold and return missing, extra and mismatched rows."""
    gold = load(spark, data_dir, "gold_stored")
    serving = load(spark, data_dir, "serving_stored")
    return export.find_serving_drift(gold, serving, zone)


_CHANGED_METRICS = ", ".join(
    f"CASE WHEN g.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in sql.METRIC_NAMES
)

GOLD_SERVING_DRIFT_SQL = f"""
SELECT local_hour, {sql.LOCATION},
       CASE WHEN s.updated_at IS NULL THEN 'missing'
            WHEN g.updated_at IS NULL THEN 'extra' ELSE 'different' END AS status,
       CASE WHEN status = 'different' THEN concat_ws(',', {_CHANGED_METRICS}) END
           AS changed_metrics,
       g.updated_at AS gold_updated_at, s.updated_at AS serving_updated_at
FROM {_GOLD_BY_TEXT} g FULL JOIN {_SERVING_BY_TEXT} s USING (local_hour, {sql.LOCATION})
WHERE {sql.metrics_differ("g", "s")}
"""


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial, an incremental and a no-op refresh, and return the serving table."""
    lake = create_scratch_lake(spark)
    responses = load(spark, data_dir, "api_responses")
    is_before_cutoff = col("received_at") < FIRST_REFRESH_UNTIL
    lake.responses.append(responses.filter(is_before_cutoff))
    refresh_layers(lake, FIRST_RUN)
    lake.responses.append(responses.filter(~is_before_cutoff))
    refresh_layers(lake, FIRST_RUN + RUN_INTERVAL)
    refresh_layers(lake, FIRST_RUN + 2 * RUN_INTERVAL)
    return _read_with_hour_text(lake.serving).drop("export_id")


_RESPONSES_AS_LOG = f"""(
    SELECT response_body AS raw_json, 'weather' AS topic, 0 AS kafka_partition,
           response_id AS kafka_offset, received_at AS kafka_timestamp
    FROM {sql.ACCEPTED_RESPONSES}
)"""

REFRESH_ALL_LAYERS_SQL = f"""
WITH sent AS {sql.valid_observations(_RESPONSES_AS_LOG)},
early AS (SELECT * FROM sent WHERE kafka_timestamp < TIMESTAMPTZ '{FIRST_REFRESH_UNTIL}')
SELECT {sql.wall_clock_text("hour_start")} AS local_hour, fresh.* EXCLUDE (hour_start),
       CASE WHEN {sql.metrics_differ("fresh", "old", 1e-9)}
            THEN TIMESTAMPTZ '{FIRST_RUN + RUN_INTERVAL}'
            ELSE TIMESTAMPTZ '{FIRST_RUN}' END AS updated_at
FROM {sql.aggregate_hourly(sql.latest_observations("sent"))} fresh
LEFT JOIN {sql.aggregate_hourly(sql.latest_observations("early"))} old USING (hour_start, {sql.LOCATION})
"""


def gated_refresh_job(
    spark: SparkSession, data_dir: str, strict_from: datetime = FIRST_REFRESH_UNTIL
) -> DataFrame:
    """Refresh with whole-run, strict, then whole-run validation, and return a per-stage report."""
    lake = create_scratch_lake(spark)
    responses = load(spark, data_dir, "api_responses")
    is_before_cutoff = col("scheduled_at") < strict_from

    def run_refresh(refresh_number: int, validation_mode: str) -> DataFrame:
        report = refresh_with_report(
            lake, FIRST_RUN + (refresh_number - 1) * RUN_INTERVAL, validation_mode
        )
        return report.select(lit(refresh_number).alias("refresh_number"), "*")

    lake.responses.append(responses.filter(is_before_cutoff))
    first_report = run_refresh(1, "whole-run")
    lake.responses.append(responses.filter(~is_before_cutoff))
    return first_report.union(run_refresh(2, "strict")).union(
        run_refresh(3, "whole-run")
    )


GATED_REFRESH_JOB_SQL = f"""
WITH runs AS (
    SELECT *, scheduled_at < TIMESTAMPTZ '{FIRST_REFRESH_UNTIL}' AS is_early
    FROM ({GATE_PAYLOAD_RUNS_SQL})
), refreshes AS (
    SELECT *, refresh_number = 2 AND EXISTS (FROM runs WHERE NOT is_early AND NOT passed) AS failed
    FROM (VALUES (1), (2), (3)) numbers (refresh_number)
), published AS (
    SELECT refresh_number, response_id AS kafka_offset
    FROM {sql.ACCEPTED_RESPONSES} JOIN runs USING (scheduled_at)
    JOIN refreshes ON is_early OR (refresh_number > 1 AND NOT failed)
    WHERE passed
), counts AS (
    SELECT refresh_number, count(*) AS messages,
           count(DISTINCT ({sql.OBSERVATION})) FILTER (topic IS NOT NULL) AS observations,
           count(DISTINCT ({sql.LOCATION}, {sql.local_hour("weather_time")}))
               FILTER (topic IS NOT NULL) AS location_hours
    FROM published LEFT JOIN {sql.valid_observations(_RESPONSES_AS_LOG)} USING (kafka_offset)
    GROUP BY refresh_number
)
SELECT refresh_number, stage,
       CASE WHEN NOT failed THEN 'done'
            WHEN stage = 'ingest' THEN 'failed' ELSE 'skipped' END AS state,
       coalesce(CASE WHEN stage IN ('ingest', 'bronze') THEN messages
                     WHEN stage = 'silver' THEN observations
                     ELSE location_hours END, 0) AS row_count
FROM (SELECT *, unnest(['ingest', 'bronze', 'silver', 'gold', 'serving']) AS stage FROM refreshes)
LEFT JOIN counts USING (refresh_number)
"""
