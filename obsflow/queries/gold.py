"""Queries that compute and maintain the gold hourly metrics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from obsflow import events
from obsflow.functions import clock
from obsflow.operators import merge, rollup
from obsflow.operators.reuse import materialize
from obsflow.plans import gold
from obsflow.plans.audit import audit_counts_concurrently
from obsflow.plans.layers import create_scratch_lake
from obsflow.plans.silver import start_silver
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load
from obsflow.streaming.replay import Replay
from obsflow.weather import METRICS, OBSERVATION_KEY, WEATHER, TIMEZONE

# Fixed run times keep the updated_at timestamps of these queries deterministic.
FIRST_RUN = datetime(2026, 11, 5, tzinfo=UTC)
RUN_INTERVAL = 5 * clock.MINUTE


def truncate_to_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver observation's key with the start of its hourly bucket in gold."""
    hour_start = clock.truncate_to_hour("weather_time", TIMEZONE).alias("hour_start")
    return load(spark, data_dir, "silver_stored").select(*OBSERVATION_KEY, hour_start)


TRUNCATE_TO_HOUR_SQL = f"""
SELECT {sql.OBSERVATION}, {sql.local_hour("weather_time")} AS hour_start FROM silver_stored
"""


def stamp_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold merge source: silver's hourly metrics with the run time as ``updated_at``."""
    metrics = rollup.hourly_metrics(load(spark, data_dir, "silver_stored"), WEATHER)
    return rollup.stamp_updated_at(metrics, FIRST_RUN)


STAMP_UPDATED_AT_SQL = f"""
SELECT *, TIMESTAMPTZ '{FIRST_RUN}' AS updated_at FROM {sql.aggregate_hourly("silver_stored")}
"""


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from silver with the current time as ``updated_at``, and return it."""
    table = create_scratch_lake(spark).gold
    gold.build_gold(load(spark, data_dir, "silver_stored"), table)
    return table.read()


def upsert_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert silver's hourly metrics into gold and return each row with its merge action."""
    table = create_scratch_lake(spark).gold
    table.write(load(spark, data_dir, "gold_stored"))
    result = gold.merge_hours(
        load(spark, data_dir, "silver_stored"), table, FIRST_RUN, report=True
    )
    return merge.with_actions(table.read(), result.actions, table.key)


UPSERT_CHANGED_SQL = f"""
WITH judged AS (
    SELECT fresh.*,
           CASE WHEN old.updated_at IS NULL THEN 'inserted'
                WHEN {sql.metrics_differ("fresh", "old", 1e-9)} THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM ({STAMP_UPDATED_AT_SQL}) fresh
    LEFT JOIN gold_stored old USING (hour_start, {sql.LOCATION})
)
SELECT * FROM judged WHERE action <> 'unchanged'
UNION ALL
SELECT old.*, coalesce(action, 'untouched')
FROM gold_stored old LEFT JOIN judged USING (hour_start, {sql.LOCATION})
WHERE action IS NULL OR action = 'unchanged'
"""


def gold_hourly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge silver's metrics into stored gold in two successive runs, and return gold."""
    table = create_scratch_lake(spark).gold
    table.write(load(spark, data_dir, "gold_stored"))
    for run_time in (FIRST_RUN, FIRST_RUN + RUN_INTERVAL):
        gold.run_gold(load(spark, data_dir, "silver_stored"), table, run_time)
    return table.read()


GOLD_HOURLY_JOB_SQL = f"SELECT * EXCLUDE (action) FROM ({UPSERT_CHANGED_SQL})"


def gold_beside_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold and audit silver while the bronze-to-silver stream runs, and return gold."""
    lake = create_scratch_lake(spark)
    lake.silver.write(load(spark, data_dir, "silver_stored"))
    lake.gold.write(load(spark, data_dir, "gold_stored"))
    bronze_replay = Replay(
        load(spark, data_dir, "bronze_log"), "kafka_timestamp", lake.bronze
    )
    with start_silver(lake.bronze, lake.silver, lake.checkpoint("silver")) as stream:
        while bronze_replay.portions_left:
            bronze_replay.deliver()
            audit_counts_concurrently(lake.silver)
            gold.merge_hours_concurrently(lake.silver, lake.gold)
        stream.catch_up()
        gold.merge_hours_concurrently(lake.silver, lake.gold)
    return lake.gold.read()


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest valid version of each bronze observation by location and hour."""
    return gold.hourly_metrics_from_raw(load(spark, data_dir, "bronze_log"))


HOURLY_WEATHER_SQL = f"SELECT * FROM {sql.aggregate_hourly(sql.latest_observations(sql.valid_observations('bronze_log')))}"


def rebuild_gold_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold directly from bronze and return its metrics."""
    table = create_scratch_lake(spark).gold
    gold.rebuild_gold(load(spark, data_dir, "bronze_log"), table)
    return table.read().drop("updated_at")


REBUILD_GOLD_FROM_BRONZE_SQL = HOURLY_WEATHER_SQL


def repair_late_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving readings to silver and gold, and return the upserted gold rows."""
    lake = create_scratch_lake(spark)
    silver = load(spark, data_dir, "silver_stored")
    lake.silver.write(silver)
    gold.build_gold(silver, lake.gold, FIRST_RUN)

    key_columns = list(WEATHER.hourly_key)
    captured_counts = []

    def capture_previous_counts(changes: DataFrame) -> None:
        before = changes.filter(col("change_type") == "update_before")
        counts = before.select(
            *key_columns, col("observation_count").alias("previous_count")
        )
        captured_counts.append(materialize(counts, "previous"))

    repair_time = FIRST_RUN + RUN_INTERVAL
    gold.apply_late_data(
        load(spark, data_dir, "readings"),
        lake.silver,
        lake.gold,
        repair_time,
        record=capture_previous_counts,
    )

    (previous_counts,) = captured_counts
    action = when(isnull("previous_count"), merge.INSERTED).otherwise(merge.UPDATED)
    return (
        lake.gold.read()
        .filter(col("updated_at") == repair_time)
        .join(previous_counts, key_columns, "left")
        .select(*key_columns, *METRICS, action.alias("action"), "previous_count")
    )


REPAIR_LATE_HOURS_SQL = f"""
SELECT fresh.*,
       CASE WHEN old.observation_count IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       old.observation_count AS previous_count
FROM {sql.aggregate_hourly(sql.merged_silver("readings"))} fresh
LEFT JOIN {sql.aggregate_hourly("silver_stored")} old USING (hour_start, {sql.LOCATION})
WHERE {sql.metrics_differ("fresh", "old", 1e-9)}
"""


def event_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same validation, deduplication and hourly aggregation steps to user events."""
    return events.hourly_event_metrics(load(spark, data_dir, "events"))


EVENT_HOURLY_METRICS_SQL = f"""
WITH valid AS (
    SELECT *, {sql.json_field(sql.try_parse_json("props"), "k", "INTEGER")} AS k FROM events
    WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
      AND isfinite(value) AND k BETWEEN 0 AND 100
), newest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_type, time_bucket(INTERVAL 15 MINUTE, ts)
        ORDER BY ts DESC, event_id DESC, value DESC, k DESC
    ) = 1
)
SELECT strftime(ts, '%Y-%m-%d %H:00:00') AS local_hour, event_type,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value,
       avg(k) AS avg_k, count(*) AS observation_count
FROM newest GROUP BY ALL
"""
