"""Reports on the polling of the weather service."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.analytics import polling
from obsflow.queries import sql_parts as sql
from obsflow.queries.datasets import load


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: two or more consecutive runs with no valid payload for a site."""
    return polling.site_outages(load(spark, data_dir, "api_responses"))


SITE_OUTAGES_SQL = f"""
WITH runs AS (
    SELECT site_id, scheduled_at, bool_or({sql.RESPONSE_OUTCOME} = 'ok') AS ok, count(*) AS attempts
    FROM api_responses GROUP BY ALL
), marked AS (
    SELECT *, min(scheduled_at) FILTER (ok) OVER (
        PARTITION BY site_id ORDER BY scheduled_at DESC
    ) AS recovered_at
    FROM runs
)
SELECT site_id, min(scheduled_at) AS first_failed_run, max(scheduled_at) AS last_failed_run,
       recovered_at, count(*) AS run_count, CAST(sum(attempts) AS BIGINT) AS attempt_count
FROM marked WHERE NOT ok GROUP BY ALL HAVING count(*) >= 2
"""


def poll_schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each site's polling schedule for missed runs, unanswered runs and duplicate polls."""
    sites = load(spark, data_dir, "poll_sites")
    responses = load(spark, data_dir, "api_responses")
    return polling.poll_schedule_adherence(sites, responses)


POLL_SCHEDULE_ADHERENCE_SQL = """
WITH runs AS (
    SELECT site_id, scheduled_at, count(DISTINCT poll_id) AS polls,
           bool_or(http_status < 400) AS answered,
           (epoch_us(scheduled_at) - lag(epoch_us(scheduled_at)) OVER in_order) / 60e6 AS pause
    FROM api_responses GROUP BY site_id, scheduled_at
    WINDOW in_order AS (PARTITION BY site_id ORDER BY scheduled_at)
)
SELECT site_id, poll_minutes, count(scheduled_at) AS run_count,
       count(*) FILTER (answered) AS answered_runs,
       CAST(sum(greatest(ceil(pause / nullif(poll_minutes, 0)) - 1, 0)) AS BIGINT) AS missed_runs,
       CAST(coalesce(sum(polls - 1), 0) AS BIGINT) AS extra_polls,
       max(pause) AS longest_pause_minutes
FROM poll_sites LEFT JOIN runs USING (site_id) GROUP BY ALL
"""


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry success rate by attempt number and preceding failure type."""
    return polling.retry_yield(load(spark, data_dir, "api_responses"))


RETRY_YIELD_SQL = f"""
WITH attempts AS (
    SELECT poll_id, attempt, {sql.RESPONSE_OUTCOME} AS outcome FROM api_responses
    QUALIFY response_id = max(response_id) OVER (PARTITION BY poll_id, attempt)
), retries AS (
    SELECT *, lag(outcome) OVER (PARTITION BY poll_id ORDER BY attempt) AS failure FROM attempts
)
SELECT attempt, failure, count(*) AS retry_count,
       count(*) FILTER (outcome = 'ok') AS recovered_count,
       recovered_count / retry_count AS recovered_share
FROM retries WHERE failure <> 'ok' GROUP BY ALL
"""
