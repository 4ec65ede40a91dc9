"""Reports on weather service polling reliability, based on the stored fetch attempts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    try_divide,
)

from obsflow.functions.clock import MINUTE, micros, micros_between
from obsflow.operators.series import cumulative_frame
from obsflow.plans.ingest import OK, is_http_success, with_outcome


def site_outages(responses: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find site outages: ``min_runs`` or more consecutive scheduled runs with no usable payload.

    ``recovered_at`` is the next successful run, or null if the outage is ongoing.
    Attempts are pre-aggregated to one row per site and run before a site's history is sorted.
    """
    runs = (
        with_outcome(responses)
        .groupBy("site_id", "scheduled_at")
        .agg(bool_or(col("outcome") == OK).alias("ok"), count("*").alias("attempts"))
    )
    site_window = Window.partitionBy("site_id").orderBy("scheduled_at")
    return (
        runs.withColumns(
            {
                "good_runs": count_if("ok").over(cumulative_frame(site_window)),
                "next_run": lead("scheduled_at").over(site_window),
            }
        )
        .filter("NOT ok")
        .groupBy("site_id", "good_runs")
        .agg(
            F.min("scheduled_at").alias("first_failed_run"),
            F.max("scheduled_at").alias("last_failed_run"),
            max_by("next_run", "scheduled_at").alias("recovered_at"),
            count("*").alias("run_count"),
            F.sum("attempts").alias("attempt_count"),
        )
        .filter(col("run_count") >= min_runs)
        .drop("good_runs")
    )


def poll_schedule_adherence(sites: DataFrame, responses: DataFrame) -> DataFrame:
    """Compare each site's scheduled runs with its polling interval. Unpolled sites have zero runs.

    ``missed_runs`` counts polling intervals with no run between the site's first and last run.
    ``extra_polls`` counts polls after the first in each run, which waste quota.
    """
    runs = responses.groupBy("site_id", "scheduled_at").agg(
        count_distinct("poll_id").alias("polls"),
        coalesce(bool_or(is_http_success()), lit(False)).alias("answered"),
    )
    previous_run = lag("scheduled_at").over(
        Window.partitionBy("site_id").orderBy("scheduled_at")
    )
    run_gaps = runs.withColumn(
        "pause", micros_between(previous_run, "scheduled_at") / micros(MINUTE)
    )
    elapsed_intervals = ceil(try_divide("pause", "poll_minutes"))
    return (
        sites.select("site_id", "poll_minutes")
        .join(run_gaps, "site_id", "left")
        .groupBy("site_id", "poll_minutes")
        .agg(
            count("scheduled_at").alias("run_count"),
            count_if("answered").alias("answered_runs"),
            F.sum(greatest(elapsed_intervals - 1, lit(0))).alias("missed_runs"),
            F.sum(coalesce(col("polls") - 1, lit(0))).alias("extra_polls"),
            F.max("pause").alias("longest_pause_minutes"),
        )
    )


def retry_yield(responses: DataFrame) -> DataFrame:
    """Compute the retry success rate by attempt number and previous failure reason.

    If an attempt was recorded more than once, its last response is used.
    """
    attempts = (
        with_outcome(responses)
        .groupBy("poll_id", "attempt")
        .agg(max_by("outcome", "response_id").alias("outcome"))
    )
    poll_window = Window.partitionBy("poll_id").orderBy("attempt")
    recovered_count = count_if(col("outcome") == OK)
    return (
        attempts.withColumn("failure", lag("outcome").over(poll_window))
        .filter(col("failure") != OK)
        .groupBy("attempt", "failure")
        .agg(
            count("*").alias("retry_count"),
            recovered_count.alias("recovered_count"),
            (recovered_count / count("*")).alias("recovered_share"),
        )
    )
