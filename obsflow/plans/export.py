"""Export the gold layer to the serving table."""

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from obsflow import schemas
from obsflow.functions.clock import format_wall_clock, parse_wall_clock, wall_clock
from obsflow.functions.columns import concat_matching_names
from obsflow.functions.compare import differs, source, target
from obsflow.operators.checks import check_constraints, duplicate_keys
from obsflow.operators.merge import join_source_to_target
from obsflow.sources.serving import PRIMARY_KEY, REQUIRED, ServingTable
from obsflow.sources.tables import KeyedTable
from obsflow.streaming.changes import process_changed_groups
from obsflow.weather import LOCATION_KEY, METRICS, TIMEZONE

logger = logging.getLogger(__name__)

_VIOLATIONS = (
    "bad_hour",
    *(f"null_{name}" for name in LOCATION_KEY + REQUIRED),
    "duplicate_keys",
)


class ExportRefusedError(ValueError):
    """Raised before any write when rows would violate the serving table's constraints."""


@dataclass(frozen=True)
class ExportOutcome:
    """Result of one export. Non-empty ``violations`` means the export was rejected."""

    export_id: int
    rows_affected: int = 0
    violations: dict[str, int] = field(default_factory=dict)


def to_staging_rows(gold: DataFrame, zone: str = TIMEZONE) -> DataFrame:
    """Convert gold to staging rows, with the local hour as a string to avoid connection time zone shifts."""
    staging_df = gold.withColumn("hour_text", format_wall_clock("hour_start", zone))
    return staging_df.select(*schemas.STAGING)


def check_staged_rows(staging_df: DataFrame, *group_keys: str) -> DataFrame:
    """Count violations of the serving table's primary key and NOT NULL constraints."""
    keyed_df = staging_df.withColumn("local_hour", parse_wall_clock("hour_text"))
    report = check_constraints(keyed_df, PRIMARY_KEY, REQUIRED, group_keys)
    return report.withColumnRenamed("null_local_hour", "bad_hour")


def _extract_violations(report: Row) -> dict[str, int]:
    return {name: report[name] for name in _VIOLATIONS if report[name]}


def export_gold(
    gold: DataFrame,
    serving: ServingTable,
    zone: str = TIMEZONE,
    export_id: int | None = None,
) -> int:
    """Atomically upsert gold into the serving table and return the number of rows affected.

    Raises ``ExportRefusedError`` before writing if the rows violate a constraint, e.g. when a
    DST change repeats a local hour. ``export_id`` defaults to the current epoch microseconds.
    """
    staging_df = to_staging_rows(gold, zone)
    if violations := _extract_violations(check_staged_rows(staging_df).first()):
        raise ExportRefusedError(f"The export in {zone} was refused: {violations}")
    rows_affected = serving.upsert(
        staging_df, time.time_ns() // 1000 if export_id is None else export_id
    )
    logger.info("Serving: %d row(s) affected", rows_affected)
    return rows_affected


def export_changes(
    gold: KeyedTable, serving: ServingTable, checkpoint: str, zone: str = TIMEZONE
) -> int:
    """Export gold rows changed since the last call and return the number of rows affected.

    Rows sharing a serving key with a changed row are included, so a key collision fails the export.
    """
    affected_counts = []

    def export_batch(batch_df: DataFrame) -> None:
        affected_counts.append(export_gold(batch_df, serving, zone))

    process_changed_groups(
        gold, checkpoint, [wall_clock("hour_start", zone), *LOCATION_KEY], export_batch
    )
    return sum(affected_counts)


def apply_staged_exports(
    backlog: DataFrame, serving: ServingTable
) -> list[ExportOutcome]:
    """Load staging rows in ``export_id`` order, committing or rejecting each export atomically.

    All exports are validated in one pass, which yields one small report each. A rejected
    export writes nothing and does not block the others.
    """
    outcomes = []
    for report in sorted(check_staged_rows(backlog, "export_id").collect()):
        if violations := _extract_violations(report):
            outcome = ExportOutcome(report.export_id, violations=violations)
            logger.info("Export %d refused: %s", report.export_id, violations)
        else:
            export_df = backlog.filter(col("export_id") == report.export_id)
            outcome = ExportOutcome(
                report.export_id, serving.upsert(export_df, report.export_id)
            )
            logger.info(
                "Export %d: %d row(s) affected", report.export_id, outcome.rows_affected
            )
        outcomes.append(outcome)
    return outcomes


def find_wall_clock_collisions(gold: DataFrame, zone: str) -> DataFrame:
    """Return serving keys shared by multiple gold rows after conversion to local time in ``zone``."""
    collisions = duplicate_keys(
        gold.withColumn("local_hour", wall_clock("hour_start", zone)),
        PRIMARY_KEY,
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.sum("observation_count").alias("observation_count"),
    )
    return collisions.withColumn("local_hour", col("local_hour").cast("string"))


def find_serving_drift(
    gold: DataFrame, serving: DataFrame, zone: str = TIMEZONE
) -> DataFrame:
    """Return the keys where gold and the serving table differ, listing the mismatched metrics."""
    keyed_df = gold.withColumn("local_hour", wall_clock("hour_start", zone))
    changed_metrics = concat_matching_names({name: differs(name) for name in METRICS})
    status = (
        when(target("local_hour").isNull(), "missing")
        .when(source("local_hour").isNull(), "extra")
        .when(changed_metrics != "", "different")
    )
    return (
        join_source_to_target(serving, keyed_df, PRIMARY_KEY, "full")
        .select("*", status.alias("status"))
        .filter(isnotnull("status"))
        .select(
            *(coalesce(source(name), target(name)).alias(name) for name in PRIMARY_KEY),
            "status",
            when(col("status") == "different", changed_metrics).alias(
                "changed_metrics"
            ),
            source("updated_at").alias("gold_updated_at"),
            target("updated_at").alias("serving_updated_at"),
        )
        .withColumn("local_hour", col("local_hour").cast("string"))
    )
