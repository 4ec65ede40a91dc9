"""Read-only audits of the stored layers."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
)

from obsflow.operators.checks import duplicate_keys, layer_row_counts, ordered_preview
from obsflow.operators.series import with_row_number
from obsflow.operators.skew import small_splits
from obsflow.sources.tables import KeyedTable
from obsflow.weather import LOCATION_KEY, MEASUREMENTS, OBSERVATION_KEY

logger = logging.getLogger(__name__)

_EARLIEST_FIRST = ("weather_time", *LOCATION_KEY)


def audit_layers(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Build a report of both layers' row counts and silver's earliest rows and duplicate keys.

    Each row has a ``section`` and a ``line_number``. The silver schema is logged.
    Findings never fail the audit.
    """
    logger.info("Silver schema:\n%s", silver.schema.treeString())
    counts = layer_row_counts({"bronze_rows": bronze, "silver_rows": silver}).select(
        col("layer").alias("section"), lit(1).alias("line_number"), "row_count"
    )
    sorted_rows = sort_array(collect_list(struct(*_EARLIEST_FIRST, *MEASUREMENTS)))
    preview = (
        ordered_preview(silver, _EARLIEST_FIRST)
        .select(posexplode(sorted_rows))
        .select(
            lit("preview").alias("section"),
            (col("pos") + 1).alias("line_number"),
            "col.*",
        )
    )
    duplicates = with_row_number(
        duplicate_keys(silver, OBSERVATION_KEY), "line_number", _EARLIEST_FIRST
    )
    return (
        counts.unionByName(preview, allowMissingColumns=True)
        .unionByName(
            duplicates.withColumn("section", lit("duplicate")), allowMissingColumns=True
        )
        .select("section", "line_number", "row_count", *OBSERVATION_KEY, *MEASUREMENTS)
    )


def audit_counts_concurrently(table: KeyedTable) -> tuple[int, int]:
    """Count rows and duplicate keys in a single scan that tolerates a concurrent merge."""

    def count_rows_and_duplicates(df: DataFrame) -> tuple[int, int]:
        key_counts = df.groupBy(*table.key).count()
        row_count, duplicate_key_count = key_counts.select(
            F.sum("count"), count_if(col("count") > 1)
        ).first()
        return row_count or 0, duplicate_key_count

    with small_splits(table.spark):
        counts = table.read_beside_writer(count_rows_and_duplicates)
    logger.info("%s holds %d row(s) and %d duplicated key(s)", table.path, *counts)
    return counts
