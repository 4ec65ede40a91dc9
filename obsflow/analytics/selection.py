"""Filtering and deduplication helpers shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from obsflow.operators.merge import latest_per_key
from obsflow.weather import (
    OBSERVATION_KEY,
    PLAUSIBLE_CELSIUS,
    KAFKA_POSITION_COLUMNS,
    VERSION_COLUMNS,
)


def is_plausible_temperature(column: str) -> Column:
    """Check whether the column is within the plausible temperature range. False for NaN."""
    return col(column).between(*PLAUSIBLE_CELSIUS)


def get_latest_versions(readings: DataFrame) -> DataFrame:
    """Return the latest version of each observation."""
    return latest_per_key(readings, OBSERVATION_KEY, VERSION_COLUMNS)


def deduplicate_messages(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per message, with its Kafka position and the given columns.

    Rows at the same position are duplicates, so hashing only these columns is enough to drop them.
    """
    return df.select(*dict.fromkeys([*KAFKA_POSITION_COLUMNS, *columns])).distinct()
