"""Validation of untrusted time zone names from input data."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, expr, when

# IANA names missing from Java's zone list, mapped to equivalent supported zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "Factory": "UTC",
    "GMT+0": "GMT",
    "GMT-0": "GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


@cache
def _available_zones() -> tuple[str, ...]:
    java = SparkSession.active()._jvm.java
    names = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return tuple(sorted(name for name in names if not name.startswith("SystemV/")))


def resolve_zone(column: str) -> Column:
    """Resolve an exact IANA name to a zone ID that Spark accepts. Other values become null."""
    zones_sql = ", ".join(f"'{name}'" for name in _available_zones())
    zone = when(expr(f"`{column}` IN ({zones_sql})"), col(column))
    for name, equivalent in _ZONE_ALIASES.items():
        zone = zone.when(col(column) == name, equivalent)
    return zone
