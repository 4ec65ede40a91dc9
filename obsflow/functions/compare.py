"""Update conditions for merge operations.

The incoming row is aliased as ``source`` and the existing row as ``target``.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

SOURCE = "source"
TARGET = "target"


def source(name: str) -> Column:
    """Return a column of the incoming row."""
    return col(f"{SOURCE}.{name}")


def target(name: str) -> Column:
    """Return a column of the existing row."""
    return col(f"{TARGET}.{name}")


def is_newer_version(version_cols: Sequence[str]) -> Column:
    """Check that the source version is strictly greater, which makes replays idempotent."""
    return struct(*map(source, version_cols)) > struct(*map(target, version_cols))


def differs(name: str, tolerance: float = 0.0) -> Column:
    """Check whether the column changed by more than ``tolerance``.

    Null equals only null, and NaN equals only NaN.
    """
    is_equal = source(name).eqNullSafe(target(name))
    if tolerance:
        is_equal |= coalesce(
            F.abs(source(name) - target(name)) <= tolerance, lit(False)
        )
    return ~is_equal


def has_changed(columns: Sequence[str], tolerance: float = 0.0) -> Column:
    """Check whether any of the columns differs between source and target."""
    return reduce(or_, (differs(name, tolerance) for name in columns))
