"""Small helpers for building column expressions."""

import sys
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat_ws,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide and round towards negative infinity. Exact over the full bigint range."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def is_finite(value: ColumnOrName) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, or null if it is null."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in order; empty if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
