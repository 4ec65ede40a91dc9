"""Time expressions that are independent of the session time zone.

Spark's built-in truncation, formatting and interval arithmetic use the session time zone, which
the caller controls and may change before a lazy DataFrame is evaluated. These functions work on
epoch microseconds and, where needed, take an explicit time zone name as a string or a column.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    raise_error,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from obsflow.functions.columns import ColumnOrName, as_column, floor_div

Zone = Column | str

MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

_MINUTE_PRECISION_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECOND_PRECISION_PATTERN = _MINUTE_PRECISION_PATTERN + r":\d\d(?:\.\d{1,9})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_WALL_CLOCK_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def shift(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add exactly ``duration`` to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + micros(duration))


def period_number(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), micros(period))


def floor_time(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``period`` in UTC."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(period))))


def ceil_time(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Round ``timestamp`` up to a multiple of ``period`` in UTC."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros + pmod(-epoch_micros, lit(micros(period))))


def _local_micros(timestamp: ColumnOrName, zone: Zone) -> Column:
    return unix_micros(from_utc_timestamp(timestamp, zone))


def truncate_to_hour(timestamp: ColumnOrName, zone: Zone) -> Column:
    """Truncate ``timestamp`` to the start of its local hour in ``zone``.

    Supports half-hour offsets, and keeps both occurrences of a repeated DST hour distinct.
    """
    micros_into_hour = pmod(_local_micros(timestamp, zone), lit(micros(HOUR)))
    return timestamp_micros(unix_micros(timestamp) - micros_into_hour)


def local_date(timestamp: ColumnOrName, zone: Zone) -> Column:
    """Return the local date of ``timestamp`` in ``zone``."""
    return date_from_unix_date(
        floor_div(_local_micros(timestamp, zone), micros(DAY)).cast("int")
    )


def wall_clock(timestamp: ColumnOrName, zone: Zone) -> Column:
    """Return the local time in ``zone`` as a ``TIMESTAMP_NTZ``."""
    return expr(_EPOCH_SQL) + expr("INTERVAL '0.000001' SECOND") * _local_micros(
        timestamp, zone
    )


def format_wall_clock(timestamp: ColumnOrName, zone: Zone) -> Column:
    """Format the local time in ``zone`` as ``yyyy-MM-dd HH:mm:ss`` plus any fractional seconds."""
    return wall_clock(timestamp, zone).cast("string")


def parse_wall_clock(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as ``TIMESTAMP_NTZ``; otherwise return null."""
    text = as_column(text)
    return when(text.rlike(_WALL_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def as_utc(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as a UTC timestamp."""
    return timestamp_seconds(
        (as_column(timestamp_ntz) - expr(_EPOCH_SQL)).cast("decimal(18,6)")
    )


def parse_event_time(text: ColumnOrName, zone: Zone, strict: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, interpreting it in ``zone`` if it has no offset.

    Accepts a date, ``T`` or a space, and a time with minute or second precision. Seconds may be
    followed by a fraction and then ``Z`` or an offset. A local time in a DST overlap or gap uses
    the offset in effect before the transition. Any other text returns null, or fails the job
    if ``strict``.
    """
    text = as_column(text)
    with_zone = (
        when(
            text.rlike(_MINUTE_PRECISION_PATTERN + r"\z"),
            concat(text, lit(":00 "), lit(zone)),
        )
        .when(text.rlike(_SECOND_PRECISION_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text)
        .when(
            text.rlike(_SECOND_PRECISION_PATTERN + r"\z"),
            concat(text, lit(" "), lit(zone)),
        )
    )
    timestamp = with_zone.try_cast("timestamp_ltz")
    if not strict:
        return timestamp
    error = raise_error(concat(lit("Unreadable observation time: "), text))
    return when(text.isNotNull(), coalesce(timestamp, error))
