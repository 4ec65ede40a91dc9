"""Feed configuration for validation, deduplication and hourly aggregation."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A validation rule requiring a column to be non-null and within optional inclusive bounds.

    NaN is non-null and sorts above every number, so it can only violate the ``high`` bound.
    """

    name: str
    column: str
    low: float | None = None
    high: float | None = None

    @property
    def is_bounded(self) -> bool:
        """Whether the rule has a lower or upper bound."""
        return self.low is not None or self.high is not None


@dataclass(frozen=True)
class Feed:
    """Configuration for a stream of versioned observations.

    Attributes:
        rules: The validation rules that a row must pass.
        key: The columns that identify an observation.
        version: The ordering columns for deduplication, most significant first. The row with
            the highest version is kept for each key.
        time: The event time column.
        group: The grouping columns for hourly metrics.
        metrics: SQL aggregate expressions, keyed by output column name.
        zone: The time zone for hour and day boundaries and for timestamps without an offset.
    """

    rules: tuple[Rule, ...]
    key: tuple[str, ...]
    version: tuple[str, ...]
    time: str
    group: tuple[str, ...]
    metrics: Mapping[str, str]
    zone: str

    @property
    def hourly_key(self) -> tuple[str, ...]:
        """The columns that identify a row of hourly metrics."""
        return ("hour_start", *self.group)
