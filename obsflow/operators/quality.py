"""Row-level validation against a feed's data quality rules."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit

from obsflow.feed import Rule
from obsflow.functions.columns import concat_matching_names


def _rule_predicate(rule: Rule) -> Column:
    value = col(rule.column)
    predicate = value.isNotNull()
    if rule.low is not None:
        # The NaN check blocks pushdown to Parquet scans, which skip NaN and -0.0 as too low.
        predicate &= (value >= rule.low) | isnan(value)
    if rule.high is not None:
        predicate &= value <= rule.high
    return predicate


def is_valid(rules: Sequence[Rule]) -> Column:
    """Return a non-null predicate that is true when a row passes every rule."""
    return reduce(and_, map(_rule_predicate, rules), lit(True))


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules a row fails; empty for a valid row."""
    return concat_matching_names({rule.name: ~_rule_predicate(rule) for rule in rules})


def filter_required(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows that pass the not-null (unbounded) rules. Unlike ``dropna``, this keeps NaN."""
    return df.filter(is_valid([rule for rule in rules if not rule.is_bounded]))


def filter_ranges(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows that pass the range (bounded) rules."""
    return df.filter(is_valid([rule for rule in rules if rule.is_bounded]))


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows that pass every rule."""
    return filter_ranges(filter_required(df, rules), rules)
