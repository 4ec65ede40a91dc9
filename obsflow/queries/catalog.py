"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from obsflow.queries import (
    audits,
    bronze,
    estimates,
    gold,
    history,
    ingest,
    models,
    neighbours,
    polling,
    rollups,
    serving,
    silver,
    streams,
    timeseries,
)

Query = Callable[[SparkSession, str], DataFrame]

_LAYER_MODULES = (ingest, bronze, silver, gold, serving, streams)
_REPORT_MODULES = (
    audits,
    polling,
    history,
    rollups,
    timeseries,
    neighbours,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _LAYER_MODULES + _REPORT_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def settings_of(query: Query) -> dict[str, object]:
    """Return the query's optional parameters and their default values."""
    _spark, _data_dir, *optional_params = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in optional_params}


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
