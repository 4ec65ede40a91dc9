"""Helpers for comparing DataFrames with other DataFrames, Python rows and DuckDB results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and load each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    # Sort by exact-valued columns first so floating-point error does not change the row order.
    column_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index])
        and "itude" not in table.column_names[index],
    )

    def sort_key(row: tuple) -> list[tuple]:
        values = (row[index] for index in column_order)
        return [(0, 0) if v is None else (2, 0) if v != v else (1, v) for v in values]

    return sorted(zip(*columns), key=sort_key)


def same_value(first, second) -> bool:
    """Check equality, treating NaNs as equal and comparing floats within ``TOLERANCE``."""
    if isinstance(first, float) and isinstance(second, float):
        both_nan = math.isnan(first) and math.isnan(second)
        return both_nan or math.isclose(
            first, second, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return first == second


def assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[dict]) -> None:
    """Assert that the rows match, ignoring row order and extra columns in ``expected``."""
    table = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.select(*actual.columns).toArrow().to_pylist()
    assert_same_tables(table, pa.Table.from_pylist(list(expected), table.schema))


def assert_matches_sql(
    actual: DataFrame, sql: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that the DataFrame matches the result of the DuckDB query."""
    assert_same_tables(actual.toArrow(), connection.sql(sql).to_arrow_table())
