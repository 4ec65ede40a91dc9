"""Helpers for applying Python functions to partitions in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROW_KEY = "row struct<doc_id: bigint, text_hash: bigint>"

_BATCH_BYTES = 2**22
_BATCH_ROWS = 2**14


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices of roughly ``max_bytes`` bytes or less."""
    for batch in batches:
        rows_per_slice = len(batch) // (batch.nbytes // max_bytes + 1) + 1
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using NumPy when it is faster and gives the same values."""
    numpy_compatible = pa.types.is_integer(column.type) or pa.types.is_binary(
        column.type
    )
    if numpy_compatible and not column.null_count:
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    item_sizes = [
        (index, 8 if pa.types.is_list(dtype) else 1)
        for index, dtype in enumerate(schema.types)
        if pa.types.is_list(dtype) or dtype in (pa.binary(), pa.string())
    ]

    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*buffer), schema.types)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        for index, item_size in item_sizes:
            if row[index] is not None:
                buffer_bytes += item_size * len(row[index])
        if buffer_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield build_batch(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield build_batch(buffer)


def map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Map each partition's tuples to tuples matching ``schema``, using ``mapInArrow``."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches)
            for row in zip(*map(python_values, batch.columns))
        )
        return _rows_to_batches(partition_fn(rows), arrow_schema)

    return df.mapInArrow(map_partition, output_schema)
