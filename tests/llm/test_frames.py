"""Tests for the DataFrame helpers shared by the corpus operators."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from obsflow.llm import frames
from tests.llm.corpus import table, collect_tuples


@pytest.mark.parametrize(
    "data, overlap, chunks",
    [
        (b"", 0, [b""]),
        (b"abcdef", 0, [b"abc", b"def"]),
        (b"abcdefg", 0, [b"abc", b"def", b"g"]),
        (b"abcdefg", 1, [b"abcd", b"defg"]),
    ],
)
def test_splits_bytes_into_chunks(spark, data, overlap, chunks):
    df = table(spark, "data binary", [(data,)])
    assert collect_tuples(df.select(frames.byte_chunks(col("data"), 3, overlap))) == [
        (chunks,)
    ]


def test_workspace_cleanup_deletes_temp_files_and_keeps_materialized_table(spark):
    with frames.workspace(spark, "test") as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        materialized_df = frames.materialize(temp_df, "test")
        temp_files = temp_df.inputFiles()
    assert temp_files and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )
    assert materialized_df.count() == 3
