"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = tuple[int | None, str | None, str | None]

# The operators' internal and output column names, plus names that are hard to quote.
CLASHING_NAMES = [
    *"doc row key bits label first hits lines spans cut origin draw start number".split(),
    *"copy n_rows n_lines n_dropped dropped kept host size weight queue count".split(),
    *"_salt _hot a.b".split(),
    "two words",
]


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], tasks: int = 2
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return spark.createDataFrame(arrow_table, struct).coalesce(tasks)


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, "doc_id long, text string, source string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def tally(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_tuples(df, *columns))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiéñ", k=rng.randint(3, 7))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls in each column, empty and long texts, and duplicate texts, rows and IDs."""
    shared_text = generate_text(900, 90)
    return [
        (901, None, "a"),
        (902, "", "a"),
        (903, " \t\r\n\x0b\x0c\n", None),
        (904, "One", ""),
        (905, "Two WORDS", "b"),
        (906, "ÀÉÎ İß no break here \U0001f600\x00\x1c end\x85", "b"),
        (907, "\n".join(generate_text(1000 + line, 100) for line in range(400)), "b"),
        (908, shared_text, "a"),
        (908, shared_text, "a"),
        (908, generate_text(908, 30), "a"),
        (-909, f"{shared_text}\n{generate_text(909, 30)}", None),
        (None, shared_text, "b"),
        (None, generate_text(910, 25), "b"),
        (None, None, None),
    ]
