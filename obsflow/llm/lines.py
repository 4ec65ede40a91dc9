"""Line-level deduplication across documents.

Most lines in a corpus are unique and do not need to be shuffled. Two Bloom filters identify
candidate lines that may appear in multiple documents. Only those candidates are grouped by text,
which eliminates false positives and finds the first document containing each line.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline_outer,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from obsflow.llm.batches import ROW_KEY, map_rows, python_values
from obsflow.llm.bloom import TwiceSeen
from obsflow.llm.frames import (
    row_key,
    materialize,
    text_bytes,
    unwrap_documents,
    workspace,
    wrap_documents,
)
from obsflow.operators.reuse import PersistFn
from obsflow.operators.skew import salted_join

_CANDIDATES_DDL = "array<struct<key: binary, numbers: array<int>>>"
_CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct({"key": pa.binary(), "numbers": pa.list_(pa.int32())})
)


def line_keys(text: bytes, min_length: int) -> dict[bytes, list[int]]:
    """Map each normalised line of at least ``min_length`` code points to its line numbers."""
    keys = {}
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        # A code point has at most four bytes, so only short keys need decoding.
        if (
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
        ):
            keys.setdefault(key, []).append(line_number)
    return keys


def _hash_keys(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64)


def _find_duplicate_candidates(
    rows: DataFrame, persist: PersistFn, min_length: int, max_filter_bytes: int
) -> tuple[DataFrame, Column]:
    """Return the rows and an expression for the keys and line numbers of candidate duplicates.

    If the Bloom filter is too large to broadcast, the returned rows include a ``hits`` column
    with the hashes that matched it.
    """

    def hash_lines(records: Iterator[tuple]) -> Iterator[tuple]:
        for row, text in records:
            yield row, _hash_keys(line_keys(text, min_length)).view(np.int64)

    def extract_candidates(texts: pa.Array, predicates: Iterable) -> pa.Array:
        candidates = []
        for text, is_candidate in zip(texts, predicates):
            keys = line_keys(text.as_py(), min_length)
            candidates.append(
                list(compress(keys.items(), is_candidate(_hash_keys(keys))))
            )
        return pa.array(candidates, _CANDIDATES_ARROW_TYPE)

    text = text_bytes("doc.text")
    hashed = persist(
        map_rows(rows.select("row", text), hash_lines, f"{ROW_KEY}, hashes array<long>")
    )
    layout = TwiceSeen.sized_for(hashed.agg(F.sum(size("hashes"))).first()[0] or 0)
    shards = layout.build(hashed)

    if layout.n_bytes <= max_filter_bytes:
        bits = rows.sparkSession.sparkContext.broadcast(layout.collect(shards))

        @arrow_udf(_CANDIDATES_DDL)
        def probe_filter(texts: pa.Array) -> pa.Array:
            return extract_candidates(
                texts, repeat(partial(layout.contains, bits.value))
            )

        return rows, probe_filter(text)

    @arrow_udf(_CANDIDATES_DDL)
    def match_hits(texts: pa.Array, hits: pa.Array) -> pa.Array:
        hit_hashes = (
            np.array(row_hits or [], np.int64).view(np.uint64)
            for row_hits in python_values(hits)
        )
        return extract_candidates(
            texts, (partial(np.isin, test_elements=hashes) for hashes in hit_hashes)
        )

    probes = hashed.select("row", explode("hashes").alias("hash"))
    matched = layout.where_contained(shards, probes)
    hits = matched.groupBy("row").agg(collect_set("hash").alias("hits"))
    return rows.join(materialize(hits, "filter-hits"), "row", "left"), match_hits(
        text, "hits"
    )


def _confirm_duplicates(candidates: DataFrame, persist: PersistFn) -> DataFrame:
    """Return the line numbers to drop from each ``row`` because a smaller id has the same key."""
    doc_id = col("row.doc_id")
    first_docs = persist(
        candidates.groupBy("key")
        .agg(F.min(doc_id).alias("owner"), count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    duplicates = salted_join(candidates, first_docs, "key").filter(
        ~doc_id.eqNullSafe(col("owner"))
    )
    return duplicates.groupBy("row").agg(
        flatten(collect_set("numbers")).alias("dropped")
    )


def _join_candidate_rows(
    rows: DataFrame, dropped_lines: DataFrame, candidates: Column
) -> DataFrame:
    """Left join ``dropped_lines``, shuffling only the rows that contain candidate duplicates."""
    candidate_rows = rows.filter(size(candidates) > 0).join(
        dropped_lines, "row", "left"
    )
    return candidate_rows.unionByName(
        rows.filter(size(candidates) == 0), allowMissingColumns=True
    )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 10, max_filter_bytes: int = 2**26
) -> DataFrame:
    """Remove lines that also appear in a document with a smaller ``doc_id``.

    Lines are compared by a normalised key, with surrounding ASCII whitespace stripped and A-Z
    lowercased. Lines with keys under ``min_length`` code points, and lines repeated only within
    one document, are kept. The result has the input columns with the updated ``text``, followed by
    ``n_lines`` (before deduplication) and ``n_dropped``. A Bloom filter of up to
    ``max_filter_bytes`` is broadcast, so documents without candidate duplicates are never
    shuffled. A larger filter is probed with a join and gives the same result.

    Null or empty text counts as one empty line and is unchanged; text with every line removed
    becomes empty. Rows that share an id count as one document, and all are returned. Rows with a
    null id count as one document that sorts last. Texts may have any length. Empty input produces
    empty output.
    """
    rows = wrap_documents(docs, row_key())
    with workspace(docs.sparkSession, "line-dedup") as persist:
        probed, candidates = _find_duplicate_candidates(
            rows, persist, min_length, max_filter_bytes
        )
        candidate_lines = persist(
            probed.select("row", inline_outer(candidates)).dropna(subset="key")
        )
        dropped_lines = materialize(
            _confirm_duplicates(candidate_lines, persist), "dropped-lines"
        )

    if "hits" in probed.columns:
        # Filtering to the candidate rows would itself require a full shuffle.
        all_rows = rows.join(dropped_lines, "row", "left")
    else:
        all_rows = _join_candidate_rows(rows, dropped_lines, candidates)
    split_docs = all_rows.select(
        "doc", "dropped", split(coalesce("doc.text", lit("")), "\n").alias("lines")
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduped_text = concat_ws(
        "\n", transform(retained_indices, lambda i: get("lines", i))
    )
    is_unchanged = col("dropped").isNull()
    return unwrap_documents(
        split_docs,
        text=when(is_unchanged, col("doc.text")).otherwise(deduped_text),
        n_lines=size("lines").cast("long"),
        n_dropped=when(is_unchanged, 0).otherwise(size("dropped")).cast("long"),
    )
