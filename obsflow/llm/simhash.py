"""SimHash near-duplicate detection (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

Each fingerprint is split into blocks. Two fingerprints that differ in at most ``d`` bits differ in
at most ``d`` blocks and match on the rest. Fingerprints are therefore joined once per combination
of ``d`` ignored blocks, and the candidate pairs are verified by Hamming distance.

Fingerprints are deduplicated before the join, so exact duplicates add no cost and bucket size is
bounded by the number of values the ignored bits can take: 65,536 by default, for any corpus. Each
bucket emits a spanning forest rather than all of its matching pairs.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    lower,
    lpad,
    posexplode,
    size,
    struct,
)
from xxhash import xxh64_intdigest

from obsflow.llm.batches import ROW_KEY, map_rows
from obsflow.llm.frames import (
    row_key,
    materialize,
    text_bytes,
    unwrap_documents,
    workspace,
    wrap_documents,
)
from obsflow.operators.components import label_components
from obsflow.operators.skew import salted_join, repartition_if_small

_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += batch.size
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def block_masks(n_blocks: int, max_distance: int) -> list[int]:
    """Return a signed bitmask clearing each combination of ``max_distance`` blocks."""
    if not 0 <= max_distance < n_blocks <= 64:
        raise ValueError(
            "There must be more blocks than differing bits, and at most 64"
        )
    bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [2**high - 2**low for low, high in zip(bounds, bounds[1:])]
    masks = [2**64 - 1 - sum(ignored) for ignored in combinations(blocks, max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def spanning_links(
    fingerprints: list[int], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest connecting fingerprints within ``max_distance`` bits."""
    unvisited = np.array(fingerprints, np.int64)
    while unvisited.size > 1:
        frontier = [int(unvisited[0])]
        unvisited = unvisited[1:]
        while frontier and unvisited.size:
            current = frontier.pop()
            is_neighbor = (
                np.bitwise_count((unvisited ^ current).view(np.uint64)) <= max_distance
            )
            if is_neighbor.any():
                neighbors = unvisited[is_neighbor].tolist()
                unvisited = unvisited[~is_neighbor]
                frontier += neighbors
                yield from zip(repeat(current), neighbors)


def link_fingerprints(
    distinct_df: DataFrame, max_distance: int = 2, n_blocks: int = 8
) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect ``bits`` values within ``max_distance``."""

    def verify_candidates(buckets: Iterator[tuple]) -> Iterator[tuple]:
        for (members,) in buckets:
            yield from spanning_links(members, max_distance)

    masks = lit(block_masks(n_blocks, max_distance)).cast("array<long>")
    keyed_df = distinct_df.select(
        "bits", posexplode(masks).alias("choice", "mask")
    ).select("bits", "choice", col("bits").bitwiseAND(col("mask")).alias("blocks"))
    # Nearly all buckets have one member, so map-side aggregation would not reduce the shuffle.
    buckets_df = (
        keyed_df.repartition("blocks", "choice")
        .groupBy("blocks", "choice")
        .agg(collect_list("bits").alias("members"))
    )
    return map_rows(
        buckets_df.filter(size("members") > 1).select("members"),
        verify_candidates,
        "a long, b long",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    n_blocks: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Return one row per input row, with its hex ``fingerprint`` and its near-duplicate group.

    Text is tokenized on ASCII whitespace, and only A-Z are lowercased. Documents are linked if
    their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    ``doc_id`` in the connected component, ``component_size`` is its row count, and ``is_first``
    flags its representative row.

    A text shorter than ``shingle_words`` is a single shingle. Null or blank texts have fingerprint
    zero and are linked as usual, and long texts are not truncated. Null ids sort last, so a group's
    id is null only if all its ids are. Ties on id are broken by a hash of the text, and rows that
    tie on both are all flagged. Empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((key, fingerprint(text, shingle_words, seed)) for key, text in rows)

    texts_df = repartition_if_small(docs.select("doc_id", "text")).select(
        row_key(), text_bytes()
    )
    hashed_df = materialize(
        map_rows(texts_df, compute_fingerprints, f"{ROW_KEY}, bits long"),
        "fingerprints",
    )
    sort_key = struct(col("row.doc_id").isNull().alias("nameless"), "row")
    with workspace(docs.sparkSession, "simhash") as persist:
        distinct_df = persist(
            hashed_df.groupBy("bits").agg(
                F.min(sort_key).alias("first"), count("*").alias("n_rows")
            )
        )
        edges_df = link_fingerprints(distinct_df, max_distance, n_blocks)
        labelled_df = persist(
            label_components(
                distinct_df.withColumn("label", col("bits")), "label", edges_df
            )
        )
        groups_df = persist(
            labelled_df.groupBy("label").agg(
                F.min("first")["row"].alias("first"),
                F.sum("n_rows").alias("component_size"),
                count("*").alias("n_rows"),
            )
        )
        members_df = labelled_df.select(
            "label", "bits", col("n_rows").alias("n_copies")
        )
        group_lookup_df = salted_join(members_df, groups_df, "label").select(
            "bits", col("n_copies").alias("n_rows"), "first", "component_size"
        )
        group_lookup_df = materialize(group_lookup_df, "fingerprint-groups")
    return salted_join(hashed_df, group_lookup_df, "bits").select(
        "row.doc_id",
        lpad(lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
        "component_size",
        (col("row") == col("first")).alias("is_first"),
        "row",
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns.

    If several rows share the representative's id and text, an arbitrary one is kept.
    """
    keys_df = (
        near_duplicate_groups(docs, **settings)
        .filter("is_first")
        .groupBy("row")
        .count()
    )
    keys_df = materialize(keys_df, "first-rows")
    rows_df = wrap_documents(docs, row_key())
    deduped_df = rows_df.join(keys_df.filter("count = 1"), "row", "left_semi")
    if not (ties_df := keys_df.filter("count > 1")).isEmpty():
        deduped_df = deduped_df.unionByName(
            rows_df.join(ties_df, "row", "left_semi").dropDuplicates(["row"])
        )
    return unwrap_documents(deduped_df)
