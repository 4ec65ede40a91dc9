"""Exact substring deduplication using a bucketed suffix array.

Suffixes that share a ``length``-byte prefix are adjacent in a suffix array (Lee et al., ACL 2022).
The array for a whole corpus is too large for one node, so it is built in buckets of bounded size:

1. Suffixes are bucketed by the minimizer of their first ``length`` bytes, so equal strings share a
   bucket. Consecutive suffixes with the same minimizer are shuffled as one *run* of text.
2. Buckets with a single run contain no duplicates and are skipped. This prunes most of a corpus.
3. Identical runs are counted and sorted only once. Buckets that are still too large are split on
   progressively longer substrings of their suffixes, up to the full ``length`` bytes.
4. Each bucket is sorted with a difference cover, and equal adjacent suffixes are marked.

Hashes are only used for partitioning. Suffix equality is determined by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from obsflow.llm.batches import ROW_KEY, map_rows
from obsflow.llm.frames import (
    byte_chunks,
    row_key,
    materialize,
    text_bytes,
    unwrap_documents,
    workspace,
    wrap_documents,
)
from obsflow.llm.minimizers import kmer_hashes, minimizers
from obsflow.llm.suffix_sort import SuffixSorter
from obsflow.operators.reuse import PersistFn
from obsflow.operators.skew import salted_join

_ANCHOR_BYTES = 64

# Texts are processed in chunks, and small buckets are batched together for sorting.
_PIECE_SUFFIXES = 2**16
_BLOCK_BYTES = 2**18

# Each split of an oversized bucket shortens its runs by this factor.
_SPLIT_FACTOR = 7

_RUNS_SCHEMA = f"{ROW_KEY}, first long, last long, copies long, bucket long, lead long, text binary"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64()})
_REMOVAL_RESULT_TYPE = pa.struct(
    {"kept": pa.binary(), "text": pa.string(), "spans": pa.list_(_SPAN_TYPE)}
)


def _count_minimizer_offsets(length: int) -> int:
    """Return the number of possible minimizer offsets within a suffix."""
    return length - min(_ANCHOR_BYTES, (length + 1) // 2) + 1


def _find_runs(text: bytes, length: int) -> np.ndarray:
    """Return one ``(bucket, start, stop, minimizer offset)`` row per run."""
    window_size = _count_minimizer_offsets(length)
    hashes = kmer_hashes(np.frombuffer(text, np.uint8), length - window_size + 1)
    anchors, starts = minimizers(hashes, window_size)
    stops = np.append(starts[1:] + length - 1, len(text))
    return np.stack(
        [hashes[anchors].view(np.int64), starts, stops, anchors - starts], axis=1
    )


def _list_buckets(pieces: Iterator[tuple], length: int) -> Iterator[tuple]:
    """Yield each chunk's buckets, listing a bucket twice if the chunk has multiple runs in it."""
    for key, chunk_idx, text in pieces:
        buckets, counts = np.unique(_find_runs(text, length)[:, 0], return_counts=True)
        yield key, chunk_idx, np.append(buckets, buckets[counts > 1])


def _extract_runs(pieces: Iterator[tuple], length: int) -> Iterator[tuple]:
    """Yield runs in the target buckets, merging identical overlapping runs (e.g. periodic text)."""
    for key, chunk_idx, text, target_buckets in pieces:
        runs, offset, ranges_by_run = (
            _find_runs(text, length),
            chunk_idx * _PIECE_SUFFIXES,
            {},
        )
        for bucket, start, stop, anchor_offset in runs[
            np.isin(runs[:, 0], target_buckets)
        ].tolist():
            ranges = ranges_by_run.setdefault(
                (bucket, anchor_offset, text[start:stop]), []
            )
            if ranges and offset + start - ranges[-1][1] <= length:
                ranges[-1] = ranges[-1][0], offset + start, ranges[-1][2] + 1
            else:
                ranges.append((offset + start, offset + start, 1))
        yield from (
            (key, *entry, *run)
            for run, ranges in ranges_by_run.items()
            for entry in ranges
        )


def _shared_runs(docs: DataFrame, length: int, persist: PersistFn) -> DataFrame:
    """Return the runs from every bucket that contains more than one run."""
    chunks = posexplode(byte_chunks(col("text"), _PIECE_SUFFIXES, length - 1))
    texts_df = docs.where(octet_length("text") >= length).select(
        row_key(), text_bytes()
    )
    chunks_df = texts_df.select("row", chunks.alias("piece", "text"))
    with workspace(docs.sparkSession, "suffix-buckets") as persist_temp:
        schema = f"{ROW_KEY}, piece int, buckets array<long>"
        buckets_df = persist_temp(
            map_rows(chunks_df, partial(_list_buckets, length=length), schema)
        )
        entries_df = buckets_df.select(
            "row", "piece", explode("buckets").alias("bucket")
        )
        counts_df = entries_df.groupBy("bucket").agg(count("*").alias("n_rows"))
        shared_df = salted_join(
            entries_df, persist_temp(counts_df.where("n_rows > 1")), "bucket"
        )
        target_buckets_df = persist_temp(
            shared_df.groupBy("row", "piece").agg(collect_set("bucket").alias("wanted"))
        )
        candidates_df = chunks_df.join(target_buckets_df, ["row", "piece"])
        return persist(
            map_rows(candidates_df, partial(_extract_runs, length=length), _RUNS_SCHEMA)
        )


def _batch_runs(runs: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for _, bucket in groupby(runs, itemgetter(0)):
        for run in bucket:
            batch.append(run)
            batch_bytes += len(run[1])
        if batch_bytes >= _BLOCK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _mark_repeats(runs: Iterator[tuple], length: int) -> Iterator[tuple]:
    """Sort each bucket and yield the span covered by each distinct run's repeated suffixes.

    All suffixes of a run overlap at its minimizer, so one span per run is enough.
    """
    for batch in _batch_runs(runs):
        buckets, texts, copies, digests, n_rows = zip(*batch)
        sizes = np.array([len(text) for text in texts])
        run_ids = np.repeat(np.arange(sizes.size), sizes - length + 1)
        suffixes = np.arange(run_ids.size) + run_ids * (length - 1)
        bucket_ids = np.unique(buckets, return_inverse=True)[1][run_ids]
        order, is_start = SuffixSorter(b"".join(texts), length).sort(
            suffixes, bucket_ids
        )

        string_ids = np.cumsum(is_start)
        occurrences = np.bincount(string_ids, np.array(copies)[run_ids[order]])
        is_repeated = np.zeros(order.size, bool)
        is_repeated[order] = occurrences[string_ids] > 1
        marked, first_idx, counts = np.unique(
            run_ids[is_repeated], return_index=True, return_counts=True
        )
        offsets = (suffixes - (np.cumsum(sizes) - sizes)[run_ids])[is_repeated]
        spans = zip(
            offsets[first_idx].tolist(),
            (offsets[first_idx + counts - 1] + length).tolist(),
        )
        yield from (
            (digests[run], n_rows[run], *span)
            for run, span in zip(marked.tolist(), spans)
        )


def _rebucket_runs(runs: DataFrame, length: int, width: int) -> DataFrame:
    """Split runs into bands of ``width`` minimizer offsets and assign each band a new bucket.

    Equal suffixes have the same minimizer offset, so they fall in the same band. They also match
    on the bytes common to all suffixes of that band, which are hashed into the new bucket key.
    """
    last_offset_sql = f"(length(text) - {length})"
    banded_df = runs.selectExpr(
        "*",
        f"{last_offset_sql} AS final",
        f"explode(sequence((lead - {last_offset_sql}) div {width}, lead div {width})) AS band",
    ).selectExpr(
        "*",
        f"lead - least((band + 1) * {width}, {_count_minimizer_offsets(length)}) + 1 AS band_first",
        f"lead - band * {width} AS band_last",
        "greatest(band_first, 0) AS skip",
    )
    return banded_df.selectExpr(
        "row",
        "first + skip AS first",
        "last + skip AS last",
        "copies",
        f"xxhash64(band, substr(text, band_last + 1, band_first + {length} - band_last)) AS bucket",
        "lead - skip AS lead",
        f"substr(text, skip + 1, least(band_last, final) - skip + {length}) AS text",
    )


def _repeated_spans(
    runs: DataFrame, length: int, max_runs: int, persist: PersistFn
) -> Iterator[DataFrame]:
    """Yield the spans of repeated suffixes, splitting oversized buckets for the next pass."""
    digest = unhex(sha2("text", 256)).alias("digest")
    width = _count_minimizer_offsets(length)
    while True:
        agg_exprs = F.sum("copies").alias("copies"), count("*").alias("n_rows")
        distinct_df = persist(runs.groupBy("bucket", "text").agg(*agg_exprs))
        needs_split = (col("count") > max_runs) & lit(width > 1)
        oversized_df = persist(distinct_df.groupBy("bucket").count().where(needs_split))
        sortable_df = distinct_df.join(oversized_df, "bucket", "left_anti").repartition(
            "bucket"
        )
        spans_df = map_rows(
            sortable_df.sortWithinPartitions("bucket").select(
                "bucket", "text", "copies", digest, "n_rows"
            ),
            partial(_mark_repeats, length=length),
            "digest binary, n_rows long, start long, stop long",
        )
        matched_df = salted_join(
            runs.select("row", "first", "last", digest), persist(spans_df), "digest"
        )
        yield matched_df.selectExpr(
            "row", "struct(first + start AS start, last + stop AS stop) AS span"
        )
        if oversized_df.isEmpty():
            return
        width = -(-width // _SPLIT_FACTOR)
        runs = persist(
            _rebucket_runs(
                runs.join(oversized_df, "bucket", "left_semi"), length, width
            )
        )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Return ``text`` with the given spans removed. Spans must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def clean_text(text: bytes, doc_spans: list[dict]) -> tuple:
        merged = merge_spans((span["start"], span["stop"]) for span in doc_spans)
        kept_bytes = remove_spans(text, merged)
        return kept_bytes, kept_bytes.decode(errors="ignore"), merged

    pairs = zip(texts, spans)
    return pa.array(
        [clean_text(t.as_py(), s.as_py()) if t.is_valid else None for t, s in pairs],
        _REMOVAL_RESULT_TYPE,
    )


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, bucket_bytes: int = 2**20
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but
    never cross document boundaries. All occurrences are removed, including the first. The result
    has the input columns, with duplicates and partial characters removed from ``text``, followed by
    ``kept_bytes``, ``n_bytes`` (original size), ``n_removed`` and ``spans`` (the merged removed
    ranges). ``bucket_bytes`` is an approximate limit on how much text a task sorts at once; it does
    not affect the result.

    Null, empty and short texts are unchanged, and long texts are processed in chunks. Ids do not
    affect matching and may be null or duplicated; duplicate rows count as additional occurrences.
    Empty input produces empty output.
    """
    if length < 1:
        raise ValueError("length must be positive")
    with workspace(docs.sparkSession, "suffix-runs") as persist:
        runs = _shared_runs(docs, length, persist)
        max_runs = max(1, bucket_bytes // (2 * length))
        spans_df = reduce(
            DataFrame.union, _repeated_spans(runs, length, max_runs, persist)
        )
        doc_spans_df = materialize(
            spans_df.groupBy("row").agg(collect_set("span").alias("spans")), "repeats"
        )

    original_bytes = text_bytes("doc.text")
    affected_text = when(col("spans").isNotNull(), original_bytes)
    cleaned = arrow_udf(_remove_spans_batch, from_arrow_type(_REMOVAL_RESULT_TYPE))(
        affected_text, "spans"
    ).alias("cut")
    kept_bytes = coalesce("cut.kept", original_bytes)
    return unwrap_documents(
        wrap_documents(docs, row_key())
        .join(doc_spans_df, "row", "left")
        .select("doc", cleaned),
        text=coalesce("cut.text", "doc.text"),
        kept_bytes=kept_bytes,
        n_bytes=F.length(original_bytes).cast("long"),
        n_removed=(F.length(original_bytes) - F.length(kept_bytes)).cast("long"),
        spans=coalesce("cut.spans", array()),
    )
