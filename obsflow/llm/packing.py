"""Pack documents into token windows that each match the target source mixture.

Each source is a queue of document tokens, scheduled by deficit round-robin with one window per
round. Texts are tokenised once, within their partitions. Token counts by task and source then
determine each document's queue offset, and therefore its windows. Token ids are shuffled once, by
stretch (a block of consecutive output windows). Stretches have equal size regardless of source or
document size.

Only a bounded number of queues is sent to every task. The remaining sources share the last queue,
where they are interleaved by a second deficit round-robin implemented as a sort.
"""

import math
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from obsflow.llm.batches import map_rows, python_values, slice_batches
from obsflow.llm.frames import materialize, text_bytes, workspace
from obsflow.llm.round_robin import RoundRobin
from obsflow.llm.tokenizing import Encoder, default_tokenizer_path
from obsflow.operators.reuse import broadcast_if_small
from obsflow.operators.skew import repartition_if_small

# Limit the batch size because encoding uses many times more memory than the input text.
_TEXT_BATCH_BYTES = 2**22

_TOKENS_SCHEMA = (
    "doc_id long, source string, task int, ahead long, doc_tokens long, ids binary"
)
_PART_SCHEMA = (
    "row_id long, doc_id long, source string, doc_tokens long, start long, ids binary"
)
_PART_COLUMNS = ("row_id", "doc_id", "source", "doc_tokens", "start", "ids")
_PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, "
    "offset long, ids binary, row_id long"
)


def _tokenize(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenise each document and store its token offset within its source and task in ``ahead``."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        totals = Counter()
        for batch in slice_batches(batches, _TEXT_BATCH_BYTES):
            ids = encoder.encode(python_values(batch["text"]))
            # Workers are reused across tasks, so release unused memory for later stages.
            pa.default_memory_pool().release_unused()
            lengths = [len(encoded) // encoder.dtype.itemsize for encoded in ids]
            offsets = []
            for source, length in zip(batch["source"].to_pylist(), lengths):
                offsets.append(totals[source])
                totals[source] += length
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "source": batch["source"],
                    "task": np.full(len(batch), partition_id, np.int32),
                    "ahead": offsets,
                    "doc_tokens": lengths,
                    "ids": pa.array(ids, pa.binary()),
                }
            )

    tokens = (
        repartition_if_small(docs)
        .withColumn("text", text_bytes())
        .mapInArrow(tokenize_partition, _TOKENS_SCHEMA)
    )
    return tokens.withColumn("row_id", monotonically_increasing_id())


def _assign_token_offsets(tokens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their token offsets, and the token totals per source.

    ``place`` is the document's offset within its source's ``total`` tokens.
    """
    task_counts = tokens.groupBy("source", "task").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    source_window = Window.partitionBy("source")
    task_offset = F.sum("tokens").over(source_window.orderBy("task")) - col("tokens")
    sum_cols = {"before": task_offset, "total": F.sum("tokens").over(source_window)}
    task_counts = materialize(task_counts.withColumns(sum_cols), "source-counts")
    join_key = struct("source", "task").alias("key")
    joined = tokens.select("*", join_key).join(
        broadcast_if_small(task_counts.select(join_key, *sum_cols)), "key"
    )
    offset_cols = {"place": col("before") + col("ahead"), "start": lit(0).cast("long")}
    return joined.withColumns(offset_cols), task_counts.filter("before = 0").select(
        "source", "total"
    )


def _split_by_round(
    docs: Iterator[tuple], n_rounds: float, unit: int, itemsize: int
) -> Iterator[tuple]:
    """Split each document's token ids by the deficit round-robin round they are scheduled in."""
    for phase, total, offset, *doc_fields, _, ids in docs:
        length = len(ids) // itemsize
        unit_starts = np.arange(offset - offset % unit, offset + length, unit)
        unit_rounds = (unit_starts + phase * np.minimum(unit, total - unit_starts)) * (
            n_rounds / total
        )
        round_ids, first_indices = np.unique(
            unit_rounds.astype(np.int64), return_index=True
        )
        boundaries = [0, *(unit_starts[first_indices[1:]] - offset).tolist(), length]
        for round_id, (start, stop) in zip(round_ids.tolist(), pairwise(boundaries)):
            yield round_id, offset + start, *doc_fields, start, ids[
                start * itemsize : stop * itemsize
            ]


def _interleave(
    docs: DataFrame, n_rounds: float, unit: int, itemsize: int
) -> DataFrame:
    """Interleave sources into one round-robin queue of document parts, with offsets in ``place``.

    Initial deficits are staggered so that small sources are not all scheduled in the same rounds.
    """

    def add_partition_offsets(records: Iterator[tuple]) -> Iterator[tuple]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for _, _, *part in records:
            length = len(part[-1]) // itemsize
            yield partition_id, offset, length, *part
            offset += length

    phase = pmod(xxhash64("source"), lit(2**30)) / 2**30
    rows = docs.select(phase.alias("phase"), "total", "place", *_PART_COLUMNS)
    with workspace(docs.sparkSession, "turns") as persist:
        schema = f"round long, place long, {_PART_SCHEMA}"
        scheduled = persist(
            map_rows(
                rows,
                lambda records: _split_by_round(records, n_rounds, unit, itemsize),
                schema,
            )
        )
        schema = f"task int, ahead long, length long, {_PART_SCHEMA}"
        parts = map_rows(
            scheduled.orderBy("round", "source", "place"), add_partition_offsets, schema
        )
        parts = materialize(parts, "shared-queue")
    task_sizes = dict(parts.groupBy("task").sum("length").collect())
    task_offsets = np.cumsum(
        [0, *(task_sizes.get(task, 0) for task in range(max(task_sizes)))]
    ).tolist()
    return parts.withColumn("place", lit(task_offsets)[col("task")] + col("ahead"))


def _route(
    docs: Iterator[tuple], schedule: RoundRobin, span: int, dtype: np.dtype
) -> Iterator[tuple]:
    """Split each document's token ids by destination stretch of ``span`` output tokens."""
    sent_before = lru_cache(4096)(schedule.sent_before)
    for queue, queue_offset, *doc_fields, doc_offset, ids in docs:
        start, length = 0, len(ids) // dtype.itemsize
        while start < length:
            stretch = schedule.position_of(queue, queue_offset + start) // span
            stop = min(length, sent_before((stretch + 1) * span)[queue] - queue_offset)
            part = ids[start * dtype.itemsize : stop * dtype.itemsize]
            yield stretch, queue, queue_offset + start, *doc_fields, doc_offset + start, part
            start = stop


def _pack_stretches(
    parts: Iterator[tuple],
    schedule: RoundRobin,
    window: int,
    span: int,
    dtype: np.dtype,
) -> Iterator[tuple]:
    for stretch, stretch_parts in groupby(parts, itemgetter(0)):
        queues = defaultdict(deque)
        for _, queue, queue_offset, *doc_fields, ids in stretch_parts:
            uint32_ids = np.frombuffer(ids, dtype).astype("<u4").tobytes()
            queues[queue].append((queue_offset, *doc_fields, uint32_ids))
        for position, queue, cursor, n_pending in schedule.turns(
            stretch * span, (stretch + 1) * span
        ):
            while n_pending:
                queue_offset, row_id, doc_id, source, doc_tokens, start, ids = queues[
                    queue
                ][0]
                n_consumed, (sequence_id, offset) = cursor - queue_offset, divmod(
                    position, window
                )
                n_remaining = len(ids) // 4 - n_consumed
                length = min(n_pending, n_remaining, window - offset)
                piece = ids[4 * n_consumed : 4 * (n_consumed + length)]
                piece_fields = (
                    start + n_consumed,
                    length,
                    doc_tokens,
                    sequence_id,
                    offset,
                )
                yield doc_id, source, *piece_fields, piece, row_id
                if length == n_remaining:
                    queues[queue].popleft()
                position = position + length
                cursor = cursor + length
                n_pending = n_pending - length


def pack_documents(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    window: int = 2048,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    unit: int = 1,
    max_queues: int = 64,
    stretch_windows: int = 64,
) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens, and return one row per piece.

    Each document is encoded as its token ids followed by ``end_id``. A piece has ``doc_id``,
    ``source``, ``start`` (token offset within the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset``, ``ids`` (little-endian 32-bit) and ``row_id``, which distinguishes
    copies of a document. Every sequence except the last is full. Queues preserve the input order,
    so shuffle the documents first.

    ``weights`` gives each source's relative share of a window. When a queue is exhausted, its
    share is redistributed among the others. An unweighted source defaults to its share of the
    corpus, so without any weights all queues finish together. Sources are scheduled in multiples
    of ``unit`` tokens: a larger unit splits documents less often, but meets the target shares over
    several windows instead of in each one.

    Each weighted source gets a dedicated queue; without weights, the ``max_queues`` sources with
    the most tokens do. The rest are interleaved in one shared queue, and are within ``unit`` tokens
    of their share after each of its rounds. Those rounds only roughly align with window boundaries,
    so a source's tokens may be placed in a nearby window.

    Null or empty text is encoded as just ``end_id``, and long text spans as many sequences as
    needed. A null source is treated as a separate source, keyed by None in ``weights``. Every row
    is packed, including duplicates and rows with a null id. Empty input produces empty output.
    """
    if min(window, unit, stretch_windows) < 1:
        raise ValueError("window, unit and stretch_windows must be positive")
    if weights and not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "Weights must be finite and positive, since every document is packed"
        )
    docs = docs.select(col("doc_id").cast("long"), col("source").cast("string"), "text")
    encoder = Encoder(
        docs.sparkSession, tokenizer_path or default_tokenizer_path(), end_id
    )
    with_offsets, totals = _assign_token_offsets(
        materialize(_tokenize(docs, encoder), "tokens")
    )
    ranked_sources = totals.orderBy(desc("total"), "source")
    sources = list(weights or (row.source for row in ranked_sources.take(max_queues)))
    queue_col = when(lit(False), 0)
    for queue_id, source in enumerate(sources):
        queue_col = queue_col.when(col("source").eqNullSafe(source), queue_id)
    queue_col = queue_col.otherwise(len(sources)).alias("queue")
    queued = with_offsets.select("*", queue_col)
    queue_totals = dict(totals.groupBy(queue_col).sum("total").collect())

    shares = lengths = [
        queue_totals.get(queue_id, 0) for queue_id in range(len(sources) + 1)
    ]
    if weights:
        scale = sum(lengths[:-1]) / sum(weights.values())
        shares = [*(weight * scale for weight in weights.values()), lengths[-1]]
    schedule = RoundRobin.weighted(lengths, shares, window, unit)
    span = window * stretch_windows
    dtype = encoder.dtype
    rows = queued.select("queue", "place", *_PART_COLUMNS)
    if lengths[-1]:
        is_shared = col("queue") == len(sources)
        shared_parts = _interleave(
            queued.filter(is_shared), sum(lengths) / window, unit, dtype.itemsize
        )
        shared_parts = shared_parts.select(lit(len(sources)), "place", *_PART_COLUMNS)
        rows = rows.filter(~is_shared).union(shared_parts)
    schema = f"stretch long, queue int, place long, {_PART_SCHEMA}"
    parts = map_rows(
        rows, lambda records: _route(records, schedule, span, dtype), schema
    )
    return map_rows(
        parts.repartition("stretch").sortWithinPartitions("stretch", "place"),
        lambda records: _pack_stretches(records, schedule, window, span, dtype),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence.

    The result has ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``input_ids``. A short
    sequence is padded to ``window``, unless its length is a power of two.
    """

    def concat_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
        for sequence_id, sequence_rows in groupby(rows, itemgetter(0)):
            _, offsets, parts = zip(*sequence_rows)
            ids = np.frombuffer(b"".join(parts), "<u4").astype(np.int32)
            padding = 0 if ids.size.bit_count() == 1 else window - ids.size
            yield sequence_id, ids.size, offsets, np.pad(
                ids, (0, padding), constant_values=pad_id
            )

    rows = pieces.select("sequence_id", "offset", "ids").repartition("sequence_id")
    return map_rows(
        rows.sortWithinPartitions("sequence_id", "offset"),
        concat_pieces,
        "sequence_id long, n_tokens int, piece_offsets array<int>, input_ids array<int>",
    )
