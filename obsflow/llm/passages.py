"""Detect exact and near-duplicate passages that documents copy from earlier documents.

1. Compute each document's seeds: the minimizers of its word k-mers.
2. Join each shared seed to its first occurrence only. A passage with many copies therefore
   produces one match per copy instead of one per pair of copies.
3. Chain the matches for each document and source, then align the texts along the chains.
4. These steps find most copies cheaply, but miss those whose edits break every minimizer or whose
   seeds first occur in an unrelated text. :mod:`obsflow.llm.sweep` searches the remaining text,
   matching every k-mer against all earlier documents that contain it, with k derived from the
   identity threshold.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
    when,
)

from obsflow.llm.batches import ROW_KEY, map_rows
from obsflow.llm.chaining import align_chain, best_chains
from obsflow.llm.frames import (
    row_key,
    materialize,
    text_bytes,
    unwrap_documents,
    workspace,
    wrap_documents,
)
from obsflow.llm.minimizers import kmer_hashes, minimizers
from obsflow.llm.suffixes import merge_spans, remove_spans
from obsflow.llm.sweep import PASSAGE_SCHEMA, find_additional_passages, pack_shards
from obsflow.operators.reuse import PersistFn
from obsflow.operators.skew import salted_join, repartition_if_small

_SEEDS_SCHEMA = "seed array<long>, position array<long>"
_WORD_AND_SPACE = re.compile(rb"\S+\s*")

# Approximate number of words per batch when computing seeds.
_BATCH_WORDS = 2**15


def _unpack_codes(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint32)


@dataclass(frozen=True)
class _PassageSearch:
    """Search parameters and the per-document seed, chain and align steps."""

    min_words: int
    min_identity: float
    seed_words: int
    window: int

    @property
    def margin(self) -> int:
        """Number of extra source words to fetch on each side of a chain."""
        return 2 * self.min_words

    def _seed_batch(self, texts: list[tuple]) -> Iterator[tuple]:
        """Yield each text's seeds and positions, dropping nearby duplicate seeds.

        Such duplicates are common in periodic text. Every run of ``min_words`` words still retains
        a seed that all of its copies also retain.
        """
        rows, codes = zip(*texts)
        bounds = np.cumsum([0, *map(len, codes)])
        hashes = kmer_hashes(np.concatenate(codes), self.seed_words)
        offsets, windows = minimizers(hashes, self.window)
        doc_indices = bounds[1:].searchsorted(offsets, "right")
        # A minimizer is valid only if at least one of its windows lies entirely within its document.
        doc_starts = bounds[doc_indices]
        last_windows = bounds[doc_indices + 1] - self.seed_words - self.window + 1
        is_valid = (windows <= last_windows) & (
            np.append(windows[1:], bounds[-1]) > doc_starts
        )
        offsets = offsets[is_valid]
        doc_starts = doc_starts[is_valid]
        seeds = hashes[offsets].view(np.int64)
        positions = offsets - doc_starts
        block_size = self.min_words - self.seed_words - self.window + 2
        unique_idx = np.sort(
            np.unique(seeds + doc_starts + positions // block_size, return_index=True)[
                1
            ]
        )
        seeds = seeds[unique_idx]
        positions = positions[unique_idx]
        splits = offsets[unique_idx].searchsorted(bounds)
        for row, doc_codes, (start, stop) in zip(
            rows, codes, pairwise(splits.tolist())
        ):
            yield row, doc_codes.tobytes(), seeds[start:stop], positions[start:stop]

    def seed(self, texts: Iterator[tuple]) -> Iterator[tuple]:
        """Yield word checksums and seeds for each row with at least ``min_words`` words."""
        batch, n_words = [], 0
        for row, text in texts:
            if len(words := text.lower().split()) >= self.min_words:
                batch.append(
                    (row, np.fromiter(map(crc32, words), np.uint32, len(words)))
                )
                n_words += len(words)
            if n_words >= _BATCH_WORDS:
                yield from self._seed_batch(batch)
                batch, n_words = [], 0
        if batch:
            yield from self._seed_batch(batch)

    def chain(self, pairs: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each chain with the source range available for aligning and extending it."""
        for doc_number, source_number, packed_matches in pairs:
            matches = [divmod(match, 2**32) for match in sorted(packed_matches)]
            for chain in best_chains(matches, reward=2 * self.min_words):
                start = max(chain[0][1] - self.margin, 0)
                positions = [
                    pos
                    for doc_pos, source_pos in chain
                    for pos in (doc_pos, source_pos - start)
                ]
                packed_chain = np.array(positions, np.uint32).tobytes()
                yield doc_number, source_number, start, chain[-1][
                    1
                ] + self.seed_words + self.margin, packed_chain

    def align(self, docs: Iterator[tuple]) -> Iterator[tuple]:
        for row, codes, chains in docs:
            yield row, self._align_document(_unpack_codes(codes).tolist(), chains)

    def _align_document(self, doc_codes: list[int], chains: list[dict]) -> list[tuple]:
        passages = []
        covered = np.zeros(len(doc_codes), bool)
        for chain in sorted(
            chains, key=lambda c: (-len(c["matches"]), c["doc_id"], c["matches"])
        ):
            matches = _unpack_codes(chain["matches"]).reshape(-1, 2)
            offset = chain["start"]
            if covered[matches[0, 0] : matches[-1, 0] + self.seed_words].all():
                continue
            source_codes = _unpack_codes(chain["codes"]).tolist()
            alignments = align_chain(
                doc_codes,
                source_codes,
                matches.tolist(),
                self.min_words,
                self.min_identity,
            )
            for start, stop, source_start, source_stop, edits in alignments:
                if not covered[start:stop].all():
                    covered[start:stop] = True
                    source_span = (
                        chain["doc_id"],
                        offset + source_start,
                        offset + source_stop,
                    )
                    passages.append((start, stop, *source_span, edits))
        return passages


def _explode_seeds(seeded: DataFrame) -> DataFrame:
    return seeded.select("number", "row.doc_id", inline(arrays_zip("seed", "position")))


def _find_chains(
    seeded: DataFrame, search: _PassageSearch, persist: PersistFn
) -> DataFrame:
    occurrences = _explode_seeds(seeded)
    first_occurrences = occurrences.groupBy("seed").agg(
        F.min(struct("doc_id", "position", "number")).alias("first"),
        count("*").alias("n_rows"),
    )
    matches = salted_join(
        occurrences,
        persist(first_occurrences.filter("n_rows > 1")),
        "seed",
        hashed=True,
    )
    pairs = (
        matches.filter("doc_id > first.doc_id")
        .groupBy("number", col("first.number").alias("source"))
        .agg(
            collect_list(shiftleft("position", 32) + col("first.position")).alias(
                "matches"
            )
        )
    )
    schema = "number long, source long, start long, stop long, matches binary"
    return persist(map_rows(pairs, search.chain, schema))


def _get_chain_texts(
    chains: DataFrame, texts: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return each text referenced by a chain, with the number of chains that use it as a source."""
    references = chains.selectExpr(
        "stack(2, number, 0, source, 1) AS (number, as_source)"
    )
    source_counts = references.groupBy("number").agg(F.sum("as_source").alias("n_rows"))
    return persist(texts.select("number", "row", "codes").join(source_counts, "number"))


def _align(
    chains: DataFrame, texts: DataFrame, search: _PassageSearch, persist: PersistFn
) -> DataFrame:
    sources = texts.filter("n_rows > 0").selectExpr(
        "number AS source", "row.doc_id", "codes", "n_rows"
    )
    excerpt = expr("substr(codes, 4 * start + 1, 4 * (stop - start))").alias("codes")
    chains_by_doc = (
        salted_join(chains, sources, "source")
        .groupBy("number")
        .agg(
            collect_list(struct("doc_id", "start", "matches", excerpt)).alias("chains")
        )
    )
    rows = texts.join(chains_by_doc, "number").select("row", "codes", "chains")
    aligned = map_rows(
        rows, search.align, f"{ROW_KEY}, passages array<struct<{PASSAGE_SCHEMA}>>"
    )
    return persist(aligned.select("row", inline("passages")))


def _drop_covered_passages(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Drop candidates fully covered by known passages and by candidates from earlier sources."""

    def filter_uncovered(docs: Iterator[tuple]) -> Iterator[tuple]:
        for row, passages, spans in docs:
            covered = np.zeros(max(p["stop_word"] for p in passages), bool)
            for start, stop in spans or []:
                covered[start:stop] = True
            for passage in sorted(
                passages, key=lambda p: (p["source_doc_id"], *p.values())
            ):
                if not (
                    passage_mask := covered[
                        passage["start_word"] : passage["stop_word"]
                    ]
                ).all():
                    passage_mask[:] = True
                    yield row, passage

    spans = known.groupBy("row").agg(collect_set(array("start_word", "stop_word")))
    docs = (
        candidates.groupBy("row").agg(collect_set("passage")).join(spans, "row", "left")
    )
    return map_rows(
        docs, filter_uncovered, f"{ROW_KEY}, passage struct<{PASSAGE_SCHEMA}>"
    ).select("row", "passage.*")


def find_copied_passages(
    docs: DataFrame,
    min_words: int = 50,
    min_identity: float = 0.8,
    seed_words: int = 8,
    window: int = 12,
) -> DataFrame:
    """Return one row per passage that a document shares with a document of lower ``doc_id``.

    Text is split into words on ASCII whitespace, A to Z are lowercased, and words are compared by
    32-bit checksum. A passage's word count minus its ``edits`` is at least ``min_words``, and its
    ``identity`` (1 - edits / words) is at least ``min_identity``. Each passage is located by
    ``doc_id``, ``start_word`` and ``stop_word`` (zero-based, half-open), as is its source.

    A passage is reported wherever a span meets these thresholds against any earlier document,
    though its boundaries may differ: edits are included only while they improve the alignment
    score, or to reach ``min_words``. Words already matched to a source are not searched again.
    ``seed_words`` and ``window`` tune the cheap first pass and do not affect recall. Runtime is
    quadratic in the number of documents that share almost enough words to form a passage.

    Null, empty and short texts produce no passages, and long texts are not truncated. Rows with a
    null id are ignored, rows with the same id are not compared, and duplicate rows count once.
    Empty input returns an empty result.
    """
    if not (
        0.5 <= min_identity <= 1
        and 1 <= window <= min_words - seed_words + 1 <= min_words
    ):
        raise ValueError(
            "Need an identity from 0.5 to 1, and a seed and window that fit a passage"
        )
    search = _PassageSearch(min_words, min_identity, seed_words, window)
    keyed_docs = repartition_if_small(docs.select("doc_id", "text")).dropna(
        subset="doc_id"
    )
    keyed_docs = keyed_docs.select(row_key(), text_bytes())
    with workspace(docs.sparkSession, "passages") as persist:
        with workspace(docs.sparkSession, "chains") as persist_chains:
            with workspace(docs.sparkSession, "seeds") as persist_seeds:
                seeded = map_rows(
                    keyed_docs, search.seed, f"{ROW_KEY}, codes binary, {_SEEDS_SCHEMA}"
                )
                seeded = seeded.withColumn("part", spark_partition_id())
                seeded = persist_seeds(
                    seeded.withColumn("number", monotonically_increasing_id())
                )
                chains = _find_chains(seeded, search, persist_chains)
                texts = _get_chain_texts(chains, seeded, persist_chains)
                shards = persist(pack_shards(seeded))
            known = _align(chains, texts, search, persist)
        candidates = find_additional_passages(
            shards, known, min_words, min_identity, persist
        )
        passages = materialize(
            known.union(_drop_covered_passages(candidates, known)).distinct(),
            "passages",
        )
    identity = expr("1 - edits / (stop_word - start_word)").alias("identity")
    return passages.select("row.doc_id", *passages.columns[1:], identity, "row")


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, word_spans: list[list[int]]) -> str:
        word_offsets = [word.start() for word in _WORD_AND_SPACE.finditer(text)] + [
            len(text)
        ]
        byte_spans = merge_spans(
            (word_offsets[start], word_offsets[stop]) for start, stop in word_spans
        )
        return remove_spans(text, byte_spans).decode(errors="replace")

    pairs = zip(texts, spans)
    return pa.array(
        [
            remove_from_text(t.as_py(), s.as_py()) if t.is_valid else None
            for t, s in pairs
        ],
        pa.string(),
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages from each document's text, keeping every row of ``docs``."""
    spans = collect_set(array("start_word", "stop_word")).alias("spans")
    rows = wrap_documents(docs, row_key()).join(
        passages.groupBy("row").agg(spans), "row", "left"
    )
    affected_text = when(col("spans").isNotNull(), text_bytes("doc.text"))
    cleaned_text = arrow_udf(_remove_word_spans, "string")(affected_text, "spans")
    return unwrap_documents(rows, text=coalesce(cleaned_text, "doc.text"))
