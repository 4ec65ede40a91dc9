"""A pair of Bloom filters for detecting duplicate hashes.

Every hash is added to the first filter, and to the second if the first already contains it. The
second filter therefore holds all duplicate hashes, with few false positives. All bits for a hash
lie in one 64-bit word, so the filters split into fixed-size shards that tasks build independently,
and a lookup reads a single word, either from an array or through a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from obsflow.llm.batches import map_rows

# The low bits of a hash select this many bits within a word; the remaining bits select the word.
_NUM_PROBES = 4
_WORD_SHIFT = 6 * _NUM_PROBES

# The first filter uses 16 bits per hash. Duplicates are rarer, so the second is 1/8 of that size.
_HASHES_PER_WORD = 4
_FOLD = 8
_SHARD_WORDS = 2**16


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    bits = (
        np.uint64(1) << (hashes >> np.uint64(6 * n) & np.uint64(63))
        for n in range(_NUM_PROBES)
    )
    return np.bitwise_or.reduce(list(bits))


@dataclass(frozen=True)
class TwiceSeen:
    """Shard layout of the two Bloom filters."""

    n_shards: int

    @classmethod
    def sized_for(cls, n_hashes: int) -> "TwiceSeen":
        """Create a layout with capacity for ``n_hashes`` hashes."""
        return cls(n_hashes // (_HASHES_PER_WORD * _SHARD_WORDS) + 1)

    @property
    def n_bytes(self) -> int:
        """Size of the second filter in bytes. The first is local to the tasks that build it."""
        return 8 * self.n_shards * _SHARD_WORDS // _FOLD

    def _words(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(_WORD_SHIFT)).astype(np.int64) % (
            self.n_shards * _SHARD_WORDS
        )

    def _route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each batch's hashes by shard. Two copies of a hash suffice to detect a duplicate."""
        for batch in batches:
            hashes = batch.column(0).flatten().to_numpy().view(np.uint64)
            distinct, counts = np.unique(hashes, return_counts=True)
            hashes = np.concatenate([distinct, distinct[counts > 1]])
            hashes = hashes[np.argsort(self._words(hashes))]
            shards, starts = np.unique(
                self._words(hashes) // _SHARD_WORDS, return_index=True
            )
            packed = [chunk.tobytes() for chunk in np.split(hashes, starts)[1:]]
            yield pa.record_batch(
                {"shard": shards, "hashes": pa.array(packed, pa.binary())}
            )

    def _fill(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            seen_bits = np.zeros(_SHARD_WORDS, np.uint64)
            duplicate_bits = np.zeros(_SHARD_WORDS // _FOLD, np.uint64)
            for _, packed in shard_rows:
                hashes, counts = np.unique(
                    np.frombuffer(packed, np.uint64), return_counts=True
                )
                words = self._words(hashes) % _SHARD_WORDS
                masks = _bit_masks(hashes)
                is_duplicate = (counts > 1) | (seen_bits[words] & masks == masks)
                np.bitwise_or.at(
                    duplicate_bits, words[is_duplicate] // _FOLD, masks[is_duplicate]
                )
                np.bitwise_or.at(seen_bits, words, masks)
            yield shard, duplicate_bits.view(np.int64)

    def build(self, hashes_df: DataFrame) -> DataFrame:
        """Build the second filter from the ``hashes`` arrays, as ``bits`` per ``shard``."""
        packed_df = hashes_df.select("hashes").mapInArrow(
            self._route, "shard long, hashes binary"
        )
        partitioned_df = packed_df.repartition("shard").sortWithinPartitions("shard")
        return map_rows(partitioned_df, self._fill, "shard long, bits array<long>")

    def collect(self, shards_df: DataFrame) -> np.ndarray:
        """Collect the filter to the driver as one array of ``n_bytes`` bytes."""
        table = shards_df.toArrow()
        bits = np.zeros((self.n_shards, _SHARD_WORDS // _FOLD), np.int64)
        shard_bits = table["bits"].combine_chunks().flatten().to_numpy()
        bits[table["shard"].to_numpy()] = shard_bits.reshape(-1, bits.shape[1])
        return bits.reshape(-1).view(np.uint64)

    def contains(self, bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership in the collected filter."""
        masks = _bit_masks(hashes)
        return bits[self._words(hashes) // _FOLD] & masks == masks

    def where_contained(self, shards_df: DataFrame, probes_df: DataFrame) -> DataFrame:
        """Keep the rows of ``probes_df`` whose ``hash`` is in the filter, joining on word index."""
        words_df = shards_df.select(
            "shard", posexplode("bits").alias("index", "bits")
        ).select(
            (col("shard") * (_SHARD_WORDS // _FOLD) + col("index")).alias("word"),
            "bits",
        )
        n_words = self.n_shards * _SHARD_WORDS
        word_expr = f"shiftrightunsigned(hash, {_WORD_SHIFT}) % {n_words} div {_FOLD}"
        predicates = (
            f"getbit(bits, int(shiftright(hash, {6 * n}) & 63)) = 1"
            for n in range(_NUM_PROBES)
        )
        joined_df = probes_df.withColumn("word", expr(word_expr)).join(
            words_df.filter("bits != 0"), "word"
        )
        return joined_df.filter(" AND ".join(predicates)).select(*probes_df.columns)
