"""Exhaustive search for copied passages missed by sparse seeding and first-occurrence matching.

An edit changes at most one k-mer in a disjoint set. A span therefore cannot be a passage if its
number of novel disjoint k-mers exceeds its edit budget, which prunes most text. In the remaining
regions, the rarest k-mers are added as probes until the same bound guarantees that every passage
contains an unchanged probe. Each region is then compared with the earlier documents that contain
its probes, until it is covered or no candidates remain.

Documents are packed into shards. Each shard emits one count per k-mer and receives each region
once, however many of its documents match, so document pairs are never shuffled. Within a shard,
vectorized filters on shared seed and word counts prune nearly all pairs before alignment. The
shards containing a probe are stored as bitmaps, so a frequent probe is not joined to each shard.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import batched, groupby, pairwise, repeat, starmap
from operator import itemgetter
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    avg,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    getbit,
    inline,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from obsflow.llm.batches import ROW_KEY, map_rows
from obsflow.llm.chaining import (
    LcsIndex,
    Match,
    Passage,
    align_chain,
    align_through,
    best_chains,
    lcs_length,
    may_contain_position,
    max_allowed_edits,
)
from obsflow.llm.minimizers import kmer_hashes
from obsflow.llm.shards import (
    ValueRuns,
    Shard,
    find_dense_spans,
    edges,
    expand_ranges_in_batches,
    in_order,
    concat_ranges,
    batch_slices,
)
from obsflow.llm.suffixes import merge_spans
from obsflow.operators.reuse import PersistFn
from obsflow.operators.skew import get_shuffle_partitions, tiled_join

PASSAGE_SCHEMA = (
    "start_word: long, stop_word: long, source_doc_id: long, source_start_word: long, "
    "source_stop_word: long, edits: long"
)
_SHARDS_SCHEMA = (
    "doc_ids array<long>, text_hashes array<long>, sizes array<long>, codes binary"
)
_SEED_COUNTS_SCHEMA = (
    "bucket long, shard long, least_id long, seeds binary, counts binary, firsts binary"
)
_SEED_LOCATIONS_SCHEMA = (
    "block long, bucket long, index int, seeds binary, firsts binary"
)
_POSTINGS_SCHEMA = (
    "block long, seed long, bits long, first array<long>, index array<int>"
)
_REGION_SCHEMA = "doc_id long, text_hash long, start long, codes binary, marks binary"
_SHARD_CONTENT_COLUMNS = ("shard", "doc_ids", "sizes", "codes")

_SHARD_WORDS = 2**20
_PARTY_WORDS = 2**18
_FILTER_BITS = 2**26
_TILE_ROWS = 1024

# A shard indexes only the seeds in its query regions, for this many region batches at a time.
_INDEX_BATCHES = 8

# Shards per block. Each block stores the shards containing a seed as one integer bitmap.
_BLOCK_SHARDS = 64

# A region is sent to this many shards first, and to the rest only if it still has an open seed.
_FIRST_PASS_SHARDS = 3

# If a seed has more source positions than this (e.g. in periodic text), check them all at once
# after the first failed alignment.
_FEW_POSITIONS_THRESHOLD = 12

# After this many consecutive failed alignments, prefilter each match by the longest common
# subsequence (LCS) of the surrounding words.
_BLIND_TRIES = 2

# Seed flags. A seed is open if it occurs in an earlier document and no passage covers it yet.
_OPEN, _PROBE = 1, 2


def _true_ranges(mask: np.ndarray) -> np.ndarray:
    """Return the half-open ranges where ``mask`` is true."""
    padded = np.frombuffer(b"\x00%b\x00" % mask.tobytes(), bool)
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2)


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by the half-open ranges."""
    if not starts.size:
        return np.zeros(size, bool)
    n_starts = np.bincount(starts, minlength=size + 1)
    n_stops = np.bincount(stops, minlength=size + 1)
    return (n_starts - n_stops).cumsum()[:-1] > 0


def _select_disjoint_positions(mask: np.ndarray, width: int) -> np.ndarray:
    """Greedily select true positions at least ``width`` apart, from left to right."""
    if width == 2:
        return np.flatnonzero(
            np.frombuffer(mask.tobytes().replace(b"\x01\x01", b"\x01\x00"), bool)
        )
    starts, stops = _true_ranges(mask).T.copy()
    # Select from the start of each run, unless the previous run's last selection is too close.
    close_runs = np.flatnonzero(starts[1:] - stops[:-1] < width - 1)
    columns = close_runs, starts[close_runs], stops[close_runs], starts[close_runs + 1]
    new_starts, last_adjusted = [], None
    for index, start, stop, next_start in zip(*(column.tolist() for column in columns)):
        start = new_starts[-1] if last_adjusted == index else start
        last_adjusted = index + 1
        next_free = stop + (start - stop) % width
        new_starts.append(next_free if next_free > next_start else next_start)
    starts[close_runs + 1] = new_starts
    counts = (stops - starts + width - 1) // width
    return starts.repeat(counts) + width * concat_ranges(np.zeros_like(counts), counts)


@lru_cache(maxsize=16)
def _find_dense_ranges(
    is_shared: bytes, min_words: int, min_identity: float
) -> list[tuple[int, int]]:
    """Return the longest range from each start with enough shared words to be a passage."""
    starts, stops = _true_ranges(np.frombuffer(is_shared, bool)).T
    gaps = starts.copy()
    gaps[1:] -= stops[:-1]
    first_runs, last_runs = find_dense_spans(
        gaps, stops - starts, min_words, min_identity
    )
    return sorted(
        dict(zip(starts[first_runs].tolist(), stops[last_runs].tolist())).items()
    )


def _find_containing_span(spans: list, position: int) -> tuple[int, int] | None:
    """Return the span containing ``position``, or None. Spans must be sorted and disjoint."""
    index = bisect_right(spans, position, key=itemgetter(1))
    return spans[index] if index < len(spans) and spans[index][0] <= position else None


def _pack_shards(docs: Iterator[tuple]) -> Iterator[tuple]:
    def build_shard(batch: list[tuple]) -> tuple:
        doc_ids, text_hashes, codes = zip(*sorted(set(batch)))
        return (
            doc_ids,
            text_hashes,
            [len(doc_codes) // 4 for doc_codes in codes],
            b"".join(codes),
        )

    for _, partition in groupby(docs, itemgetter(0)):
        batch, n_words = [], 0
        for _, doc_id, text_hash, codes in partition:
            batch.append((doc_id, text_hash, codes))
            n_words += len(codes) // 4
            if n_words >= _SHARD_WORDS:
                yield build_shard(batch)
                batch, n_words = [], 0
        if batch:
            yield build_shard(batch)


def _batch_regions_by_shard(
    rows: Iterator[tuple], seed_words: int
) -> Iterator[tuple[Shard, list[tuple]]]:
    """Yield each shard with the region rows that follow it, in batches bounded by word count."""
    shard, batch, n_words = None, [], 0
    for doc_ids, sizes, codes, doc_id, text_hash, start, flags in rows:
        if batch and (flags is None or n_words >= _PARTY_WORDS):
            yield shard, batch
            batch, n_words = [], 0
        if flags is None:
            shard = Shard(doc_ids, sizes, codes, seed_words)
        else:
            batch.append((doc_id, text_hash, start, codes, flags))
            n_words += len(flags)
    if batch:
        yield shard, batch


def _pack_uints(values: np.ndarray) -> bytes:
    """Serialize unsigned integers using the smallest dtype that fits them all."""
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _unpack_uints(buffers: tuple[bytes, ...], sizes: list[int]) -> np.ndarray:
    """Deserialize packed buffers into one uint64 array, given each buffer's element count."""
    arrays = [
        np.frombuffer(buffer, f"u{len(buffer) // size}")
        for buffer, size in zip(buffers, sizes)
    ]
    return np.concatenate(arrays, dtype=np.uint64)


def _merge_seed_counts(tallies: Iterator[tuple]) -> Iterator[tuple]:
    """Merge per-shard seed counts and yield the frequency levels for each shard and bucket.

    A seed's level is the bit length of its total count, negated if no shard has it in an earlier
    document. Seeds whose 32-bit hashes collide are counted together, which only adds probes.
    """
    for bucket, group in groupby(tallies, itemgetter(0)):
        _, shards, min_doc_ids, *columns = zip(*group)
        sizes = [len(packed) // 4 for packed in columns[0]]
        seeds, counts, first_ids = (_unpack_uints(column, sizes) for column in columns)
        first_ids = first_ids.view(np.int64) + np.repeat(min_doc_ids, sizes)
        levels = -np.frexp(counts)[1].astype(np.int8)
        seeds, order = in_order(seeds << 32, np.arange(seeds.size))
        # Most seeds appear in only one shard's counts, so their levels are already final.
        is_repeat = np.concatenate(([False], seeds[1:] == seeds[:-1], [False]))
        duplicates = np.flatnonzero(is_repeat[1:] | is_repeat[:-1])
        order = order.take(duplicates)
        group = edges(seeds.take(duplicates))
        first_ids = first_ids.take(order)
        group_ids = np.arange(group.size - 1).repeat(np.diff(group))
        earliest_ids = first_ids.take(group[:-1])
        np.minimum.at(earliest_ids, group_ids, first_ids)
        bit_lengths = (
            np.frexp(np.bincount(group_ids, counts.take(order)))[1]
            .astype(np.int8)
            .take(group_ids)
        )
        levels[order] = np.where(
            first_ids == earliest_ids.take(group_ids), -bit_lengths, bit_lengths
        )
        bounds = np.cumsum([0, *sizes])
        for shard, (start, stop) in zip(shards, pairwise(bounds)):
            yield shard, bucket, levels[start:stop].tobytes()


def _build_postings(located: Iterator[tuple]) -> Iterator[tuple]:
    """Yield a shard bitmap and the earliest few shards for each block and seed."""
    for (block, _), group in groupby(located, itemgetter(0, 1)):
        _, _, indices, *columns = zip(*group)
        seeds, first_ids = (
            np.frombuffer(b"".join(column), np.int64) for column in columns
        )
        indices = np.repeat(indices, [len(packed) // 8 for packed in columns[0]])
        order = np.lexsort((indices, first_ids, seeds))
        seed_runs = ValueRuns(seeds[order])
        bitmaps = np.bitwise_or.reduceat(
            1 << indices[order] % _BLOCK_SHARDS, seed_runs.edges[:-1]
        )
        # If a seed occurs in too few shards, pad by repeating the last one.
        ranks = seed_runs.edges[:-1, None] + np.arange(_FIRST_PASS_SHARDS)
        earliest = order[np.minimum(ranks, seed_runs.edges[1:, None] - 1)]
        columns = seed_runs.keys, bitmaps, first_ids[earliest], indices[earliest]
        yield from zip(repeat(block), *(column.tolist() for column in columns))


def guaranteed_seed_length(min_words: int, min_identity: float) -> int:
    """Return a k for which every passage has more disjoint k-mers than edits.

    The result leaves some slack for probe selection.
    """

    def guarantees_match(k: int) -> bool:
        lengths = range(min_words, min_words + 5 * k)
        return all(
            (n - k + 1) // k > max_allowed_edits(n, min_words, min_identity)
            for n in lengths
        )

    candidates = (k for k in range(2, min_words + 1) if k * (1 - min_identity) < 0.61)
    return max(filter(guarantees_match, candidates), default=1)


@dataclass(frozen=True)
class _ShardSweep:
    """Search parameters and the processing steps that run on each shard."""

    min_words: int
    min_identity: float
    seed_words: int

    @property
    def gram_words(self) -> int:
        """Length of the short n-grams used to prefilter text pairs, at most the seed length."""
        return min(self.seed_words, 2)

    def _least_unchanged(self, width: int) -> int:
        """Return a lower bound on the unchanged k-mers of length ``width`` in any passage."""
        edits = self.min_words / self.min_identity - self.min_words
        return math.floor(self.min_words - (width - 1) * (edits + 1))

    def _possible(
        self,
        mismatches: np.ndarray,
        width: int,
        is_open: np.ndarray,
        text_starts: np.ndarray | int = 0,
    ) -> np.ndarray:
        """Return a mask of the words that could belong to a passage containing an open seed.

        Each k-mer in ``mismatches`` costs one edit. For each passage end, the identity threshold
        sets the earliest start, while the minimum length and the open seed set the latest. For
        concatenated texts, ``text_starts`` gives the start offset of the text containing each word.
        """
        size = is_open.size + self.seed_words - 1
        edit_rate = 1 - self.min_identity
        budget = edit_rate * (np.arange(size) - text_starts)
        cum_mismatches = np.bincount(
            mismatches + width, minlength=size + width
        ).cumsum()
        n_started = cum_mismatches[width - 1 :]
        n_ended = cum_mismatches[1 : size + 1]
        max_excess = np.maximum.accumulate(n_started[:size] - budget)
        thresholds = n_ended - budget - edit_rate - 1e-6
        ends = thresholds[self.min_words - 1 :]
        ends = np.flatnonzero(max_excess[: ends.size] >= ends) + (self.min_words - 1)
        starts = max_excess.searchsorted(thresholds[ends])
        if np.ndim(text_starts):
            starts = np.maximum(starts, text_starts[ends])
        open_seeds = np.flatnonzero(is_open)
        is_valid = (
            ends + 1 - n_ended[ends] - (starts - n_started[starts]) >= self.min_words
        )
        is_valid &= open_seeds.searchsorted(
            ends + 2 - self.seed_words
        ) > open_seeds.searchsorted(starts)
        return _coverage_mask(starts[is_valid], ends[is_valid] + 1, size)

    def _probes(
        self, regions: list[tuple[np.ndarray, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Select rare seeds so that any passage with an open seed has at least one unchanged.

        Each region is a pair of its seed frequency levels and its open-seed mask.
        """
        seed_tail = self.seed_words - 1
        bounds = np.cumsum(
            [0, *(region_levels.size + seed_tail for region_levels, _ in regions)]
        )
        levels = np.full(bounds[-1] - seed_tail, -1, np.int8)
        is_open = np.zeros(bounds[-1] - seed_tail, bool)
        for start, stop, region in zip(bounds, bounds[1:] - seed_tail, regions):
            levels[start:stop], is_open[start:stop] = region
        region_ids = np.arange(len(regions)).repeat(np.diff(bounds))
        region_starts = bounds[region_ids]
        is_included = levels == 0
        while True:
            selected = _select_disjoint_positions(is_included, self.seed_words)
            is_feasible = self._possible(
                selected, self.seed_words, is_open, region_starts
            )[: levels.size]
            if not (is_candidate := is_feasible & (levels > 0) & ~is_included).any():
                break
            min_levels = np.minimum.reduceat(
                np.where(is_candidate, levels, levels.max()), bounds[:-1]
            )
            is_included |= is_candidate & (
                levels == min_levels.take(region_ids[: levels.size])
            )
        selected = selected[levels[selected] > 0]
        by_region = np.split(selected, selected.searchsorted(bounds[1:-1]))
        for start, probes, (region_levels, open_mask) in zip(
            bounds, by_region, regions
        ):
            choices = probes - start, np.flatnonzero(open_mask)
            costs = [np.ldexp(1.0, region_levels[choice]).sum() for choice in choices]
            yield choices[np.argmin(costs)]

    def _regions(
        self, levels: np.ndarray, bounds: np.ndarray, spans: list[list]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start and open-seed mask of each region that may contain a new passage.

        ``bounds`` gives the document boundaries, and ``spans`` each document's known passages.
        """
        is_open = levels > 0
        is_searchable = np.ones(levels.size, bool)
        overlap = math.ceil(self.min_words / self.min_identity)
        seed_tail = self.seed_words - 1
        for offset, doc_spans in zip(bounds.tolist(), spans):
            for start, stop in merge_spans(doc_spans):
                is_open[offset + start : offset + stop - seed_tail] = False
                is_searchable[
                    offset + start + overlap : max(offset + stop - overlap, 0)
                ] = False
        doc_labels = (
            np.arange(1, bounds.size, dtype=np.int32).repeat(np.diff(bounds))
            * is_searchable
        )
        n_seeds = levels.size - seed_tail
        segment_bounds = edges(doc_labels)
        is_seed = is_searchable[:n_seeds] & (
            doc_labels[:n_seeds] == doc_labels[seed_tail:]
        )
        for shift in range(1, seed_tail):
            is_seed &= is_searchable[shift : shift + n_seeds]
        novel_seeds = _select_disjoint_positions(
            (levels[:n_seeds] == 0) & is_seed, self.seed_words
        )
        segment_starts = segment_bounds[:-1].repeat(np.diff(segment_bounds))
        doc_labels *= self._possible(
            novel_seeds, self.seed_words, is_open[:n_seeds] & is_seed, segment_starts
        )
        for region_start, region_stop in pairwise(edges(doc_labels).tolist()):
            if doc_labels[region_start]:
                yield region_start, is_open[region_start : region_stop - seed_tail]

    def tally(self, shards: Iterator[tuple], n_buckets: int) -> Iterator[tuple]:
        for shard_id, doc_ids, *content in shards:
            seeds, counts, first_ids = Shard(doc_ids, *content, self.seed_words).tally()
            buckets = (seeds >> 32) * n_buckets >> 32
            seeds = seeds.astype(np.uint32)
            min_doc_id = doc_ids[0]
            first_ids = (first_ids - min_doc_id).view(np.uint64)
            for start, stop in pairwise(edges(buckets)):
                packed = _pack_uints(counts[start:stop]), _pack_uints(
                    first_ids[start:stop]
                )
                yield int(buckets[start]), shard_id, min_doc_id, seeds[
                    start:stop
                ].tobytes(), *packed

    def plan(self, shards: Iterator[tuple]) -> Iterator[tuple]:
        for _, *content, text_hashes, seed_levels, known_spans in shards:
            shard = Shard(*content, self.seed_words)
            seed_levels = np.frombuffer(b"".join(seed_levels), "i1")
            seed_docs = shard.holders()
            seed_bounds = shard.distinct.edges
            seed_ids = np.arange(seed_levels.size).repeat(np.diff(seed_bounds))
            seed_levels = seed_levels.take(seed_ids)
            first_docs = seed_docs.take(seed_bounds.take(seed_ids))
            levels = np.zeros(shard.codes.size, np.int8)
            spans = [[] for _ in text_hashes]
            levels[shard.places] = abs(seed_levels) * (
                (seed_levels > 0) | (seed_docs > first_docs)
            )
            for doc_index, *span in known_spans or []:
                spans[doc_index].append(span)
            for start, codes, flags, seeds in self._probed(shard, levels, spans):
                doc_index = shard.owners[start]
                location = (
                    shard.doc_ids[doc_index],
                    text_hashes[doc_index],
                    start - int(shard.bounds[doc_index]),
                )
                yield *location, codes.tobytes(), flags.tobytes(), seeds.view(np.int64)

    def _probed(
        self, shard: Shard, levels: np.ndarray, spans: list[list]
    ) -> Iterator[tuple]:
        """Yield the shard offset, word codes, flags and probe hashes of each region with probes."""
        for docs in batch_slices(np.diff(shard.bounds)):
            bounds = shard.bounds[docs.start : docs.stop + 1]
            offset, batch_levels = int(bounds[0]), levels[bounds[0] : bounds[-1]]
            if not (
                regions := list(
                    self._regions(batch_levels, bounds - offset, spans[docs])
                )
            ):
                continue
            probe_inputs = [
                (batch_levels[start : start + is_open.size], is_open)
                for start, is_open in regions
            ]
            for (start, is_open), probes in zip(regions, self._probes(probe_inputs)):
                if probes.size:
                    codes = shard.codes[offset + start :][
                        : is_open.size + self.seed_words - 1
                    ]
                    flags = is_open * np.uint8(_OPEN)
                    flags[probes] |= _PROBE
                    seeds = np.unique(kmer_hashes(codes, self.seed_words)[probes])
                    yield offset + start, codes, flags, seeds

    def locate(
        self, shards: Iterator[tuple], probe_filter: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each shard's seeds that pass the probe filter, with their minimum document IDs.

        The bucket count equals the number of shards per block, which limits each block's bucket
        to about the size of one shard.
        """
        for block, index, *content in shards:
            shard = Shard(*content, self.seed_words)
            hashes, is_seed = shard.hashes
            filter_cells = probe_filter.take(
                (hashes.view(np.int64) & _FILTER_BITS - 1) >> 6
            )
            is_candidate = is_seed & (filter_cells >> (hashes & 63) & 1 > 0)
            seeds, positions = in_order(hashes, np.flatnonzero(is_candidate))
            run_starts = edges(seeds)[:-1]
            columns = (
                seeds[run_starts],
                shard.doc_ids[shard.owners[positions[run_starts]]],
            )
            buckets = (seeds[run_starts] >> 32) * _BLOCK_SHARDS >> 32
            for start, stop in pairwise(edges(buckets)):
                yield block, int(buckets[start]), index, *(
                    c[start:stop].tobytes() for c in columns
                )

    def search(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield passages copied from each shard into the regions whose rows follow it."""
        for shard, shard_batches in groupby(
            _batch_regions_by_shard(rows, self.seed_words), itemgetter(0)
        ):
            ngrams = self._grams(shard.codes)
            for region_batches in batched(
                map(itemgetter(1), shard_batches), _INDEX_BATCHES
            ):
                query_shards = [self._guests(regions) for regions in region_batches]
                filtered_shard = shard.sharing(query_shards)
                for regions, queries in (
                    zip(region_batches, query_shards)
                    if filtered_shard.seeds.size
                    else ()
                ):
                    for index, excerpts in self._screen(
                        filtered_shard, queries, regions
                    ):
                        yield from self._search_region(
                            shard, ngrams, excerpts, regions[index]
                        )

    def _guests(self, regions: list[tuple]) -> Shard:
        doc_ids, _, _, codes, _ = zip(*regions)
        return Shard(
            doc_ids,
            [len(packed) // 4 for packed in codes],
            b"".join(codes),
            self.seed_words,
        )

    def _screen(
        self, shard: Shard, queries: Shard, regions: list[tuple]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index and candidate source excerpts of each region that may match the shard."""
        flags = np.frombuffer(
            bytes(self.seed_words - 1).join(region[-1] for region in regions), np.uint8
        )
        cum_open = np.concatenate(([0], (flags & _OPEN).cumsum(dtype=np.int64)))
        thresholds = self.min_words, self.min_identity
        for pairs in self._sharing_seeds(shard, queries, flags):
            query_idx, source_idx, _, _ = pairs.T
            is_candidate = np.zeros(len(pairs), bool)
            query_bounds = queries.bounds[query_idx], queries.bounds[query_idx + 1]
            for pair_idx, starts, stops in queries.stretches(
                *query_bounds, shard, source_idx, *thresholds
            ):
                is_candidate[
                    pair_idx[cum_open[stops - self.seed_words + 1] > cum_open[starts]]
                ] = True
            query_idx, _, source_starts, source_stops = pairs[is_candidate].T
            is_candidate = np.zeros(query_idx.size, bool)
            for pair_idx, _, _ in shard.stretches(
                source_starts, source_stops, queries, query_idx, *thresholds
            ):
                is_candidate[pair_idx] = True
            query_idx = query_idx[is_candidate]
            excerpts = np.column_stack((source_starts, source_stops))[is_candidate]
            for start, stop in pairwise(edges(query_idx)):
                yield query_idx[start], excerpts[start:stop]

    def _sharing_seeds(
        self, shard: Shard, queries: Shard, flags: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs of regions and earlier documents.

        A pair must share a probe, an open seed and enough seeds overall. Each row contains the
        region index, the document index and the shard range around the shared probes.
        """
        hashes, is_seed = queries.hashes
        # Look up consecutive duplicate seeds (e.g. from a repeated word) only once.
        is_run_start = np.concatenate(([True], hashes[1:] != hashes[:-1], [True]))
        is_run_start[queries.bounds[:-1]] = is_run_start[
            queries.bounds[1:] - self.seed_words + 1
        ] = True
        is_run_start[1:-1] |= flags[1:] != flags[:-1]
        run_starts = np.flatnonzero(is_run_start)
        hashes, runs = in_order(
            hashes.take(run_starts[:-1]), np.flatnonzero(is_seed.take(run_starts[:-1]))
        )
        # Deduplicate seeds across regions. Lookups are also faster in sorted order.
        query_seeds = ValueRuns(hashes)
        ranks = shard.distinct.keys[:-1].searchsorted(query_seeds.keys)
        if not (
            matched := np.flatnonzero(
                shard.distinct.keys.take(ranks) == query_seeds.keys
            )
        ).size:
            return
        starts = query_seeds.edges.take(matched)
        stops = query_seeds.edges.take(matched + 1)
        runs = runs.take(concat_ranges(starts, stops))
        ranks = ranks.take(matched).repeat(stops - starts)
        keys = queries.owners.take(run_starts.take(runs)).astype(np.int64) << 32 | ranks
        order = keys.argsort()
        groups = ValueRuns(keys.take(order))
        runs = runs.take(order)
        group_flags = np.bitwise_or.reduceat(
            flags.take(run_starts.take(runs)), groups.edges[:-1]
        )
        counts = np.add.reduceat(
            run_starts[1:].take(runs) - run_starts.take(runs), groups.edges[:-1]
        )
        region_ids = groups.keys >> 32
        ranks = groups.keys & 2**32 - 1
        probes = np.flatnonzero(group_flags & _PROBE)
        for pairs in self._excerpts(shard, queries, region_ids[probes], ranks[probes]):
            query_idx, source_idx, _, _ = pairs.T.copy()
            n_shared = np.zeros(len(pairs), np.int64)
            has_open_seed = np.zeros(len(pairs), bool)
            for pair_idx, group_idx, source_counts in shard.shared_seeds(
                query_idx, source_idx, region_ids, ranks
            ):
                np.add.at(
                    n_shared, pair_idx, np.minimum(source_counts, counts[group_idx])
                )
                has_open_seed[pair_idx[group_flags[group_idx] & _OPEN > 0]] = True
            yield pairs[
                has_open_seed & (n_shared >= self._least_unchanged(self.seed_words))
            ]

    def _excerpts(
        self, shard: Shard, queries: Shard, region_ids: np.ndarray, probes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches with one row per region and earlier document that share a probe.

        A region is never split across batches.
        """
        postings = shard.postings.keys
        bounds = shard.postings.edges
        starts = shard.posting_edges.take(probes)
        stops = shard.posting_edges.take(probes + 1)
        n_earlier = shard.doc_ids.searchsorted(queries.doc_ids).take(region_ids)
        truncated = np.flatnonzero(n_earlier < shard.doc_ids.size)
        stops[truncated] = postings.searchsorted(
            probes[truncated] << 32 | n_earlier[truncated]
        )
        thresholds = self.min_words, self.min_identity
        margins = np.array(
            [
                n + max_allowed_edits(n, *thresholds)
                for n in np.diff(queries.bounds).tolist()
            ]
        )
        for batch in batch_slices(np.bincount(region_ids, stops - starts)):
            rows = slice(*region_ids.searchsorted([batch.start, batch.stop]))
            if not (posting_idx := concat_ranges(starts[rows], stops[rows])).size:
                continue
            keys = (region_ids[rows] << 32).repeat(
                stops[rows] - starts[rows]
            ) | postings[posting_idx] & 2**32 - 1
            order = keys.argsort()
            pair_runs = ValueRuns(keys[order])
            posting_idx = posting_idx[order]
            query_idx = pair_runs.keys >> 32
            source_idx = pair_runs.keys & 2**32 - 1
            first_pos = np.minimum.reduceat(
                shard.places[bounds[posting_idx]], pair_runs.edges[:-1]
            )
            last_pos = np.maximum.reduceat(
                shard.places[bounds[posting_idx + 1] - 1], pair_runs.edges[:-1]
            )
            source_starts = np.maximum(
                first_pos - margins[query_idx], shard.bounds[source_idx]
            )
            source_stops = np.minimum(
                last_pos + margins[query_idx], shard.bounds[source_idx + 1]
            )
            yield np.column_stack((query_idx, source_idx, source_starts, source_stops))

    def _search_region(
        self, shard: Shard, ngrams: np.ndarray, excerpts: np.ndarray, region: tuple
    ) -> Iterator[tuple]:
        doc_id, text_hash, region_start, codes, flags = region
        text = np.frombuffer(codes, np.uint32)
        is_open = np.frombuffer(flags, np.uint8) & _OPEN > 0
        seen = set()
        for start, stop, source_start, source_stop in self._alike(
            self._grams(text), ngrams, excerpts, is_open
        ):
            source = shard.codes[source_start:source_stop]
            doc_index = shard.owners[source_start]
            if (pair := (start, stop, source.tobytes())) in seen:
                continue
            seen.add(pair)
            source_doc_id = int(shard.doc_ids[doc_index])
            offset = int(source_start - shard.bounds[doc_index])
            open_mask = is_open[start : stop - self.seed_words + 1]
            for passage in self._align(text[start:stop], source, open_mask):
                query_span = (
                    region_start + start + passage.start,
                    region_start + start + passage.stop,
                )
                source_span = (
                    offset + passage.source_start,
                    offset + passage.source_stop,
                )
                yield (doc_id, text_hash), (
                    *query_span,
                    source_doc_id,
                    *source_span,
                    passage.edits,
                )

    def close(self, regions: Iterator[tuple]) -> Iterator[tuple]:
        """Clear the open flag of seeds covered by passages and yield the regions still open."""
        for region, doc_id, text_hash, start, codes, flags, spans in regions:
            flags = np.frombuffer(flags, np.uint8).copy()
            for span_start, span_stop in spans or []:
                flags[
                    max(span_start - start, 0) : max(
                        span_stop - start - self.seed_words + 1, 0
                    )
                ] &= _PROBE
            if (flags & _OPEN).any():
                yield region, doc_id, text_hash, start, codes, flags.tobytes()

    def _grams(self, codes: np.ndarray) -> np.ndarray:
        return (kmer_hashes(codes, self.gram_words) >> 48).astype(np.uint16)

    def _alike(
        self,
        query_ngrams: np.ndarray,
        shard_ngrams: np.ndarray,
        excerpts: np.ndarray,
        is_open: np.ndarray,
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield query ranges and source excerpts that share an open seed and enough n-grams."""
        width = self.gram_words
        column_lookup = np.zeros(2**16, np.min_scalar_type(query_ngrams.size))
        column_lookup[query_ngrams] = np.arange(1, query_ngrams.size + 1)
        batch_size = _SHARD_WORDS // query_ngrams.size + 1
        min_shared = self._least_unchanged(width)
        for batch_start in range(0, len(excerpts), batch_size):
            starts, stops = excerpts[batch_start : batch_start + batch_size].T
            ngram_stops = stops - width + 1
            has_ngram = np.zeros((starts.size, query_ngrams.size + 1), bool)
            row_offsets = np.arange(0, has_ngram.size, query_ngrams.size + 1).repeat(
                ngram_stops - starts
            )
            has_ngram.ravel()[
                row_offsets
                + column_lookup.take(shard_ngrams[concat_ranges(starts, ngram_stops)])
            ] = True
            is_shared = has_ngram.take(column_lookup[query_ngrams], axis=1)
            is_open_match = (
                is_open & is_shared[:, : is_open.size] & is_shared[:, -is_open.size :]
            )
            has_enough = is_shared.sum(axis=1) >= min_shared
            for index in np.flatnonzero(has_enough & is_open_match.any(axis=1)):
                if not (open_mask := is_open_match[index] & is_open).any():
                    continue
                source_ngrams = shard_ngrams[starts[index] : ngram_stops[index]]
                source_ngrams = source_ngrams[
                    column_lookup.take(source_ngrams) > 0
                ].tolist()
                if len(source_ngrams) < min_shared:
                    continue
                is_feasible = self._possible(
                    _select_disjoint_positions(~is_shared[index], width),
                    width,
                    open_mask,
                )
                for start, stop in _true_ranges(is_feasible).tolist():
                    common_ngrams = query_ngrams[start:stop][
                        is_shared[index, start:stop]
                    ].tolist()
                    if lcs_length(common_ngrams, source_ngrams) >= min_shared:
                        yield start, stop, starts[index], stops[index]

    def _made_of(
        self, words: np.ndarray, other_words: np.ndarray, spans: list
    ) -> list[tuple[int, int]]:
        """Return ranges of ``words`` that could be a passage from ``spans`` of ``other_words``."""
        in_other = np.zeros(2**16, bool)
        for start, stop in spans:
            in_other[other_words[start:stop]] = True
        return _find_dense_ranges(
            in_other.take(words).tobytes(), self.min_words, self.min_identity
        )

    def _align(
        self, query: np.ndarray, source: np.ndarray, is_open: np.ndarray
    ) -> Iterator[Passage]:
        """Yield passages that cover open seeds, clearing those seeds in ``is_open`` in place."""
        query_spans, source_spans, n_attempts = [], [(0, source.size)], 0
        query_keys, source_keys = (
            codes.astype(np.intp) & 2**16 - 1 for codes in (query, source)
        )
        open_mask, seed_tail = bytearray(is_open.tobytes()), self.seed_words - 1

        def prune_spans() -> bool:
            """Keep only the spans a new passage could use and return whether any remain."""
            dense_spans = self._made_of(query_keys, source_keys, source_spans)
            query_spans[:] = merge_spans(
                (a, b)
                for a, b in dense_spans
                if open_mask.find(1, a, b - seed_tail) >= 0
            )
            source_spans[:] = query_spans and merge_spans(
                self._made_of(source_keys, query_keys, query_spans)
            )
            return bool(source_spans)

        if not prune_spans():
            return
        query_words, source_words, source_positions = (
            query.tolist(),
            source.tolist(),
            defaultdict(list),
        )
        hashes = kmer_hashes(np.concatenate((query, source)), self.seed_words)
        query_seeds, source_seeds = (
            hashes[: query.size - seed_tail],
            hashes[query.size :],
        )
        sorted_seeds = np.sort(query_seeds)
        shared = np.flatnonzero(
            sorted_seeds[sorted_seeds[:-1].searchsorted(source_seeds)] == source_seeds
        )
        for source_pos, seed in zip(shared.tolist(), source_seeds[shared].tolist()):
            source_positions[seed].append(source_pos)
        seed_list, thresholds = query_seeds.tolist(), (
            self.min_words,
            self.min_identity,
        )
        matches = [
            (pos, source_positions[seed][0])
            for pos, seed in enumerate(seed_list)
            if seed in source_positions
        ]
        if not (open_positions := [pos for pos, _ in matches if open_mask[pos]]):
            return

        @cache
        def get_untried_positions(previous_seed: int | None, seed: int) -> list[int]:
            """Return source positions of ``seed`` that do not directly follow ``previous_seed``."""
            previous_positions = set(source_positions.get(previous_seed, ()))
            return [
                source_pos
                for source_pos in source_positions[seed]
                if source_pos - 1 not in previous_positions
            ]

        @lru_cache(maxsize=8)
        def get_lcs_index(
            start: int, stop: int, source_start: int, source_stop: int
        ) -> LcsIndex:
            return LcsIndex(
                query_words[start:stop], source_words[source_start:source_stop]
            )

        def is_viable_match(pos: int, source_pos: int) -> bool:
            if not (
                (span := _find_containing_span(query_spans, pos))
                and (source_span := _find_containing_span(source_spans, source_pos))
            ):
                return False
            if n_attempts < _BLIND_TRIES:
                return True
            return get_lcs_index(*span, *source_span).allow(
                pos - span[0], source_pos - source_span[0], *thresholds
            )

        def generate_candidates() -> Iterator[Passage]:
            nonlocal n_attempts
            has_viable_match = any(starmap(is_viable_match, matches))
            for chain in (
                best_chains(matches, 2 * self.min_words) if has_viable_match else ()
            ):
                has_open_seed = (
                    any(open_mask[pos] for pos, _ in chain)
                    if chain[1:]
                    else open_mask[chain[0][0]]
                )
                if has_open_seed and any(starmap(is_viable_match, chain)):
                    n_attempts += 1
                    yield from align_chain(
                        query_words, source_words, chain, *thresholds
                    )
            # A chain ends when further edits no longer improve its score, which can leave it
            # just short of a valid passage.
            for pos in open_positions:
                if open_mask[pos] and (span := _find_containing_span(query_spans, pos)):
                    previous_seed = (
                        seed_list[pos - 1] if pos and open_mask[pos - 1] else None
                    )
                    if untried := get_untried_positions(previous_seed, seed_list[pos]):
                        yield from align_at_seed(pos, untried, *span)

        def align_at_seed(
            pos: int, untried: list[int], start: int, stop: int
        ) -> Iterator[Passage]:
            nonlocal n_attempts
            for source_start, source_stop in source_spans.copy():
                positions = untried[
                    bisect_left(untried, source_start) : bisect_left(
                        untried, source_stop
                    )
                ]
                is_frequent = len(positions) > _FEW_POSITIONS_THRESHOLD
                if len(positions) > 1 or positions and n_attempts >= _BLIND_TRIES:
                    lcs_index = get_lcs_index(start, stop, source_start, source_stop)
                    positions = (
                        p
                        for p in positions
                        if lcs_index.allow(pos - start, p - source_start, *thresholds)
                    )
                for index, source_pos in enumerate(positions):
                    check_args = (
                        query[start:stop],
                        source[source_start:source_stop],
                        pos - start,
                    )
                    if (
                        index == 1
                        and is_frequent
                        and not may_contain_position(*check_args, *thresholds)
                    ):
                        break
                    n_attempts += 1
                    words = (
                        query_words[start:stop],
                        source_words[source_start:source_stop],
                    )
                    passages = align_through(
                        *words, (pos - start, source_pos - source_start), *thresholds
                    )
                    yield from (
                        passage.shifted(start, source_start) for passage in passages
                    )
                    if not open_mask[pos]:
                        return

        for passage in generate_candidates():
            if (
                1
                in open_mask[covered := slice(passage.start, passage.stop - seed_tail)]
            ):
                is_open[covered], open_mask[covered], n_attempts = (
                    False,
                    bytes(len(open_mask[covered])),
                    0,
                )
                yield passage
                if not (1 in open_mask and prune_spans()):
                    return


def _find_regions(
    shards: DataFrame, known_passages: DataFrame, sweep: _ShardSweep, persist: PersistFn
) -> DataFrame:
    n_buckets = shards.count()
    seed_counts = map_rows(
        shards.select(*_SHARD_CONTENT_COLUMNS),
        lambda partition: sweep.tally(partition, n_buckets),
        _SEED_COUNTS_SCHEMA,
    )
    seed_counts = seed_counts.repartition("bucket").sortWithinPartitions("bucket")
    seed_levels = (
        persist(
            map_rows(
                seed_counts,
                _merge_seed_counts,
                "shard long, bucket long, levels binary",
            )
        )
        .groupBy("shard")
        .agg(
            sort_array(collect_list(struct("bucket", "levels")))["levels"].alias(
                "totals"
            )
        )
    )
    shard_docs = shards.select(
        "shard", posexplode(arrays_zip("doc_ids", "text_hashes"))
    )
    spans = (
        shard_docs.join(
            known_passages,
            expr("col.doc_ids = row.doc_id AND col.text_hashes = row.text_hash"),
        )
        .groupBy("shard")
        .agg(collect_list(array("pos", "start_word", "stop_word")).alias("spans"))
    )
    rows = shards.join(seed_levels, "shard").join(spans, "shard", "left")
    rows = rows.select(*_SHARD_CONTENT_COLUMNS, "text_hashes", "totals", "spans")
    regions = map_rows(rows, sweep.plan, f"{_REGION_SCHEMA}, probes array<long>")
    return persist(regions.withColumn("region", monotonically_increasing_id()))


def _build_shard_catalog(shards: DataFrame) -> DataFrame:
    """Return one row per ``shard`` with its ``least_id``, consecutive ``index`` and ``block``."""
    catalog = shards.select("shard", col("doc_ids")[0].alias("least_id"))
    index = row_number().over(Window.orderBy("least_id", "shard")) - 1
    return catalog.withColumn("index", index).selectExpr(
        "*", f"index div {_BLOCK_SHARDS} AS block"
    )


def _earliest_shards(postings: Column) -> Column:
    """Return the first-pass shard indices, ordered by their first document containing a probe."""
    return F.slice(array_distinct(sort_array(postings)["index"]), 1, _FIRST_PASS_SHARDS)


def _lookup_probe_blocks(
    probes: DataFrame, located: DataFrame, persist: PersistFn
) -> DataFrame:
    """Return the shard bitmap (``bits``) and ``earliest`` shards for each probe and ``block``."""
    located = located.repartition("block", "bucket").sortWithinPartitions(
        "block", "bucket"
    )
    earliest = arrays_zip("first", "index").alias("earliest")
    postings = persist(
        map_rows(located, _build_postings, _POSTINGS_SCHEMA).select(
            "seed", "block", "bits", earliest
        )
    )
    matches = tiled_join(probes, postings, ["seed"], _TILE_ROWS).filter(
        "earliest[0].first < doc_id"
    )
    return matches.withColumn(
        "earliest", expr("filter(earliest, own -> own.first < doc_id)")
    )


def _route_regions(
    shards: DataFrame,
    catalog: DataFrame,
    regions: DataFrame,
    sweep: _ShardSweep,
    persist: PersistFn,
) -> DataFrame:
    """Find the shards that contain the probes of each ``region``.

    ``earliest`` lists the first-pass shards, and ``blocks`` has bitmaps of all matching shards.
    """
    probes = regions.select("region", "doc_id", explode("probes").alias("seed"))
    filter_cells = probes.groupBy(expr(f"pmod(seed, {_FILTER_BITS}) div 64"))
    indices, values = (
        filter_cells.agg(expr("bit_or(shiftleft(1L, int(seed & 63)))"))
        .toArrow()
        .columns
    )
    probe_filter = np.zeros(_FILTER_BITS // 64, np.uint64)
    probe_filter[indices.to_numpy()] = values.to_numpy().view(np.uint64)
    broadcast_filter = shards.sparkSession.sparkContext.broadcast(probe_filter)
    rows = shards.join(broadcast(catalog), "shard").select(
        "block", "index", *_SHARD_CONTENT_COLUMNS[1:]
    )
    located = map_rows(
        rows,
        lambda partition: sweep.locate(partition, broadcast_filter.value),
        _SEED_LOCATIONS_SCHEMA,
    )
    matches = _lookup_probe_blocks(probes, located, persist)
    broadcast_filter.unpersist()
    earliest = flatten(collect_list("earliest"))
    by_block = matches.groupBy("region", "doc_id", "block").agg(
        bit_or("bits").alias("bits"), earliest.alias("earliest")
    )
    blocks = collect_list(struct("block", "bits")).alias("blocks")
    routes = by_block.groupBy("region", "doc_id").agg(
        _earliest_shards(earliest).alias("earliest"), blocks
    )
    return persist(routes)


def _pair_regions_with_shards(
    routes: DataFrame, catalog: DataFrame, is_first: bool
) -> DataFrame:
    """Pair each ``region`` with its earliest shards if ``is_first``, otherwise with the rest.

    Only shards whose first document precedes the region's document are included.
    """
    block_shards = catalog.groupBy("block").agg(
        collect_list(struct("*")).alias("members")
    )

    def should_search(shard: Column) -> Column:
        has_probe = getbit("bits", shard["index"] % _BLOCK_SHARDS) == 1
        in_first_pass = array_contains("earliest", shard["index"])
        return (
            has_probe
            & (shard["least_id"] < col("doc_id"))
            & (in_first_pass == is_first)
        )

    blocks = routes.select("region", "doc_id", "earliest", inline("blocks"))
    target_shard = explode(F.filter("members", should_search)["shard"]).alias("shard")
    return blocks.join(broadcast(block_shards), "block").select("region", target_shard)


def _search_shards(
    shards: DataFrame, regions: DataFrame, assignments: DataFrame, sweep: _ShardSweep
) -> DataFrame:
    """Search each region's assigned shards and return the passages found.

    Hot shards, typically the earliest ones, are salted across multiple tasks to reduce skew.
    """
    counts = assignments.groupBy("shard").count()
    rows_per_task = max(2 * (counts.agg(avg("count")).first()[0] or 0), _TILE_ROWS)
    salt_counts = broadcast(
        counts.select("shard", ceil(col("count") / rows_per_task).alias("parts"))
    )
    replicated_shards = shards.join(salt_counts, "shard").withColumn(
        "part", expr("explode(sequence(1L, parts))")
    )
    salted_assignments = assignments.join(salt_counts, "shard").withColumn(
        "part", expr("pmod(hash(region), parts) + 1")
    )
    rows = replicated_shards.unionByName(
        salted_assignments.join(regions, "region"), allowMissingColumns=True
    )
    # Replace null arrays: Arrow conversion time is quadratic in the number of consecutive nulls.
    array_columns = [
        coalesce(name, array()).alias(name) for name in ("doc_ids", "sizes")
    ]
    columns = *array_columns, "codes", "doc_id", "text_hash", "start", "marks"
    rows = rows.repartition(get_shuffle_partitions(rows), "shard", "part")
    rows = rows.sortWithinPartitions("shard", "part", col("marks").isNotNull()).select(
        *columns
    )
    return map_rows(rows, sweep.search, f"{ROW_KEY}, passage struct<{PASSAGE_SCHEMA}>")


def pack_shards(texts: DataFrame) -> DataFrame:
    """Pack the ``row`` and ``codes`` of consecutive texts with the same ``part`` into shards."""
    shards = map_rows(
        texts.select("part", "row.*", "codes"), _pack_shards, _SHARDS_SCHEMA
    )
    return shards.withColumn("shard", monotonically_increasing_id())


def find_additional_passages(
    shards: DataFrame,
    known_passages: DataFrame,
    min_words: int,
    min_identity: float,
    persist: PersistFn,
) -> DataFrame:
    """Return ``row`` and ``passage`` for copied text in ``shards`` outside ``known_passages``.

    Shards are searched independently, so several may report a source for the same words.
    """
    sweep = _ShardSweep(
        min_words, min_identity, guaranteed_seed_length(min_words, min_identity)
    )
    regions = _find_regions(shards, known_passages, sweep, persist)
    catalog = persist(_build_shard_catalog(shards))
    routes = _route_regions(shards, catalog, regions, sweep, persist)
    regions = regions.select("region", "doc_id", "text_hash", "start", "codes", "marks")
    first_pass = persist(
        _search_shards(
            shards,
            regions,
            _pair_regions_with_shards(routes, catalog, is_first=True),
            sweep,
        )
    )
    covered = collect_set(array("passage.start_word", "passage.stop_word")).alias(
        "spans"
    )
    spans = (
        first_pass.select("row.*", "passage")
        .groupBy("doc_id", "text_hash")
        .agg(covered)
    )
    rows = regions.join(spans, ["doc_id", "text_hash"], "left").select(
        *regions.columns, "spans"
    )
    open_regions = persist(
        map_rows(rows, sweep.close, f"region long, {_REGION_SCHEMA}")
    )
    assignments = persist(
        _pair_regions_with_shards(
            routes.join(open_regions, "region", "semi"), catalog, is_first=False
        )
    )
    return first_pass.union(
        persist(_search_shards(shards, open_regions, assignments, sweep))
    )
