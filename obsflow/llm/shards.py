"""Shards of concatenated texts, and vectorized filters that prune candidate text pairs.

Each filter checks a necessary condition for a matching passage, so there are no false negatives.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from obsflow.llm.minimizers import kmer_hashes

# Approximate number of elements per batch when expanding pairs.
_STEP_NUMBERS = 2**16

# One binary search costs about as much as inserting this many keys into a hash table.
_KEYS_PER_SEARCH = 4

# Per-word cost of counting a subset of texts, relative to counting the whole shard.
_WORDS_PER_PICK = 2

# Minimum number of slots per seed in the seed membership filter.
_SLOTS_PER_SEED = 3

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def edges(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.flatnonzero(
        np.concatenate(([values.size > 0], values[1:] != values[:-1], [True]))
    )


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    return (stops - sizes.cumsum()).repeat(sizes) + np.arange(sizes.sum())


def in_order(hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes at ascending ``places`` and their positions, sorted by (hash, position)."""
    # Sorting keys that pack the high hash bits with the position is much faster than an argsort.
    position_mask = np.uint64(2 ** hashes.size.bit_length() - 1)
    packed = hashes.take(places)
    packed &= ~position_mask
    packed |= places.view(np.uint64)
    packed.sort()
    packed &= position_mask
    hashes = hashes.take(places := packed.view(np.int64))
    if (hashes[1:] < hashes[:-1]).any():
        order = hashes.argsort(kind="stable")
        return hashes[order], places[order]
    return hashes, places


def batch_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield consecutive slices of ``sizes``, each with a bounded sum excluding its first item."""
    if sizes.size:
        yield from (
            slice(*bounds)
            for bounds in pairwise(edges(sizes.cumsum() // _STEP_NUMBERS))
        )


def expand_ranges_in_batches(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Expand ranges into batches of ``(range indices, values)`` without splitting any range."""
    sizes = stops - starts
    for batch in batch_slices(sizes):
        indices = np.arange(batch.start, batch.stop)
        yield indices.repeat(sizes[batch]), concat_ranges(starts[batch], stops[batch])


def find_dense_spans(
    gaps: np.ndarray, matches: np.ndarray, min_words: int, min_identity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last run indices of the longest spans that could contain a passage.

    Each run follows ``gaps`` words costing one edit each, and matches at most ``matches`` words.
    """
    edits_per_match = 1 / min_identity - 1
    cum_matches = matches.cumsum()
    excess = gaps.cumsum() - edits_per_match * cum_matches
    firsts = np.maximum.accumulate(excess + edits_per_match * matches).searchsorted(
        excess - 1e-3
    )
    lasts = np.flatnonzero(cum_matches - (cum_matches - matches)[firsts] >= min_words)
    return firsts[lasts], lasts


class ValueRuns:
    """Run-length encoding of an array, with run values in ``keys`` and boundaries in ``edges``."""

    def __init__(self, values: np.ndarray):
        self.edges = edges(values)
        self.keys = values.take(self.edges[:-1])
        self._bits = (3 * self.keys.size + 1).bit_length()
        self._n_sought = 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)

    @cached_property
    def _table(self) -> np.ndarray:
        """Hash table of 1-based key indices, with 0 for an empty slot and -1 for a collision."""
        table = np.zeros(2**self._bits, np.int32)
        slots = self._slots(self.keys)
        table[slots] = entries = np.arange(1, slots.size + 1, dtype=np.int32)
        table[slots[table.take(slots) != entries]] = -1
        return table

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return match indices into ``keys`` and ``self.keys``. ``self.keys`` must be sorted."""
        self._n_sought += keys.size
        if self._n_sought * _KEYS_PER_SEARCH < self.keys.size:
            run_idx = self.keys[:-1].searchsorted(keys)
            found = np.flatnonzero(self.keys.take(run_idx) == keys)
            return found, run_idx.take(found)
        entries = self._table.take(self._slots(keys))
        candidates = np.flatnonzero(entries != 0)
        keys = keys.take(candidates)
        run_idx = entries.take(candidates).astype(np.int64) - 1
        collisions = np.flatnonzero(run_idx < 0)
        run_idx[collisions] = self.keys[:-1].searchsorted(keys.take(collisions))
        verified = np.flatnonzero(self.keys.take(run_idx) == keys)
        return candidates.take(verified), run_idx.take(verified)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and counts of the ``keys`` found. ``self.keys`` must be sorted."""
        found, run_idx = self.find(keys)
        return found, self.sizes(run_idx)

    def sizes(self, run_idx: np.ndarray) -> np.ndarray:
        """Return the lengths of the runs at the given indices."""
        return self.edges[1:].take(run_idx) - self.edges.take(run_idx)


class Shard:
    """Concatenated texts with an inverted index of their seeds, sorted by (seed, position)."""

    def __init__(
        self,
        doc_ids: Sequence[int],
        sizes: Sequence[int],
        codes: bytes,
        seed_words: int,
    ):
        self.doc_ids = np.array(doc_ids)
        self.bounds = np.cumsum([0, *sizes])
        self.codes = np.frombuffer(codes, np.uint32)
        self.owners = np.arange(len(sizes), dtype=np.int32).repeat(sizes)
        self._seed_words, self._n_counted = seed_words, 0

    @cached_property
    def hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """The k-mer hash at each position, and a mask of the seeds (k-mers within one text)."""
        hashes = kmer_hashes(self.codes, self._seed_words)
        return hashes, self.owners[: hashes.size] == self.owners[self._seed_words - 1 :]

    def sharing(self, others: Sequence["Shard"]) -> "Shard":
        """Return a copy indexing only the seeds found in ``others``, plus a few false positives."""
        bits = (
            _SLOTS_PER_SEED * sum(other.codes.size for other in others)
        ).bit_length()
        seed_filter = np.zeros(2**bits, bool)
        shift = np.uint64(64 - bits)
        for other in others:
            seed_filter[(other.hashes[0] >> shift).view(np.int64)] = True
        hashes, is_seed = self.hashes
        filtered = Shard(
            self.doc_ids, np.diff(self.bounds), self.codes, self._seed_words
        )
        filtered.hashes = hashes, is_seed & seed_filter.take(
            (hashes >> shift).view(np.int64)
        )
        return filtered

    @cached_property
    def _ordered(self) -> tuple[np.ndarray, np.ndarray]:
        hashes, is_seed = self.hashes
        return in_order(hashes, np.flatnonzero(is_seed))

    @property
    def seeds(self) -> np.ndarray:
        return self._ordered[0]

    @property
    def places(self) -> np.ndarray:
        return self._ordered[1]

    def holders(self) -> np.ndarray:
        return self.doc_ids.take(self.owners.take(self.places))

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct seeds, their counts, and the first document id for each."""
        seeds = self.distinct.keys
        offsets = self.distinct.edges
        return seeds, np.diff(offsets), self.holders().take(offsets[:-1])

    @cached_property
    def distinct(self) -> ValueRuns:
        """The distinct seeds. A seed's index here is its rank."""
        return ValueRuns(self.seeds)

    @cached_property
    def postings(self) -> ValueRuns:
        """The occurrences of each seed in each text, keyed by ``rank << 32 | text``."""
        ranks = (np.arange(self.distinct.keys.size) << 32).repeat(
            np.diff(self.distinct.edges)
        )
        return ValueRuns(ranks | self.owners.take(self.places))

    @cached_property
    def posting_edges(self) -> np.ndarray:
        """The start offset of each rank's posting list, followed by the end of the last list."""
        return edges(self.postings.keys >> 32)

    def shared_seeds(
        self,
        queries: np.ndarray,
        targets: np.ndarray,
        query_ids: np.ndarray,
        ranks: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find the seeds shared by each pair of texts in ``queries`` and this shard's ``targets``.

        Query seeds are given by ``query_ids`` and ``ranks``. Both seeds and pairs must be sorted.
        Yields pair indices, seed indices and each seed's count in the target. A rare seed's
        posting list is scanned, while a frequent seed is looked up in each target of its query.
        """
        pairs = ValueRuns(queries << 32 | targets)
        postings = self.postings
        bounds = queries.searchsorted(np.arange(queries[-1] + 2))
        seeds = np.arange(*query_ids.searchsorted([queries[0], queries[-1] + 1]))
        query_ids = query_ids.take(seeds)
        ranks = ranks.take(seeds)
        pair_starts = bounds.take(query_ids)
        pair_stops = bounds.take(query_ids + 1)
        starts = self.posting_edges.take(ranks)
        stops = self.posting_edges.take(ranks + 1)
        is_rare = stops - starts <= pair_stops - pair_starts
        for idx, posting_idx in expand_ranges_in_batches(
            starts, np.where(is_rare, stops, starts)
        ):
            hits, pair_idx = pairs.find(
                query_ids.take(idx) << 32 | postings.keys.take(posting_idx) & 2**32 - 1
            )
            yield pair_idx, seeds.take(idx.take(hits)), postings.sizes(
                posting_idx.take(hits)
            )
        for idx, pair_idx in expand_ranges_in_batches(
            pair_starts, np.where(is_rare, pair_starts, pair_stops)
        ):
            hits, counts = postings.look_up(
                ranks.take(idx) << 32 | targets.take(pair_idx)
            )
            yield pair_idx.take(hits), seeds.take(idx.take(hits)), counts

    @cached_property
    def runs(self) -> ValueRuns:
        """Runs of consecutive identical words in text order, keyed by ``text << 32 | word``."""
        return ValueRuns(self.owners.astype(np.int64) << 32 | self.codes)

    @cached_property
    def words(self) -> ValueRuns:
        """Word counts per text, keyed by ``text << 32 | word``."""
        return ValueRuns(np.sort(self.owners.astype(np.int64) << 32 | self.codes))

    def words_of(self, texts: np.ndarray) -> ValueRuns:
        """Count words in ``texts``, using :attr:`words` once total cost reaches a full count."""
        texts = np.flatnonzero(np.bincount(texts))
        starts = self.bounds[texts]
        stops = self.bounds[texts + 1]
        self._n_counted += _WORDS_PER_PICK * (stops - starts).sum()
        if self._n_counted >= self.codes.size:
            return self.words
        codes = self.codes.take(concat_ranges(starts, stops))
        return ValueRuns(np.sort((texts << 32).repeat(stops - starts) | codes))

    def stretches(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        other: "Shard",
        other_texts: np.ndarray,
        min_words: int,
        min_identity: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find candidate passages in each range by word overlap with its paired text in ``other``.

        Yields the range indices, and the start and stop positions of the candidate spans.
        """
        words = self.runs.keys
        bounds = self.runs.edges
        other_counts = other.words_of(other_texts)
        overlapping_runs = bounds[1:].searchsorted(starts + 1), bounds.searchsorted(
            stops
        )
        for pairs, runs in expand_ranges_in_batches(*overlapping_runs):
            shared, counts = other_counts.look_up(
                other_texts[pairs] << 32 | words[runs] & 2**32 - 1
            )
            if shared.size:
                pairs = pairs[shared]
                begins = bounds[runs[shared]]
                ends = bounds[runs[shared] + 1]
                gaps = begins - np.roll(ends, 1)
                matches = np.minimum(ends - begins, counts)
                pair_starts = edges(pairs)[:-1]
                # Use a gap penalty large enough that no span can cross a pair boundary.
                gaps[pair_starts] = 2 * np.add.reduceat(matches, pair_starts).max() + 1
                firsts, lasts = find_dense_spans(gaps, matches, min_words, min_identity)
                yield pairs[lasts], begins[firsts], ends[lasts]
