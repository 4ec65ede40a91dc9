"""Blockwise suffix sorting with a difference cover (Kärkkäinen, TCS 2007).

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by a common offset smaller than the period. Only the sample suffixes at the covered
positions are ranked in advance. Two suffixes that tie on their first period are then ordered by
two sample ranks, regardless of their common prefix length, and no suffix is ever copied in full.
"""

import numpy as np

# Perfect difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    21: (0, 1, 4, 14, 16),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_PREFIX_BYTES = 5


def _compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left > right).view(np.int8) - (left < right).view(np.int8)


def _group_start_mask(sorted_keys: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_keys[1:] != sorted_keys[:-1])


def _non_singleton_mask(is_start: np.ndarray) -> np.ndarray:
    return ~(is_start & np.append(is_start[1:], True))


class SuffixSorter:
    """Sorts suffixes by their first ``depth`` bytes. Each suffix must be at least that long."""

    def __init__(self, text: bytes, depth: int):
        self._depth = depth
        self._period = period = max(
            size for size in DIFFERENCE_COVERS if 2 * size - 1 <= depth
        )
        self._size = len(text) + period
        self._buffer = text + bytes(period + depth + 8)
        self._cover = cover = np.array(DIFFERENCE_COVERS[period])

        residues = np.arange(period)
        in_cover = np.isin((residues[:, None] + residues) % period, cover)
        self._shifts = (in_cover[:, None] & in_cover[None, :]).argmax(axis=2)
        self._slots = np.searchsorted(cover, residues)

        # Rank samples on as many whole periods as fit within the depth after any shift.
        self._sample_depth = (depth - period + 1) // period * period
        self._ranks = self._rank_samples(
            (np.arange(0, len(text), period)[:, None] + cover).ravel()
        )

    def _view(self, dtype: str, offset: int = 0) -> np.ndarray:
        """Return a zero-copy sliding window view with one ``dtype`` value per byte offset."""
        return np.ndarray(self._size, dtype, self._buffer, offset, strides=1)

    def _rank_samples(self, samples: np.ndarray) -> np.ndarray:
        """Rank by prefix doubling. Only samples are needed, as ``sample + period`` is also one."""
        ranks = np.unique(self._view(f"S{self._period}")[samples], return_inverse=True)[
            1
        ]
        ranked_periods = 1
        while remaining := self._sample_depth // self._period - ranked_periods:
            step = min(ranked_periods, remaining)
            next_ranks = np.append(ranks, np.zeros(step * self._cover.size, int))[
                -ranks.size :
            ]
            ranks = np.unique(ranks * ranks.size + next_ranks, return_inverse=True)[1]
            ranked_periods += step
        return ranks

    def _rank_at(self, positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(positions, self._period)
        return self._ranks[periods * self._cover.size + self._slots[residues]]

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 per pair, comparing first periods, then sample ranks, then tails."""
        prefixes = self._view(f"S{self._period}")
        signs = _compare(prefixes[left], prefixes[right])

        tied = np.flatnonzero(signs == 0)
        shifts = self._shifts[left[tied] % self._period, right[tied] % self._period]
        signs[tied] = _compare(
            *(self._rank_at(side[tied] + shifts) for side in (left, right))
        )

        if tail_size := self._depth - self._sample_depth:
            tails, tied = self._view(
                f"S{tail_size}", self._sample_depth
            ), np.flatnonzero(signs == 0)
            signs[tied] = _compare(tails[left[tied]], tails[right[tied]])
        return signs

    def sort(
        self, suffixes: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by (bucket, suffix) and a mask of where each new string starts.

        A short prefix orders most suffixes. Ties are resolved by a vectorized three-way quicksort
        with random pivots, until each group holds a single suffix or only equal suffixes.
        """
        bits = 8 * min(_PREFIX_BYTES, self._depth)
        prefixes = (self._view(">u8")[suffixes] >> np.uint64(64 - bits)).astype(
            np.int64
        )
        keys = buckets << bits | prefixes
        order = np.argsort(keys)
        is_start = _group_start_mask(keys[order])
        pending = np.flatnonzero(_non_singleton_mask(is_start))
        rng = np.random.default_rng(0)
        while pending.size:
            members = order[pending]
            group_ids = np.cumsum(is_start[pending]) - 1
            group_starts = np.flatnonzero(is_start[pending])
            pivots = members[group_starts + rng.integers(np.bincount(group_ids))][
                group_ids
            ]
            signs = np.zeros(members.size, np.int8)
            non_pivot = members != pivots
            signs[non_pivot] = self.compare(
                suffixes[members[non_pivot]], suffixes[pivots[non_pivot]]
            )
            perm = np.argsort(partitions := 3 * group_ids + signs, kind="stable")
            order[pending], is_start[pending] = members[perm], _group_start_mask(
                partitions[perm]
            )
            pending = pending[
                (signs[perm] != 0) & _non_singleton_mask(is_start[pending])
            ]
        return order, is_start
