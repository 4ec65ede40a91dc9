"""Content-based k-mer selection by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003)."""

import numpy as np

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_MASK = np.uint64(2**32 - 1)


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a span from 1 to ``width``, at most doubling it per step."""
    shifts = []
    while (span := 1 + sum(shifts)) < width:
        shifts.append(min(span, width - span))
    return shifts


def kmer_hashes(symbols: np.ndarray, k: int) -> np.ndarray:
    """Compute a 64-bit hash for each run of ``k`` consecutive symbols."""
    hashes = symbols.astype(np.uint64)
    for level, shift in enumerate(_doubling_shifts(k)):
        hashes = (
            hashes[:-shift] * np.uint64(pow(_HASH_MULTIPLIER, 2**level, 2**64))
            + hashes[shift:]
        )
    return (hashes ^ hashes >> np.uint64(29)) * np.uint64(_HASH_MULTIPLIER)


def minimizers(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return minimizer positions (leftmost window minima) and the first window selecting each."""
    minima = hashes & ~_LOW_32_MASK | np.arange(hashes.size, dtype=np.uint64)
    for shift in _doubling_shifts(window):
        minima = np.minimum(minima[:-shift], minima[shift:])
    is_new_minimum = np.ones(minima.size, bool)
    is_new_minimum[1:] = minima[1:] != minima[:-1]
    first_windows = np.flatnonzero(is_new_minimum)
    return (minima[first_windows] & _LOW_32_MASK).astype(np.int64), first_windows
