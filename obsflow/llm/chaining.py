"""Collinear chaining of seed matches between two texts, and alignment along a chain.

Chaining follows Abouelhoda and Ohlebusch (JDA 2005). Alignment uses the furthest-reaching
diagonals of Ukkonen (1985), with the X-drop rule of Zhang et al. (JCB 2000) at a chain's ends.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import compress, count, groupby, pairwise, product
from operator import add, ne
from typing import NamedTuple

import numpy as np

Match = tuple[int, int]

# A passage is split where the gap between two seeds needs more edits than this.
_MAX_GAP_EDITS = 24

# X-drop threshold: an extension stops once its score falls this many edits below the best.
_DROP_EDITS = 6

# Number of words compared at once when skipping a matching run.
_STRIDE = 16

# Memory budget in bits for the checkpoint rows of a longest common subsequence (LCS) table.
_TABLE_BITS = 2**26


class PrefixMaximum:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def raise_to(self, index: int, entry: tuple[float, int]) -> None:
        """Store ``entry`` at ``index`` if it is larger than the current entry."""
        nodes, index = self._nodes, index + 1
        while index < len(nodes) and nodes[index] < entry:
            nodes[index] = entry
            index += index & -index

    def below(self, index: int) -> tuple[float, int]:
        """Return the largest entry strictly before ``index``."""
        best = self._nodes[0]
        while index:
            if (entry := self._nodes[index]) > best:
                best = entry
            index &= index - 1
        return best


def chain_scores(matches: Sequence[Match], reward: int) -> tuple[list[int], list[int]]:
    """Return the score and predecessor index (or -1) of the best chain ending at each match.

    Matches are ``(position, source position)`` pairs, sorted and unique by position. A chain
    increases in both coordinates, gains ``reward`` per match and costs 1 per word advanced in
    either text. The cost is separable by match, so one tree query finds the best predecessor.
    """
    source_positions = sorted({source_pos for _, source_pos in matches})
    tree = PrefixMaximum(len(source_positions))
    scores = []
    predecessors = []
    last_source_pos = entry = None
    max_entry = tree.below(0)
    max_entry_pos = -math.inf
    pending = []
    for index, (pos, source_pos) in enumerate(matches):
        # Consecutive matches at the same source position share a query, and the last dominates.
        if source_pos != last_source_pos:
            if entry:
                pending.append((last_source_pos, entry))
                if entry > max_entry:
                    max_entry, max_entry_pos = entry, last_source_pos
            last_source_pos, (best_value, best_index) = source_pos, max_entry
            # Query the tree only when the global maximum cannot precede this match.
            if max_entry_pos >= source_pos:
                while pending:
                    pending_pos, entry = pending.pop()
                    tree.raise_to(bisect_left(source_positions, pending_pos), entry)
                best_value, best_index = tree.below(
                    bisect_left(source_positions, source_pos)
                )
        cost = pos + source_pos
        scores.append(
            score := reward + best_value - cost if best_value > cost else reward
        )
        predecessors.append(best_index if best_value > cost else -1)
        entry = score + cost, index
    return scores, predecessors


def best_chains(matches: Sequence[Match], reward: int) -> Iterator[list[Match]]:
    """Partition the matches into disjoint chains, yielding the highest-scoring first."""
    scores, predecessors = chain_scores(matches, reward)
    visited = {-1}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _edit_wavefronts(
    text: Sequence, source: Sequence, prefix_len: int = 0
) -> Iterator[tuple[int, list[int]]]:
    """Yield the lowest diagonal and the wavefront for 0, 1, 2, ... edits.

    A wavefront holds the furthest position in ``text`` reached on each diagonal. The first
    ``prefix_len`` words of both sequences are assumed to match.
    """
    n_text = len(text)
    n_source = len(source)
    min_diagonal = 0
    wavefront = [prefix_len, -1, -1]
    while True:
        previous, wavefront = wavefront, []
        for diagonal, pos, same_diag_pos, upper_diag_pos in zip(
            count(min_diagonal), previous, previous[1:], previous[2:]
        ):
            if same_diag_pos >= pos:
                pos = same_diag_pos + 1
            if upper_diag_pos >= pos:
                pos = upper_diag_pos + 1
            if (end := n_source - diagonal) > n_text:
                end = n_text
            if pos >= end:
                pos = end
            elif text[pos] == source[source_pos := pos + diagonal]:
                while pos + _STRIDE <= end and (
                    text[pos : pos + _STRIDE]
                    == source[source_pos : source_pos + _STRIDE]
                ):
                    pos = pos + _STRIDE
                    source_pos = source_pos + _STRIDE
                while pos < end and text[pos] == source[pos + diagonal]:
                    pos += 1
            wavefront.append(pos)
        yield min_diagonal, wavefront
        grow_down = min_diagonal > -n_text
        grow_up = diagonal < n_source
        min_diagonal = min_diagonal - grow_down
        wavefront = [-1] * (1 + grow_down) + wavefront + [-1] * (1 + grow_up)


def edit_distance(
    text: Sequence, source: Sequence, max_edits: int = _MAX_GAP_EDITS
) -> float:
    """Return the word-level Levenshtein distance, or infinity if it exceeds ``max_edits``."""
    if text == source:
        return 0
    if abs(diagonal := len(source) - len(text)) <= max_edits:
        for edits, (min_diagonal, wavefront) in zip(
            range(max_edits + 1), _edit_wavefronts(text, source)
        ):
            if edits >= abs(diagonal) and wavefront[diagonal - min_diagonal] == len(
                text
            ):
                return edits
    return math.inf


def _position_bitmasks(text: Sequence) -> dict:
    """Map each symbol to a bitmask of its positions."""
    masks, pos = defaultdict(int), 0
    for symbol, run in groupby(text):
        run_length = len(list(run))
        masks[symbol] |= (1 << run_length) - 1 << pos
        pos += run_length
    return masks


def _advance_lcs_row(row: int, full_mask: int, masks: dict, source: Sequence) -> int:
    """Advance a bit-encoded LCS row over ``source``. Zero bits mark where the length increases."""
    for mask in filter(None, map(masks.get, source)):
        if matched := row & mask:
            row = (row + matched | row - matched) & full_mask
    return row


def lcs_length(text: Sequence, source: Sequence) -> int:
    """Compute the LCS length with the bit-parallel algorithm of Crochemore et al. (IPL 2001)."""
    full_mask = (1 << len(text)) - 1
    return (
        len(text)
        - _advance_lcs_row(
            full_mask, full_mask, _position_bitmasks(text), source
        ).bit_count()
    )


def _build_prefix_lcs_lookup(text: list, source: list) -> Callable[[int, int], int]:
    """Build a function that returns :func:`lcs_length` for given prefix lengths of both texts."""
    masks, step = _position_bitmasks(text), len(text) * len(source) // _TABLE_BITS + 1
    row = full_mask = (1 << len(text)) - 1
    checkpoints, cached_pos = [row], 0
    for source_pos, mask in enumerate(map(masks.get, source), 1):
        if mask and (matched := row & mask):
            row = (row + matched | row - matched) & full_mask
        if not source_pos % step:
            checkpoints.append(row)
    row = full_mask

    def prefix_lcs_length(pos: int, source_pos: int) -> int:
        nonlocal cached_pos, row
        if (
            not (checkpoint_pos := source_pos - source_pos % step)
            <= cached_pos
            <= source_pos
        ):
            cached_pos, row = checkpoint_pos, checkpoints[source_pos // step]
        if cached_pos < source_pos:
            cached_pos, row = source_pos, _advance_lcs_row(
                row, full_mask, masks, source[cached_pos:source_pos]
            )
        return pos - (row & (1 << pos) - 1).bit_count()

    return prefix_lcs_length


class LcsIndex:
    """An index of LCS lengths through any match, built from one forward and one backward pass."""

    def __init__(self, text: list, source: list):
        self._text, self._source = text, source
        self._before = _build_prefix_lcs_lookup(text, source)
        self._after = _build_prefix_lcs_lookup(text[::-1], source[::-1])

    def around(self, pos: int, source_pos: int) -> tuple[int, int]:
        """Return the LCS lengths of the prefixes before a match and the suffixes starting at it."""
        return self._before(pos, source_pos), self._after(
            len(self._text) - pos, len(self._source) - source_pos
        )

    def allow(
        self, pos: int, source_pos: int, min_words: int, min_identity: float
    ) -> bool:
        """Check whether enough common words lie near a match for a passage to include it."""
        prefix_lcs, suffix_lcs = self.around(pos, source_pos)
        if (total_lcs := prefix_lcs + suffix_lcs) < min_words:
            return False
        max_edits = math.floor(total_lcs / min_identity - total_lcs + 1e-9)
        word = self._text[pos]
        # If a window is a single repeated word, its count in the source bounds the matches.
        window = self._text[pos : pos + suffix_lcs + max_edits]
        if window.count(word) == len(window):
            suffix_lcs = min(
                suffix_lcs,
                self._source[source_pos : source_pos + suffix_lcs + max_edits].count(
                    word
                ),
            )
        window = self._text[max(pos - prefix_lcs - max_edits, 0) : pos]
        if window.count(word) == len(window):
            prefix_lcs = min(
                prefix_lcs,
                self._source[
                    max(source_pos - prefix_lcs - max_edits, 0) : source_pos
                ].count(word),
            )
        return prefix_lcs + suffix_lcs >= min_words


def lcs_lengths_through(
    text: list, source: list, pos: int, source_positions: list[int]
) -> list[int]:
    """Return the LCS length through ``pos`` and each of the ascending ``source_positions``."""
    lcs_index = LcsIndex(text, source)
    return [sum(lcs_index.around(pos, source_pos)) for source_pos in source_positions]


def _has_common_ngram(text: Sequence, source: Sequence, length: int) -> bool:
    def iter_ngrams(words: Sequence) -> Iterator[tuple]:
        return zip(*[words[start:] for start in range(length)])

    if not (common_words := set(text).intersection(source)):
        return False
    spans, run_pattern = [], b"\x01" * length
    for words in source, text:
        is_common = bytes(map(common_words.__contains__, words))
        if (start := is_common.find(run_pattern)) < 0:
            return False
        spans.append(words[start : is_common.rfind(run_pattern) + length])
    shorter, longer = sorted(spans, key=len)
    return not set(iter_ngrams(shorter)).isdisjoint(iter_ngrams(longer))


def _extend_alignment(
    text: Sequence, source: Sequence, edit_cost: float
) -> tuple[int, int, int]:
    """Return the text length, source length and edit count of the best-scoring prefix alignment."""
    max_len = min(len(text), len(source))
    best_score = prefix_len = next(compress(count(), map(ne, text, source)), max_len)
    best = prefix_len, prefix_len, 0
    if max_len - edit_cost <= best_score:
        return best
    # Edits improve the score only if one is followed by about ``edit_cost`` matching words.
    ngram_size = min(int(edit_cost), 4)
    # Until then each edit lowers the score, so that run must occur before the X-drop cutoff.
    edit_budget = edit_cost * _DROP_EDITS / max(edit_cost - ngram_size, 1e-9)
    lookahead = slice(
        prefix_len, prefix_len + (math.ceil(edit_budget) + 2) * (ngram_size + 1)
    )
    if not _has_common_ngram(text[lookahead], source[lookahead], ngram_size):
        return best
    for edits, (min_diagonal, wavefront) in enumerate(
        _edit_wavefronts(text, source, prefix_len)
    ):
        aligned_lengths = [
            *map(add, wavefront, range(min_diagonal, 0)),
            *wavefront[-min_diagonal:],
        ]
        score = (n_words := max(aligned_lengths)) - edit_cost * edits
        if score > best_score:
            diagonal = min(
                [
                    k
                    for k, n in enumerate(aligned_lengths, min_diagonal)
                    if n == n_words
                ],
                key=abs,
            )
            pos = wavefront[diagonal - min_diagonal]
            best_score = score
            best = (pos, pos + diagonal, edits)
        cannot_improve = max_len - edit_cost * (edits + 1) <= best_score
        if cannot_improve or score < best_score - edit_cost * _DROP_EDITS:
            return best


class Passage(NamedTuple):
    """Aligned half-open word ranges in the text and the source, with their edit count."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    edits: int

    def shifted(self, offset: int, source_offset: int) -> "Passage":
        """Return a copy with both ranges shifted by the given word offsets."""
        source_span = (
            self.source_start + source_offset,
            self.source_stop + source_offset,
        )
        return Passage(
            self.start + offset, self.stop + offset, *source_span, self.edits
        )


def align_chain(
    text: list, source: list, chain: list[Match], min_words: int, min_identity: float
) -> Iterator[Passage]:
    """Yield passages along a chain whose unchanged words meet ``min_words`` and ``min_identity``.

    Gaps between seeds are aligned globally, and both ends are extended to their best score. A
    chain with too many edits is split at its worst gap so that valid subchains are not missed.
    """
    gap_edits = [
        edit_distance(text[a:c], source[b:d]) for (a, b), (c, d) in pairwise(chain)
    ]
    edit_cost = 1 / max(1 - min_identity, 1 / (len(text) + 1))
    segments = [(0, len(chain) - 1)]
    while segments:
        first, last = segments.pop()
        if (edits := sum(gap_edits[first:last])) < math.inf:
            (start, source_start), (stop, source_stop) = chain[first], chain[last]
            # An extension that improves the score cannot be much longer in one text than the other.
            prefix = text[max(start - 2 * source_start, 0) : start]
            source_prefix = source[
                max(source_start - 2 * len(prefix), 0) : source_start
            ]
            left = _extend_alignment(prefix[::-1], source_prefix[::-1], edit_cost)
            suffix = text[stop : stop + 2 * (len(source) - source_stop)]
            right = _extend_alignment(
                suffix, source[source_stop : source_stop + 2 * len(suffix)], edit_cost
            )
            length = stop - start + left[0] + right[0]
            edits = edits + left[2] + right[2]
            if length - edits >= min_identity * length:
                if length - edits >= min_words:
                    source_span = source_start - left[1], source_stop + right[1]
                    yield Passage(start - left[0], stop + right[0], *source_span, edits)
                continue
        if first < last:
            worst_gap = max(range(first, last), key=gap_edits.__getitem__)
            segments += [(worst_gap + 1, last), (first, worst_gap)]


def max_allowed_edits(length: int, min_words: int, min_identity: float) -> int:
    """Return the edit budget for a passage of ``length`` words; negative if it is too short."""
    return min(length - min_words, math.floor((1 - min_identity) * length + 1e-9))


def may_contain_position(
    text: np.ndarray, source: np.ndarray, pos: int, min_words: int, min_identity: float
) -> bool:
    """Check if a passage could contain ``pos`` when each side may match anywhere in the source."""

    def find_extensions(
        text_side: np.ndarray, source_side: np.ndarray
    ) -> list[tuple[int, int]]:
        # Subtract column indices from each row of Sellers' table so deletions become a running min.
        columns = np.arange(source_side.size + 1, dtype=np.int32)
        row, extensions = -columns, [(0, 0)]
        diagonal_cells = row[:-1]
        upper_cells = row[1:]
        max_edits = max_allowed_edits(text.size, min_words, min_identity)
        for n_words, word in enumerate(text_side, 1):
            np.minimum(
                upper_cells + 1, diagonal_cells - (source_side == word), out=upper_cells
            )
            row[0] = n_words
            edits = int((np.minimum.accumulate(row, out=row) + columns).min())
            if edits > max_edits:
                break
            if n_words - edits == len(extensions):
                extensions.append((n_words, edits))
        return extensions

    candidates = product(
        find_extensions(text[:pos][::-1], source[::-1]),
        find_extensions(text[pos:], source),
    )
    return any(
        a[1] + b[1] <= max_allowed_edits(a[0] + b[0], min_words, min_identity)
        for a, b in candidates
    )


def align_through(
    text: list, source: list, match: Match, min_words: int, min_identity: float
) -> Iterator[Passage]:
    """Yield the best passage whose alignment passes through ``match``, if any.

    Tries every split of the edits between the two sides, even those that do not improve the score.
    """
    pos, source_pos = match
    sides = (text[:pos][::-1], source[:source_pos][::-1]), (
        text[pos:],
        source[source_pos:],
    )
    max_unchanged, max_edits = len(text), max_allowed_edits(
        len(text), min_words, min_identity
    )
    # The LCS length bounds the edit count, and together they bound the passage length.
    while True:
        sides = [
            (
                a[: max_unchanged + max_edits],
                b[: min(len(a), max_unchanged) + max_edits],
            )
            for a, b in sides
        ]
        previous_bound, max_unchanged = max_unchanged, sum(
            lcs_length(*side) for side in sides
        )
        if max_unchanged < min_words:
            return
        max_edits = min(
            max_edits, math.floor(max_unchanged / min_identity - max_unchanged + 1e-9)
        )
        if max_unchanged + max_edits >= previous_bound:
            break

    def find_extensions(
        text_side: list, source_side: list
    ) -> list[tuple[int, int, int]]:
        extensions = []
        for edits, (min_diagonal, wavefront) in zip(
            range(max_edits + 1), _edit_wavefronts(text_side, source_side)
        ):
            n_words = max(wavefront)
            if (
                not extensions
                or n_words - edits > extensions[-1][0] - extensions[-1][2]
            ):
                diagonal = min(
                    (k for k, n in enumerate(wavefront, min_diagonal) if n == n_words),
                    key=abs,
                )
                extensions.append((n_words, n_words + diagonal, edits))
            if n_words == len(text_side) or n_words - edits == len(source_side):
                break
        return extensions

    passages = [
        Passage(
            pos - left[0],
            pos + right[0],
            source_pos - left[1],
            source_pos + right[1],
            left[2] + right[2],
        )
        for left, right in product(*(find_extensions(*side) for side in sides))
        if left[2] + right[2]
        <= max_allowed_edits(left[0] + right[0], min_words, min_identity)
    ]
    if passages:
        yield max(
            passages, key=lambda p: (1 - min_identity) * (p.stop - p.start) - p.edits
        )
