"""Deficit round-robin scheduling over token queues (Shreedhar and Varghese, SIGCOMM 1995).

In each round a queue's deficit grows by its quantum. The queue then sends as many whole units of
tokens as the deficit allows and carries the remainder over to the next round. A queue's sent count
and deficit depend only on the number of rounds, so a task can start at any output position with
exactly the deficits that the previous task ends with.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

# Quanta and deficits are fixed-point integers, in units of 1 / _TOKEN_SCALE tokens.
_TOKEN_SCALE = 2**20


@dataclass(frozen=True)
class RoundRobin:
    """A deficit round-robin schedule for queues of known lengths."""

    lengths: tuple[int, ...]
    quanta: tuple[int, ...]
    unit: int = 1

    @classmethod
    def weighted(
        cls,
        lengths: Sequence[int],
        weights: Sequence[float],
        round_tokens: int,
        unit: int = 1,
    ) -> "RoundRobin":
        """Create a schedule that splits ``round_tokens`` per round among the queues by weight."""
        scale = round_tokens * _TOKEN_SCALE / (sum(weights) or 1)
        return cls(
            tuple(lengths), tuple(max(1, round(w * scale)) for w in weights), unit
        )

    def _sent_after(self, rounds: int) -> list[int]:
        unit_cost = self.unit * _TOKEN_SCALE
        token_budgets = (
            rounds * quantum // unit_cost * self.unit for quantum in self.quanta
        )
        return list(map(min, token_budgets, self.lengths))

    def _round_at(self, position: int) -> int:
        """Return the number of rounds completed at or before an output position."""
        upper_bound = 1
        while sum(self._sent_after(upper_bound)) <= position:
            upper_bound *= 2
        low, high = upper_bound // 2, upper_bound
        while high - low > 1:
            middle = (low + high) // 2
            is_complete = sum(self._sent_after(middle)) <= position
            low, high = (middle, high) if is_complete else (low, middle)
        return low

    def _turns_from(self, position: int) -> Iterator[tuple[int, int, int, int]]:
        unit_cost = self.unit * _TOKEN_SCALE
        while position < sum(self.lengths):
            rounds = self._round_at(position)
            sent = self._sent_after(rounds)
            deficits = [rounds * quantum % unit_cost for quantum in self.quanta]
            position, round_start = sum(sent), None
            # If a round sends nothing, the outer loop skips ahead to the next non-idle round.
            while position != round_start:
                round_start = position
                for queue, quantum in enumerate(self.quanta):
                    n_units, deficits[queue] = divmod(
                        deficits[queue] + quantum, unit_cost
                    )
                    if n_tokens := min(
                        n_units * self.unit, self.lengths[queue] - sent[queue]
                    ):
                        yield position, queue, sent[queue], n_tokens
                        sent[queue] += n_tokens
                        position += n_tokens

    def turns(self, start: int, stop: int) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(position, queue, queue_offset, n_tokens)`` for each turn in an output range."""
        for position, queue, queue_offset, n_tokens in self._turns_from(start):
            if position >= stop:
                return
            overlap_start = max(position, start)
            overlap_stop = min(position + n_tokens, stop)
            if overlap_start < overlap_stop:
                yield overlap_start, queue, queue_offset + overlap_start - position, overlap_stop - overlap_start

    def position_of(self, queue: int, queue_offset: int) -> int:
        """Return the output position of the token at ``queue_offset`` in ``queue``."""
        required_credit = (queue_offset // self.unit + 1) * self.unit * _TOKEN_SCALE
        rounds = -(-required_credit // self.quanta[queue])
        sent_by_others = (
            self._sent_after(rounds)[:queue] + self._sent_after(rounds - 1)[queue + 1 :]
        )
        return sum(sent_by_others) + queue_offset

    def sent_before(self, position: int) -> list[int]:
        """Return the number of tokens each queue sends before an output position."""
        if position >= sum(self.lengths):
            return list(self.lengths)
        rounds = self._round_at(position)
        sent = self._sent_after(rounds)
        for queue, sent_at_round_end in enumerate(self._sent_after(rounds + 1)):
            sent[queue] = min(sent_at_round_end, sent[queue] + position - sum(sent))
        return sent
