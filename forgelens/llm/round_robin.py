"""Deficit round-robin scheduling (Shreedhar and Varghese, 1995) over token queues.

Each round fills one window. Every queue is credited its quantum, emits as many whole tokens as its
credit allows, and carries the remainder over as its deficit. An exhausted queue's share is
redistributed to the others. Cumulative credit can be computed directly from the sizes and weights,
so a task can resume at any round with exactly the deficits left by the earlier rounds.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

# Credit units per token. Fixed-point arithmetic keeps results identical across machines.
_PARTS = 1 << 20


class QueueAllocation(NamedTuple):
    """A queue's token range [`start`, `end`), assigned to output offset `place`."""

    start: int
    end: int
    place: int


class DeficitRoundRobin:
    """Schedules queues with known `sizes` and positive integer `weights` into token windows."""

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[int], window: int
    ) -> None:
        self._sizes = list(sizes)
        self._weights = list(weights)
        self._window = window
        self._rounds = -(-sum(sizes) // window)
        self._driest_first = sorted(
            range(len(sizes)), key=lambda queue: Fraction(sizes[queue], weights[queue])
        )

    def turns(self, queue: int, position: int = 0) -> Iterator[QueueAllocation]:
        """Yield a queue's allocations, starting with the one containing the token at `position`."""
        skipped_rounds = bisect_right(
            range(1, self._rounds),
            position,
            key=lambda n: self._credit(n)[queue] // _PARTS,
        )
        total_credit = self._credit(skipped_rounds)
        emitted = [credit // _PARTS for credit in total_credit]
        deficits = [credit % _PARTS for credit in total_credit]
        output_offset = sum(emitted)
        for round_number in range(skipped_rounds + 1, self._rounds + 1):
            previous_credit, total_credit = total_credit, self._credit(round_number)
            for i in range(len(emitted)):
                quantum = total_credit[i] - previous_credit[i]
                length, deficits[i] = divmod(deficits[i] + quantum, _PARTS)
                if i == queue and length:
                    yield QueueAllocation(
                        emitted[i], emitted[i] + length, output_offset
                    )
                emitted[i] += length
                output_offset += length

    def _credit(self, n_rounds: int) -> list[int]:
        """Return each queue's cumulative credit after `n_rounds` rounds, capped at its size."""
        remaining_tokens = n_rounds * self._window
        remaining_weight = sum(self._weights)
        credit = [0] * len(self._sizes)
        for queue in self._driest_first:
            size = self._sizes[queue]
            weight = self._weights[queue]
            if remaining_tokens * weight >= size * remaining_weight:
                credit[queue] = size * _PARTS
                remaining_tokens = remaining_tokens - size
                remaining_weight = remaining_weight - weight
            else:
                credit[queue] = remaining_tokens * weight * _PARTS // remaining_weight
        return credit
