"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class _Candidate(NamedTuple):
    start: int
    end: int
    # Cumulative score before and after the segment.
    low: float
    high: float
    # Index of the nearest earlier candidate with a smaller `low`, or -1 if there is none.
    lower: int


def find_maximal_segments(
    positive_scores: Iterable[tuple[int, float]], background_score: float
) -> list[tuple[int, int, float]]:
    """Return the start, end and score of every maximal scoring segment.

    `positive_scores` holds (position, score) pairs in position order. All other positions have
    the negative `background_score` and add nothing to the running time.
    """
    candidates: list[_Candidate] = []
    cumulative_score, end = 0.0, 0
    for position, score in positive_scores:
        start = position
        low = cumulative_score + background_score * (position - end)
        cumulative_score, end = low + score, position + 1
        previous_index = len(candidates) - 1
        while previous_index >= 0:
            previous = candidates[previous_index]
            if previous.low < low:
                if previous.high >= cumulative_score:
                    break
                start, low = previous.start, previous.low
                del candidates[previous_index:]
            previous_index = previous.lower
        candidates.append(_Candidate(start, end, low, cumulative_score, previous_index))
    return [
        (segment.start, segment.end, segment.high - segment.low)
        for segment in candidates
    ]
