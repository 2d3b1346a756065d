"""Find all maximal scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before (``low``) and after (``high``) it.

    ``lower`` is the index of the nearest preceding candidate with a smaller ``low``, or -1 if there is none.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring ones on either side.
    Uses the linear-time algorithm of Ruzzo and Tompa (1999), with prefix sums so that the Python
    loop visits only positive scores.
    """
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    positive_idx = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for pos, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, prev_idx = pos, len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx].low >= low:
                prev_idx = candidates[prev_idx].lower
            if prev_idx < 0 or candidates[prev_idx].high >= high:
                break
            to_merge = candidates[prev_idx]
            del candidates[prev_idx:]
            start = to_merge.start
            low = to_merge.low
            prev_idx = to_merge.lower
        candidates.append(_Candidate(start, pos + 1, low, high, prev_idx))
    return [
        Segment(candidate.start, candidate.end, candidate.high - candidate.low)
        for candidate in candidates
    ]


class ExtremeValueDistribution(NamedTuple):
    """Null model in which the maximum segment score follows a Gumbel distribution (Karlin and Altschul, 1990).

    In ``n`` positions, ``rate * n * exp(-decay * score)`` segments are expected to reach ``score`` by chance.
    """

    rate: float = 1.0
    decay: float = 1.0

    def log_p_value(self, scores: Sequence[float], n: int) -> float:
        """Return the joint log p-value of the segment scores in a sequence of length ``n``.

        Multiple segments use the tail probability of their sum (Karlin and Altschul, 1993), capped
        at the p-value of the best segment alone.
        """
        if not scores:
            return 0.0
        normalized = [self.decay * score - math.log(self.rate * n) for score in scores]
        best = max(normalized)
        total = sum(normalized)
        count = len(normalized)
        best_log_p = (
            -best if best > 30 else math.log(-math.expm1(-math.exp(min(-best, 30))))
        )
        if count == 1 or total <= count:
            return best_log_p
        return min(
            best_log_p,
            (count - 1) * math.log(total)
            - total
            - math.lgamma(count + 1)
            - math.lgamma(count),
        )
