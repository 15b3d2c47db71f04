"""Maximal scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``start, end, score`` for each maximal scoring segment, in order.

    These are the highest-scoring segment and, recursively, those on either side of it. Uses the
    single-pass algorithm of Ruzzo and Tompa (1999): each positive score starts a segment, which is
    merged with earlier segments as long as that increases its score.
    """
    prefix_sums = np.r_[0.0, np.cumsum(scores, dtype=np.float64)]
    stack: list[tuple[int, int, int]] = (
        []
    )  # start, end, last segment with a lower starting sum
    for start in np.flatnonzero(scores > 0).tolist():
        end = start + 1
        while True:
            prev_index = len(stack) - 1
            while (
                prev_index >= 0
                and prefix_sums[stack[prev_index][0]] >= prefix_sums[start]
            ):
                prev_index = stack[prev_index][2]
            if prev_index < 0 or prefix_sums[stack[prev_index][1]] >= prefix_sums[end]:
                break
            start = stack[prev_index][0]
            del stack[prev_index:]
        stack.append((start, end, prev_index))
    return [
        (start, end, float(prefix_sums[end] - prefix_sums[start]))
        for start, end, _ in stack
    ]


@dataclass(frozen=True)
class NullDistribution:
    """Extreme-value distribution of segment scores in background text (Karlin and Altschul, 1990).

    Segments scoring above ``floor`` occur at ``rate`` per token, and their excess is exponentially
    distributed with mean ``scale``. A text's maximum score then follows a Gumbel distribution.
    """

    floor: float
    rate: float
    scale: float

    @classmethod
    def fit(
        cls, floor: float, n_tokens: int, n_segments: int, excess: float
    ) -> NullDistribution:
        """Fit to background text totals, with a pseudocount of one segment in 1,000 tokens."""
        return cls(
            floor, (n_segments + 1) / (n_tokens + 1000), (excess + 1) / (n_segments + 1)
        )

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return the negative log E-value (expected chance count) of ``score`` in ``n_tokens``."""
        return (score - self.floor) / self.scale - math.log(self.rate * n_tokens)
