"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

DECAY_GRID = np.geomspace(0.02, 20, 301)


class Segment(NamedTuple):
    """The inclusive range `first` to `last`, over which the cumulative score rises from `low` to `high`."""

    first: int
    last: int
    low: int
    high: int


def find_maximal_segments(
    positive_steps: Iterable[tuple[int, int, int]],
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    `positive_steps` yields, for each positive score in order, its position and the cumulative score before and after.
    """
    segments: list[Segment] = []
    nearest_lower: list[int] = []
    for position, low, high in positive_steps:
        first, prev_idx = position, len(segments) - 1
        while True:
            while prev_idx >= 0 and segments[prev_idx].low >= low:
                prev_idx = nearest_lower[prev_idx]
            if prev_idx < 0 or segments[prev_idx].high >= high:
                break
            merge_idx, (first, _, low, _), prev_idx = (
                prev_idx,
                segments[prev_idx],
                nearest_lower[prev_idx],
            )
            del segments[merge_idx:], nearest_lower[merge_idx:]
        segments.append(Segment(first, position, low, high))
        nearest_lower.append(prev_idx)
    return segments


@dataclass(frozen=True)
class GumbelDistribution:
    """Gumbel null distribution of segment scores (Karlin and Altschul, 1990). A random sequence of length n is
    expected to have `rate` * n * exp(-`decay` * s) segments scoring at least s."""

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, best_scores: np.ndarray, lengths: np.ndarray, weights: np.ndarray
    ) -> GumbelDistribution:
        """Fit by maximum likelihood to the best score of each null-model sequence, where 0 means no segment.

        One pseudo-observation with score 1 shrinks the decay towards 1, its theoretical value for log-odds scores.
        """
        segment_count = weights @ (best_scores > 0) + 1
        exposures = (
            np.array(
                [
                    (weights * lengths) @ np.exp(-decay * best_scores)
                    for decay in DECAY_GRID
                ]
            )
            + 1
        )
        best_idx = np.argmax(
            segment_count * np.log(DECAY_GRID / exposures)
            - DECAY_GRID * (weights @ best_scores + 1)
        )
        return cls(
            float(segment_count / exposures[best_idx]), float(DECAY_GRID[best_idx])
        )

    def surprise(self, score: float, length: int) -> float:
        """Return the negative log p-value of a segment score in a sequence of the given length."""
        normalised_score = self.decay * score - math.log(self.rate * length)
        return (
            normalised_score
            if normalised_score > 30
            else -math.log(-math.expm1(-math.exp(-normalised_score)))
        )

    def joint_surprise(self, scores: Sequence[float], length: int) -> float:
        """Return the negative log p-value of the top segments' sum statistic (Karlin and Altschul, 1993)."""
        total = max_surprisal = 0.0
        for count, score in enumerate(sorted(scores, reverse=True), 1):
            surprisal = self.surprise(score, length)
            if count > 1 and surprisal < 1:
                break
            total += surprisal
            log_correction = (
                math.lgamma(count + 1)
                + math.lgamma(count)
                - (count - 1) * math.log(max(total, 1))
            )
            max_surprisal = max(max_surprisal, total + log_correction)
        return max_surprisal
