"""Maximal scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    start: int
    end: int
    score: float


def maximal_segments(
    positions: Iterable[int], scores: Iterable[float], default_score: float
) -> list[Segment]:
    """Return all maximal scoring segments in order, in linear time (Ruzzo and Tompa, 1999).

    Tokens at the ascending ``positions`` have the positive ``scores``; all others have the negative ``default_score``.
    """
    candidates: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, -1
    for position, score in zip(positions, scores):
        low = total + default_score * (position - prev_position - 1)
        total, prev_position, start = low + score, position, position
        lower_idx = len(candidates) - 1
        while lower_idx >= 0:
            other_start, _, other_low, other_high, other_lower_idx = candidates[
                lower_idx
            ]
            if other_low < low:
                if other_high >= total:
                    break
                start, low = other_start, other_low
                del candidates[lower_idx:]
            lower_idx = other_lower_idx
        candidates.append((start, position + 1, low, total, lower_idx))
    return [Segment(start, end, high - low) for start, end, low, high, _ in candidates]


class ExtremeValueLaw(NamedTuple):
    """Null model in which benign text has ``rate * exp(-decay * s)`` segments per token scoring at least s.

    The maximum segment score therefore follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, n_tokens: int, n_segments: int, total_score: float, threshold: float
    ) -> ExtremeValueLaw:
        """Fit by peaks over ``threshold``. A pseudocount shrinks the decay towards 1, its value for log-odds scores."""
        decay = (n_segments + 1) / (total_score - n_segments * threshold + 1)
        return cls(
            (n_segments + 1) / (n_tokens + 1) * math.exp(min(decay * threshold, 700)),
            decay,
        )

    def p_value(self, score: float, n_tokens: int) -> float:
        """Return the probability that a benign text of ``n_tokens`` has a segment scoring at least ``score``."""
        return -math.expm1(-math.exp(-self._normalised(score, n_tokens)))

    def evidence(self, scores: Sequence[float], n_tokens: int) -> float:
        """Return the negative log p-value of the top segment, or of the top few combined if that is more significant.

        Multiple segments are evaluated with the tail of their sum statistic (Karlin and Altschul, 1993).
        """
        if not scores:
            return 0.0
        total, *others = sorted(
            (self._normalised(score, n_tokens) for score in scores), reverse=True
        )
        best = total if total > 30 else -math.log(-math.expm1(-math.exp(-total)))
        for count, normalised_score in enumerate(others, start=2):
            total += normalised_score
            if normalised_score <= 0 or total <= count:
                break
            best = max(
                best,
                total
                - (count - 1) * math.log(total)
                + math.lgamma(count + 1)
                + math.lgamma(count),
            )
        return best

    def _normalised(self, score: float, n_tokens: int) -> float:
        return self.decay * score - math.log(self.rate * n_tokens)
