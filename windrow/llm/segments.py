"""Maximal-scoring segments of a sequence and their statistical significance."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    first: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier segment with a lower total_before, or -1 if there is none.
    lower: int


def find_maximal_segments(
    positive_elements: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, the highest-scoring on either side of
    it. ``positive_elements`` lists the elements that score above zero: the position of each, and
    the running total of all scores before and after it.
    """
    segments: list[Segment] = []
    for position, total_before, total_after in positive_elements:
        start, lower_index = position, len(segments) - 1
        while True:
            while (
                lower_index >= 0 and segments[lower_index].total_before >= total_before
            ):
                lower_index = segments[lower_index].lower
            if lower_index < 0 or segments[lower_index].total_after >= total_after:
                break
            previous = segments[lower_index]
            del segments[lower_index:]
            start = previous.first
            total_before = previous.total_before
            lower_index = previous.lower
        segments.append(
            Segment(start, position + 1, total_before, total_after, lower_index)
        )
    return segments


@dataclass(frozen=True)
class ExtremeValueLaw:
    """The Gumbel null distribution of the maximum segment score (Karlin and Altschul, 1990).

    Among n elements, ``n * rate * exp(-decay * s)`` segments are expected to score s or more.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, num_elements: int) -> "ExtremeValueLaw":
        """Fit an exponential tail to all segment scores from background (no-signal) sequences.

        One pseudo-observation acts as a prior for decay 1, the theoretical value for exact
        log-odds.
        """
        count = len(scores) + 1
        return cls(
            count / (num_elements + 1), count / (float(np.sort(scores).sum()) + 1)
        )

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each segment score, given its sequence length."""
        log_expected = np.log(self.rate * lengths) - self.decay * scores
        # Below this bound the p-value effectively equals the expected count, which may underflow.
        clamped = np.maximum(log_expected, -30)
        return clamped - log_expected - np.log(-np.expm1(-np.exp(clamped)))
