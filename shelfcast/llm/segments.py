"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A range from `start` up to `end`, with the cumulative score before and after it."""

    start: int
    end: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def maximal_segments(positive_runs: Iterable[Segment]) -> list[Segment]:
    """Merge a sequence's ordered positive-scoring runs into its maximal-scoring segments.

    These are the highest-scoring segment and, recursively, the highest-scoring ones on either side
    of it. Each segment keeps a back-pointer to the nearest earlier one with a lower starting
    cumulative score, so the scan runs in linear time (Ruzzo and Tompa, 1999).
    """
    segments: list[Segment] = []
    back_pointers: list[int] = []
    for segment in positive_runs:
        prev = len(segments) - 1
        while True:
            while prev >= 0 and segments[prev].before >= segment.before:
                prev = back_pointers[prev]
            if prev < 0 or segments[prev].after >= segment.after:
                break
            segment = segment._replace(
                start=segments[prev].start, before=segments[prev].before
            )
            merge_start, prev = prev, back_pointers[prev]
            del segments[merge_start:], back_pointers[merge_start:]
        segments.append(segment)
        back_pointers.append(prev)
    return segments


class ExtremeValueLaw(NamedTuple):
    """Null model: n positions average `rate * n * exp(-decay * s)` segments scoring at least s.

    The maximum score therefore follows a Gumbel distribution (Karlin and Altschul, 1990).
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_positions: int) -> "ExtremeValueLaw":
        """Estimate the parameters from all segment scores of background (null) sequences.

        Adds a pseudo-observation with score 1, since log-odds scores have a theoretical decay of 1.
        """
        n_segments = len(scores) + 1
        return cls(
            n_segments / (n_positions + 1), n_segments / (float(scores.sum()) + 1)
        )

    def surprise(self, scores: np.ndarray, n_positions: np.ndarray) -> np.ndarray:
        """Return -log of the E-value, the expected number of segments scoring at least as high."""
        return self.decay * scores - np.log(self.rate * n_positions)
