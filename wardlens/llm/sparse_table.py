"""Vectorized constant-time range minimum queries (Bender and Farach-Colton, 2000)."""

from __future__ import annotations

import numpy as np


class SparseTable:
    """A sparse table in which level ``k`` stores the minimum of the ``2 ** k`` values starting at each position."""

    def __init__(self, values: np.ndarray) -> None:
        # Out-of-bounds ranges hold the minimum int64 as a sentinel, so searches never extend into them.
        self._levels = np.full(
            (max(len(values).bit_length(), 1), len(values) + 1), np.iinfo(np.int64).min
        )
        self._levels[0, :-1] = values
        for level in range(1, len(self._levels)):
            prev_level = self._levels[level - 1]
            half_width = 1 << level - 1
            np.minimum(
                prev_level[:-half_width],
                prev_level[half_width:],
                out=self._levels[level, :-half_width],
            )

    def minimum(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the minimum of each ``values[start:stop]``. Ranges must be non-empty."""
        levels = np.frexp(stops - starts)[1].astype(np.int64) - 1
        return np.minimum(
            self._levels[levels, starts], self._levels[levels, stops - (1 << levels)]
        )

    def extend_right(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each start, binary search for the largest stop such that all ``values[start:stop] >= threshold``."""
        for level in reversed(range(len(self._levels))):
            starts = np.where(
                self._levels[level, starts] >= thresholds, starts + (1 << level), starts
            )
        return starts

    def extend_left(self, stops: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """For each stop, binary search for the smallest start such that all ``values[start:stop] >= threshold``."""
        for level in reversed(range(len(self._levels))):
            candidate_starts = np.maximum(stops - (1 << level), -1)
            stops = np.where(
                self._levels[level, candidate_starts] >= thresholds,
                candidate_starts,
                stops,
            )
        return stops
