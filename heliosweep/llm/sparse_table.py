"""Constant-time range minimum queries (Bender and Farach-Colton, 2000), and binary searches built on them."""

import numpy as np


class SparseTable:
    """Level k stores the minimum of every range of 2**k values. All methods are vectorised over arrays of queries."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._levels = np.tile(values, (max(self._size.bit_length(), 1), 1))
        for level in range(1, len(self._levels)):
            half = 1 << level - 1
            prev_level = self._levels[level - 1]
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self._levels[level, :-half]
            )

    def minimum(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the minimum value in ``[start, stop)``. Ranges must be non-empty."""
        level = np.frexp(stop - start)[1] - 1
        return np.minimum(
            self._levels[level, start], self._levels[level, stop - (1 << level)]
        )

    def extend_right(self, start: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the largest ``stop`` such that every value in ``[start, stop)`` is at least ``threshold``."""
        stop = start
        for level in reversed(range(len(self._levels))):
            next_stop = stop + (1 << level)
            can_extend = (next_stop <= self._size) & (
                self._levels[level].take(stop, mode="clip") >= threshold
            )
            stop = np.where(can_extend, next_stop, stop)
        return stop

    def extend_left(self, stop: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return the smallest ``start`` such that every value in ``[start, stop)`` is at least ``threshold``."""
        start = stop
        for level in reversed(range(len(self._levels))):
            next_start = start - (1 << level)
            can_extend = (next_start >= 0) & (
                self._levels[level].take(next_start, mode="clip") >= threshold
            )
            start = np.where(can_extend, next_start, start)
        return start
