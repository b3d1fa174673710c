"""A compressed full-text index over whole numbers: the Burrows-Wheeler transform in a wavelet tree."""

from __future__ import annotations

import numpy as np

from pitforge.llm.suffix_array import suffix_array


class Index:
    """Counts how often patterns stand in a text, many patterns at a time."""

    def __init__(self, t: np.ndarray, order: np.ndarray | None = None):
        """The last symbol must be 0 and stand nowhere else. ``order`` is the suffix array, if it is known."""
        row = t[(suffix_array(t) if order is None else order) - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(t))])
        self.levels = []
        for bit in range(int(t.max()).bit_length() - 1, -1, -1):
            ones = row >> bit & 1 == 1
            rank = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, rank, len(row) - int(rank[-1])))
            row = np.concatenate([row[~ones], row[ones]])
        symbols = np.arange(len(self.smaller) - 1)
        self.base = self._down(symbols, np.zeros(len(symbols), np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follows places of the transform to the tree's last level, on the path of each symbol."""
        for bit, rank, zeros in self.levels:
            ones = rank[at]
            at = np.where(symbols >> bit & 1 == 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the range of suffixes after each pattern got a symbol in front."""
        shift = self.smaller[symbols] - self.base[symbols]
        return self._down(symbols, low) + shift, self._down(symbols, high) + shift

    def repeated(self, t: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
        """Which of the stretches t[end - width:end] stand in the indexed text twice or more.

        Backward search runs as long as a stretch's matching part is not unique; most unique ones end after few steps.
        """
        last = t[ends - 1]
        low, high = self.smaller[last], self.smaller[last + 1]
        for n in range(2, width + 1):
            open_ = high - low > 1
            ends, low, high = ends[open_], low[open_], high[open_]
            low, high = self.extend(t[ends - n], low, high)
        return ends[high - low > 1]
