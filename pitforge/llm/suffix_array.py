"""Suffix arrays by induced sorting, in whole-array steps."""

from __future__ import annotations

import numpy as np

from pitforge.llm import text


def _induce(order: np.ndarray, free: np.ndarray, t: np.ndarray, wanted: np.ndarray) -> None:
    """Scans ``order`` and puts the suffix before each one found, if wanted, at the next free place of its symbol.

    A stretch is handled at once as far as nothing that it places lands inside it.
    """
    at, step, n = 0, 64, len(order)
    while at < n:
        end = min(at + step, n)
        before = order[at:end] - 1
        source = np.flatnonzero(before >= 0)
        source = source[wanted[before[source]]]
        step *= 2
        if len(source):
            before = before[source]
            symbols = t[before]
            by = np.argsort(symbols, kind="stable")
            symbols = symbols[by]
            new = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
            place = free[symbols] + np.arange(len(by)) - np.repeat(new, np.diff(np.append(new, len(by))))
            lowest = int(place.min())
            if lowest < end:
                early = source[by] < lowest - at
                by, symbols, place = by[early], symbols[early], place[early]
                step, end = max(64, 2 * (lowest - at)), lowest
            order[place] = before[by]
            free[symbols] = place + 1
        at = end


def suffix_array(t: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order. The last symbol must be 0 and stand nowhere else."""
    n = len(t)
    sizes = np.bincount(t)
    if n < 3 or sizes.max() == 1:
        return np.argsort(t, kind="stable")
    ends = np.cumsum(sizes)
    change = np.flatnonzero(t[:-1] != t[1:])
    smaller = np.ones(n, bool)  # a suffix is smaller than the next one
    smaller[:-1] = np.repeat(t[change] < t[change + 1], np.diff(change, prepend=-1))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    def sort(given: np.ndarray) -> np.ndarray:
        """All suffixes, from leftmost smaller ones in the order given."""
        order = np.full(n, -1, np.int64)
        symbols = t[given]
        by = np.argsort(symbols, kind="stable")
        symbols = symbols[by]
        count = np.bincount(symbols, minlength=len(sizes))
        order[ends[symbols] - np.cumsum(count)[symbols] + np.arange(len(by))] = given[by]
        _induce(order, ends - sizes, t, ~smaller)
        order[(order >= 0) & smaller[order]] = -1
        _induce(order[::-1], n - ends, t, smaller)
        order[0] = n - 1
        return order

    order = sort(leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    ranked = order[is_leftmost[order]]
    stop = np.zeros(n, np.int64)
    stop[leftmost] = np.append(leftmost[1:] + 1, n)
    hashes = text.span_hashes(text.prefix_hashes(t), ranked, stop[ranked])
    size = stop[ranked] - ranked
    names = np.zeros(n, np.int64)
    names[ranked] = np.cumsum(np.concatenate([[0], (hashes[1:] != hashes[:-1]) | (size[1:] != size[:-1])]))
    return sort(leftmost[suffix_array(names[leftmost])])
