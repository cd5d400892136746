"""Bin packing on a length histogram: pair up the large items, then pack the rest with best-fit decreasing.

Items of equal length are interchangeable, as are bins with identical contents. Each decision therefore applies to
a whole run of bins, with the same result as placing items one at a time. Each length splits at most two runs, and
each placement either at least halves a bin's remaining capacity or exhausts that length. The plan therefore has
``O(capacity * log(capacity))`` entries, regardless of the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``count`` equal-length items to bins from ``first_bin`` onward, ``per_bin`` each, at ``offset``."""

    length: int
    count: int
    per_bin: int
    first_bin: int
    offset: int


class _BinRun(NamedTuple):
    """Consecutive bins with the same content."""

    gap: int
    first_bin: int
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from the item counts for each length from 1 to ``capacity``. Bin indices are zero-based."""
    packer = _BinPacker(capacity)
    packer.match(
        {length: count for length, count in counts.items() if 3 * length > capacity}
    )
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        packer.best_fit(length, counts[length])
    return packer.placements


class _BinPacker:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self._capacity, self._opened = capacity, 0
        self._by_gap: list[_BinRun] = []

    def match(self, remaining: dict[int, int]) -> None:
        """Greedily pair the longest item with the longest one that still fits. At most two of these items fit per bin."""
        lengths = sorted(remaining)
        while lengths:
            longest = lengths[-1]
            num_fitting = bisect_right(
                lengths,
                self._capacity - longest,
                hi=len(lengths) - (remaining[longest] == 1),
            )
            bin_items = (
                [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            run = self._open(
                min(
                    remaining[length] // bin_items.count(length) for length in bin_items
                )
            )
            for length in bin_items:
                run = self._fill(run, length, 1)
                remaining[length] -= run.bins
                if not remaining[length]:
                    del lengths[bisect_left(lengths, length)]
            insort(self._by_gap, run)

    def best_fit(self, length: int, count: int) -> None:
        """Place each item in the fullest bin that has room. That bin remains the best fit until no more items fit."""
        while count:
            best_idx = bisect_left(self._by_gap, (length,))
            needs_new_bin = best_idx == len(self._by_gap)
            per_bin = min(
                (self._capacity if needs_new_bin else self._by_gap[best_idx].gap)
                // length,
                count,
            )
            run = (
                self._open(count // per_bin)
                if needs_new_bin
                else self._take(best_idx, count // per_bin)
            )
            insort(self._by_gap, self._fill(run, length, per_bin))
            count -= per_bin * run.bins

    def _open(self, num_bins: int) -> _BinRun:
        self._opened += num_bins
        return _BinRun(self._capacity, self._opened - num_bins, num_bins)

    def _take(self, index: int, max_bins: int) -> _BinRun:
        run = self._by_gap.pop(index)
        if run.bins > max_bins:
            insort(
                self._by_gap,
                _BinRun(run.gap, run.first_bin + max_bins, run.bins - max_bins),
            )
        return run._replace(bins=min(run.bins, max_bins))

    def _fill(self, run: _BinRun, length: int, per_bin: int) -> _BinRun:
        self.placements.append(
            Placement(
                length,
                per_bin * run.bins,
                per_bin,
                run.first_bin,
                self._capacity - run.gap,
            )
        )
        return run._replace(gap=run.gap - per_bin * length)
