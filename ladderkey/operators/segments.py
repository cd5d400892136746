"""In-memory splitting of a range of a rank curve, used by ``splitting`` within each task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np


class Point(NamedTuple):
    """A distinct value with its rank and its exclusive (``below``) and inclusive (``through``) cumulative row counts."""

    id: int
    value: float
    below: int
    through: int


class Pivot(NamedTuple):
    """The interior point of a segment that lies farthest from its line."""

    point: Point
    difference: float


class Segment(NamedTuple):
    """A range of consecutive points, including both endpoints."""

    low: Point
    high: Point
    depth: int = 0
    parent_points: int | None = None

    @property
    def points(self) -> int:
        return self.high.id - self.low.id + 1

    def line(self) -> tuple[float, float]:
        """Return the gradient and intercept of the line through both endpoints."""
        gradient = (self.high.value - self.low.value) / (self.high.id - self.low.id)
        return gradient, self.low.value - gradient * self.low.id


class PointBatch(NamedTuple):
    """A columnar batch of points in ascending order. They need not be consecutive."""

    ids: np.ndarray
    values: np.ndarray
    below: np.ndarray
    through: np.ndarray

    def point(self, index: int) -> Point:
        return Point(*[column.item(index) for column in self])

    def pivot(self, segment: Segment) -> Pivot | None:
        """Find the pivot of ``segment`` in this batch, breaking ties by distance to the midpoint, then by lowest id."""
        start, stop = self.ids.searchsorted(
            (segment.low.id + 1, segment.high.id)
        ).tolist()
        if start >= stop:
            return None
        gradient, intercept = segment.line()
        ids = self.ids[start:stop]
        differences = np.abs(gradient * ids + intercept - self.values[start:stop])
        best_index = differences.argmax()
        (tied_indices,) = (differences == differences[best_index]).nonzero()
        if len(tied_indices) > 1:
            best_index = tied_indices[
                np.abs(
                    2 * ids[tied_indices] - segment.low.id - segment.high.id
                ).argmin()
            ]
        return Pivot(self.point(start + best_index), differences.item(best_index))


def build_consecutive_points(
    values: np.ndarray, counts: np.ndarray, first_id: int, rows_before: int
) -> PointBatch:
    """Build a batch of consecutive points starting at ``first_id``."""
    cumulative_counts = rows_before + np.cumsum(counts)
    return PointBatch(
        first_id + np.arange(len(values)),
        values,
        cumulative_counts - counts,
        cumulative_counts,
    )


class Node(NamedTuple):
    """A segment of the split tree. No pivot is computed for leaves within the threshold."""

    segment: Segment
    pivot: Pivot | None
    is_split: bool

    @property
    def overflows(self) -> bool:
        return not math.isfinite(
            self.pivot.difference if self.pivot else self.segment.line()[1]
        )


def split_top_down(
    root: Segment,
    threshold: int,
    tolerance: float,
    find_pivot: Callable[[Segment], Pivot | None],
) -> Iterator[Node]:
    """Yield nodes in pre-order, splitting segments with over ``threshold`` points and a residual above ``tolerance``."""
    stack = [root]
    while stack:
        segment = stack.pop()
        point_count = segment.points
        pivot = find_pivot(segment) if point_count > threshold else None
        is_split = pivot is not None and tolerance < pivot.difference < math.inf
        yield Node(segment, pivot, is_split)
        if is_split:
            stack.append(
                Segment(pivot.point, segment.high, segment.depth + 1, point_count)
            )
            stack.append(
                Segment(segment.low, pivot.point, segment.depth + 1, point_count)
            )
