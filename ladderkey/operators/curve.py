"""Rank curves: the sorted distinct values of one or more columns, stored as blocks of arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from ladderkey.errors import UnusableInput
from ladderkey.operators.joins import left_join_lookup
from ladderkey.operators.ranking import count_by
from ladderkey.operators.segments import PointBatch, build_consecutive_points
from ladderkey.workspace import checkpoint_measured

BLOCK_POINTS = 1 << 20
# Outlines are downsampled by a factor of OUTLINE_STRIDE and capped at OUTLINE_BUDGET points in total (64 MB).
OUTLINE_STRIDE = 64
OUTLINE_BUDGET = 1 << 21
_OUTLINE_SWEEPS = 24

_PACKED = (
    "column_id long, origin long, at_edge boolean, values array<double>, counts array<long>, "
    "outline array<struct<id: long, value: double, below: long, through: long>>"
)
_OFFSETS = pa.schema(
    {
        **dict.fromkeys(["block", "first_id", "rows_before"], pa.int64()),
        "value_before": pa.float64(),
    }
)


class CurveOutline(NamedTuple):
    """The downsampled vertices of one column's curve, including both endpoints, and the first point ID of each block."""

    corners: PointBatch
    blocks: list[int]
    first_ids: list[int]


@dataclass(frozen=True)
class Curve:
    """Sorted distinct values with their row counts, ranked within each ``column_id``.

    ``blocks`` has one row per run of up to about ``BLOCK_POINTS`` points: ``block``, ``column_id``,
    ``first_id``, ``rows_before``, ``value_before``, ``values``, ``counts`` and ``at_edge``. A block that is
    neither first nor last in its packed chunk holds an entire column. Only columns with boundary blocks have
    ``outlines``, so the number of outlines scales with the task count rather than the column count.
    """

    blocks: DataFrame
    outlines: dict[int, CurveOutline]
    point_count: int

    def points(self) -> DataFrame:
        """Explode the blocks into one row per point, with ``column_id``, ``id`` and ``value``."""
        exploded_df = self.blocks.selectExpr(
            "column_id", "first_id", "posexplode(values) AS (position, value)"
        )
        return exploded_df.selectExpr("column_id", "first_id + position AS id", "value")

    def neighbours(self) -> DataFrame:
        """Return each point's ``value`` and the ``previous`` value in its column, which is null for the first point."""
        lagged_df = self.blocks.selectExpr(
            "values AS value", "array(value_before) || values AS previous"
        )
        return lagged_df.selectExpr("inline(arrays_zip(value, previous))").filter(
            "value IS NOT NULL"
        )

    def fingerprint(self) -> str:
        """Return a hash of the points and their row counts that is independent of the block layout."""
        points = self.blocks.selectExpr(
            "column_id", "inline(arrays_zip(values, counts))"
        )
        return points.selectExpr("hex(bit_xor(xxhash64(*)))").first()[0]


def build_curves(counts: DataFrame) -> Curve:
    """Build rank curves from ``column_id``, ``value`` and ``cnt`` rows that are unique on ``(column_id, value)``.

    Point IDs start at 0 for each ``column_id``, or at its ``origin`` if the input has that column.
    """
    sorted_df = counts.repartitionByRange("column_id", "value").sortWithinPartitions(
        "column_id", "value"
    )
    packed_df = sorted_df.mapInArrow(_pack_points, _PACKED).withColumn(
        "block", monotonically_increasing_id()
    )
    packed_df, metrics = checkpoint_measured(
        packed_df, points="coalesce(sum(size(values)), 0)", edges="count_if(at_edge)"
    )
    max_outline_points = max(2, OUTLINE_BUDGET // max(1, metrics["edges"]))
    boundary_blocks = packed_df.filter("at_edge").selectExpr(
        "block",
        "column_id",
        "origin",
        f"slice(outline, 1, {max_outline_points}) AS outline",
    )
    outlines, offsets = _chain_blocks(boundary_blocks.toArrow().sort_by("block"))
    blocks = left_join_lookup(packed_df, offsets, "block").selectExpr(
        "block",
        "column_id",
        "coalesce(first_id, origin) AS first_id",
        "coalesce(rows_before, 0L) AS rows_before",
        "value_before",
        "values",
        "counts",
        "at_edge",
    )
    return Curve(blocks, outlines, metrics["points"])


def build_curve_from_counts(counts: DataFrame) -> Curve:
    """Build one column's curve from each distinct finite ``value`` and its ``cnt``. Requires at least two points."""
    curve = build_curves(counts.selectExpr("0L AS column_id", "value", "cnt"))
    if curve.point_count < 2:
        raise UnusableInput(
            f"a key needs at least two distinct finite numbers; found {curve.point_count}"
        )
    return curve


def build_curve(numbers: DataFrame) -> Curve:
    """Build the rank curve of a single ``value`` column of finite numbers."""
    return build_curve_from_counts(count_by(numbers, "value"))


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of up to ``rows`` rows, bounding task memory regardless of partition size."""
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while buffer.num_rows >= rows:
            yield buffer.slice(0, rows)
            buffer = buffer.slice(rows)
    if buffer is not None and buffer.num_rows:
        yield buffer


def _pack_points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted points into one row per chunk and ``column_id``."""
    for chunk in rebatch(batches, BLOCK_POINTS):
        column_ids, values, counts = (
            chunk[name].to_numpy() for name in ("column_id", "value", "cnt")
        )
        offsets = np.r_[
            0, np.flatnonzero(column_ids[1:] != column_ids[:-1]) + 1, len(column_ids)
        ].astype(np.int32)
        starts, stops = offsets[:-1], offsets[1:]
        at_edge = (starts == 0) | (stops == len(column_ids))
        outlines = [
            _outline(values[start:stop], counts[start:stop])
            for start, stop in zip(starts[at_edge], stops[at_edge])
        ]
        outline_sizes = np.zeros(len(offsets), np.int32)
        outline_sizes[1:][at_edge] = [len(outline) for outline in outlines]
        has_origin = "origin" in chunk.column_names
        yield pa.record_batch(
            {
                "column_id": column_ids[starts],
                "origin": (
                    chunk["origin"].to_numpy()[starts]
                    if has_origin
                    else np.zeros(len(starts), np.int64)
                ),
                "at_edge": at_edge,
                "values": pa.ListArray.from_arrays(offsets, values),
                "counts": pa.ListArray.from_arrays(offsets, counts),
                "outline": pa.ListArray.from_arrays(
                    outline_sizes.cumsum(dtype=np.int32), pa.concat_arrays(outlines)
                ),
            }
        )


def _outline(values: np.ndarray, counts: np.ndarray) -> pa.StructArray:
    """Select the points of a block most likely to become pivots, with its two endpoints first.

    The point farthest from a line is a vertex of the convex hull. Each pass prunes the points that lie
    inside the chord between their neighbours, so points that survive more passes are better candidates.
    """
    scores = np.zeros(len(values), np.int8)
    for sign in (1, -1):
        candidates = np.arange(len(values))
        for _ in range(_OUTLINE_SWEEPS if len(values) >= OUTLINE_STRIDE else 0):
            slopes = sign * np.diff(values[candidates] / 2) / np.diff(candidates)
            candidates = candidates[
                np.concatenate(([True], slopes[1:] > slopes[:-1], [True]))
            ]
            scores[candidates] += 1
    scores[[0, -1]] = 2 * _OUTLINE_SWEEPS + 1
    top_indices = np.argsort(-scores, kind="stable")[
        : 2 + len(values) // OUTLINE_STRIDE
    ]
    columns = [
        column[top_indices] for column in build_consecutive_points(values, counts, 0, 0)
    ]
    return pa.StructArray.from_arrays(columns, ["id", "value", "below", "through"])


def _chain_blocks(edges: pa.Table) -> tuple[dict[int, CurveOutline], pa.Table]:
    """Concatenate each column's block outlines, returning the merged outlines and the offsets of each block."""
    outlines, offsets = {}, []
    rows = zip(
        *(edges[name].to_pylist() for name in ("column_id", "origin", "block")),
        edges["outline"],
    )
    for (column_id, first_id), blocks in groupby(rows, key=lambda row: row[:2]):
        rows_before = 0
        value_before = None
        parts = []
        first_ids = {}
        for *_, block, outline in blocks:
            ids, values, below, through = (
                field.to_numpy() for field in outline.values.sort(by="id").flatten()
            )
            parts.append(
                PointBatch(
                    ids + first_id, values, below + rows_before, through + rows_before
                )
            )
            offsets.append(
                dict(zip(_OFFSETS.names, (block, first_id, rows_before, value_before)))
            )
            first_ids[block] = first_id
            last_point = parts[-1].point(-1)
            first_id = last_point.id + 1
            rows_before = last_point.through
            value_before = last_point.value
        outlines[column_id] = CurveOutline(
            PointBatch(*map(np.concatenate, zip(*parts))),
            list(first_ids),
            list(first_ids.values()),
        )
    return outlines, pa.Table.from_pylist(offsets, _OFFSETS)
