"""Top-down splitting of rank curves into near-linear buckets.

A segment is split at the interior point that lies farthest from the line through its endpoints, and both
children include that point. The tree is unbalanced and dozens of levels deep, so one Spark job per level
would read the curve dozens of times. Two optimizations avoid that without changing the result:

* The upper tree is estimated from the curve's outline, and one pass over the blocks then finds the exact
  pivot of every estimated segment. Only subtrees under an incorrect pivot are re-estimated, and only their
  blocks are read again. Each pass resolves at least one level, and usually all of them.
* A segment small enough for one task (a "piece") is shuffled to that task once and fully split there.

Only the upper tree, a few segments per piece, is ever held on the driver.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from ladderkey.errors import UnusableInput
from ladderkey.functions.formulas import end_point_line
from ladderkey.operators.curve import Curve, CurveOutline
from ladderkey.operators.joins import left_join_lookup, broadcast_if_small
from ladderkey.operators.scans import ROW_COUNT, scan
from ladderkey.operators.segments import (
    Node,
    Pivot,
    Point,
    Segment,
    build_consecutive_points,
    split_top_down,
)
from ladderkey.workspace import SizedFrame, materialize_with_metrics

# Pieces are sized to keep every core busy, within these limits (1 MB to 32 MB of points).
PIECES_PER_CORE = 4
MIN_PIECE_POINTS = 1 << 16
MAX_PIECE_POINTS = 1 << 21
# With a journal, piece size must not depend on a run's core count. Pieces are split and saved in several batches.
JOURNALED_PIECES = 16
JOURNALED_GROUPS = 4
_NODES_PER_BATCH = 10_000

_LONG, _DOUBLE = pa.int64(), pa.float64()
_NODE = pa.schema(
    {
        "column_id": _LONG,
        "min_id": _LONG,
        "max_id": _LONG,
        "min_value": _DOUBLE,
        "max_value": _DOUBLE,
        "n": _LONG,
        "depth": pa.int32(),
        "parent_points": _LONG,
        "difference": _DOUBLE,
        "overflows": pa.bool_(),
        "split_id": _LONG,
        "split_value": _DOUBLE,
        "split_rows": _LONG,
    }
)
_PIVOT = pa.schema(
    {
        "column_id": _LONG,
        "min_id": _LONG,
        "max_id": _LONG,
        "id": _LONG,
        "value": _DOUBLE,
        "below": _LONG,
        "through": _LONG,
        "difference": _DOUBLE,
    }
)
NODE_SCHEMA = from_arrow_schema(_NODE)
PIVOT_SCHEMA = from_arrow_schema(_PIVOT)
_BOUNDS = pa.struct(
    {"min_id": _LONG, "max_id": _LONG, "min_value": _DOUBLE, "max_value": _DOUBLE}
)
_SEGMENTS_OVER = pa.schema({"block": _LONG, "segments": pa.list_(_BOUNDS)})
_PART = pa.schema(
    dict.fromkeys(
        ["block", "min_id", "max_id", "rows_below", "depth", "parent_points"], _LONG
    )
)

# Keyed by the segment's (column_id, min_id, max_id).
Pivots = dict[tuple[int, int, int], Pivot]


class SplitJournal(Protocol):
    """Persists confirmed pivots and the nodes of completed pieces, so that an interrupted run can resume."""

    def load(self) -> pa.Table | None: ...

    def save(self, pivots: pa.Table) -> None: ...

    def load_pieces(self) -> DataFrame: ...

    def save_pieces(self, nodes: DataFrame) -> None: ...


@dataclass(frozen=True)
class SplitTree:
    """All segments produced by splitting ``curve``.

    ``nodes`` has ``column_id``, the id and value bounds, ``n`` (row count within the inclusive bounds),
    ``depth`` and ``parent_points``. ``split_id``, ``split_value`` and ``split_rows`` describe the pivot
    and are null for leaves. ``difference`` is the largest absolute interior residual, if it was computed.
    ``overflows`` flags leaves whose double-precision arithmetic overflowed.
    """

    curve: Curve
    nodes: DataFrame
    bucket_count: int

    def segments(self) -> DataFrame:
        """Return the nodes with their ``width``, ``gradient`` and ``intercept``."""
        return self.nodes.withColumns(end_point_line())

    def leaves(self) -> SizedFrame:
        """Return the segments that were not split."""
        return SizedFrame(self.segments().where("split_id IS NULL"), self.bucket_count)

    def buckets(self) -> SizedFrame:
        """Return the leaves with a ``bucket_id`` that starts at 1 in each column."""
        leaves_df, leaf_count = self.leaves()
        numbered_df = scan(
            leaves_df,
            ["min_id"],
            {"earlier": ROW_COUNT},
            by=["column_id"],
            group_rows=leaf_count,
        )
        return SizedFrame(
            numbered_df.withColumn("bucket_id", expr("earlier + 1")).drop("earlier"),
            leaf_count,
        )

    def members(self, segments: SizedFrame, layers: int = 1) -> DataFrame:
        """Join ``segments``, which cover the curve ``layers`` times, to the ``id`` and ``value`` of their points."""
        bin_size = max(1, self.curve.point_count // max(1, self.bucket_count))
        bins = expr(f"explode(sequence(min_id div {bin_size}, max_id div {bin_size}))")
        binned_df = segments.frame.withColumn("_cell", bins)
        estimated_rows = segments.rows + layers * (self.curve.point_count // bin_size)
        points_df = self.curve.points().withColumn("_cell", expr(f"id div {bin_size}"))
        joined_df = points_df.join(
            broadcast_if_small(SizedFrame(binned_df, estimated_rows)),
            ["column_id", "_cell"],
        )
        return joined_df.where("min_id <= id AND id <= max_id").drop("_cell")


def check_threshold(threshold: int) -> None:
    """Reject thresholds below 2, since a bucket always contains both of its endpoints."""
    if threshold < 2:
        raise UnusableInput(f"the threshold must be at least 2; got {threshold}")


def split(
    curve: Curve,
    threshold: int,
    tolerance: float = -math.inf,
    journal: SplitJournal | None = None,
) -> SplitTree:
    """Split until every bucket has at most ``threshold`` points or lies within ``tolerance`` of its line."""
    check_threshold(threshold)
    blocks = curve.blocks.withColumn("threshold", expr(f"{threshold}L"))
    tree, has_overflow = _build_tree(
        curve, blocks, dict.fromkeys(curve.outlines, threshold), tolerance, journal
    )
    if has_overflow:
        raise UnusableInput(
            "the numbers are too far apart: fitting a line to them overflows"
        )
    return tree


def split_columns(curve: Curve, thresholds: SizedFrame) -> SplitTree:
    """Split each column in ``thresholds`` (``column_id``, ``threshold`` of at least 2) using its own threshold.

    Single-point columns produce no rows. A column that overflows is flagged instead of failing the others.
    """
    typed_thresholds = SizedFrame(
        thresholds.frame.selectExpr("column_id", "bigint(threshold) AS threshold"),
        thresholds.rows,
    )
    outlined_columns = pa.table(
        {
            "column_id": pa.array(curve.outlines, _LONG),
            "outlined": pa.array(curve.outlines, _LONG),
        }
    )
    outlined_thresholds_df = (
        left_join_lookup(typed_thresholds.frame, outlined_columns, "column_id")
        .where("outlined IS NOT NULL")
        .select("column_id", "threshold")
    )
    blocks = curve.blocks.join(broadcast_if_small(typed_thresholds), "column_id")
    return _build_tree(
        curve, blocks, dict(outlined_thresholds_df.collect()), -math.inf, None
    )[0]


def _build_tree(
    curve: Curve,
    blocks: DataFrame,
    thresholds: dict[int, int],
    tolerance: float,
    journal: SplitJournal | None,
) -> tuple[SplitTree, bool]:
    """Return the full tree and an overflow flag. ``thresholds`` mirrors ``blocks.threshold`` for outlined columns."""
    spark = blocks.sparkSession
    if journal:
        piece_points = min(curve.point_count // JOURNALED_PIECES, MAX_PIECE_POINTS)
    else:
        target_points = curve.point_count // (
            PIECES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        piece_points = min(max(target_points, MIN_PIECE_POINTS), MAX_PIECE_POINTS)
    resolved_nodes, pieces = [], []
    for column_id, node in _build_upper_tree(
        curve, thresholds, tolerance, piece_points, journal
    ):
        is_piece = node.pivot is None and node.segment.points > thresholds[column_id]
        (pieces if is_piece else resolved_nodes).append((column_id, node))

    def split_piece_udf(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _finish_piece(pa.Table.from_batches(parts), tolerance)

    def build_subtrees(piece_batch: Sequence[tuple[int, Node]]) -> DataFrame:
        parts_df = _cut_pieces(blocks, curve.outlines, piece_batch)
        return parts_df.groupBy("column_id", "min_id").applyInArrow(
            split_piece_udf, NODE_SCHEMA
        )

    if journal:
        for piece_batch in _batch_unsaved_pieces(pieces, journal, piece_points):
            journal.save_pieces(build_subtrees(piece_batch))
    nodes_df = journal.load_pieces() if journal else build_subtrees(pieces)
    if resolved_nodes:
        nodes_df = nodes_df.unionByName(
            spark.createDataFrame(_node_table(resolved_nodes)).coalesce(1)
        )
    nodes_df, metrics = materialize_with_metrics(
        nodes_df, leaves="count_if(split_id IS NULL)", overflowed="count_if(overflows)"
    )
    return SplitTree(curve, nodes_df, metrics["leaves"]), metrics["overflowed"] > 0


def _batch_unsaved_pieces(
    pieces: list[tuple[int, Node]], journal: SplitJournal, piece_points: int
) -> Iterable[Sequence[tuple[int, Node]]]:
    roots_df = (
        journal.load_pieces()
        .where(f"parent_points > {piece_points}")
        .select("column_id", "min_id")
    )
    saved_keys = set(map(tuple, roots_df.collect()))
    unsaved_pieces = [
        (column_id, node)
        for column_id, node in pieces
        if (column_id, node.segment.low.id) not in saved_keys
    ]
    return batched(sorted(unsaved_pieces), len(pieces) // JOURNALED_GROUPS + 1)


def _build_upper_tree(
    curve: Curve,
    thresholds: dict[int, int],
    tolerance: float,
    piece_points: int,
    journal: SplitJournal | None,
) -> list[tuple[int, Node]]:
    """Build the exact tree of every outlined column, down to its leaves or pieces."""
    confirmed = _read_pivots(journal.load() if journal else None)

    def traverse(
        subtree_roots: list[tuple[int, Segment]], use_estimates: bool
    ) -> Iterator[tuple[int, Node, bool]]:
        """Follow confirmed pivots, then the outline if ``use_estimates``; flag nodes that still need an exact pivot."""
        for column_id, subtree_root in subtree_roots:
            max_points = max(thresholds[column_id], piece_points)
            find_pivot = partial(
                _get_or_estimate_pivot,
                confirmed,
                column_id,
                curve.outlines[column_id] if use_estimates else None,
            )
            for node in split_top_down(subtree_root, max_points, tolerance, find_pivot):
                needs_pivot = (
                    node.segment.points > max_points
                    and not _get_or_estimate_pivot(
                        confirmed, column_id, None, node.segment
                    )
                )
                yield column_id, node, needs_pivot

    corners = {column_id: curve.outlines[column_id].corners for column_id in thresholds}
    roots = [
        (column_id, Segment(points.point(0), points.point(-1)))
        for column_id, points in corners.items()
    ]
    resolved_nodes = []
    frontier = [(column_id, root) for column_id, root in roots if root.points > 1]
    while True:
        visited_nodes = list(traverse(frontier, use_estimates=False))
        resolved_nodes += [
            (column_id, node)
            for column_id, node, needs_pivot in visited_nodes
            if not needs_pivot
        ]
        frontier = [
            (column_id, node.segment)
            for column_id, node, needs_pivot in visited_nodes
            if needs_pivot
        ]
        if not frontier:
            return resolved_nodes
        estimated_nodes = traverse(frontier, use_estimates=True)
        exact_pivots = _true_pivots(
            curve,
            [
                (column_id, node.segment)
                for column_id, node, needs_pivot in estimated_nodes
                if needs_pivot
            ],
        )
        if journal:
            journal.save(exact_pivots)
        confirmed.update(_read_pivots(exact_pivots))


def _get_or_estimate_pivot(
    confirmed: Pivots, column_id: int, outline: CurveOutline | None, segment: Segment
) -> Pivot | None:
    """Return the segment's confirmed pivot, falling back to an estimate from ``outline`` if given."""
    pivot = confirmed.get((column_id, segment.low.id, segment.high.id))
    return outline.corners.pivot(segment) if outline and not pivot else pivot


def _overlapping_blocks(outline: CurveOutline, segment: Segment) -> list[int]:
    first, last = (
        bisect_right(outline.first_ids, endpoint.id) - 1
        for endpoint in (segment.low, segment.high)
    )
    return outline.blocks[first : last + 1]


def _blocks_with_segments(
    curve: Curve, segments: list[tuple[int, Segment]]
) -> DataFrame:
    """Return the blocks that overlap any of ``segments``, each with the bounds of the segments it overlaps."""
    segments_by_block: dict[int, list[tuple]] = {}
    for column_id, segment in segments:
        bounds = segment.low.id, segment.high.id, segment.low.value, segment.high.value
        for block in _overlapping_blocks(curve.outlines[column_id], segment):
            segments_by_block.setdefault(block, []).append(bounds)
    lookup_df = curve.blocks.sparkSession.createDataFrame(
        _to_arrow_table(list(segments_by_block.items()), _SEGMENTS_OVER)
    )
    blocks = curve.blocks.join(
        broadcast_if_small(
            SizedFrame(lookup_df, sum(map(len, segments_by_block.values())))
        ),
        "block",
    )
    return blocks.select(
        "segments", "column_id", "first_id", "rows_before", "values", "counts"
    )


def _find_pivot_candidates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segments, column_id, first_id, rows_before, values, counts in zip(
            *batch.columns
        ):
            arrays = (values.values.to_numpy(), counts.values.to_numpy())
            points = build_consecutive_points(
                *arrays, first_id.as_py(), rows_before.as_py()
            )
            rows = [
                (column_id.as_py(), min_id, max_id, *pivot.point, pivot.difference)
                for min_id, max_id, min_value, max_value in map(
                    dict.values, segments.as_py()
                )
                if (
                    pivot := points.pivot(
                        Segment(
                            Point(min_id, min_value, 0, 0),
                            Point(max_id, max_value, 0, 0),
                        )
                    )
                )
            ]
            yield from _to_arrow_table(rows, _PIVOT).to_batches()


def _true_pivots(curve: Curve, segments: list[tuple[int, Segment]]) -> pa.Table:
    """Find each segment's exact pivot in one pass, by taking the best candidate from its overlapping blocks."""
    ranking_sql = "(difference, -abs(2 * id - min_id - max_id), -id)"
    farthest_sql = (
        f"max_by(struct(id, value, below, through, difference), {ranking_sql})"
    )
    candidates_df = _blocks_with_segments(curve, segments).mapInArrow(
        _find_pivot_candidates, PIVOT_SCHEMA
    )
    pivots_df = candidates_df.groupBy("column_id", "min_id", "max_id").agg(
        expr(f"{farthest_sql} AS winner")
    )
    return pivots_df.select("column_id", "min_id", "max_id", "winner.*").toArrow()


def _read_pivots(table: pa.Table | None) -> Pivots:
    rows = zip(*(table[name].to_pylist() for name in _PIVOT.names)) if table else ()
    return {row[:3]: Pivot(Point(*row[3:7]), row[7]) for row in rows}


def _cut_pieces(
    blocks: DataFrame,
    outlines: dict[int, CurveOutline],
    pieces: Sequence[tuple[int, Node]],
) -> DataFrame:
    """Return one row per piece and overlapping block, with their shared points. A whole-column block is its own piece."""
    rows = [
        (
            block,
            segment.low.id,
            segment.high.id,
            segment.low.below,
            segment.depth,
            segment.parent_points,
        )
        for column_id, (segment, _, _) in pieces
        for block in _overlapping_blocks(outlines[column_id], segment)
    ]
    piece_bounds = {
        "min_id": expr("coalesce(min_id, first_id)"),
        "max_id": expr("coalesce(max_id, first_id + size(values) - 1)"),
    }
    slice_args = "int(start - first_id + 1), int(max_id - start + 1)"
    return (
        left_join_lookup(blocks, _to_arrow_table(rows, _PART), "block")
        .where("IF(at_edge, min_id IS NOT NULL, size(values) > 1)")
        .withColumns({**piece_bounds, "start": expr("greatest(min_id, first_id)")})
        .selectExpr(
            "column_id",
            "min_id",
            "start",
            "threshold",
            "parent_points",
            "coalesce(rows_below, 0L) AS rows_below",
            "coalesce(depth, 0L) AS depth",
            f"slice(values, {slice_args}) AS values",
            f"slice(counts, {slice_args}) AS counts",
        )
    )


def _finish_piece(parts: pa.Table, tolerance: float) -> Iterator[pa.RecordBatch]:
    """Concatenate the parts of one piece and split it down to its leaves."""
    parts = parts.sort_by("start")
    piece = parts.drop_columns(["values", "counts"]).slice(0, 1).to_pylist()[0]
    values, counts = (
        parts[name].combine_chunks().flatten().to_numpy()
        for name in ("values", "counts")
    )
    points = build_consecutive_points(
        values, counts, piece["min_id"], piece["rows_below"]
    )
    root = Segment(
        points.point(0), points.point(-1), piece["depth"], piece["parent_points"]
    )
    for nodes in batched(
        split_top_down(root, piece["threshold"], tolerance, points.pivot),
        _NODES_PER_BATCH,
    ):
        yield from _node_table(
            (piece["column_id"], node) for node in nodes
        ).to_batches()


def _node_table(nodes: Iterable[tuple[int, Node]]) -> pa.Table:
    rows = []
    for column_id, node in nodes:
        (low, high, depth, parent_points), pivot, is_split = node
        segment_fields = (
            column_id,
            low.id,
            high.id,
            low.value,
            high.value,
            high.through - low.below,
            depth,
            parent_points,
        )
        split_point = pivot.point if is_split else None
        split_fields = (
            (split_point.id, split_point.value, split_point.through - split_point.below)
            if split_point
            else (None, None, None)
        )
        rows.append(
            (
                *segment_fields,
                pivot.difference if pivot else None,
                node.overflows,
                *split_fields,
            )
        )
    return _to_arrow_table(rows, _NODE)


def _to_arrow_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return (
        pa.table([list(column) for column in zip(*rows)], schema=schema)
        if rows
        else schema.empty_table()
    )
