"""Hard negative mining for contrastive training: find rows with another label that score close to a positive.

The search is exact. Anchors are partitioned into spanning trees and all rows into blocks, both of bounded size, and
a task traverses one tree against one block as described in ``anchor_trees``. It emits only the top-k rows per anchor,
so skew in labels, vectors or anchors cannot produce an oversized task. The first pass finds the positives, whose
scores define the windows that the second pass searches for negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    floor,
    monotonically_increasing_id,
    raise_error,
    row_number,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ladderkey.errors import UnusableInput
from ladderkey.llm.anchor_trees import (
    AnchorTree,
    CandidateFilter,
    build_spanning_tree,
    walk,
)
from ladderkey.llm.frames import StagedTable, staged
from ladderkey.llm.vectors import as_matrix, valid_vector_or_null, most_common_width
from ladderkey.operators.joins import union_by_name
from ladderkey.operators.scans import with_row_number

TREE_ANCHORS = 2048
BLOCK_ROWS = 8192

# Tuples of (anchor's node index in its tree, window number, matching row indices, their scores).
_SearchResults = Iterator[tuple[int, int, np.ndarray, np.ndarray]]


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    window_percent: tuple[int, int] = (80, 100),
    scale: float = 256,
) -> DataFrame:
    """Build training triplets from ``vec_id``, ``label`` and ``embedding`` for the rows matching ``is_anchor``.

    Each element ``x`` is quantized to ``floor(scale * x)`` so that inner-product scores are exact. Rows are ranked
    by descending score, then ascending ID. An anchor's positives are the top ``positives`` rows with the same label
    and a different ID. Each positive is paired with the top ``negatives`` rows of other labels that score within
    ``window_percent`` of its score, inclusive. A positive scoring below 0 gets no negatives. The output columns are
    ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows are skipped if the ID, label or vector is null, an element is null or non-finite, or the vector is not of the
    most common length. Duplicate rows count separately, extra columns are ignored, and empty input gives empty output.
    """
    if min(positives, negatives) < 1 or not 0 <= window_percent[0] < window_percent[1]:
        raise UnusableInput(
            "needs at least one positive and one negative, and a window from low to high"
        )
    width = most_common_width(rows, col("embedding"))
    points = _quantize_vectors(rows, is_anchor, width, scale)
    trees = _build_anchor_trees(points.frame.filter("is_anchor"), width)

    positives_df = _search_tiles(
        trees, points, width, partial(_find_positives, count=positives), positives
    )
    positives_df = positives_df.selectExpr(
        "anchor", "rank AS window", "id AS positive_id", "score AS positive_score"
    )
    positives_df = staged(
        positives_df.join(trees.frame.selectExpr("anchor", "id AS anchor_id"), "anchor")
    ).frame
    windows = positives_df.groupBy("anchor").agg(
        collect_list(struct("window", "positive_score")).alias("windows")
    )
    trees = trees._replace(frame=trees.frame.join(windows, "anchor", "left"))
    negatives_df = _search_tiles(
        trees,
        points,
        width,
        partial(_find_negatives, percent=window_percent),
        negatives,
    )
    return negatives_df.join(positives_df, ["anchor", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_vectors(
    rows: DataFrame, is_anchor: Column, width: int, scale: float
) -> StagedTable:
    """Stage the valid rows with integer-quantized vectors and a unique ``key`` to distinguish duplicates."""
    overflow_error = raise_error(f"at a scale of {scale}, scores do not fit in 64 bits")
    max_magnitude = (2**62 / width) ** 0.5

    def quantize(element: Column) -> Column:
        return when(
            F.abs(element * scale) < max_magnitude, floor(element * scale)
        ).otherwise(overflow_error)

    vector = transform(valid_vector_or_null(col("embedding"), width), quantize)
    points = rows.select(col("vec_id").cast("long"), "label", vector, is_anchor)
    points = points.toDF("id", "label", "vector", "is_anchor").withColumn(
        "key", monotonically_increasing_id()
    )
    return staged(points.dropna(subset=["id", "label", "vector"]))


def _build_anchor_trees(anchors: DataFrame, width: int) -> StagedTable:
    """Assign each anchor a ``tree``, a ``parent``, the ``distance`` to that parent, and a traversal-order number."""
    tree_size = TREE_ANCHORS

    def build_tree(group: pa.Table) -> pa.Table:
        group = group.sort_by("anchor")
        order, tree = build_spanning_tree(as_matrix(group["vector"], width))
        reordered = {name: group[name].take(order) for name in group.column_names}
        return pa.table(
            reordered
            | {
                "anchor": group["anchor"],
                "parent": tree.parents,
                "distance": tree.distances,
            }
        )

    # Sort by label: anchors with the same label tend to be close, which keeps tree edges short.
    numbered = with_row_number(
        anchors.drop("is_anchor"), ["label", "id", "key"], "anchor"
    ).drop("key")
    numbered = numbered.withColumn("tree", expr(f"anchor div {tree_size}"))
    schema = (
        StructType(list(numbered.schema))
        .add("parent", "long")
        .add("distance", "double")
    )
    return staged(numbered.groupBy("tree").applyInArrow(build_tree, schema))


class _Tile:
    """One anchor tree paired with one block of candidate rows sorted by ID."""

    def __init__(self, group: pa.Table, width: int):
        group = group.sort_by(
            [("anchor", "ascending"), ("id", "ascending")]
        ).combine_chunks()
        num_anchors = group.num_rows - group["anchor"].null_count
        labels = group["label"].chunk(0).dictionary_encode().indices
        vectors = as_matrix(group["vector"], width)
        self.anchors = group[:num_anchors]
        self.anchor_ids, self.ids = np.split(group["id"].to_numpy(), [num_anchors])
        self.anchor_labels, self.labels = np.split(labels.to_numpy(), [num_anchors])
        self._tree = AnchorTree(
            vectors[:num_anchors],
            self.anchors["parent"].to_numpy(),
            self.anchors["distance"].to_numpy(),
        )
        self._vectors = vectors[num_anchors:]

    def walk(
        self, candidate_filter: CandidateFilter
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        return walk(self._tree, self._vectors, candidate_filter)


def _search_tiles(
    trees: StagedTable,
    points: StagedTable,
    width: int,
    search_fn: Callable[[_Tile], _SearchResults],
    count: int,
) -> DataFrame:
    """Return ``id``, ``score`` and ``rank`` of the top ``count`` rows per ``anchor`` and ``window`` across tiles."""

    def search_tile(group: pa.Table) -> pa.Table:
        tile = _Tile(group, width)
        results = [np.zeros((4, 0), np.int64)]
        anchor_nums = tile.anchors["anchor"].to_numpy()
        for node, window, indices, scores in search_fn(tile):
            top_k = _top_k_indices(scores, count)
            results.append(
                np.stack(
                    np.broadcast_arrays(
                        anchor_nums[node],
                        window,
                        tile.ids[indices[top_k]],
                        scores[top_k],
                    )
                )
            )
        return pa.table(list(np.hstack(results)), ["anchor", "window", "id", "score"])

    num_trees = -(-trees.rows // TREE_ANCHORS)
    num_blocks = points.rows // BLOCK_ROWS + 1
    blocks = points.frame.selectExpr(
        "id", "label", "vector", f"pmod(xxhash64(key), {num_blocks}) AS block"
    )
    anchors = trees.frame.withColumn("block", _explode_range(num_blocks))
    tiles = union_by_name(anchors, blocks.withColumn("tree", _explode_range(num_trees)))
    # Tiles are small but compute-heavy, so partition them round-robin instead of coalescing by byte size.
    num_tasks = min(
        max(num_trees * num_blocks, 1),
        int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    tiles = tiles.withColumn(
        "task", expr(f"int((tree * {num_blocks}L + block) % {num_tasks})")
    )
    matches = tiles.repartitionById(num_tasks, "task").groupBy("task", "tree", "block")
    matches = matches.applyInArrow(
        search_tile, "anchor long, window long, id long, score long"
    )
    rank_window = Window.partitionBy("anchor", "window").orderBy(desc("score"), "id")
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= count
    )


def _explode_range(count: int) -> Column:
    return expr(f"explode(slice(sequence(0L, {count}L), 1, {count}))")


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores, breaking ties by lowest index."""
    (candidates,) = (scores >= _nth_highest(scores, count)).nonzero()
    return candidates[np.argsort(-scores[candidates], kind="stable")[:count]]


def _nth_highest(values: np.ndarray, count: int) -> float:
    return np.partition(values, -count)[-count] if len(values) >= count else -np.inf


def _find_positives(tile: _Tile, count: int) -> _SearchResults:
    """Find same-label candidates, pruning those whose score upper bound rules them out of the top ``count``."""

    def filter_candidates(
        node: int, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        (same_label,) = (
            (tile.labels == tile.anchor_labels[node])
            & (tile.ids != tile.anchor_ids[node])
        ).nonzero()
        return same_label[upper[same_label] >= _nth_highest(lower[same_label], count)]

    return (
        (node, 0, indices, scores)
        for node, indices, scores in tile.walk(filter_candidates)
    )


def _find_negatives(tile: _Tile, percent: tuple[int, int]) -> _SearchResults:
    """Find rows with a different label inside the score window of each of an anchor's positives."""

    def get_bounds(window: int, positive_score: int) -> tuple[int, int, int]:
        return (
            window,
            -(-percent[0] * positive_score // 100),
            percent[1] * positive_score // 100,
        )

    def filter_candidates(
        node: int, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        overlaps = np.logical_or.reduce(
            [(lower <= high) & (upper >= low) for _, low, high in windows[node]]
        )
        return np.flatnonzero(overlaps & (tile.labels != tile.anchor_labels[node]))

    windows = [
        [get_bounds(**positive) for positive in positives or ()]
        for positives in tile.anchors["windows"].to_pylist()
    ]
    for node, indices, scores in tile.walk(filter_candidates):
        for window, low, high in windows[node]:
            in_window = (low <= scores) & (scores <= high)
            yield node, window, indices[in_window], scores[in_window]
