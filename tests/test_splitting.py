"""Tests that the split tree matches a recursive reference implementation, however the work is partitioned."""

import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ladderkey.errors import UnusableInput
from ladderkey.jobs.trees import prune_tree, store_split_tree
from ladderkey.operators import curve, splitting
from ladderkey.operators.curve import build_curve
from ladderkey.operators.segments import (
    Point,
    Segment,
    build_consecutive_points,
    split_top_down,
)
from ladderkey.operators.splitting import split
from tests.comparing import collect_sorted_tuples

_draw = random.Random(1)
DISTRIBUTIONS = {
    "heavy tail": [round(_draw.lognormvariate(3, 2), 2) for _ in range(1500)]
    + [9.99] * 750,
    "even steps": list(range(1025)),
    "even steps with rounding noise": [step / 100 for step in range(900)],
    "powers of two": [2.0**power for power in range(-150, 150)],
    "narrow and far from zero": [
        4e18 + 512 * _draw.randrange(3000) for _ in range(900)
    ],
    "clusters": [
        _draw.gauss(centre, 0.01) for centre in (-50, 3, 1e4) for _ in range(300)
    ],
}


def reference_recursive_split(values, threshold, tolerance=-1.0):
    """Split the values recursively and return ``(min_id, max_id, depth, n)`` for each bucket."""
    points = sorted(set(values))

    def split_range(low, high, depth):
        slope = (points[high] - points[low]) / (high - low)
        intercept = points[low] - slope * low
        interior = range(low + 1, high)
        candidates = [
            (-abs(slope * i + intercept - points[i]), abs(2 * i - low - high), i)
            for i in interior
        ]
        if high - low < threshold or -min(candidates)[0] <= tolerance:
            return [
                (
                    low,
                    high,
                    depth,
                    sum(points[low] <= value <= points[high] for value in values),
                )
            ]
        return split_range(low, min(candidates)[2], depth + 1) + split_range(
            min(candidates)[2], high, depth + 1
        )

    return split_range(0, len(points) - 1, 0)


def collect_leaves(tree):
    return collect_sorted_tuples(tree.leaves().frame, "min_id", "max_id", "depth", "n")


@pytest.fixture
def passes(monkeypatch):
    """Record the number of segments checked in each pass over the blocks."""
    segment_counts = []
    original_true_pivots = splitting._true_pivots

    def record_pass(curve, segments):
        segment_counts.append(len(segments))
        return original_true_pivots(curve, segments)

    monkeypatch.setattr(splitting, "_true_pivots", record_pass)
    return segment_counts


@given(
    st.lists(
        st.floats(-1e300, 1e300) | st.integers(-20, 20).map(float), max_size=60
    ).filter(lambda v: len(set(v)) > 1),
    st.integers(2, 9),
)
def test_single_piece_split_matches_reference(values, threshold):
    points = build_consecutive_points(*np.unique(values, return_counts=True), 0, 0)
    nodes = split_top_down(
        Segment(points.point(0), points.point(-1)), threshold, -math.inf, points.pivot
    )
    leaves = [
        (low.id, high.id, depth, high.through - low.below)
        for (low, high, depth, _), _, was_split in nodes
        if not was_split
    ]
    assert leaves == reference_recursive_split(values, threshold)


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_distributed_split_matches_reference(numbers, large_data_plans, passes, shape):
    tree = split(build_curve(numbers(DISTRIBUTIONS[shape])), 7)
    assert collect_leaves(tree) == reference_recursive_split(DISTRIBUTIONS[shape], 7)
    assert passes


@pytest.mark.parametrize(("threshold", "tolerance"), [(500, -1.0), (2, 40.0)])
def test_buckets_can_exceed_max_piece_size(
    numbers, large_data_plans, threshold, tolerance
):
    values = DISTRIBUTIONS["heavy tail"]
    tree = split(build_curve(numbers(values)), threshold, tolerance)
    assert collect_leaves(tree) == reference_recursive_split(
        values, threshold, tolerance
    )


def test_outline_resolves_multiple_tree_levels_per_pass(spark, monkeypatch, passes):
    monkeypatch.setattr(curve, "BLOCK_POINTS", 20_000)
    monkeypatch.setattr(splitting, "MAX_PIECE_POINTS", 10_000)
    tree = split(
        build_curve(
            spark.range(200_000, numPartitions=4).selectExpr(
                "exp(2 * randn(1)) AS value"
            )
        ),
        256,
    )
    (levels,) = (
        tree.nodes.filter("max_id - min_id >= 10000")
        .selectExpr("max(depth) + 1")
        .first()
    )
    assert levels >= 10
    assert len(passes) <= 3


def test_ties_are_broken_by_distance_to_midpoint_then_lowest_id(numbers):
    assert collect_leaves(split(build_curve(numbers([1, 2, 3, 4, 5])), 3)) == [
        (0, 2, 1, 3),
        (2, 4, 1, 3),
    ]
    assert collect_leaves(split(build_curve(numbers([0, 3, 4, 5, 8])), 4)) == [
        (0, 1, 1, 2),
        (1, 4, 1, 4),
    ]


@pytest.mark.parametrize(
    ("values", "threshold", "reason"),
    [
        ([], 3, "two distinct"),
        ([5, 5, 5], 3, "two distinct"),
        ([1, 2, 4], 1, "threshold"),
        ([-1.5e308, 1.5e308], 3, "overflows"),
        ([-1.5e308, 0, 1, 1.5e308], 2, "overflows"),
    ],
)
def test_rejects_invalid_input(numbers, values, threshold, reason):
    with pytest.raises(UnusableInput, match=reason):
        split(build_curve(numbers(values)), threshold)


def test_interrupted_run_resumes_from_persisted_splits(
    numbers, large_data_plans, passes, monkeypatch, tmp_path
):
    values = DISTRIBUTIONS["even steps with rounding noise"]
    record_pass = splitting._true_pivots
    expected_nodes = collect_sorted_tuples(
        store_split_tree(numbers(values), 5, str(tmp_path / "whole"))
    )
    expected_passes = list(passes)
    passes.clear()

    def interrupt_after_two_passes(curve, segments):
        if len(passes) == 2:
            raise KeyboardInterrupt
        return record_pass(curve, segments)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(splitting, "_true_pivots", interrupt_after_two_passes)
        store_split_tree(numbers(values), 5, str(tmp_path / "stopped"))
    assert (
        collect_sorted_tuples(
            store_split_tree(numbers(values), 5, str(tmp_path / "stopped"))
        )
        == expected_nodes
    )
    assert passes == expected_passes

    squares = [value * value for value in values]
    tree_df = store_split_tree(numbers(squares), 5, str(tmp_path / "stopped"))
    assert collect_sorted_tuples(
        tree_df.filter("split_id IS NULL"), "min_id", "max_id", "depth", "n"
    ) == reference_recursive_split(squares, 5)


def test_resumed_run_skips_completed_pieces(numbers, monkeypatch, tmp_path):
    values = DISTRIBUTIONS["heavy tail"]
    original_cut_pieces = splitting._cut_pieces
    batches = []

    def interrupt_third_batch(blocks, outlines, pieces):
        batches.append({node.segment for _, node in pieces})
        if len(batches) == 3:
            raise KeyboardInterrupt
        return original_cut_pieces(blocks, outlines, pieces)

    monkeypatch.setattr(splitting, "_cut_pieces", interrupt_third_batch)
    with pytest.raises(KeyboardInterrupt):
        store_split_tree(numbers(values), 5, str(tmp_path))
    tree_df = store_split_tree(numbers(values), 5, str(tmp_path))
    assert batches[3] == batches[2] and not (batches[0] | batches[1]) & set().union(
        *batches[3:]
    )
    assert collect_sorted_tuples(
        tree_df.filter("split_id IS NULL"), "min_id", "max_id", "depth", "n"
    ) == reference_recursive_split(values, 5)
    assert tree_df.count() == 2 * len(reference_recursive_split(values, 5)) - 1


def test_pass_reads_only_blocks_overlapping_its_segments(numbers, large_data_plans):
    rank_curve = build_curve(numbers(range(2000)))
    segment = Segment(Point(900, 900.0, 900, 901), Point(1100, 1100.0, 1100, 1101))
    id_bounds = "first_id", "first_id + size(values) - 1"
    scanned_blocks = collect_sorted_tuples(
        splitting._blocks_with_segments(rank_curve, [(0, segment)]).selectExpr(
            *id_bounds
        )
    )
    all_blocks = collect_sorted_tuples(rank_curve.blocks.selectExpr(*id_bounds))
    assert scanned_blocks == [
        (first, last) for first, last in all_blocks if first <= 1100 and last >= 900
    ]
    assert len(scanned_blocks) < len(all_blocks) / 4


def test_pruning_stored_tree_produces_coarser_key(numbers, tmp_path):
    values = DISTRIBUTIONS["clusters"]
    tree_df = store_split_tree(numbers(values), 8, str(tmp_path))
    assert collect_sorted_tuples(
        prune_tree(tree_df, 50).frame, "min_id", "max_id", "depth", "n"
    ) == reference_recursive_split(values, 50)
    with pytest.raises(UnusableInput):
        prune_tree(tree_df, 4)
