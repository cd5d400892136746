"""Tests for hard negative mining. All vectors are synthetic."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ladderkey.llm import anchor_trees, hard_negatives
from ladderkey.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label string, embedding array<double>"


def collect_hard_negatives(spark, rows, **settings):
    conflicting_cols = dict.fromkeys(
        ["id", "key", "anchor", "rank", "score", "vector", "tree"], lit("mine")
    )
    embeddings_df = (
        spark.createDataFrame(rows, SCHEMA).coalesce(3).withColumns(conflicting_cols)
    )
    return Counter(
        map(
            tuple,
            mine_hard_negatives(
                embeddings_df, col("vec_id") % 5 == 0, **settings
            ).collect(),
        )
    )


def brute_force(rows, positives=5, negatives=5, window_percent=(80, 100), scale=256):
    points = [
        (vec_id, label, [math.floor(scale * x) for x in vector])
        for vec_id, label, vector in rows
    ]
    for anchor_id, anchor_label, anchor in (
        point for point in points if point[0] % 5 == 0
    ):
        ranked = sorted(
            (-math.sumprod(anchor, vector), vec_id, label == anchor_label)
            for vec_id, label, vector in points
        )
        positive_candidates = [
            (vec_id, -score)
            for score, vec_id, same_label in ranked
            if same_label and vec_id != anchor_id
        ]
        for positive_id, positive_score in positive_candidates[:positives]:
            low, high = (percent * positive_score for percent in window_percent)
            negative_candidates = [
                (vec_id, -score)
                for score, vec_id, same_label in ranked
                if not same_label and low <= -100 * score <= high
            ]
            for rank, (negative_id, score) in enumerate(
                negative_candidates[:negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def make_clustered_vectors(count, dimensions=8, noise=0.05):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, dimensions))
    return centroids[rng.integers(6, size=count)] + noise * rng.normal(
        size=(count, dimensions)
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"scale": 1, "positives": 2, "negatives": 9, "window_percent": (50, 120)},
        {"scale": 2**27},
    ],
    ids=["defaults", "many ties", "beyond doubles"],
)
def test_matches_brute_force_across_multiple_trees_and_blocks(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", 30)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    rows = [
        (i - 50, "aabc"[i % 4], vector)
        for i, vector in enumerate(make_clustered_vectors(300).tolist())
    ]
    hot_vector = rows[0][2]
    rows += (
        [(1000 + i, "ab"[i % 2], hot_vector) for i in range(150)]
        + [rows[5]] * 2
        + [(10, "b", hot_vector)]
    )
    rows += [
        (2000, "alone", hot_vector),
        (2005, "a", [0.0] * 8),
        (2010, "apart", hot_vector),
        (2015, "apart", [-x for x in hot_vector]),
    ]
    invalid_vectors = [
        None,
        [],
        hot_vector[1:],
        *([x, *hot_vector[1:]] for x in (None, math.nan, -math.inf)),
    ]
    invalid_rows = [
        (None, "a", hot_vector),
        (3000, None, hot_vector),
        *((3005, "a", vector) for vector in invalid_vectors),
    ]
    expected = Counter(brute_force(rows, **settings))
    assert (
        collect_hard_negatives(spark, invalid_rows + rows, **settings) == expected
        and len(expected) > 1000
    )


def test_returns_no_triplets_without_rows_anchors_or_negatives(spark):
    for rows in (
        [],
        [(1, "a", [1.0]), (2, "a", [1.0]), (3, "b", [1.0])],
        [(0, "a", [1.0]), (5, "a", [1.0])],
    ):
        assert not collect_hard_negatives(spark, rows)


def test_builds_minimum_spanning_tree():
    anchors = np.floor(256 * make_clustered_vectors(60)).astype(np.int64)
    order, tree = anchor_trees.build_spanning_tree(anchors)
    assert sorted(order) == list(range(60)) and (tree.parents < np.arange(60)).all()
    edge_lengths = np.linalg.norm(
        tree.anchors[1:] - tree.anchors[tree.parents[1:]], axis=1
    )
    assert tree.distances[1:] == pytest.approx(edge_lengths)

    component, mst_weight = np.arange(60), 0
    for length, a, b in sorted(
        (math.dist(anchors[a], anchors[b]), a, b) for a in range(60) for b in range(a)
    ):
        if component[a] != component[b]:
            component[component == component[a]], mst_weight = (
                component[b],
                mst_weight + length,
            )
    assert edge_lengths.sum() == pytest.approx(mst_weight)


def test_score_bounds_hold_and_prune_most_candidates_for_nearby_anchors():
    vectors = np.floor(256 * make_clustered_vectors(2000, 32, noise=0.01)).astype(
        np.int64
    )
    _, tree = anchor_trees.build_spanning_tree(vectors[:200])
    exact_scores = tree.anchors @ vectors.T

    def select_candidates(node, lower, upper):
        assert (lower <= exact_scores[node]).all() and (
            exact_scores[node] <= upper
        ).all()
        return np.flatnonzero(upper >= 0.8 * exact_scores[node].max())

    rescored = list(anchor_trees.walk(tree, vectors, select_candidates))
    assert all(
        (exact_scores[node, indices] == scores).all()
        for node, indices, scores in rescored
    )
    assert sum(len(indices) for _, indices, _ in rescored) < exact_scores.size / 4
