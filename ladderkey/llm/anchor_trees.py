"""Propagate inner-product bounds along a minimum spanning tree of anchor vectors.

By the Cauchy-Schwarz inequality, a candidate's scores at two anchors differ by at most the distance between the
anchors times the candidate's norm. A parent's bounds therefore also bound the scores at its child, which rescores
only the candidates that its bounds cannot rule out. The closer the anchors, the more candidates are pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Sentinel parent of the root. Represents the zero vector, where every score is 0.
ORIGIN = -1
# Bounds are widened by this fraction of the vector norms, which far exceeds any rounding error.
BOUND_TOLERANCE = 1e-9

CandidateFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


class AnchorTree(NamedTuple):
    """Anchors in depth-first order, each with its parent's index in that order and its distance to that parent."""

    anchors: np.ndarray
    parents: np.ndarray
    distances: np.ndarray


def build_spanning_tree(anchors: np.ndarray) -> tuple[np.ndarray, AnchorTree]:
    """Return the depth-first traversal order and minimum spanning tree of the rows of ``anchors``.

    Each node's largest subtree is visited last, so a traversal holds bounds for only O(log n) anchors at a time.
    """
    points = anchors.astype(float)
    parents, insertion_order = _prim_mst(points)
    subtree_sizes = np.ones(len(points), np.int64)
    children = [[] for _ in points]
    for node in reversed(insertion_order[1:]):
        subtree_sizes[parents[node]] += subtree_sizes[node]
        children[parents[node]].append(node)
    order, stack = [], insertion_order[:1]
    while stack:
        order.append(stack.pop())
        stack += sorted(children[order[-1]], key=subtree_sizes.item, reverse=True)

    is_root = parents == ORIGIN
    distances = np.linalg.norm(
        points - np.where(is_root[:, None], 0, points[parents]), axis=1
    )
    parent_indices = np.where(is_root, ORIGIN, np.argsort(order)[parents])
    return np.array(order), AnchorTree(
        anchors[order], parent_indices[order], distances[order]
    )


def walk(
    tree: AnchorTree, candidates: np.ndarray, candidate_filter: CandidateFilter
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each anchor's index, the indices of its rescored candidates, and their exact scores.

    Expects integer vectors. ``candidate_filter`` takes an anchor's index and the lower and upper score bounds for
    each candidate, and returns the indices to rescore. Other candidates keep their last score, and their bounds
    widen with each edge traversed.
    """
    norms = np.linalg.norm(candidates, axis=1)
    anchor_norms = np.linalg.norm(tree.anchors, axis=1)
    # Multiplying doubles is much faster than multiplying integers, and is exact for sums below this limit.
    dtype = float if norms.max(initial=0) * anchor_norms.max() < 2**52 else np.int64
    anchors = tree.anchors.astype(dtype)
    candidates = candidates.astype(dtype)
    last_child = {parent: node for node, parent in enumerate(tree.parents.tolist())}
    state_by_node = {ORIGIN: np.zeros((2, len(candidates)))}
    for node, parent in enumerate(tree.parents.tolist()):
        last_scores, path_lengths = state = (
            state_by_node.pop(parent)
            if last_child[parent] == node
            else state_by_node[parent].copy()
        )
        path_lengths += tree.distances[node] + BOUND_TOLERANCE * (
            tree.distances[node] + anchor_norms[node]
        )
        margins = path_lengths * norms
        indices = candidate_filter(node, last_scores - margins, last_scores + margins)
        scores = candidates.take(indices, axis=0) @ anchors[node]
        last_scores[indices], path_lengths[indices] = scores, 0
        if node in last_child:
            state_by_node[node] = state
        yield node, indices, scores.astype(np.int64)


def _prim_mst(points: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Run Prim's algorithm from the first point, and return each point's parent and the insertion order."""
    squared_norms = np.einsum("ij,ij->i", points, points)
    parents = np.full(len(points), ORIGIN)
    min_squared_distances = np.full(len(points), np.inf)
    unvisited = np.ones(len(points), bool)
    insertion_order = []
    for _ in points:
        node = int(min_squared_distances.argmin())
        insertion_order.append(node)
        min_squared_distances[node], unvisited[node] = np.inf, False
        squared_distances = (
            squared_norms + squared_norms[node] - 2 * (points @ points[node])
        )
        is_closer = unvisited & (squared_distances < min_squared_distances)
        min_squared_distances[is_closer], parents[is_closer] = (
            squared_distances[is_closer],
            node,
        )
    return parents, insertion_order
