"""Connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ladderkey.llm.frames import staged
from ladderkey.operators.joins import join_salted
from ladderkey.workspace import SizedFrame

# Contract the graph to at most this many edges (16 MB), then finish in a single task.
TASK_EDGES = 1_000_000


def connected_components(edges: SizedFrame, level: int = 0) -> DataFrame:
    """Return each ``node`` and its ``component`` (a representative node), given edges as long columns ``a`` and ``b``.

    Each round labels every node with its minimum-hash neighbour, including itself, and merges nodes with the same
    label, shrinking the graph by a constant fraction. To handle skew from high-degree nodes, neighbours are
    aggregated before the shuffle and edges are relabelled with salted joins.
    """
    if edges.rows <= TASK_EDGES:
        return (
            edges.frame.select("a", "b")
            .repartition(1)
            .mapInArrow(_resolve_components_locally, "node long, component long")
        )
    neighbours = edges.frame.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
    )
    labels = staged(
        neighbours.groupBy("node").agg(
            expr(f"min_by(other, xxhash64({level}, other)) AS name")
        )
    ).frame
    relabelled_a = staged(_relabel_endpoint(edges.frame, "a", labels))
    merged = _relabel_endpoint(relabelled_a.frame, "b", labels)
    merged = staged(
        merged.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    relabelled_a.discard()
    components = connected_components(
        SizedFrame(merged.frame, merged.rows), level + 1
    ).withColumnRenamed("node", "name")
    return join_salted(labels, components, ["name"], "left").selectExpr(
        "node", "coalesce(component, name) AS component"
    )


def local_components(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes and their components, given an in-memory array of edge endpoints with shape ``(2, n)``."""
    nodes, ends = np.unique(ends, return_inverse=True)
    ends = ends.reshape(2, -1)
    parent = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(parent, ends.max(axis=0), ends.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        ends = parent[ends]
        ends = ends[:, ends[0] != ends[1]]
    return nodes, nodes[parent]


def _relabel_endpoint(edges: DataFrame, end: str, names: DataFrame) -> DataFrame:
    return (
        join_salted(edges, names.withColumnRenamed("node", end), [end])
        .drop(end)
        .withColumnRenamed("name", end)
    )


def _resolve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        nodes, components = local_components(np.concatenate(edge_arrays, axis=1))
        yield pa.record_batch({"node": nodes, "component": components})
