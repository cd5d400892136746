"""Save a column's full split tree with resumable checkpoints, and prune it to derive coarser keys."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderkey.errors import UnusableInput
from ladderkey.functions.formulas import end_point_line
from ladderkey.operators.curve import build_curve
from ladderkey.operators.splitting import (
    NODE_SCHEMA,
    PIVOT_SCHEMA,
    check_threshold,
    split,
)
from ladderkey.sources.batch_table import BatchTable
from ladderkey.sources.files import check_outputs_disjoint_from_tables, write_table
from ladderkey.workspace import SizedFrame, materialize_with_metrics


class StoredJournal:
    """Persistent journal of split progress, with one batch of pivots per pass and one of nodes per subtree group."""

    def __init__(self, spark: SparkSession, path: str, threshold: int):
        self._pivots = BatchTable(spark, f"{path}/pivots", PIVOT_SCHEMA)
        self._pieces = BatchTable(spark, f"{path}/pieces-{threshold}", NODE_SCHEMA)

    def load(self) -> pa.Table | None:
        return self._pivots.read().toArrow() if self._pivots.next_number() else None

    def save(self, pivots: pa.Table) -> None:
        self._pivots.add(
            self._pivots.spark.createDataFrame(pivots).coalesce(1),
            self._pivots.next_number(),
        )

    def load_pieces(self) -> DataFrame:
        return self._pieces.read()

    def save_pieces(self, nodes: DataFrame) -> None:
        self._pieces.add(nodes, self._pieces.next_number())


def store_split_tree(values: DataFrame, threshold: int, path: str) -> DataFrame:
    """Split the ``value`` column, write every tree node to ``tree`` under ``path``, and return the nodes.

    Splits are checkpointed under ``progress``: top-level splits after each pass, and the rest as each group of
    subtrees completes. An interrupted job resumes from these checkpoints. They are keyed by a fingerprint of the
    values, so stale splits are never reused when the input changes.
    """
    check_threshold(threshold)
    check_outputs_disjoint_from_tables([values], path)
    curve = build_curve(values)
    journal = StoredJournal(
        values.sparkSession, f"{path}/progress/{curve.fingerprint()}", threshold
    )
    nodes = split(curve, threshold, journal=journal).nodes
    return write_table(
        nodes.drop("overflows").withColumn("points", expr("max_id - min_id + 1")),
        f"{path}/tree",
    )


def prune_tree(tree: DataFrame, threshold: int) -> SizedFrame:
    """Return the buckets for a larger ``threshold``, ready for scaling, using only the saved tree."""
    is_bucket = f"(points <= {threshold} OR split_id IS NULL) AND coalesce(parent_points > {threshold}, true)"
    buckets, metrics = materialize_with_metrics(
        tree.filter(is_bucket), largest="max(points)"
    )
    if metrics["largest"] > threshold:
        raise UnusableInput(
            f"the stored tree stops at buckets of {metrics['largest']} points"
        )
    return SizedFrame(buckets.withColumns(end_point_line()), metrics["row_count"])
