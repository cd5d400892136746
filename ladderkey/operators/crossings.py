"""Count crossings (inversions), the pairs whose order a key reverses, without materializing the pairs.

Codes are monotonic within a bucket, so inversions occur only within a reversed bucket or between buckets
whose code ranges overlap. The buckets are the leaves of a binary tree. Any two fall in opposite subtrees of
exactly one node, their lowest common ancestor, and a running total over that node's codes counts their
inversions. Only codes in the overlap of the two subtrees are scanned, so an order-preserving key has nothing
to scan and the worst case replicates the data once per tree level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ladderkey.operators.joins import broadcast_if_small, join_unsized
from ladderkey.operators.scans import scan, total
from ladderkey.workspace import SizedFrame

_NODE_COLUMNS = ["key_id", "level", "node"]


def crossing_weights(
    items: DataFrame, buckets: SizedFrame, id_cols: Sequence[str]
) -> DataFrame:
    """Return partial inversion weights to be summed per item. Items with no inversions may have no rows.

    ``items`` has ``key_id``, ``bucket_no``, ``code``, ``weight`` and the ``id_cols``. ``later_below`` is
    the weight of items with a larger value and a smaller code, and ``earlier_above`` is the weight of items
    with a smaller value and a larger code. ``buckets`` has ``key_id``, ``bucket_no``, ``is_reversed``, and
    ``least_code`` and ``greatest_code``, which bound the codes of the items in each bucket.
    """
    joined_df = join_unsized(items, _overlap_nodes(buckets), ["key_id", "bucket_no"])
    joined_df = joined_df.filter(
        "(is_left AND code > right_least) OR (NOT is_left AND code < left_greatest)"
    )
    left_weight = total("IF(is_left, weight, 0)")
    right_weight = total("IF(is_left, 0, weight)")
    running_totals = scan(
        joined_df.drop("right_least", "left_greatest"),
        order=["code", "is_right", *id_cols],
        before={"left_passed": left_weight, "right_passed": right_weight},
        overall={"left_total": left_weight},
        by=_NODE_COLUMNS,
    )
    return running_totals.selectExpr(
        *items.columns,
        "IF(is_left, right_passed, 0) AS later_below",
        "IF(is_left, 0, left_total - left_passed) AS earlier_above",
    )


def _overlap_nodes(buckets: SizedFrame) -> DataFrame:
    """Return the tree nodes at which each bucket's codes can form inversions with the opposite subtree."""
    num_levels = max(1, buckets.rows.bit_length())
    bucket_nodes = buckets.frame.withColumn(
        "level", expr(f"explode(sequence(0, {num_levels - 1}))")
    ).selectExpr(
        "*",
        "shiftright(bucket_no - 1, level + 1) AS node",
        "getbit(bucket_no - 1, level) = 0 AS is_left",
    )
    # A reversed bucket has internal inversions, so put it on both sides of a dedicated node.
    reversed_nodes = buckets.frame.filter("is_reversed").selectExpr(
        "*",
        "-1 AS level",
        "bucket_no AS node",
        "explode(array(true, false)) AS is_left",
    )
    bucket_nodes = bucket_nodes.unionByName(reversed_nodes)
    node_bounds = bucket_nodes.groupBy(*_NODE_COLUMNS).agg(
        expr("max(IF(is_left, greatest_code, NULL)) AS left_greatest"),
        expr("min(IF(is_left, NULL, least_code)) AS right_least"),
    )
    overlapping_nodes = SizedFrame(
        node_bounds.filter("left_greatest > right_least"), 2 * buckets.rows
    )
    return (
        bucket_nodes.join(broadcast_if_small(overlapping_nodes), _NODE_COLUMNS)
        .filter("IF(is_left, greatest_code > right_least, least_code < left_greatest)")
        .selectExpr(
            *_NODE_COLUMNS,
            "bucket_no",
            "is_left",
            "NOT is_left AS is_right",
            "left_greatest",
            "right_least",
        )
    )
