"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and a key maps to the first node clockwise from its hash. Each
shard is capped at an even share of the rows; overflow continues clockwise. All keys in an arc follow the same probe
sequence, so their assignments can be computed from per-arc row counts. Only those counts are collected to the
driver, and the rows are processed with built-in functions only.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from ladderkey.errors import UnusableInput
from ladderkey.functions.searching import count_below, long_array_literal
from ladderkey.llm.frames import staged, unwrap_docs


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Sequence[str] = ("doc_id",),
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position in the shard) columns. Shard sizes differ by at most one row.

    Rows go to their key's primary shard unless it is full, so adding a shard or a few rows reassigns few of them.
    Null keys are hashed like any other. Rows with equal keys are adjacent on the ring, in unspecified order, and a
    hot key overflows into the next shards. Text content and length are ignored unless the text column is in ``key``.
    Existing ``shard`` and ``slot`` columns are replaced, and empty input produces empty output.
    """
    if num_shards < 1 or virtual_nodes < 1:
        raise UnusableInput("a ring needs at least one shard and one point for each")
    spark = docs.sparkSession
    points, owners = build_hash_ring(spark, num_shards, virtual_nodes)
    # Salt with the input partition id, which splits a hot key across tasks and is stable across task retries.
    point = xxhash64(*key).alias("point")
    salt = spark_partition_id().alias("tie")
    hashed = docs.select(struct("*").alias("doc"), point, salt)
    sorted_by_hash = hashed.repartitionByRange("point", "tie").sortWithinPartitions(
        "point", "tie"
    )
    indexed = sorted_by_hash.select(
        "doc",
        count_below(long_array_literal(points), len(points), col("point")).alias("arc"),
        spark_partition_id().alias("slice"),
        monotonically_increasing_id().alias("index"),
    )
    indexed = staged(indexed).frame

    # Partitions and arcs are both contiguous ring ranges, so this collects fewer than (partitions + arcs) rows.
    partition_arc_stats = sorted(
        indexed.groupBy("slice", "arc").agg(F.min("index"), count("*")).collect()
    )
    arc_counts, rank_offsets = Counter(), []
    for partition_id, arc, first_index, row_count in partition_arc_stats:
        rank_offsets.append(
            {"slice": partition_id, "arc": arc, "shift": arc_counts[arc] - first_index}
        )
        arc_counts[arc] += row_count
    allocations = list(_allocate_arcs_to_shards(arc_counts, owners, num_shards))
    assigned = (
        indexed.join(
            _broadcast_table(spark, rank_offsets, "slice int, arc int, shift long"),
            ["slice", "arc"],
        )
        .withColumn("rank", expr("index + shift"))
        .join(
            _broadcast_table(
                spark,
                allocations,
                "arc int, first long, rows long, shard int, first_slot long",
            ),
            "arc",
        )
        .filter("first <= rank AND rank < first + rows")
    )
    return unwrap_docs(
        assigned.withColumn("slot", expr("first_slot + rank - first")), "shard", "slot"
    )


def build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> tuple[Sequence[int], Sequence[int]]:
    """Return the sorted ring points and the shard owning each. A shard's points are independent of other shards."""
    nodes = spark.range(0, num_shards * virtual_nodes, numPartitions=1)
    nodes = nodes.selectExpr(
        f"id div {virtual_nodes} AS shard", f"id % {virtual_nodes} AS replica"
    )
    points, owners = zip(
        *sorted(nodes.select(xxhash64("shard", "replica"), "shard").collect())
    )
    return points, owners


def _allocate_arcs_to_shards(
    arc_counts: Mapping[int, int], owners: Sequence[int], num_shards: int
) -> Iterator[dict[str, int]]:
    """Yield shard allocations of ``rows`` rows of an arc, from rank ``first``. All arcs advance one node per round."""
    total_rows = sum(arc_counts.values())
    loads, pending = [0] * num_shards, dict(arc_counts)
    for capacity in (total_rows // num_shards, total_rows // num_shards + 1):
        for hop in range(len(owners)):
            for arc, remaining in list(pending.items()):
                shard = owners[(arc + hop) % len(owners)]
                if row_count := min(remaining, capacity - loads[shard]):
                    first_rank = arc_counts[arc] - remaining
                    yield {
                        "arc": arc,
                        "first": first_rank,
                        "rows": row_count,
                        "shard": shard,
                        "first_slot": loads[shard],
                    }
                    loads[shard] += row_count
                    pending[arc] -= row_count
            pending = {
                arc: remaining for arc, remaining in pending.items() if remaining
            }


def _broadcast_table(
    spark: SparkSession, rows: list[dict[str, int]], schema: str
) -> DataFrame:
    """Build a broadcast lookup table. Its size depends only on the ring and the number of tasks."""
    rows_array = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return broadcast(spark.range(0, 1, numPartitions=1).select(inline(rows_array)))
