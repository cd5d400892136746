from __future__ import annotations

from bisect import bisect_left
from collections import Counter

from pyspark.sql.functions import col, xxhash64

from ladderkey.llm.sharding import assign_shards, build_hash_ring
from tests.llm.corpora import assert_columns_preserved, documents, make_overlapping_rows


def assert_balanced(rows, num_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_keys_overflow_only_from_full_shards_and_resharding_moves_few_keys(spark):
    docs = spark.range(5003).select(
        col("id").alias("doc_id"), xxhash64("id").alias("hash")
    )
    rows = assign_shards(docs, 16).collect()
    assert_balanced(rows, 16)
    points, owners = build_hash_ring(spark, 16, 128)
    primary_shards = {
        row.doc_id: owners[bisect_left(points, row.hash) % len(points)] for row in rows
    }
    primary_counts = Counter(
        row.shard for row in rows if row.shard == primary_shards[row.doc_id]
    )
    assert all(
        primary_counts[shard] >= min(num_keys, 5003 // 16)
        for shard, num_keys in Counter(primary_shards.values()).items()
    )

    resharded = {row.doc_id: row.shard for row in assign_shards(docs, 17).collect()}
    assert sum(row.shard != resharded[row.doc_id] for row in rows) < 0.15 * len(rows)
    assert sorted(assign_shards(docs.repartition(3), 16).collect()) == sorted(rows)


def test_overflow_matches_sequential_clockwise_probing(spark):
    docs = spark.range(503).selectExpr("id AS doc_id", "xxhash64(id) AS hash")
    rows = assign_shards(docs, 7, virtual_nodes=3).collect()
    points, owners = build_hash_ring(spark, 7, 3)
    loads, expected = Counter(), {}
    for capacity in (503 // 7, 503 // 7 + 1):
        for hop in range(len(points)):
            for key in sorted(row.hash for row in rows if row.hash not in expected):
                shard = owners[(bisect_left(points, key) + hop) % len(points)]
                if loads[shard] < capacity:
                    expected[key] = shard, loads[shard]
                    loads[shard] += 1
    assert {row.hash: (row.shard, row.slot) for row in rows} == expected
    assert (
        sum(
            shard != owners[bisect_left(points, key) % len(points)]
            for key, (shard, _) in expected.items()
        )
        > 50
    )


def test_edge_case_rows_and_hot_key(spark):
    rows = make_overlapping_rows() + [(None, "no id")] * 100
    sharded = assign_shards(documents(spark, rows), 5).collect()
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert_balanced(sharded, 5)
    assert_columns_preserved(sharded, "shard")


def test_fewer_rows_than_shards(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []
    assert_balanced(assign_shards(documents(spark, [(1, "a")] * 3), 16).collect(), 16)
