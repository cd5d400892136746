"""Test that pathological keys and large key rings are applied without loss of speed or accuracy."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from ladderkey.operators import intervals, joins, key_ring
from ladderkey.operators.codec import Key
from ladderkey.operators.key_ring import KeyRing
from ladderkey.sources.tables import Tables
from ladderkey.streaming.encoding import encode_records
from ladderkey.workspace import SizedFrame
from tests.comparing import collect_sorted_tuples

TIME_LIMIT_SECONDS = 90


@pytest.mark.parametrize("in_memory_ends", [intervals.IN_MEMORY_ENDS, 0])
def test_key_with_600_exponential_buckets_uses_all_grid_levels_within_time_limit(
    spark, monkeypatch, in_memory_ends
):
    monkeypatch.setattr(intervals, "IN_MEMORY_ENDS", in_memory_ends)
    buckets_df = spark.range(600).selectExpr(
        "id + 1 AS bucket_id",
        "pow(2, id - 300) AS min_value",
        "2 * min_value AS max_value",
        "4 * min_value AS min_encrypted_value",
        "4 * max_value AS max_encrypted_value",
    )

    def run_round_trip():
        key = Key(SizedFrame(buckets_df, 600))
        encoded_df = key.encode(
            spark.range(600).selectExpr("1.5D * pow(2, id - 300) AS value")
        )
        decoded_df = key.decode(encoded_df.drop("bucket_id"), value="decoded")
        return len(key._values._levels), collect_sorted_tuples(
            decoded_df, "bucket_id", "code", "decoded"
        )

    level_count, rows = (
        ThreadPoolExecutor().submit(run_round_trip).result(TIME_LIMIT_SECONDS)
    )
    assert level_count == intervals.MAX_LEVELS
    assert rows == [
        (power + 301, 6 * 2.0**power, 1.5 * 2.0**power) for power in range(-300, 300)
    ]


@pytest.mark.parametrize("fetched_buckets", [key_ring.FETCHED_BUCKETS, 0])
def test_key_ring_with_10_001_keys_encodes_and_decodes(
    spark, monkeypatch, fetched_buckets
):
    monkeypatch.setattr(key_ring, "FETCHED_BUCKETS", fetched_buckets)
    keys_df = spark.range(10_001).toDF("key_id")
    bound_exprs = ["0D AS min_value", "1D AS max_value"]
    bound_exprs += [
        "double(key_id) AS min_encrypted_value",
        "key_id + 1D AS max_encrypted_value",
    ]
    valid_from_expr = (
        "TIMESTAMP_NTZ '2020-01-01' + key_id * INTERVAL 1 HOUR AS valid_from"
    )
    ring = KeyRing(
        keys_df.selectExpr(
            "key_id", "1L AS bucket_no", "2L AS built_rows", *bound_exprs
        ),
        keys_df.selectExpr("key_id", "'monotone' AS key_mode", valid_from_expr),
    )
    rows = [
        (0.5, datetime(2020, 1, 1) + timedelta(hours=hours))
        for hours in (-1, 0, 4321.5, 20_000)
    ]
    df = spark.createDataFrame(rows, "value double, at timestamp_ntz")
    assert (
        collect_sorted_tuples(ring.encode(df), "key_id", "code")
        == [(10_000, 10_000.5)] * 4
    )
    encoded_df = (
        ring.open(ring.keys)
        .encode(df.withColumn("key_id", ring.in_force("at")))
        .select("key_id", "code")
    )
    assert collect_sorted_tuples(ring.decode(encoded_df), "code", "value") == [
        (None, None),
        (0.5, 0.5),
        (4321.5, 0.5),
        (10_000.5, 0.5),
    ]


def test_stream_with_large_key_uses_salting_and_no_python_udfs(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    tables = Tables(spark, odd_dir)
    job = encode_records(tables.stream("amounts"), tables.key_ring(), str(tmp_path))
    plan = job.stream._jdf.logicalPlan().toString()
    assert "_salt" in plan and "Arrow" not in plan
