"""Tests for Bloom prefiltering in joins where few rows match. All keys and codes are synthetic."""

from ladderkey.operators import joins
from ladderkey.operators.coded_analytics import find_matching_amounts
from ladderkey.operators.key_ring import KeyRing
from ladderkey.workspace import SizedFrame
from tests.comparing import collect_sorted_tuples
from tests.metering import metered


def test_unmatched_codes_are_filtered_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 50)
    keys_df = spark.range(1, 3, numPartitions=1).toDF("key_id")
    value_bounds = "0D AS min_value", "32768D AS max_value"
    code_bounds = "0D AS min_encrypted_value", "32768D * key_id AS max_encrypted_value"
    key_ring = KeyRing(
        keys_df.selectExpr(
            "key_id", "1L AS bucket_no", "2L AS built_rows", *value_bounds, *code_bounds
        ),
        keys_df.selectExpr(
            "key_id",
            "'monotone' AS key_mode",
            "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS valid_from",
        ),
    )
    records_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id AS record_id", "id % 7 AS account_id", "double(id) AS value"
    )
    store_df = spark.range(0, 20_000, 201, 2).selectExpr(
        "id AS coded_id",
        "id % 7 AS account_id",
        "id % 2 + 1 AS key_id",
        "double(id * (id % 2 + 1)) AS code",
    )
    with metered(spark) as metrics:
        actual = collect_sorted_tuples(
            find_matching_amounts(records_df, store_df, key_ring)
        )
    assert actual == [(i, i % 7, 1, i) for i in range(0, 20_000, 201)]
    assert metrics.rows_shuffled < 4000


def test_full_bloom_filter_has_no_false_negatives_across_types_and_signed_zeros(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "SIEVE_ROWS", 3)
    build_df = spark.range(0, 3000, 10, 1).selectExpr(
        "id", "IF(id < 1500, 0D, double('nan')) AS x"
    )
    probe_df = spark.range(0, 3000, 1, 1).selectExpr(
        "int(id) AS id", "IF(id < 1500, double('-0.0'), double('nan')) AS x"
    )
    passed_ids = [
        row.id
        for row in joins.bloom_prefilter(
            probe_df, SizedFrame(build_df, 300), ["id", "x"]
        ).collect()
    ]
    assert (
        set(range(0, 3000, 10)) <= set(passed_ids)
        and len(set(passed_ids)) == len(passed_ids) < 1000
    )
