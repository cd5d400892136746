"""Test the results and shuffle volume of the range min/max index. The key, stored codes and requests are synthetic."""

from datetime import datetime
from itertools import product

import pytest

from ladderkey.operators import range_search, scans
from ladderkey.operators.key_ring import KeyRing
from ladderkey.operators.range_search import RangeMinMaxIndex
from ladderkey.sources.tables import SCHEMAS
from tests.metering import metered

STORE_SCHEMA = "account_id long, key_id long, code double"
REQUEST_SCHEMA = "request_id long, account_id long, low_value double, high_value double"


@pytest.fixture
def ring(spark):
    """Return a key ring with a single key that encodes x in [0, 1024] as 2 * x."""
    buckets_df = spark.createDataFrame(
        [(1, 1, 0.0, 1024.0, 0.0, 2.0, 1, 0.0, 2048.0)], SCHEMAS["key_buckets"]
    )
    issued_keys_df = spark.createDataFrame(
        [(1, "monotone", datetime(2024, 1, 1))], SCHEMAS["issued_keys"]
    )
    return KeyRing(buckets_df, issued_keys_df)


def test_shuffles_stored_codes_once_per_scope_and_narrow_requests_once(
    spark, ring, monkeypatch
):
    monkeypatch.setattr(scans, "SLICE_ROWS", (1, 5_000_000))
    stored_df = spark.range(2000, numPartitions=2).selectExpr(
        "id % 500 AS account_id", "1L AS key_id", "id + 0D AS code"
    )
    with metered(spark) as build_metrics:
        index = RangeMinMaxIndex(stored_df, ring)
    assert build_metrics.rows_shuffled < 2.2 * 2000

    null_bounds = "double(NULL) AS low_value", "double(NULL) AS high_value"
    requests_df = spark.range(500, numPartitions=1).selectExpr(
        "id AS request_id", "id AS account_id", *null_bounds
    )
    with metered(spark) as query_metrics:
        actual = index.answer(requests_df).collect()
    assert sorted(actual) == [
        (request_id, request_id / 2, (request_id + 1500) / 2)
        for request_id in range(500)
    ]
    assert query_metrics.rows_shuffled < 3.2 * 500


def test_results_are_exact_for_duplicates_nulls_and_partition_boundaries(
    spark, ring, monkeypatch
):
    monkeypatch.setattr(scans, "SLICE_ROWS", (1, 5_000_000))
    monkeypatch.setattr(range_search, "PART_ROWS_PER_ROOT", 1)
    plaintext_rows = [*product([None, 0, 7], range(0, 40, 2)), *[(7, 10)] * 100]
    undecodable_rows = [
        (7, 1, None),
        (7, None, 2.0),
        (7, 9, 2.0),
        (7, 1, float("nan")),
        (7, 1, 5000.0),
    ]
    stored_df = spark.createDataFrame(
        [
            *((account_id, 1, 2.0 * x) for account_id, x in plaintext_rows),
            *undecodable_rows,
        ],
        STORE_SCHEMA,
    )
    bounds = [None, *map(float, range(-1, 41))]
    requests = [
        (request_id, *request)
        for request_id, request in enumerate(product([None, 0, 7, 8], bounds, bounds))
    ]

    def compute_expected(request_id, account_id, low, high):
        in_scope = [
            x
            for row_account_id, x in plaintext_rows
            if account_id in (None, row_account_id)
        ]
        matches = [
            x
            for x in in_scope
            if (low is None or low <= x) and (high is None or x <= high)
        ]
        return request_id, min(matches, default=None), max(matches, default=None)

    result_df = RangeMinMaxIndex(stored_df, ring).answer(
        spark.createDataFrame(requests, REQUEST_SCHEMA)
    )
    assert sorted(result_df.collect()) == [
        compute_expected(*request) for request in requests
    ]


def test_empty_index_returns_nulls(spark, ring):
    index = RangeMinMaxIndex(spark.createDataFrame([], STORE_SCHEMA), ring)
    assert index.answer(
        spark.createDataFrame([(1, None, None, None)], REQUEST_SCHEMA)
    ).collect() == [(1, None, None)]
