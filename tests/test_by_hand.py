"""Test audit, search and tuning queries on small tables against hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from ladderkey.plans.catalog import all_queries
from tests.comparing import collect_sorted_tuples
from tests.odd_tables import HEADER, write_tables

QUERIES = all_queries()

# Key 1 has slope 2 up to x = 8, then slope 1/4. Key 2 increases until x = 4, decreases until x = 8, then jumps to x - 2.
# Key 3 adds 100.
BUCKETS = [
    (1, 1, 0, 8, 0, 16),
    (1, 2, 8, 136, 16, 48),
    (2, 1, 0, 4, 0, 8),
    (2, 2, 4, 8, 8, 4),
    (2, 3, 8, 16, 6, 14),
    (3, 1, 0, 16, 100, 116),
]
# The finite values are 1, 4, 4, 4, 6, 8, 9 and 40. Key 2 encodes the distinct values up to 9 as 2, 8, 6, 4 and 7.
RECORDS = [
    *[
        (1, 1, "a", "1"),
        (2, 1, "a", "4"),
        (2, 1, "a", "4"),
        (3, 2, "a", "4.0"),
        (4, 2, "A", "6"),
        (5, None, "A", "8"),
    ],
    *[
        (6, 1, None, "9"),
        (7, 1, None, "40"),
        (8, 1, "a", " "),
        (9, 1, "a", "inf"),
        (10, 1, "a", "NaN"),
    ],
]
STORE = {
    "issued_keys": [
        (1, "monotone", datetime(2022, 1, 1)),
        (2, "compat", datetime(2023, 1, 1)),
        (3, "monotone", datetime(2024, 1, 1)),
    ],
    "key_buckets": [(*bucket[:4], 0, 1, 2, *bucket[4:]) for bucket in BUCKETS],
    "amounts": [(*record, None, None, None) for record in RECORDS],
    "accounts": [(1, "retail", None), (2, None, None)],
    # The first six rows decode to 4, 4, 40, 136, 4 and 10.
    "coded_amounts": [
        (1, 1, 1, 8, datetime(2022, 6, 5)),
        (2, 1, 1, 8, datetime(2022, 6, 9)),
        (3, 2, 1, 24, datetime(2023, 1, 1)),
        (4, None, 1, 48, None),
        (5, 1, 3, 104, datetime(2024, 2, 1)),
        (6, 1, 3, 110, datetime(2024, 2, 2)),
        (7, 1, 3, 200, datetime(2024, 2, 3)),
        (8, 2, 2, 7, datetime(2023, 2, 1)),
        (9, 2, 2, 14, datetime(2021, 1, 1)),
        (10, 2, 9, 1, datetime(2024, 2, 1)),
        (11, 2, 1, None, datetime(2022, 2, 1)),
    ],
    "range_requests": [
        *[(1, None, 4, 8, None), (2, 1, None, None, None), (3, None, 8, 4, None)],
        *[(4, 2, 2, 40, None), (4, 2, 2, 40, None), (5, None, None, 3, None)],
    ],
}
EXPECTED_ON_STORE = {
    "profile_raw_values": [
        (None, "finite", 2, 2, 2, 2, 9, 40),
        ("A", "finite", 2, 2, 2, 2, 6, 8),
        ("a", "finite", 4, 3, 3, 2, 1, 4),
        *[
            ("a", kind, 1, 1, 1, None, None, None)
            for kind in ("infinite", "missing", "not_number")
        ],
    ],
    "audit_issued_keys": [(2, 2, True, False, 1), (2, 3, False, True, 2)],
    "audit_order_preservation": [(1, 6, 6, 0, 0), (2, 5, 5, 2, 4), (3, 5, 5, 0, 0)],
    "audit_range_answers": [
        (1, 5, 0, 5, 0),
        (2, 7, 7, 0, 0),
        (3, 0, 0, 0, 0),
        (4, 6, 6, 0, 0),
        (5, 1, 3, 0, 2),
    ],
    "audit_round_trip": [(1, 0, 0, 8, 0), (2, 1, 0, 4, 3), (3, 1, 0, 7, 0)],
    "audit_stored_codes": [
        *[
            (1, "no_code", 1, 0),
            (1, "ok", 4, 1),
            (2, "ambiguous", 1, 0),
            (2, "ok", 1, 0),
        ],
        *[(3, "no_bucket", 1, 0), (3, "ok", 2, 0), (9, "unknown_key", 1, 1)],
    ],
    "audit_code_flatness": [
        (1, 4, 11 / 24, 1 / 3),
        (2, 2, 3 / 4, 1 / 2),
        (3, 2, 7 / 16, 3 / 8),
    ],
    "frequency_leakage": [
        *[(1, 4, 3, 2, 0, 2, 1.5), (2, 2, 2, 2, 0, 1, 1)],
        *[(3, 3, 3, 3, 0, 1, math.log2(3)), (9, 1, 1, 1, 0, 1, 0)],
    ],
    "rank_leakage": [(1, 4, 2, 0), (3, 2, 1, 0)],
    "repair_code_order": [
        (0, 1, 1, 2, 2),
        (1, 4, 3, 8, 6.8),
        (2, 6, 1, 6, 6.8),
        (3, 8, 1, 4, 6.8),
        (4, 9, 1, 7, 7),
    ],
    "rewrite_range_requests": [
        *[
            (1, 1, False, 8, 16),
            (1, 3, False, 104, 108),
            (2, 1, False, 0, 48),
            (2, 3, False, 100, 116),
        ],
        *[
            (3, 1, True, None, None),
            (3, 3, True, None, None),
            (4, 1, False, 4, 24),
            (4, 3, False, 102, 116),
        ],
        *[(5, 1, False, 0, 6), (5, 3, False, 100, 103)],
    ],
    "coded_range_counts": [(1, 3, 2), (2, 4, 2), (3, 0, 0), (4, 1, 1), (5, 0, 0)],
    "coded_range_first_page": [
        *[(1, 1, 1, 4), (1, 2, 2, 4), (1, 3, 5, 4)],
        *[(2, 1, 1, 4), (2, 2, 2, 4), (2, 3, 5, 4), (2, 4, 6, 10), (4, 1, 3, 40)],
    ],
    "stream_range_answers": [
        (1, 4, 4),
        (2, 4, 10),
        (3, None, None),
        (4, 40, 40),
        (5, None, None),
    ],
    "coded_top_per_account": [
        (1, 1, 6, 3, 10),
        (1, 2, 1, 1, 4),
        (1, 3, 2, 1, 4),
        (2, 1, 3, 1, 40),
    ],
    "coded_order_statistics": [
        (1, None, 2, 24, 40, 40, 136),
        (1, "retail", 2, 8, 4, 4, 4),
        (3, "retail", 2, 104, 4, 4, 10),
    ],
    "coded_band_histogram": [
        *[(None, 2, 1, 0), (date(2022, 6, 1), 1, 2, 1)],
        *[(date(2023, 1, 1), 1, 1, 1), (date(2024, 2, 1), 1, 2, 1)],
    ],
    "coded_equality_join": [(2, 1, 3, 1)],
    "write_sorted_codes": [
        *[(1, 1, 8, 0), (2, 1, 8, 1), (3, 1, 24, 2), (4, 1, 48, 3), (5, 3, 104, 0)],
        *[(6, 3, 110, 1), (7, 3, 200, 2), (8, 2, 7, 0), (9, 2, 14, 1), (10, 9, 1, 0)],
    ],
}

# Piecewise linear with slopes 1, 8 and 9 and breakpoints at ids 100 and 200. Id 50 is 0.5 too high; id 100 has three rows.
PIECEWISE_VALUES = [
    *range(50),
    50.5,
    *range(51, 100),
    100,
    100,
    *range(100, 900, 8),
    *range(900, 2701, 9),
]
EXPECTED_ON_PIECEWISE = {
    "bucket_fit_errors": [
        (1, 101, 0.5, 0.5 / 101, 50),
        (2, 101, 0, 0, 100),
        (3, 201, 0, 0, 200),
    ],
    "fit_bucket_lines": [
        (1, 101, 1, 50 + 0.5 / 101, 85_850 / (85_850 + 25 / 101), 1),
        (2, 101, 8, 500, 1, 8),
        (3, 201, 9, 1800, 1, 9),
    ],
    "threshold_sweep": [
        (64, 8, 4, 24.5 / (8 * 51), 9),
        (256, 3, 2, 0.5 / 403, 4),
        *[(threshold, 1, 0, 124_999.5 / 401, 0) for threshold in (1024, 4096)],
    ],
    "bucketize_by_error": [
        (1, 0, 100, 0, 100, 0.5),
        (2, 100, 200, 100, 900, 0),
        (3, 200, 400, 900, 2700, 0),
    ],
    "merge_small_buckets": [(1, 0, 200, 0, 900, 2), (2, 200, 400, 900, 2700, 1)],
}
# Evenly spaced values are split in half recursively.
EXPECTED_ON_EVEN_STEPS = {
    "tune_threshold": [(16, 65, 16), (128, 9, 128), (1024, 2, 1024)]
}
EXPECTED = EXPECTED_ON_STORE | EXPECTED_ON_PIECEWISE | EXPECTED_ON_EVEN_STEPS


def make_amounts_table(values):
    return {
        "amounts": [
            (record_id, None, None, str(value), None, None, None)
            for record_id, value in enumerate(values)
        ]
    }


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dirs = {}
    for tables, names in (
        (STORE, EXPECTED_ON_STORE),
        (make_amounts_table(PIECEWISE_VALUES), EXPECTED_ON_PIECEWISE),
        (make_amounts_table(range(1025)), EXPECTED_ON_EVEN_STEPS),
    ):
        data_dirs |= dict.fromkeys(
            names, write_tables(tmp_path_factory.mktemp("by-hand"), tables)
        )
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda name: collect_sorted_tuples(
                    QUERIES[name](spark, data_dirs[name])
                ),
                name,
            )
            for name in data_dirs
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-12, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    assert [
        tuple(map(approx_if_float, row)) for row in results[name].result()
    ] == EXPECTED[name]


def test_sort_values_returns_ascending_order(spark, tmp_path):
    lines = [HEADER, *(f"r,b,{value * 37 % 101}" for value in range(202))]
    data_dir = write_tables(
        tmp_path,
        {"csv_lines": [(1, line_no, line) for line_no, line in enumerate(lines, 1)]},
    )
    assert [
        row.value for row in QUERIES["sort_values"](spark, data_dir).collect()
    ] == list(range(101))


def test_overflowing_datasets_get_null_codes_without_affecting_others(spark, tmp_path):
    values_by_dataset = {
        1: [0, 1, 1e308],
        2: [-1.5e308, 0, 1, 1.5e308],
        3: [0, 1, 3],
        4: [-1.797e308, -1.796e308, -1.79e308],
    }
    rows = [
        (i, dataset_id, str(value))
        for dataset_id, values in values_by_dataset.items()
        for i, value in enumerate(values)
    ]
    datasets = [(dataset_id, None, 2) for dataset_id in values_by_dataset]
    data_dir = write_tables(tmp_path, {"datasets": datasets, "dataset_values": rows})
    encoded_df = QUERIES["encode_dataset_values"](spark, data_dir)
    assert encoded_df.count() == len(rows)
    non_null_df = encoded_df.filter("bucket_id IS NOT NULL OR code IS NOT NULL")
    assert collect_sorted_tuples(non_null_df, "dataset_id", "bucket_id") == [
        (3, 1),
        (3, 1),
        (3, 2),
    ]
    audit_df = QUERIES["audit_compat_formulas"](spark, data_dir)
    assert collect_sorted_tuples(
        audit_df.filter("dataset_id IN (1, 3)"), "bucket_count"
    ) == [(2,), (2,)]
    assert collect_sorted_tuples(audit_df.filter("dataset_id IN (2, 4)")) == [
        (dataset_id, *[None] * 5, False) for dataset_id in (2, 4)
    ]
    assert collect_sorted_tuples(
        QUERIES["build_dataset_keys"](spark, data_dir), "dataset_id"
    ) == [(3,), (3,)]
