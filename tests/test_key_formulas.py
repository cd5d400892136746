"""Test the key formulas on keys small enough to verify by hand."""

import math

import pytest

from ladderkey.errors import InvalidKeyError
from ladderkey.operators.codec import Key
from ladderkey.operators.curve import build_curve
from ladderkey.operators.flattening import CompatKey
from ladderkey.operators.scaling import fit_monotone_key
from ladderkey.operators.splitting import split
from tests.comparing import collect_sorted_tuples

THREE_BUCKETS = [1, 2, 3, 3, 5, 7, 15, 23]


def compat_key(values_df, threshold):
    return CompatKey(split(build_curve(values_df), threshold).leaves())


def assert_columns(key_df, **expected):
    rows = key_df.orderBy("bucket_id").collect()
    for name, values in expected.items():
        assert [row[name] for row in rows] == pytest.approx(values, rel=1e-12), name


def test_compat_key_with_three_buckets(numbers):
    key_df = compat_key(numbers(THREE_BUCKETS), 3).checked_bounds()
    assert_columns(
        key_df,
        min_id=[0, 2, 4],
        max_value=[3, 7, 23],
        gradient=[1, 2, 8],
        intercept=[1, -1, -25],
        n=[4, 4, 3],
        quadratic_coefficient=[1 / 2, -1, -4 / 25],
        min_scale_factor=[2, -1 / 3, -50 / 99],
        minimum_width=[8, 4, 416 / 33],
        k=[416 / 33] * 3,
        scale_factor=[416 / 33, -1 / 3, -50 / 99],
        min_encrypted_value=[219 / 11, 211 / 3, 223 / 3],
        max_encrypted_value=[211 / 3, 223 / 3, 2869 / 33],
        min_predict=[208 / 11, 2, 14 / 33],
        max_predict=[1040 / 11, 14, 3082 / 99],
        flat_min_value=[208 / 11] * 3,
    )
    assert (
        collect_sorted_tuples(key_df, "max_remainder.*")
        == [pytest.approx((1, 1 / 2, 416 / 33))] * 3
    )


def test_monotone_key_with_three_buckets_encodes_and_decodes(numbers):
    buckets = fit_monotone_key(numbers(THREE_BUCKETS), 3)
    assert_columns(
        buckets.frame,
        quadratic_coefficient=[1 / 2, 0, 0],
        k=[32] * 3,
        scale_factor=[32, 32, 6],
        min_encrypted_value=[1, 129, 257],
        max_encrypted_value=[129, 257, 353],
    )
    expected_codes = {
        1: 1,
        2: 65,
        3: 129,
        5: 193,
        7: 257,
        15: 305,
        23: 353,
        0: None,
        24: None,
        math.inf: None,
        None: None,
    }
    key = Key(buckets)
    encoded_df = key.encode(numbers(expected_codes))
    assert dict(collect_sorted_tuples(encoded_df, "value", "code")) == expected_codes
    assert key.decode(encoded_df, value="back").filter("back = value").count() == 7


def test_zero_intercept_gives_zero_quadratic_coefficient(numbers):
    key_df = compat_key(numbers([0, 1, 3, 8]), 4).checked_bounds()
    assert_columns(key_df, quadratic_coefficient=[0], k=[16], scale_factor=[8])
    assert_columns(key_df, min_encrypted_value=[0], max_encrypted_value=[64])


def test_width_lookup_uses_coefficients_of_containing_bucket(numbers):
    key_df = compat_key(numbers([1, 2, 4]), 2).checked_bounds()
    assert_columns(
        key_df,
        source_bucket_id=[1, 1],
        min_encrypted_value=[9, 17],
        max_encrypted_value=[17, 115 / 3],
    )


@pytest.mark.parametrize(
    ("values", "threshold", "bounds"),
    [
        ([-8, -7, -4, 0, 10], 3, [(1, -165.538, -166.308)]),
        ([0.1, 0.7, 0.9], 2, [(1, 0.62, 15.5), (2, 11.82, 10.38)]),
    ],
    ids=["negative values", "rounding decides what fits"],
)
def test_compat_bounds_can_decrease(numbers, values, threshold, bounds):
    key_df = compat_key(numbers(values), threshold).checked_bounds()
    actual = collect_sorted_tuples(
        key_df, "bucket_id", "min_encrypted_value", "max_encrypted_value"
    )
    assert actual[: len(bounds)] == [
        pytest.approx(bucket, abs=1e-3) for bucket in bounds
    ]


@pytest.mark.parametrize(
    ("values", "threshold", "fault"),
    [
        ([100, 101, 103, 108], 4, "failed lookup in bucket 1"),
        ([-0.5, 0.5, 5], 2, "zero denominator in bucket 1"),
    ],
)
def test_compat_errors_identify_bucket_and_do_not_affect_monotone_keys(
    numbers, values, threshold, fault
):
    with pytest.raises(InvalidKeyError, match=fault):
        compat_key(numbers(values), threshold).checked_bounds()
    assert fit_monotone_key(numbers(values), threshold).rows >= 1


def test_failed_width_lookup_nulls_only_values_that_use_that_width(numbers):
    values_df = numbers([100, 101, 103, 108])
    flat_values = dict(
        collect_sorted_tuples(
            compat_key(values_df, 4).flatten(values_df.union(numbers([7]))),
            "value",
            "flat_value",
        )
    )
    assert [value for value, result in flat_values.items() if result is None] == [
        7,
        108,
    ]


def test_compat_key_on_events_dataset(spark, data_root):
    key_df = compat_key(
        spark.read.parquet(f"{data_root}/sf0.01/events.parquet"), 256
    ).checked_bounds()
    rows = collect_sorted_tuples(
        key_df,
        "bucket_id",
        "min_id",
        "max_id",
        "n",
        "k",
        "min_encrypted_value",
        "max_encrypted_value",
    )
    assert sum(row[3] for row in rows) == 10070
    assert rows[0] == (
        1,
        0,
        53,
        121,
        535.0350515022175,
        683.0948272580426,
        65422.33605902635,
    )
    assert rows[-1] == (
        47,
        6491,
        6582,
        93,
        535.0350515022175,
        18770544.493644204,
        18869379.78824363,
    )
