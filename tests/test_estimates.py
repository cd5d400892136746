"""Test that sketches, samples and fitted models match brute-force results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ladderkey.functions.numbers import finite_numbers
from ladderkey.operators import sketches
from ladderkey.operators.isotonic import isotonic_fit, pool_adjacent_violators
from ladderkey.operators.leakage import filter_keyed_codes
from ladderkey.operators.piecewise import QuantileEncoder
from ladderkey.plans import encoding, estimates, tuning
from ladderkey.sources.tables import Tables
from tests.comparing import collect_sorted_tuples


@pytest.fixture(params=["standard", "odd", "odd under large-data plans"])
def folder(request, data_root, odd_dir):
    if "large" in request.param:
        request.getfixturevalue("large_data_plans")
    return f"{data_root}/sf0.01" if request.param == "standard" else odd_dir


@pytest.fixture
def amounts(spark, folder):
    return sorted(Tables(spark, folder).numbers().toArrow()["value"].to_pylist())


def grouped(df, key_col, value_col):
    groups = defaultdict(list)
    for key, value in collect_sorted_tuples(df, key_col, value_col):
        groups[key].append(value)
    return groups


def assert_near_rank(sorted_values, value, rank, tolerance):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert lower_rank - tolerance <= rank <= upper_rank + tolerance


def is_non_decreasing(values):
    return all(left <= right for left, right in pairwise(values))


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    values_df = finite_numbers(
        Tables(spark, folder).read("dataset_values"), "value", "dataset_id"
    ).dropna()
    values_by_dataset = grouped(values_df, "dataset_id", "value")
    actual = collect_sorted_tuples(estimates.approx_distinct_thresholds(spark, folder))
    assert [row[:2] for row in actual] == [
        (dataset_id, len(values)) for dataset_id, values in values_by_dataset.items()
    ]
    for dataset_id, _, estimate, threshold in actual:
        distinct_count = len(set(values_by_dataset[dataset_id]))
        assert estimate >= 1
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)
        assert threshold == max(2, math.ceil(estimate / 200))


def test_equi_depth_boundaries_are_within_rank_tolerance(spark, folder, amounts):
    indices, boundaries = zip(
        *collect_sorted_tuples(estimates.approx_equal_depth_cuts(spark, folder))
    )
    assert indices == tuple(range(257))
    assert (boundaries[0], boundaries[-1]) == (amounts[0], amounts[-1])
    assert is_non_decreasing(boundaries)
    for i, boundary in enumerate(boundaries):
        assert_near_rank(
            amounts, boundary, i * len(amounts) / 256, 0.001 * len(amounts) + 1
        )


def test_boundaries_stay_accurate_when_many_sketches_are_merged(spark):
    df = spark.range(3_000_000, numPartitions=64).selectExpr(
        "double(pmod(id * 7919, 3000000)) AS value"
    )
    assert all(
        abs(boundary - i * 30_000) <= 3000
        for i, boundary in sketches.equi_depth_boundaries(df, 100).collect()
    )


def test_approx_code_percentiles_are_within_rank_tolerance(spark, folder):
    stored_df = Tables(spark, folder).read("coded_amounts").select("coded_id", "code")
    decoded_df = stored_df.join(
        encoding.decode_coded_amounts(spark, folder), "coded_id"
    )
    decoded_df = decoded_df.filter("status = 'decoded'")
    codes_by_key = grouped(decoded_df, "key_id", "code")
    decoded_rows = set(collect_sorted_tuples(decoded_df, "key_id", "code", "value"))
    actual = collect_sorted_tuples(estimates.approx_coded_percentiles(spark, folder))
    percentiles = (1, 5, 25, 50, 75, 95, 99)
    assert [row[:3] for row in actual] == [
        (key_id, pct, len(codes_by_key[key_id]))
        for key_id in codes_by_key
        for pct in percentiles
    ]
    assert is_non_decreasing((key_id, code) for key_id, _, _, code, _ in actual)
    for key_id, pct, row_count, code, value in actual:
        assert_near_rank(
            codes_by_key[key_id], code, pct * row_count / 100, 0.005 * row_count + 1
        )
        assert (key_id, code, value) in decoded_rows


def test_approx_range_counts_are_within_tolerance(spark, folder, amounts):
    actual = collect_sorted_tuples(estimates.approx_range_counts(spark, folder))
    requests = collect_sorted_tuples(
        Tables(spark, folder).requests(), "request_id", "low_value", "high_value"
    )
    for (request_id, low, high), (actual_id, estimate) in zip(
        requests, actual, strict=True
    ):
        start = -math.inf if low is None else low
        end = math.inf if high is None else high
        exact_count = (
            bisect_right(amounts, end) - bisect_left(amounts, start)
            if start <= end
            else 0
        )
        is_exact = not start <= end or (low, high) == (None, None)
        assert actual_id == request_id
        assert 0 <= estimate <= len(amounts)
        assert abs(estimate - exact_count) <= (
            0 if is_exact else 0.01 * len(amounts) + 2
        )


def test_approx_frequent_codes_finds_heavy_hitters(spark, folder):
    codes_by_key = grouped(
        filter_keyed_codes(Tables(spark, folder).read("coded_amounts")),
        "key_id",
        "code",
    )
    counts = Counter(
        (key_id, code) for key_id in codes_by_key for code in codes_by_key[key_id]
    )
    actual = collect_sorted_tuples(estimates.approx_frequent_codes(spark, folder))
    assert {row[:2] for row in actual} >= {
        pair
        for pair, count in counts.items()
        if count >= 0.01 * len(codes_by_key[pair[0]])
    }
    for key_id, code, row_count, estimate in actual:
        assert row_count == len(codes_by_key[key_id])
        assert counts[key_id, code] >= 0.005 * row_count
        assert abs(estimate - counts[key_id, code]) <= 0.005 * row_count


def test_sampled_buckets_approximate_full_distribution(spark, folder, amounts):
    ids, lows, highs, sample_counts, full_counts = zip(
        *collect_sorted_tuples(tuning.sampled_buckets(spark, folder))
    )
    assert ids == tuple(range(1, len(ids) + 1))
    assert (*lows, amounts[-1]) == (amounts[0], *highs)
    assert set(highs) <= set(amounts)
    assert list(np.cumsum(full_counts)) == [
        bisect_right(amounts, high) for high in highs
    ]
    assert min(sample_counts) >= 1
    assert (
        abs(sum(sample_counts) - len(amounts) / 10) <= 2 * math.sqrt(len(amounts)) + 2
    )
    assert np.abs(
        np.cumsum(sample_counts) / sum(sample_counts)
        - np.cumsum(full_counts) / sum(full_counts)
    ).max() <= 3 / math.sqrt(sum(sample_counts))


def test_quantile_encoder_approximates_empirical_cdf(spark, folder, amounts):
    ids, values, counts, codes = map(
        np.array,
        zip(*collect_sorted_tuples(estimates.learn_monotone_encoder(spark, folder))),
    )
    assert list(zip(ids, values, counts)) == [
        (i, *pair) for i, pair in enumerate(Counter(amounts).items())
    ]
    assert is_non_decreasing([0, *codes, 1])
    cdf = np.cumsum(counts) / len(amounts)
    errors = np.abs(codes - np.clip(codes, cdf - counts / len(amounts), cdf))
    assert errors.max() <= 0.02


def test_quantile_encoder_handles_save_load_and_constant_column(
    spark, numbers, tmp_path
):
    encoder = QuantileEncoder.fit(numbers([4.5] * 3))
    encoder.save(spark, str(tmp_path))
    assert QuantileEncoder.load(spark, str(tmp_path)) == encoder
    assert len(encoder.knots) == 64
    assert collect_sorted_tuples(encoder.transform(numbers([1, 4.5, 9]))) == [
        (1, 0),
        (4.5, 0),
        (9, 1),
    ]


def reference_isotonic_fit(values, weights):
    """Compute the closed-form isotonic fit: the max over starts of the min over ends of the weighted interval mean."""
    cum_weights = np.r_[0, np.cumsum(weights)]
    cum_weighted_values = np.r_[0, np.cumsum(np.multiply(values, weights))]
    return [
        max(
            (
                (cum_weighted_values[i + 1 :] - cum_weighted_values[start])
                / (cum_weights[i + 1 :] - cum_weights[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(values))
    ]


@given(
    st.lists(
        st.tuples(st.integers(-50, 50).map(float), st.integers(1, 99)),
        min_size=1,
        max_size=25,
    )
)
def test_pool_adjacent_violators_matches_closed_form(points):
    values, weights = map(np.array, zip(*points))
    assert pool_adjacent_violators(values, weights) == pytest.approx(
        reference_isotonic_fit(values, weights), abs=1e-9
    )


@pytest.mark.parametrize(
    "y",
    [
        "x",
        "-x",
        "x % 170",
        "IF(x = 5, 1e4, x)",
        "x + 60 * sin(x / 9)",
        "pmod(hash(x), 7)",
    ],
)
def test_distributed_isotonic_fit_matches_closed_form(spark, large_data_plans, y):
    df = spark.range(400).selectExpr(
        "double(id) AS x", f"double({y}) AS y", "IF(id = 200, 500, 1 + id % 3) AS w"
    )
    ids, values, weights, fitted = zip(
        *collect_sorted_tuples(
            isotonic_fit(df, "x", "y", "w"), "id", "y", "w", "fitted"
        )
    )
    assert ids == tuple(range(400))
    assert is_non_decreasing(fitted)
    assert fitted == pytest.approx(reference_isotonic_fit(values, weights), abs=1e-9)


def test_repair_code_order_restores_monotonicity(spark, folder):
    _, values, counts, codes, repaired = map(
        np.array,
        zip(*collect_sorted_tuples(estimates.repair_code_order(spark, folder))),
    )
    assert is_non_decreasing(values)
    assert not is_non_decreasing(codes)
    assert is_non_decreasing(repaired)
    np.testing.assert_allclose(
        repaired, pool_adjacent_violators(codes, counts), rtol=1e-12
    )


def test_estimates_from_disclosed_values(spark, folder):
    tables = Tables(spark, folder)
    monotone_keys_df = tables.read("issued_keys").filter("key_mode = 'monotone'")
    stored_df = filter_keyed_codes(tables.read("coded_amounts")).join(
        monotone_keys_df, "key_id", "left_semi"
    )
    labelled_df = stored_df.join(
        finite_numbers(tables.read("disclosed_values"), "known_value", "coded_id"),
        "coded_id",
    )
    labels_by_key = grouped(labelled_df, "key_id", "value")
    true_values = dict(
        collect_sorted_tuples(
            encoding.decode_coded_amounts(spark, folder), "coded_id", "value"
        )
    )
    codes_by_id = dict(
        collect_sorted_tuples(
            stored_df.join(labelled_df, "coded_id", "left_anti"), "coded_id", "code"
        )
    )

    actual = collect_sorted_tuples(estimates.learn_values_from_disclosed(spark, folder))
    assert [row[0] for row in actual] == list(codes_by_id)
    assert all(
        (estimate is None) == (key_id not in labels_by_key)
        for _, key_id, estimate in actual
    )
    for key_id, labels in labels_by_key.items():
        curve = sorted(
            {
                (codes_by_id[coded_id], estimate)
                for coded_id, row_key_id, estimate in actual
                if row_key_id == key_id
            }
        )
        assert len(curve) == len(dict(curve))
        assert is_non_decreasing(estimate for _, estimate in curve)
        if len(labels) >= 100 and "sf" in folder:
            scored = [
                (true_values[coded_id], estimate)
                for coded_id, row_key_id, estimate in actual
                if row_key_id == key_id and true_values[coded_id] is not None
            ]
            held_out, predictions = np.array(scored).T
            model_error, baseline_error = (
                np.median(np.abs(held_out - prediction))
                for prediction in (predictions, np.median(labels))
            )
            assert model_error <= baseline_error / 4
