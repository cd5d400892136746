"""Audits of issued keys and the stored codes they produced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ladderkey.functions.numbers import double_sql
from ladderkey.operators.codec import decode_in_bucket
from ladderkey.operators.crossings import crossing_weights
from ladderkey.operators.curve import build_curves
from ladderkey.operators.intervals import IntervalIndex
from ladderkey.operators.joins import join_sized, union_by_name
from ladderkey.operators.key_ring import (
    IssuedKey,
    KeyRing,
    cross_join_keys,
    key_filter_sql,
    with_key_bounds,
)
from ladderkey.operators.range_search import rewrite_requests
from ladderkey.operators.ranking import count_by
from ladderkey.operators.scans import max_aggregate, scan, total, sum_weights_in_ranges
from ladderkey.workspace import (
    SizedFrame,
    materialize,
    materialize_with_metrics,
    materialize_with_count,
)

FLATNESS_BINS = 2048

_LESSER = "least(min_encrypted_value, max_encrypted_value)"
_GREATER = "greatest(min_encrypted_value, max_encrypted_value)"


def find_invalid_buckets(stored_df: DataFrame, ring: KeyRing) -> DataFrame:
    """Return buckets that are reversed or start below an earlier bucket's maximum code.

    ``stored_rows`` is the number of stored rows in each bucket's code range.
    """
    running_max_df = scan(
        ring.buckets,
        ["bucket_no"],
        {"top": max_aggregate(_GREATER)},
        by=["key_id"],
        group_rows=ring.largest,
    )
    invalid_df = running_max_df.selectExpr(
        "key_id",
        "bucket_no",
        "max_encrypted_value <= min_encrypted_value AS is_reversed",
        "coalesce(min_encrypted_value < top, false) AS falls_back",
        f"{_LESSER} AS low",
        f"{_GREATER} AS high",
    ).filter("is_reversed OR falls_back")
    # Codes between the same two bounds share the same buckets, so pre-aggregate to avoid shuffling the stored rows.
    by_tile = (
        _with_tile(stored_df, ring)
        .filter("tile IS NOT NULL")
        .groupBy("key_id", "tile.cut", expr("code = tile.cut"))
    )
    points_df = materialize(
        by_tile.agg(expr("min(code) AS x"), expr("count(*) AS weight"))
    )
    counts_df = sum_weights_in_ranges(
        points_df, invalid_df, ["key_id"], ["bucket_no", "is_reversed", "falls_back"]
    )
    return counts_df.withColumnRenamed("weight", "stored_rows")


def check_order_preservation(numbers: DataFrame, ring: KeyRing) -> DataFrame:
    """Count the distinct encoded values, distinct codes and inverted pairs for each key.

    Comparing adjacent values is enough for keys whose codes never decrease. Only the rest need a full inversion count.
    """
    values_df = build_curves(
        count_by(numbers, "value").selectExpr("0L AS column_id", "value", "cnt")
    ).neighbours()
    key = ring.open(ring.keys)
    step_stats = key.encode(
        key.encode(cross_join_keys(values_df, ring.keys)), "previous", "previous_code"
    ).groupBy("key_id")
    step_stats = step_stats.agg(
        expr("count(code) AS coded_values"),
        expr("count_if(code = previous_code) AS level_steps"),
        expr("count_if(code < previous_code) AS falling_steps"),
    )
    step_stats, non_monotone_keys = _materialize_and_find_keys(
        step_stats, "falling_steps > 0", ring
    )
    encoded_df = key.encode(cross_join_keys(values_df, non_monotone_keys)).filter(
        "code IS NOT NULL"
    )
    points_df = encoded_df.selectExpr(
        "key_id", "bucket_no", "code", "value", "1L AS weight"
    )
    combined_df = union_by_name(
        ring.ids(),
        step_stats.withColumn(
            "distinct_codes",
            expr("IF(falling_steps = 0, coded_values - level_steps, 0)"),
        ),
        encoded_df.select("key_id", "code")
        .distinct()
        .selectExpr("key_id", "1L AS distinct_codes"),
        crossing_weights(
            points_df, _bucket_code_ranges(ring, non_monotone_keys), ["value"]
        ).selectExpr("key_id", "later_below AS inverted_pairs"),
    )
    count_columns = [
        "coded_values",
        "distinct_codes",
        "falling_steps",
        "inverted_pairs",
    ]
    return combined_df.groupBy("key_id").agg(
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns]
    )


def count_range_query_errors(
    numbers: DataFrame, requests_df: DataFrame, ring: KeyRing, keys: Sequence[IssuedKey]
) -> DataFrame:
    """Count the expected, returned, missed and extra rows of a range query on codes, per request and key."""
    points_df = (
        ring.open(keys)
        .encode(cross_join_keys(count_by(numbers, "value"), keys))
        .filter("code IS NOT NULL")
    )
    points_df = materialize(points_df.withColumnRenamed("cnt", "weight"))
    ranges_df = materialize(rewrite_requests(requests_df, ring, keys))

    unpivot_expr = "stack(2, 'value', low_end, high_end, 'code', low_code, high_code) AS (axis, low, high)"
    range_counts_df = sum_weights_in_ranges(
        points_df.selectExpr(
            "key_id", "weight", "stack(2, 'value', value, 'code', code) AS (axis, x)"
        ),
        ranges_df.selectExpr("key_id", "request_id", unpivot_expr).filter(
            "low <= high"
        ),
        ["key_id", "axis"],
        ["request_id"],
    )
    # Misses below low_code = rows below it after low_end, minus those after high_end. Likewise above high_code.
    corners_df = ranges_df.filter("low_code <= high_code").selectExpr(
        "key_id",
        "request_id",
        "0L AS weight",
        """stack(4, low_bucket, low_code, 1, 0, high_bucket, low_code, -1, 0,
                    high_bucket, high_code, 0, 1, low_bucket, high_code, 0, -1) AS (bucket_no, code, below, above)""",
    )
    crossings_df = crossing_weights(
        union_by_name(points_df, corners_df),
        _bucket_code_ranges(ring, keys),
        ["value", "request_id"],
    )
    combined_df = union_by_name(
        ranges_df.selectExpr(
            "request_id", "key_id", "low_code > high_code AS is_swapped"
        ),
        range_counts_df,
        crossings_df.filter("request_id IS NOT NULL").selectExpr(
            "request_id",
            "key_id",
            "below * later_below + above * earlier_above AS missed",
        ),
    )
    totals_df = combined_df.groupBy("request_id", "key_id").agg(
        expr("sum(IF(axis = 'value', weight, 0)) AS true_rows"),
        expr("sum(IF(axis = 'code', weight, 0)) AS returned_rows"),
        expr("IF(any(is_swapped), true_rows, coalesce(sum(missed), 0)) AS missed_rows"),
    )
    return totals_df.withColumn(
        "extra_rows", expr("returned_rows - (true_rows - missed_rows)")
    )


def check_round_trip(numbers: DataFrame, ring: KeyRing, tolerance: float) -> DataFrame:
    """Count rows per key by round-trip outcome: not encoded, not decodable, within ``tolerance`` or outside it."""
    encoded_df = ring.open(ring.keys).encode(
        cross_join_keys(count_by(numbers, "value"), ring.keys)
    )
    decode_index = IntervalIndex(_build_decode_lookup(ring), "low", "high", ["key_id"])
    join_condition = (
        "bucket.low = bucket.high OR (bucket.low < code AND code < bucket.high)"
    )
    round_trip_df = decode_index.join(
        encoded_df, "code", "bucket", "left", join_condition
    )
    round_trip_df = round_trip_df.withColumn(
        "decoded", decode_in_bucket("bucket", "code")
    ).drop("bucket")
    is_close = f"abs(decoded - value) <= {double_sql(tolerance)}"
    outcomes = {
        "uncoded_rows": "code IS NULL",
        "lost_rows": "code IS NOT NULL AND decoded IS NULL",
        "recovered_rows": is_close,
        "wrong_rows": f"NOT {is_close}",
    }
    agg_exprs = [
        expr(f"coalesce(sum(cnt) FILTER (WHERE {condition}), 0) AS {name}")
        for name, condition in outcomes.items()
    ]
    return union_by_name(round_trip_df, ring.ids()).groupBy("key_id").agg(*agg_exprs)


def count_code_statuses(stored_df: DataFrame, ring: KeyRing) -> DataFrame:
    """Count stored rows per key and status, and how many used a key other than the one active at write time."""
    status = f"""CASE WHEN NOT {key_filter_sql(ring.keys)} THEN 'unknown_key'
                      WHEN code IS NULL THEN 'no_code'
                      WHEN tile IS NULL OR (code < tile.cut AND tile.depth = 0) THEN 'no_bucket'
                      WHEN tile.depth - IF(code = tile.cut, tile.closing, 0) >= 2 THEN 'ambiguous' ELSE 'ok' END"""
    return (
        _with_tile(stored_df, ring)
        .withColumn("in_force", ring.in_force("stored_at"))
        .groupBy("key_id", expr(f"{status} AS status"))
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(key_id != in_force) AS wrong_key_rows"),
        )
    )


def measure_code_uniformity(stored_df: DataFrame, ring: KeyRing) -> DataFrame:
    """Compute each key's mean normalized code position and exact Kolmogorov distance from the uniform distribution.

    A histogram bounds the distance within each bin, so only the few bins that could contain the maximum are sorted.
    """
    keys = [key for key in ring.keys if key.least_code < key.greatest_code]
    in_range_df = with_key_bounds(stored_df, keys).filter(
        "code BETWEEN least_code AND greatest_code"
    )
    position_expr = "try_divide(code - least_code, greatest_code - least_code)"
    positions_df = in_range_df.selectExpr(
        "key_id", f"{position_expr} AS u", f"floor(u * {FLATNESS_BINS}) AS bin"
    )
    bin_columns = ["key_id", "bin"]

    def distance_sql(last_position: str, first_position: str) -> str:
        return f"greatest((below + cnt) / m - {last_position}, {first_position} - below / m)"

    bin_aggs = [
        "count(*) AS cnt",
        "sum(u) AS sum_u",
        "min(u) AS min_u",
        "max(u) AS max_u",
    ]
    bins_df, bin_count = materialize_with_count(
        positions_df.groupBy(*bin_columns).agg(*map(expr, bin_aggs))
    )
    bins_df = scan(
        bins_df,
        ["bin"],
        {"below": total("cnt")},
        {"m": total("cnt")},
        ["key_id"],
        bin_count,
    )
    bins_df = scan(
        bins_df,
        ["bin"],
        {},
        {"reached": max_aggregate(distance_sql("max_u", "min_u"))},
        ["key_id"],
        bin_count,
    )
    candidates_df = bins_df.filter(
        f"{distance_sql('min_u', 'max_u')} > reached"
    ).selectExpr(*bin_columns, "m", "below AS below_bin")

    refined_df = count_by(
        join_sized(positions_df, SizedFrame(candidates_df, bin_count), bin_columns),
        *bin_columns,
        "m",
        "below_bin",
        "u",
    )
    refined_df, row_count = materialize_with_count(refined_df)
    refined_df = scan(
        refined_df,
        ["u"],
        {"below_in_bin": total("cnt")},
        by=bin_columns,
        group_rows=row_count,
    )
    refined_df = refined_df.withColumn("below", expr("below_bin + below_in_bin"))
    combined_df = union_by_name(
        bins_df, refined_df.selectExpr("key_id", f"{distance_sql('u', 'u')} AS reached")
    )
    key_aggs = [
        "sum(cnt) AS row_count",
        "sum(sum_u) / sum(cnt) AS mean_position",
        "max(reached) AS distance",
    ]
    return combined_df.groupBy("key_id").agg(*map(expr, key_aggs))


def _materialize_and_find_keys(
    rows: DataFrame, condition: str, ring: KeyRing
) -> tuple[DataFrame, list[IssuedKey]]:
    """Materialize ``rows`` and return them with the keys that have a row matching ``condition``."""
    rows, metrics = materialize_with_metrics(
        rows, ids=f"array_join(collect_set(IF({condition}, key_id, NULL)), ' ')"
    )
    key_ids = set(map(int, metrics["ids"].split()))
    return rows, [key for key in ring.keys if key.key_id in key_ids]


def _bucket_code_ranges(ring: KeyRing, keys: Sequence[IssuedKey]) -> SizedFrame:
    """Return the code range each bucket can produce. Rounding may push the last code past the stored bound."""
    buckets_df, bucket_count = ring.open(keys).buckets
    endpoints = "min_encrypted_value, min_encrypted_value + (max_encrypted_value - min_encrypted_value)"
    ranges_df = buckets_df.selectExpr(
        "key_id",
        "bucket_no",
        "max_encrypted_value < min_encrypted_value AS is_reversed",
        f"least({endpoints}) AS least_code",
        f"greatest({endpoints}) AS greatest_code",
    )
    return SizedFrame(ranges_df, bucket_count)


def _code_space_coverage(ring: KeyRing) -> SizedFrame:
    """Split each key's code space into tiles, the segments between consecutive bucket bounds.

    ``depth`` counts the ranges covering a tile, and ``closing`` counts those that end at its upper bound.
    """
    has_width = "int(min_encrypted_value != max_encrypted_value)"
    unpivot_expr = f"stack(2, {_LESSER}, {has_width}, 0, {_GREATER}, 0, {has_width}) AS (cut, opens, closes)"
    bounds_df = ring.buckets.selectExpr("key_id", unpivot_expr)
    bound_counts_df = bounds_df.groupBy("key_id", "cut").agg(
        expr("sum(opens) AS opening"), expr("sum(closes) AS closing")
    )
    prefix_aggs = {
        "depth": total("opening - closing"),
        "previous_cut": max_aggregate("cut"),
    }
    tiles_df = scan(
        bound_counts_df,
        ["cut"],
        prefix_aggs,
        by=["key_id"],
        group_rows=2 * ring.largest,
    )
    return materialize_with_count(tiles_df.fillna({"previous_cut": float("-inf")}))


def _with_tile(stored_df: DataFrame, ring: KeyRing) -> DataFrame:
    """Add the ``tile`` from ``_code_space_coverage`` that contains each row's code, or null if there is none."""
    tile_index = IntervalIndex(
        _code_space_coverage(ring), "previous_cut", "cut", ["key_id"]
    )
    return tile_index.join(
        stored_df, "code", "tile", "left", "code > tile.previous_cut"
    )


def _build_decode_lookup(ring: KeyRing) -> SizedFrame:
    """Map each bound, and each open interval between bounds, to the lowest-numbered increasing bucket covering it.

    Each entry spans ``low`` to ``high``. Resolving overlaps in the lookup leaves one join candidate per code,
    regardless of how many buckets contain it.
    """
    tile_buckets_df = ring.open(ring.keys).with_every_code_bucket(
        _code_space_coverage(ring).frame, "cut"
    )
    intervals_df = tile_buckets_df.selectExpr(
        "bucket.*", "explode(array(previous_cut, cut)) AS low", "cut AS high"
    )
    bound_columns = "min_value, max_value, min_encrypted_value, max_encrypted_value"
    first_buckets = intervals_df.filter("min_encrypted_value <= low").groupBy(
        "key_id", "low", "high"
    )
    first_buckets = first_buckets.agg(
        expr(f"min_by(struct({bound_columns}), bucket_no) AS line")
    )
    return materialize_with_count(
        first_buckets.select("key_id", "low", "high", "line.*")
    )
