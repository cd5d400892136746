"""Measure how current data fits an issued key, and update keys without invalidating stored codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from ladderkey.functions.formulas import rescale
from ladderkey.functions.numbers import double_sql
from ladderkey.operators.codec import CODE_BOUNDS, VALUE_BOUNDS
from ladderkey.operators.curve import build_curves
from ladderkey.operators.joins import broadcast_if_small, join_sized, union_by_name
from ladderkey.operators.key_ring import KeyRing, cross_join_keys
from ladderkey.operators.ranking import count_by
from ladderkey.operators.scans import ROW_COUNT, scan, total
from ladderkey.operators.splitting import split
from ladderkey.workspace import SizedFrame, materialize_with_count


def recount_buckets(numbers: DataFrame, ring: KeyRing) -> DataFrame:
    """Return the current row count, distinct count and row share relative to build time for each bucket of every key."""
    bucketed_counts = ring.open(ring.keys).with_every_bucket(
        cross_join_keys(count_by(numbers, "value"), ring.keys)
    )
    all_buckets = ring.buckets.select("key_id", "bucket_no", "built_rows")
    combined = union_by_name(
        bucketed_counts.select("key_id", "bucket.bucket_no", "cnt"), all_buckets
    )
    bucket_stats = combined.groupBy("key_id", "bucket_no").agg(
        expr("coalesce(sum(cnt), 0) AS n"),
        expr("count(cnt) AS distinct_values"),
        expr("max(built_rows) AS built"),
    )
    key_totals = {"key_n": total("n"), "key_built": total("built")}
    return scan(
        bucket_stats, ["bucket_no"], {}, key_totals, ["key_id"], ring.largest
    ).selectExpr(
        "key_id",
        "bucket_no",
        "n",
        "distinct_values",
        "try_divide(n, key_n) / (built / key_built) AS load_ratio",
    )


def measure_drift(numbers: DataFrame, ring: KeyRing, period_col: str) -> DataFrame:
    """Return the maximum distance between the data's CDF and the current key's for each value of ``period_col``.

    Between two non-empty buckets, the data's CDF is constant while the key's only increases, so the distance
    peaks just before or at a non-empty bucket. Empty buckets can therefore be skipped.
    """
    current_key = ring.current
    opened_key, keyed_rows = ring.under_current(numbers)
    overflow_bucket_no = current_key.bucket_count + 1
    bucket_no_sql = f"IF({current_key.is_below('value')}, 1, coalesce(bucket.bucket_no, {overflow_bucket_no}))"
    histogram = opened_key.with_bucket(keyed_rows).groupBy(
        period_col, expr(f"{bucket_no_sql} AS bucket_no")
    )
    histogram = histogram.agg(
        expr("count(*) AS n"),
        expr(f"count_if({current_key.is_below('value')}) AS below"),
    )
    histogram = scan(
        histogram,
        ["bucket_no"],
        {"n_before": total("n")},
        {"row_count": total("n")},
        [period_col],
        overflow_bucket_no,
    )

    buckets, bucket_count = opened_key.buckets
    baseline = scan(
        buckets,
        ["bucket_no"],
        {"built_before": total("built_rows")},
        by=["key_id"],
        group_rows=bucket_count,
    )
    baseline_cdf = baseline.selectExpr(
        "bucket_no",
        f"built_before / {current_key.built_rows}L AS share_before",
        f"(built_before + built_rows) / {current_key.built_rows}L AS share",
    )
    distances_sql = "abs(n_before / row_count - coalesce(share_before, 1)), abs((n_before + n) / row_count - share)"
    return (
        histogram.join(
            broadcast_if_small(SizedFrame(baseline_cdf, bucket_count)),
            "bucket_no",
            "left",
        )
        .groupBy(period_col, "row_count")
        .agg(
            expr("sum(below) AS below_rows"),
            expr(f"sum(IF(bucket_no = {overflow_bucket_no}, n, 0)) AS above_rows"),
            expr(f"max(greatest({distances_sql})) AS drift"),
        )
    )


def refine_key(numbers: DataFrame, ring: KeyRing) -> DataFrame:
    """Split each bucket of the current key that has more than twice the average number of distinct values.

    Each new boundary uses its existing code, so all codes are preserved up to rounding. The result has the
    stored key columns plus ``old_bucket_no``, with ``built_rows`` computed from the current data.
    """
    old_buckets, old_bucket_count = ring.open([ring.current]).buckets
    bounds = old_buckets.selectExpr(
        "explode(array(min_value, max_value)) AS value", "0L AS cnt"
    )
    points = (
        union_by_name(numbers.selectExpr("value", "1L AS cnt"), bounds)
        .groupBy("value")
        .agg(expr("sum(cnt) AS cnt"))
    )
    opened_key, points = ring.under_current(points)
    bucket_points = opened_key.with_every_bucket(points).selectExpr(
        "key_id", "bucket.bucket_no AS column_id", "value", "cnt"
    )
    bucket_points, point_count = materialize_with_count(bucket_points)
    threshold = -(-2 * (point_count - old_bucket_count + 1) // old_bucket_count)

    # Treat each oversized bucket as a separate curve, with ids continuing from the preceding buckets.
    bucket_sizes = bucket_points.groupBy("key_id", "column_id").agg(
        expr("count(*) AS points"), expr("sum(cnt) AS n")
    )
    bucket_sizes = scan(
        bucket_sizes,
        ["column_id"],
        {"origin": total("points - 1")},
        by=["key_id"],
        group_rows=old_bucket_count,
    )
    oversized = SizedFrame(
        bucket_sizes.filter(f"points > {threshold}").select("column_id", "origin"),
        old_bucket_count,
    )
    curves = build_curves(
        join_sized(bucket_points.drop("key_id"), oversized, ["column_id"])
    )
    new_buckets, leaf_count = split(curves, threshold).leaves()
    new_buckets = union_by_name(
        new_buckets.selectExpr(
            "column_id AS bucket_no", "n", "min_value AS low", "max_value AS high"
        ),
        bucket_sizes.filter(f"points <= {threshold}").selectExpr(
            "column_id AS bucket_no", "n"
        ),
    )
    new_max_code = when(
        expr("high < max_value"), rescale("high", VALUE_BOUNDS, CODE_BOUNDS)
    )
    refined = new_buckets.join(
        broadcast_if_small(SizedFrame(old_buckets, old_bucket_count)), "bucket_no"
    ).withColumns(
        {
            "old_bucket_no": expr("bucket_no"),
            "min_value": expr("coalesce(low, min_value)"),
            "max_value": expr("coalesce(high, max_value)"),
            "built_rows": expr("greatest(n, 2)"),
            "min_encrypted_value": coalesce(
                rescale("low", VALUE_BOUNDS, CODE_BOUNDS), "min_encrypted_value"
            ),
            "max_encrypted_value": coalesce(new_max_code, "max_encrypted_value"),
            "scale_factor": expr("IF(low IS NULL, scale_factor, NULL)"),
        }
    )
    return _normalize_key_buckets(
        refined.drop("n", "low", "high"), old_bucket_count + leaf_count
    )


def extend_key(numbers: DataFrame, ring: KeyRing) -> DataFrame:
    """Add a bucket to each side of the current key that has out-of-range rows, using the average code space per row.

    The result has the stored key columns plus ``origin``: ``kept``, ``below`` or ``above``.
    """
    key = ring.current
    old_buckets, old_bucket_count = ring.open([key]).buckets
    min_value_sql = double_sql(key.least_value)
    max_value_sql = double_sql(key.greatest_value)
    min_code_sql = double_sql(key.least_code)
    max_code_sql = double_sql(key.greatest_code)
    width_per_row_sql = f"(({max_code_sql} - {min_code_sql}) / {key.built_rows}L)"
    range_stats = numbers.selectExpr(
        f"count_if({key.is_below('value')}) AS below",
        f"count_if({key.is_above('value')}) AS above",
        "min(value) AS first",
        "max(value) AS last",
    )
    new_buckets = range_stats.selectExpr(
        f"{key.key_id}L AS key_id",
        f"""stack(2, 'below', below, first, {min_value_sql}, {min_code_sql} - {width_per_row_sql} * below, {min_code_sql},
                     'above', above, {max_value_sql}, last, {max_code_sql}, {max_code_sql} + {width_per_row_sql} * above)
            AS (origin, built_rows, min_value, max_value, min_encrypted_value, max_encrypted_value)""",
    )
    return _normalize_key_buckets(
        union_by_name(
            old_buckets.withColumn("origin", lit("kept")),
            new_buckets.filter("built_rows > 0"),
        ),
        old_bucket_count + 2,
    )


def _normalize_key_buckets(buckets: DataFrame, max_buckets: int) -> DataFrame:
    """Renumber buckets in value order and assign a linear mapping to those without a curve."""
    numbered = scan(
        buckets,
        ["min_value"],
        {"earlier": ROW_COUNT},
        by=["key_id"],
        group_rows=max_buckets,
    )
    slope_sql = "(max_encrypted_value - min_encrypted_value) / (max_value - min_value)"
    normalized_cols = {
        "bucket_no": expr("earlier + 1"),
        "quadratic_coefficient": expr(
            "IF(scale_factor IS NULL, 0D, quadratic_coefficient)"
        ),
        "scale_factor": expr(f"coalesce(scale_factor, {slope_sql})"),
    }
    return numbered.withColumns(normalized_cols).drop("earlier")
