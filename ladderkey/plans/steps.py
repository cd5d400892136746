"""Queries that expose each intermediate table of the compat key build from the delivered CSV values.

A compat key is sensitive to bit-level differences at every step. To help debug failed or mismatched
builds, these queries return each step's output alongside its inputs, in build order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderkey.jobs.csv_keys import reload_buckets
from ladderkey.operators import ranking, tuning
from ladderkey.operators.codec import Key
from ladderkey.operators.curve import build_curve
from ladderkey.operators.flattening import CompatKey, compat_threshold
from ladderkey.operators.scaling import scale_buckets
from ladderkey.operators.splitting import SplitTree, split
from ladderkey.plans.csv_files import numeric_columns
from ladderkey.plans.keys import BOUNDS
from ladderkey.sources import key_files, member_files
from ladderkey.sources.deliveries import (
    BRANCH_FILES,
    CsvDelivery,
    archived_data_lines,
    restore_files_in_parts,
)
from ladderkey.sources.tables import Tables
from ladderkey.workspace import SizedFrame, run_folder

_Q = "quadratic_coefficient"


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of files with a valid header, with all fields as strings."""
    folder = run_folder(spark, "deliveries")
    restore_files_in_parts(Tables(spark, data_dir).read("csv_lines"), folder)
    return (
        CsvDelivery(spark, folder, BRANCH_FILES)
        .text()
        .select("file_id", *BRANCH_FILES.columns)
    )


def cast_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each row's value field to double; non-numeric values become null."""
    return BRANCH_FILES.with_value(_lines(spark, data_dir), infinite=True).select(
        "file_id", "line_no", "value"
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with a null value, keeping infinite values."""
    return cast_values(spark, data_dir).dropna(subset=["value"])


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct finite value with its row count."""
    return ranking.count_by(_numbers(spark, data_dir), "value")


def sort_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values in ascending order."""
    return _numbers(spark, data_dir).select("value").distinct().orderBy("value")


def rank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank curve's points: each distinct value with its rank as ``id``."""
    return ranking.rank_values(distinct_values(spark, data_dir)).select("id", "value")


def global_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum value, which is the origin of the flat space."""
    return _numbers(spark, data_dir).agg(F.min("value").alias("min_plaintext"))


def segment_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper endpoints of every segment in the split tree."""
    return _tree(spark, data_dir).nodes.select(*BOUNDS)


def spline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a line through the two endpoints of each segment."""
    return (
        _tree(spark, data_dir)
        .segments()
        .select("min_id", "max_id", "gradient", "intercept")
    )


def segment_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's point count and whether it is within the bucket size threshold."""
    nodes = _tree(spark, data_dir).nodes
    return nodes.selectExpr(
        "min_id",
        "max_id",
        "max_id - min_id + 1 AS points",
        "split_id IS NULL AS is_bucket",
    )


def split_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point with the largest absolute residual in each oversized segment."""
    splits = _tree(spark, data_dir).nodes.filter("split_id IS NOT NULL")
    return splits.select("min_id", "max_id", "split_id", "split_value", "difference")


def slice_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points at or below the first split point."""
    return (
        tuning.residuals(build_curve(_numbers(spark, data_dir)))
        .filter("id <= split_id")
        .select("id", "value")
    )


def slice_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points at or above the first split point, which belongs to both slices."""
    return (
        tuning.residuals(build_curve(_numbers(spark, data_dir)))
        .filter("id >= split_id")
        .select("id", "value")
    )


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf segments of the split tree with their depth, gradient and intercept."""
    return (
        _tree(spark, data_dir)
        .leaves()
        .frame.select("min_id", "max_id", "depth", "gradient", "intercept")
    )


def bucket_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's id bounds, value bounds and width."""
    return _tree(spark, data_dir).leaves().frame.select(*BOUNDS, "width")


def number_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign bucket ids in ascending order, starting at 1."""
    return (
        _tree(spark, data_dir).buckets().frame.select("bucket_id", "min_id", "max_id")
    )


def bucket_members_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the member files and count the rows written per bucket."""
    return ranking.count_by(bucket_members_scan(spark, data_dir), "min_id", "max_id")


def bucket_members_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all member files into one DataFrame."""
    return member_files.read_members(spark, _member_folder(spark, data_dir))


def distinct_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the member rows to one row per bucket."""
    return member_files.recover_buckets(
        bucket_members_scan(spark, data_dir)
    ).frame.select(*member_files.BUCKET_COLUMNS)


def bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows within each bucket's inclusive bounds, including duplicates."""
    return (
        _tree(spark, data_dir)
        .leaves()
        .frame.select("min_id", "min_value", "max_value", "n")
    )


def attach_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the buckets from the member files and join their member counts and recomputed input row counts."""
    buckets = reload_buckets(_numbers(spark, data_dir), _member_folder(spark, data_dir))
    return buckets.frame.select("bucket_id", *BOUNDS, "members", "n")


def quadratic_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's quadratic coefficient from its gradient and intercept."""
    return _scaled_buckets(spark, data_dir).select(
        "bucket_id", "gradient", "intercept", _Q
    )


def min_scale_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum allowed scale factor for each bucket's curve."""
    return _scaled_buckets(spark, data_dir).select(
        "bucket_id", _Q, "width", "min_scale_factor"
    )


def min_flat_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's flat width at its minimum scale factor."""
    return _scaled_buckets(spark, data_dir).select(
        "bucket_id", _Q, "width", "min_scale_factor", "minimum_width"
    )


def global_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets' minimum flat widths and their maximum ``k``, the flat space allocated per row."""
    return _scaled_buckets(spark, data_dir).select("bucket_id", "minimum_width", "k")


def scale_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scale factor that makes each bucket's flat width proportional to its row count."""
    return _scaled_buckets(spark, data_dir).select(
        "bucket_id", "k", "n", _Q, "width", "min_scale_factor", "scale_factor"
    )


def pack_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the packed list of all scaled buckets, repeated on every key file row, into one row per element."""
    first_row_df = key_files.key_file_rows(_key(spark, data_dir).bounds()).filter(
        "bucket_id = 1"
    )
    exploded_df = first_row_df.selectExpr(
        "posexplode(split(packed_buckets, ',')) AS (position, text)"
    )
    return exploded_df.selectExpr("position", "double(text) AS number")


def preceding_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's prefix list: the bucket itself and all preceding buckets."""
    return (
        _key(spark, data_dir)
        .lists()
        .selectExpr("bucket_id", "list_position AS listed_bucket_id")
    )


def prefix_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the widths in each bucket's prefix list."""
    return (
        _key(spark, data_dir)
        .lists()
        .select("bucket_id", "list_position", "listed_width")
    )


def coefficient_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's coefficient and that of the first bucket whose value range contains its width."""
    return _key(spark, data_dir).entries.select(
        "bucket_id", "width", _Q, "source_bucket_id", "listed_q"
    )


def scale_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's scale factor and that of the first bucket whose value range contains its width."""
    return _key(spark, data_dir).entries.select(
        "bucket_id", "width", "scale_factor", "source_bucket_id", "listed_z"
    )


def predict_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each distinct value on its own bucket's curve."""
    return _flattened_points(spark, data_dir).select(
        "id", "value", "bucket_id", "predicted"
    )


def plaintext_remainder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct value's remainder after subtracting the prefix widths.

    The result includes the curve parameters of the bucket that contains the remainder.
    """
    return _flattened_points(spark, data_dir).select("id", "value", "remainder.*")


def flat_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct value to the flat space."""
    return _flattened_points(spark, data_dir).select("id", "value", "flat_value")


def flat_min_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the first bucket's curve at the minimum value."""
    return attach_globals(spark, data_dir).filter("bucket_id = 1").drop("bucket_id")


def attach_globals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket with the key-wide constants ``min_plaintext`` and ``flat_min_value``."""
    return (
        _key(spark, data_dir)
        .bounds()
        .select("bucket_id", "min_plaintext", "flat_min_value")
    )


def build_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the key, returning the columns needed for encoding."""
    bounds = _key(spark, data_dir).checked_bounds()
    return bounds.select(
        "bucket_id",
        *BOUNDS,
        "n",
        _Q,
        "scale_factor",
        "min_encrypted_value",
        "max_encrypted_value",
    )


def key_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key's numeric columns in key file order."""
    return numeric_columns(
        key_files.key_file_rows(_key(spark, data_dir).checked_bounds())
    )


def key_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the key file and return the length of each list column per row."""
    folder = run_folder(spark, "key-file")
    key_files.write_key_file(_key(spark, data_dir).checked_bounds(), folder)
    list_columns = ["listed_widths", "listed_qs", "listed_zs", "packed_buckets"]
    size_exprs = [f"size(split({name}, ',')) AS {name}" for name in list_columns]
    return key_files.read_key_file(spark, folder).selectExpr("bucket_id", *size_exprs)


def encrypt_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the value of every accepted row with the compat key."""
    key = _key(spark, data_dir)
    encoded_df = Key(SizedFrame(key.checked_bounds(), key.bucket_count)).encode(
        _numbers(spark, data_dir)
    )
    return encoded_df.select("file_id", "line_no", "bucket_id", "code")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived_data_lines(Tables(spark, data_dir).read("csv_lines"), BRANCH_FILES)


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return BRANCH_FILES.with_value(_lines(spark, data_dir)).filter("value IS NOT NULL")


def _tree(spark: SparkSession, data_dir: str) -> SplitTree:
    curve = build_curve(_numbers(spark, data_dir))
    return split(curve, compat_threshold(curve.point_count))


def _member_folder(spark: SparkSession, data_dir: str) -> str:
    folder = run_folder(spark, "members")
    member_files.write_members(_tree(spark, data_dir), folder)
    return folder


def _scaled_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return scale_buckets(_tree(spark, data_dir).leaves()).frame


def _key(spark: SparkSession, data_dir: str) -> CompatKey:
    return CompatKey(_tree(spark, data_dir).leaves())


def _flattened_points(spark: SparkSession, data_dir: str) -> DataFrame:
    tree = _tree(spark, data_dir)
    return CompatKey(tree.leaves()).flatten(tree.curve.points())
