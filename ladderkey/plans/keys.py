"""Queries that build buckets and keys from the raw ``amounts`` values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.functions.numbers import with_number
from ladderkey.jobs import csv_keys, protect, trees
from ladderkey.operators import scaling, tuning
from ladderkey.operators.curve import build_curve
from ladderkey.operators.flattening import CompatKey, compat_threshold
from ladderkey.operators.ranking import count_by, rank_values
from ladderkey.operators.scaling import DEFAULT_THRESHOLD
from ladderkey.operators.splitting import SplitTree, split
from ladderkey.sources.member_files import BUCKET_COLUMNS, read_members, write_members
from ladderkey.sources.tables import Tables
from ladderkey.workspace import run_folder

BOUNDS = ("min_id", "max_id", "min_value", "max_value")
COARSER_THRESHOLD = 1024


def clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the amounts as doubles and return them with their ``record_id``, dropping non-numeric values.

    Infinities are kept here, although all key jobs exclude them. Rows are not deduplicated.
    """
    amounts_df = Tables(spark, data_dir).read("amounts")
    return (
        with_number(amounts_df, infinite=True)
        .select("record_id", "value")
        .filter("value IS NOT NULL")
    )


def rank_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank curve: each distinct finite amount with its zero-based rank ``id`` and row count ``cnt``."""
    return rank_values(count_by(Tables(spark, data_dir).numbers(), "value")).select(
        "id", "value", "cnt"
    )


def spline_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-point residuals for the first split, showing how nonlinear the column is.

    Each distinct amount is returned with the line through the two endpoints, its absolute residual, and its
    ``side`` of the pivot (the farthest interior point). With only two points there is no pivot and no side.
    """
    residuals_df = tuning.residuals(build_curve(Tables(spark, data_dir).numbers()))
    return residuals_df.select(
        "id", "value", "gradient", "intercept", "prediction", "difference", "side"
    )


def bucketize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the amounts into near-linear buckets of 2 to 256 distinct values; adjacent buckets share a boundary."""
    return (
        amounts_tree(spark, data_dir)
        .buckets()
        .frame.select("bucket_id", *BOUNDS, "width", "gradient", "intercept")
    )


def split_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a resumable split tree and return one row per segment, including the pivot if it was split."""
    values_df = Tables(spark, data_dir).numbers()
    tree = trees.store_split_tree(
        values_df, DEFAULT_THRESHOLD, run_folder(spark, "split-tree")
    )
    return tree.select(
        "min_id", "max_id", "points", "depth", "split_id", "split_value", "difference"
    )


def cut_coarser_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the stored split tree into an order-preserving key for threshold 1024, without rescanning the amounts."""
    tree = trees.store_split_tree(
        Tables(spark, data_dir).numbers(),
        DEFAULT_THRESHOLD,
        run_folder(spark, "split-tree"),
    )
    return scaling.build_validated_monotone_key(
        trees.prune_tree(tree, COARSER_THRESHOLD)
    ).frame


def export_bucket_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bucket member files for the amounts and read back one row per bucket and distinct value."""
    members_dir = run_folder(spark, "members")
    write_members(amounts_tree(spark, data_dir), members_dir)
    return read_members(spark, members_dir)


def reload_bucket_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload buckets, with their ``members`` and row count ``n``, from the member files as a restarted build would.

    The files are written first to simulate an interrupted run; reloading does not repeat any splits.
    """
    members_dir = run_folder(spark, "members")
    write_members(amounts_tree(spark, data_dir), members_dir)
    buckets = csv_keys.reload_buckets(Tables(spark, data_dir).numbers(), members_dir)
    return buckets.frame.select("bucket_id", *BUCKET_COLUMNS, "members", "n")


def build_monotone_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write an order-preserving key for the amounts: one row per bucket, with ``k`` codes per input row."""
    amounts_df = Tables(spark, data_dir).read("amounts")
    return protect.build_monotone_key(
        amounts_df, "value", DEFAULT_THRESHOLD, run_folder(spark, "key")
    ).buckets.frame


def scale_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the curve parameters for each amount bucket using the compat formulas.

    Negative factors are kept, and a zero denominator gives null. As in all compat queries, the threshold
    scales with column cardinality to keep the key at a few hundred buckets.
    """
    scaled_df = scaling.scale_buckets(_compat_tree(spark, data_dir).leaves()).frame
    curve_columns = [
        "quadratic_coefficient",
        "min_scale_factor",
        "minimum_width",
        "k",
        "scale_factor",
    ]
    return scaled_df.select("bucket_id", *BOUNDS, "width", "n", *curve_columns)


def width_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compat key's lookup lists in long format: one row per bucket and width of that or an earlier bucket.

    Each width maps to the curve of the lowest bucket whose value range contains it, or to nulls if none does.
    """
    return CompatKey(_compat_tree(spark, data_dir).leaves()).lists()


def flat_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compat bucket's encrypted range and the remainder of each bound after traversing its lookup list."""
    bounds_df = CompatKey(_compat_tree(spark, data_dir).leaves()).bounds()
    remainder_exprs = [
        "min_remainder.remain AS min_remain",
        "max_remainder.remain AS max_remain",
    ]
    return bounds_df.selectExpr(
        "bucket_id", *remainder_exprs, "min_encrypted_value", "max_encrypted_value"
    )


def flat_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each distinct amount as in ``flat_bounds``, showing how a compat key maps values between its bounds."""
    tree = _compat_tree(spark, data_dir)
    flattened_df = CompatKey(tree.leaves()).flatten(tree.curve.points())
    return flattened_df.select(
        "id", "value", "bucket_id", "predicted", "remainder.remain", "flat_value"
    )


def amounts_tree(spark: SparkSession, data_dir: str) -> SplitTree:
    """Build the split tree for the amounts at the default threshold."""
    return split(build_curve(Tables(spark, data_dir).numbers()), DEFAULT_THRESHOLD)


def _compat_tree(spark: SparkSession, data_dir: str) -> SplitTree:
    curve = build_curve(Tables(spark, data_dir).numbers())
    return split(curve, compat_threshold(curve.point_count))
