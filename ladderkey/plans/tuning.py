"""Threshold tuning and alternative bucketing strategies for ``amounts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.operators import tuning
from ladderkey.operators.curve import build_curve
from ladderkey.operators.scaling import DEFAULT_THRESHOLD
from ladderkey.operators.splitting import split
from ladderkey.plans.keys import BOUNDS, amounts_tree
from ladderkey.sources.tables import Tables

SWEPT_THRESHOLDS = (64, 256, 1024, 4096)
BUCKET_BUDGETS = (16, 128, 1024)
ERROR_TOLERANCE = 5.0
SAMPLE_FRACTION = 0.1
SAMPLE_THRESHOLD = 64


def bucket_fit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum and mean linear fit error per bucket. Large errors mean the key needs finer buckets."""
    return tuning.compute_fit_errors(amounts_tree(spark, data_dir))


def fit_bucket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's least-squares line and ``r_squared``, along with the gradient used by the key."""
    return tuning.least_squares_lines(amounts_tree(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare key size and fit at four thresholds: bucket count, depth, mean error and rows on shared boundaries."""
    return tuning.sweep_thresholds(
        build_curve(Tables(spark, data_dir).numbers()), SWEPT_THRESHOLDS
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest threshold and its actual bucket count for budgets of 16, 128 and 1024 buckets."""
    return tuning.thresholds_for_budgets(
        build_curve(Tables(spark, data_dir).numbers()), BUCKET_BUDGETS
    )


def bucketize_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize by fit error instead of size, splitting until every point is within 5 of its bucket's line."""
    tree = split(
        build_curve(Tables(spark, data_dir).numbers()),
        threshold=2,
        tolerance=ERROR_TOLERANCE,
    )
    return tree.buckets().frame.selectExpr(
        "bucket_id", *BOUNDS, "coalesce(difference, 0D) AS max_difference"
    )


def merge_small_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily merge adjacent buckets in ascending order, undoing splits that left two small neighbours."""
    return tuning.merge_adjacent_buckets(
        amounts_tree(spark, data_dir), DEFAULT_THRESHOLD
    )


def sampled_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build buckets from a 10% row sample plus the min and max, with sampled and full row counts for comparison."""
    return tuning.sampled_buckets(
        Tables(spark, data_dir).numbers(), SAMPLE_FRACTION, SAMPLE_THRESHOLD
    )
