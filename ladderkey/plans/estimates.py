"""Approximate queries using sketches and fitted models, for when an exact pass is too costly or no key is available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ladderkey.functions.numbers import finite_numbers
from ladderkey.operators import leakage, sketches
from ladderkey.operators.flattening import TARGET_PARTS
from ladderkey.operators.isotonic import isotonic_fit
from ladderkey.operators.joins import join_unsized
from ladderkey.operators.key_ring import MONOTONE, cross_join_keys
from ladderkey.operators.piecewise import QuantileEncoder
from ladderkey.operators.ranking import count_by, rank_values
from ladderkey.sources.files import write_table
from ladderkey.sources.tables import Tables
from ladderkey.workspace import run_folder

EQUAL_DEPTH_BUCKETS = 256
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# Midpoint between the frequency that must be reported (1%) and the frequency that must not be (0.5%).
FREQUENT_SHARE = 0.0075


def approx_distinct_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a threshold per dataset for a few hundred buckets, from a distinct count accurate to within 5%."""
    entries_df = (
        Tables(spark, data_dir).read("dataset_values").filter("dataset_id IS NOT NULL")
    )
    counts_df = sketches.estimate_distinct_counts(
        finite_numbers(entries_df, "value", "dataset_id"), ["dataset_id"]
    )
    return counts_df.withColumn(
        "proposed_threshold",
        expr(f"greatest(2, ceil(distinct_estimate / {TARGET_PARTS}))"),
    )


def approx_equal_depth_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 257 boundaries of 256 equi-depth amount buckets in one scan, with rank error within 0.1%."""
    return sketches.equi_depth_boundaries(
        Tables(spark, data_dir).numbers(), EQUAL_DEPTH_BUCKETS
    )


def approx_coded_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and decode seven percentiles per monotone key, each a stored code with rank error within 0.5%."""
    tables = Tables(spark, data_dir)
    key_ring = tables.key_ring()
    df = sketches.approx_percentiles(
        key_ring.readable(tables.read("coded_amounts")), "code", PERCENTILES, ["key_id"]
    )
    return key_ring.decode(df).select("key_id", "pct", "row_count", "code", "value")


def approx_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many amounts match each request, ignoring account filters, to within 1% of the total row count.

    All estimates use one stored summary of at most 1,000 values. Counts for empty and unbounded ranges are exact.
    """
    tables = Tables(spark, data_dir)
    summary_df = write_table(
        sketches.weighted_summary(tables.numbers(), "value"),
        run_folder(spark, "summary"),
    )
    return sketches.estimate_range_rows(tables.requests(), summary_df).select(
        "request_id", "estimated_rows"
    )


def approx_frequent_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters for each key: all codes with at least 1% of its rows, and none with less than 0.5%."""
    codes_df = leakage.filter_keyed_codes(Tables(spark, data_dir).read("coded_amounts"))
    frequent_df = sketches.frequent_values(codes_df, "code", FREQUENT_SHARE, ["key_id"])
    return frequent_df.selectExpr(
        "key_id", "code", "row_count AS key_rows", "estimated_rows"
    )


def learn_monotone_encoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a 64-parameter model, then encode each distinct amount as its approximate row rank in [0, 1]."""
    values_df = Tables(spark, data_dir).numbers()
    model_path = run_folder(spark, "encoder")
    QuantileEncoder.fit(values_df).save(spark, model_path)
    encoded_df = QuantileEncoder.load(spark, model_path).transform(
        rank_values(count_by(values_df, "value"))
    )
    return encoded_df.select("id", "value", "cnt", "code")


def repair_code_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each distinct amount with the latest compat key and fit non-decreasing codes by isotonic regression.

    The fit minimizes squared error weighted by row count. The result is empty if no compat key has been issued.
    """
    tables = Tables(spark, data_dir)
    ring = tables.key_ring()
    counts_df = cross_join_keys(count_by(tables.numbers(), "value"), ring.latest_compat)
    codes_df = (
        ring.open(ring.latest_compat)
        .encode(counts_df)
        .filter("code IS NOT NULL")
        .select("value", "cnt", "code")
    )
    return isotonic_fit(codes_df, "value", "code", "cnt").withColumnRenamed(
        "fitted", "repaired_code"
    )


def learn_values_from_disclosed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a known-plaintext attack on monotone keys, estimating undisclosed values from disclosed rows only."""
    tables = Tables(spark, data_dir)
    monotone_keys_df = (
        tables.read("issued_keys").filter(col("key_mode") == MONOTONE).select("key_id")
    )
    encoded_df = join_unsized(
        tables.read("coded_amounts"), monotone_keys_df, ["key_id"], "left_semi"
    )
    estimates_df = leakage.estimate_from_labels(
        encoded_df, tables.read("disclosed_values")
    )
    return estimates_df.select("coded_id", "key_id", "estimated_value")
