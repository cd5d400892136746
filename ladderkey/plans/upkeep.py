"""Maintenance queries that keep issued keys and encoded tables in sync with changing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.jobs import store
from ladderkey.jobs.merges import EncodedRecordTable, ValueCountTable
from ladderkey.operators import key_upkeep
from ladderkey.operators.codec import CODE_BOUNDS
from ladderkey.operators.curve import build_curve_from_counts
from ladderkey.operators.key_ring import KeyRing
from ladderkey.operators.scaling import DEFAULT_THRESHOLD, build_validated_monotone_key
from ladderkey.operators.splitting import split
from ladderkey.sources.tables import Tables
from ladderkey.workspace import run_folder


def recount_issued_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount rows per issued bucket. ``load_ratio`` is 1 if its share of rows is the same as at build time."""
    tables = Tables(spark, data_dir)
    return key_upkeep.recount_buckets(
        tables.numbers(), KeyRing(tables.read("key_buckets"))
    )


def key_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range row counts and the maximum CDF difference from the current key, per booking month."""
    tables = Tables(spark, data_dir)
    dated_df = tables.numbers("booked_at").filter("booked_at IS NOT NULL")
    monthly_df = dated_df.selectExpr(
        "value", "trunc(date(booked_at), 'month') AS month_start"
    )
    return key_upkeep.measure_drift(monthly_df, tables.key_ring(), "month_start")


def refine_issued_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the next key version, splitting overloaded buckets without changing existing codes."""
    tables = Tables(spark, data_dir)
    key_ring = tables.key_ring()
    refined_key = key_upkeep.refine_key(tables.numbers(), key_ring)
    published_df = store.publish_key_version(
        refined_key, key_ring, run_folder(spark, "versions")
    )
    return published_df.select(
        "bucket_no", "old_bucket_no", "min_value", "max_value", *CODE_BOUNDS
    )


def extend_key_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the next key version, adding a bucket at each end where current amounts are out of range."""
    tables = Tables(spark, data_dir)
    key_ring = tables.key_ring()
    extended_key = key_upkeep.extend_key(tables.numbers(), key_ring)
    published_df = store.publish_key_version(
        extended_key, key_ring, run_folder(spark, "versions")
    )
    return published_df.select(
        "bucket_no", "origin", "min_value", "max_value", "built_rows", *CODE_BOUNDS
    )


def rotate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the amounts re-encoded with the current key. ``status`` explains unchanged rows."""
    tables = Tables(spark, data_dir)
    output_dir = run_folder(spark, "rotation")
    encoded_df = tables.read("coded_amounts")
    rotated_df = store.rotate_key(
        encoded_df,
        tables.key_ring(),
        f"{output_dir}/rotated",
        f"{output_dir}/leftovers",
    )
    return rotated_df.select("coded_id", "old_key_id", "key_id", "code", "status")


def merge_encoded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the encoded records and return each with its last applied ``change_id``, if any."""
    tables = Tables(spark, data_dir)
    record_table = EncodedRecordTable(
        spark, run_folder(spark, "records"), tables.key_ring()
    )
    record_table.load(tables.read("amounts"))
    record_table.merge(tables.read("amount_changes"))
    return record_table.read()


def merge_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored value counts and return the values whose record count changed."""
    tables = Tables(spark, data_dir)
    return ValueCountTable(
        tables.read("amounts"), run_folder(spark, "value-counts")
    ).merge(tables.read("amount_changes"))


def rebuild_key_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed, then build the next order-preserving key using only the stored value counts."""
    tables = Tables(spark, data_dir)
    count_table = ValueCountTable(
        tables.read("amounts"), run_folder(spark, "value-counts")
    )
    count_table.merge(tables.read("amount_changes"))
    return build_validated_monotone_key(
        split(build_curve_from_counts(count_table.read()), DEFAULT_THRESHOLD).leaves()
    ).frame
