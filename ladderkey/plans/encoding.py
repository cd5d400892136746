"""Queries that encode and decode tables using newly built or previously issued keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.functions.numbers import epoch_microseconds, finite_numbers, with_number
from ladderkey.jobs import disguise, protect
from ladderkey.operators.codec import Key
from ladderkey.operators.coded_analytics import compare_with_limits
from ladderkey.operators.scaling import DEFAULT_THRESHOLD, fit_monotone_key
from ladderkey.sources.tables import Tables
from ladderkey.workspace import run_folder

LINEITEM_THRESHOLDS = {
    "l_extendedprice": 1024,
    "l_quantity": 8,
    "l_discount": 8,
    "l_tax": 8,
}
# Hardcoded to keep the built-in query deterministic. Use a real secret for production data.
EXAMPLE_SECRET = "not a secret"


def encode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and write the amounts using a key built from the value column itself.

    Rows without a finite value are kept, with a null bucket and code.
    """
    amounts_df = Tables(spark, data_dir).read("amounts")
    run_dir = run_folder(spark, "protected")
    encoded_df = protect.encode_table(
        amounts_df, "value", DEFAULT_THRESHOLD, f"{run_dir}/key", f"{run_dir}/amounts"
    )
    return encoded_df.select("record_id", "account_id", "bucket_id", "code")


def encode_to_target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the amounts with order-preserving codes that follow the distribution of ``events.value``."""
    tables = Tables(spark, data_dir)
    run_dir = run_folder(spark, "disguised")
    inputs = tables.read("amounts"), "value", tables.read("events"), "value"
    encoded_df = disguise.encode_to_target(
        *inputs, DEFAULT_THRESHOLD, f"{run_dir}/keys", f"{run_dir}/amounts"
    )
    return encoded_df.select("record_id", "target_bucket_id", "code")


def encode_hiding_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount record with its own frequency-hiding code and the code range for its value."""
    result = _encode_frequency_hidden_amounts(Tables(spark, data_dir))
    return result.ranges.select(
        "record_id", "bucket_id", "low_code", "high_code", "code"
    )


def search_hidden_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the frequency-hiding codes and return the match count and min/max amount per range request."""
    tables = Tables(spark, data_dir)
    result = _encode_frequency_hidden_amounts(tables)
    return disguise.search_frequency_hiding(
        tables.read("range_requests"), result.coded, result.ranges_by_number
    )


def encode_lineitem_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode four ``lineitem`` columns, each with an independent key, and write the result."""
    lineitem_df = Tables(spark, data_dir).read("lineitem")
    run_dir = run_folder(spark, "protected")
    encoded_df = protect.encode_columns(
        lineitem_df, LINEITEM_THRESHOLDS, f"{run_dir}/keys", f"{run_dir}/lineitem"
    )
    return encoded_df.selectExpr(
        "l_orderkey",
        "l_linenumber",
        "l_extendedprice_code AS price_code",
        "l_quantity_code AS quantity_code",
        "l_discount_code AS discount_code",
        "l_tax_code AS tax_code",
    )


def encode_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode event timestamps with an order-preserving key built on epoch microseconds."""
    events_df = Tables(spark, data_dir).read("events")
    timestamps_df = events_df.selectExpr(
        "event_id", f"double({epoch_microseconds('ts')}) AS value"
    )
    key = Key(fit_monotone_key(timestamps_df.filter("value IS NOT NULL")))
    return key.encode(timestamps_df).select("event_id", "bucket_id", "code")


def compare_under_shared_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count over-limit amounts for each account with a spending limit, comparing codes instead of plaintext.

    Codes are only comparable under the same key, so the key is built from the union of amounts and limits.
    """
    tables = Tables(spark, data_dir)
    amounts = tables.numbers("account_id")
    limits = finite_numbers(tables.read("accounts"), "spend_limit", "account_id")
    return compare_with_limits(
        amounts, limits, Key(fit_monotone_key(amounts.union(limits)))
    )


def bucket_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range-join amounts to the current key's buckets: two matches on a shared boundary, none if out of range."""
    tables = Tables(spark, data_dir)
    key, values_df = tables.key_ring().under_current(tables.numbers("record_id"))
    on_bound_expr = "value IN (bucket.min_value, bucket.max_value) AS on_bound"
    return key.with_every_bucket(values_df).selectExpr(
        "record_id", "value", "bucket.bucket_no", on_bound_expr
    )


def encode_with_issued_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and write all amounts using the current key; ``status`` gives the reason for each null code."""
    tables = Tables(spark, data_dir)
    encoded_df = protect.encode_with_current_key(
        tables.read("amounts"), tables.key_ring(), run_folder(spark, "coded")
    )
    return encoded_df.select("record_id", "key_id", "bucket_no", "code", "status")


def encode_by_key_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records and encode each with the key valid at its booking time, regardless of key mode.

    A record that predates all keys or is outside its key's range gets a null code; there is no fallback key.
    """
    tables = Tables(spark, data_dir)
    key_ring = tables.key_ring()
    amounts_df = with_number(tables.read("amounts"))
    records_df = amounts_df.select(
        "record_id", "value", key_ring.in_force("booked_at").alias("key_id")
    )
    return (
        key_ring.open(key_ring.keys)
        .encode(records_df.distinct())
        .select("record_id", "key_id", "bucket_no", "code")
    )


def encode_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode with the current key, using each bucket's quadratic curve instead of the usual linear interpolation."""
    tables = Tables(spark, data_dir)
    key, amounts_df = tables.key_ring().under_current(
        with_number(tables.read("amounts"))
    )
    return key.encode_along_curve(amounts_df).select(
        "record_id", "bucket_no", "code", "predicted"
    )


def decode_coded_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode ``coded_amounts``. Only monotone keys are invertible; ``status`` gives the reason for each null."""
    tables = Tables(spark, data_dir)
    decoded_df = tables.key_ring().decode(tables.read("coded_amounts"))
    return decoded_df.select("coded_id", "key_id", "bucket_no", "value", "status")


def _encode_frequency_hidden_amounts(tables: Tables) -> disguise.FrequencyHidingResult:
    df = tables.read("amounts")
    run_dir = run_folder(tables.spark, "hidden")
    output_paths = f"{run_dir}/keys", f"{run_dir}/amounts"
    return disguise.encode_hiding_repeats(
        df, "record_id", "value", DEFAULT_THRESHOLD, EXAMPLE_SECRET, *output_paths
    )
