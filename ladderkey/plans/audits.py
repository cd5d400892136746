"""Audits of the raw column, the issued keys and the stored codes, and reports on information leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.operators import key_audits, leakage
from ladderkey.operators.key_ring import KeyRing
from ladderkey.operators.profiling import profile_text
from ladderkey.sources.tables import Tables

RECOVERY_TOLERANCE = 0.000001
EXPOSED_FROM_ROWS = 10


def profile_raw_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data quality by counting finite, infinite, missing and non-numeric amounts per category."""
    return profile_text(
        Tables(spark, data_dir).read("amounts"), by="category", record="record_id"
    )


def audit_issued_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reversed or out-of-order buckets in the issued keys, with the stored rows each one affects."""
    tables = Tables(spark, data_dir)
    return key_audits.find_invalid_buckets(
        tables.read("coded_amounts"), KeyRing(tables.read("key_buckets"))
    )


def audit_order_preservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count code collisions, adjacent decreases and pairwise inversions per key over the current distinct amounts."""
    tables = Tables(spark, data_dir)
    return key_audits.check_order_preservation(tables.numbers(), tables.key_ring())


def audit_range_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected, returned, missed and extra rows for each range request under the latest compat key.

    Accounts are ignored. The result is empty if no compat key was ever issued.
    """
    tables = Tables(spark, data_dir)
    key_ring = tables.key_ring()
    return key_audits.count_range_query_errors(
        tables.numbers(), tables.requests(), key_ring, key_ring.latest_compat
    ).drop("key_id")


def audit_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the amounts per key that encode and decode to within 1e-6. Run this before dropping plaintext values."""
    tables = Tables(spark, data_dir)
    return key_audits.check_round_trip(
        tables.numbers(), tables.key_ring(), RECOVERY_TOLERANCE
    )


def audit_stored_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows per key and ``status``, and those written while a different key was active."""
    tables = Tables(spark, data_dir)
    return key_audits.count_code_statuses(
        tables.read("coded_amounts"), tables.key_ring()
    )


def audit_code_flatness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each key's stored codes are from uniform; more uniform codes leak less of the distribution."""
    tables = Tables(spark, data_dir)
    return key_audits.measure_code_uniformity(
        tables.read("coded_amounts"), KeyRing(tables.read("key_buckets"))
    )


def frequency_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate codes and code entropy per key, which anyone with read access to the store can compute."""
    return leakage.profile_code_frequencies(
        Tables(spark, data_dir).read("coded_amounts"), EXPOSED_FROM_ROWS
    )


def rank_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-key error of an attack that matches the ranks of codes to the ranks of ``amounts``.

    A guess counts as close if its error is within one cent plus 10% of the true amount.
    """
    tables = Tables(spark, data_dir)
    return leakage.evaluate_rank_attack(
        tables.read("coded_amounts"), tables.numbers(), tables.key_ring()
    )
