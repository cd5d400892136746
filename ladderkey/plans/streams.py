"""Queries that run each streaming job until all available input is processed, then return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.plans.csv_files import restored_files
from ladderkey.sources.deliveries import BRANCH_FILES
from ladderkey.sources.tables import Tables
from ladderkey.streaming import encoding, monitoring
from ladderkey.workspace import run_folder


def stream_encode_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded, deduplicated records appended by the stream; records without a code are quarantined."""
    tables = Tables(spark, data_dir)
    return encoding.encode_records(
        tables.stream("amounts"), tables.key_ring(), run_folder(spark, "stream")
    ).catch_up()


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change stream into a replica that holds the latest encoded change or tombstone per record."""
    tables = Tables(spark, data_dir)
    job = encoding.replicate_changes(
        tables.stream("amount_changes"), tables.key_ring(), run_folder(spark, "stream")
    )
    return job.catch_up().select("record_id", "change_id", "deleted", "code")


def stream_range_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum matching amount per request (null if none match), deduplicating retries."""
    tables = Tables(spark, data_dir)
    requests = tables.stream("range_requests")
    coded_amounts = tables.read("coded_amounts")
    return encoding.answer_requests(
        requests, coded_amounts, tables.key_ring(), run_folder(spark, "stream")
    ).catch_up()


def stream_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the minimum and maximum value for each non-empty bucket of the current key."""
    tables = Tables(spark, data_dir)
    return monitoring.count_buckets(
        tables.stream("amounts"), tables.key_ring(), run_folder(spark, "stream")
    ).catch_up()


def stream_out_of_range_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows outside the current key's range in sliding seven-day windows by booking time.

    ``renew`` flags windows in which more than 0.5% of rows are out of range.
    """
    tables = Tables(spark, data_dir)
    job = monitoring.monitor_key_range(
        tables.stream("amounts"), tables.key_ring(), run_folder(spark, "stream")
    )
    return job.catch_up()


def stream_domain_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative distinct amounts by first booking date, to estimate the next key's size."""
    job = monitoring.track_first_seen_dates(
        Tables(spark, data_dir).stream("amounts"), run_folder(spark, "stream")
    )
    return monitoring.compute_domain_growth(job.catch_up())


def stream_csv_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct files per value in the monitored delivery folder."""
    files = restored_files(spark, data_dir)
    return monitoring.count_csv_values(
        spark, files, BRANCH_FILES, run_folder(spark, "stream")
    ).catch_up()
