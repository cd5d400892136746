"""Queries that restore, ingest, build keys for and encode the CSV deliveries archived in ``csv_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.jobs import csv_keys
from ladderkey.sources.deliveries import (
    BRANCH_FILES,
    CsvDelivery,
    audit_archived_files,
    restore_files,
)
from ladderkey.sources.key_files import KEY_FILE_COLUMNS
from ladderkey.sources.tables import Tables
from ladderkey.workspace import run_folder


def ingest_csv_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files into a typed table with one row per line with a finite value, keeping duplicates.

    Files with an invalid header and lines without a finite value are quarantined with a rejection reason.
    """
    input_dir = restored_files(spark, data_dir)
    run_dir = run_folder(spark, "ingest")
    ingested_df = csv_keys.ingest_csv(spark, input_dir, run_dir, BRANCH_FILES)
    return ingested_df.select("file_id", "ref", "branch", "value")


def build_key_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compat key file for the CSV values and read back one row per bucket, without the list columns."""
    return numeric_columns(
        _write_key_file(
            spark, restored_files(spark, data_dir), run_folder(spark, "key-file")
        )
    )


def encode_csv_with_key_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the CSV files with their compat key file and read back each accepted line with its bucket and code.

    The compat key is applied as is, so the codes are not guaranteed to preserve value order.
    """
    files = CsvDelivery(spark, restored_files(spark, data_dir), BRANCH_FILES)
    run_dir = run_folder(spark, "coded-files")
    _write_key_file(spark, files, run_dir)
    encoded_df = csv_keys.encode_csv(spark, files, f"{run_dir}/key", f"{run_dir}/coded")
    return encoded_df.select("file_id", "ref", "branch", "bucket_id", "code")


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, accepted and rejected lines per file, and link duplicate files to their earliest copy."""
    return audit_archived_files(Tables(spark, data_dir).read("csv_lines"), BRANCH_FILES)


def restored_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived deliveries unchanged into a new directory and return its path."""
    run_dir = run_folder(spark, "deliveries")
    restore_files(Tables(spark, data_dir).read("csv_lines"), run_dir)
    return run_dir


def numeric_columns(key_file_df: DataFrame) -> DataFrame:
    """Drop a key file's list columns and extract the numeric part of each remainder."""
    remainder_exprs = {
        "min_remainder": "double(split_part(min_remainder, ',', 1)) AS min_remain",
        "max_remainder": "double(split_part(max_remainder, ',', 1)) AS max_remain",
    }
    columns = [
        name
        for _, name, dtype in KEY_FILE_COLUMNS
        if dtype != "string" or name in remainder_exprs
    ]
    return key_file_df.selectExpr(
        *[remainder_exprs.get(name, name) for name in columns]
    )


def _write_key_file(
    spark: SparkSession, files: str | CsvDelivery, folder: str
) -> DataFrame:
    return csv_keys.build_key_file(
        spark,
        files,
        f"{folder}/key",
        members_path=f"{folder}/members",
        layout=BRANCH_FILES,
    )
