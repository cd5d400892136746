"""Queries that recover values and keys from encoded tables and files, interrupted builds and inconsistent stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.jobs import csv_keys, protect, rescue
from ladderkey.operators.curve import build_curve
from ladderkey.operators.flattening import compat_threshold
from ladderkey.operators.scaling import DEFAULT_THRESHOLD
from ladderkey.operators.splitting import split
from ladderkey.plans.csv_files import numeric_columns, restored_files
from ladderkey.sources.deliveries import BRANCH_FILES, CsvDelivery
from ladderkey.sources.member_files import write_members
from ladderkey.sources.tables import AMOUNT_DECIMALS, Tables
from ladderkey.workspace import run_folder


def decode_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the amounts through their stored key, reporting each row's error and the values sharing its code."""
    amounts_df = Tables(spark, data_dir).read("amounts")
    run_dir = run_folder(spark, "restored")
    encoded_df = protect.encode_table(
        amounts_df, "value", DEFAULT_THRESHOLD, f"{run_dir}/key", f"{run_dir}/coded"
    )
    decoded_df = protect.decode_table(
        encoded_df, f"{run_dir}/key", f"{run_dir}/restored"
    )
    projected_df = decoded_df.select("record_id", "account_id", "code", "value")
    report_df = protect.write_decoding_report(
        projected_df, amounts_df, "record_id", "value", f"{run_dir}/report"
    )
    return report_df.select(
        "record_id", "account_id", "code", "value", "error", "max_error", "code_numbers"
    )


def resume_key_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compat key file for the CSV values by resuming a build stopped after writing its member files."""
    files = restored_files(spark, data_dir)
    run_dir = run_folder(spark, "resumed")
    curve = build_curve(CsvDelivery(spark, files, BRANCH_FILES).accepted())
    write_members(
        split(curve, compat_threshold(curve.point_count)), f"{run_dir}/members"
    )
    return numeric_columns(
        csv_keys.resume_key_file(
            spark, files, f"{run_dir}/key", f"{run_dir}/members", BRANCH_FILES
        )
    )


def restore_coded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore each encoded CSV line's exact value, or the min and max candidates if several members share its code."""
    files = CsvDelivery(spark, restored_files(spark, data_dir), BRANCH_FILES)
    run_dir = run_folder(spark, "restored-files")
    key_path, members_path, encoded_path = (
        f"{run_dir}/{name}" for name in ("key", "members", "coded")
    )
    csv_keys.build_key_file(spark, files, key_path, members_path=members_path)
    csv_keys.encode_csv(spark, files, key_path, encoded_path)
    restored_df = csv_keys.restore_csv(
        spark, encoded_path, key_path, members_path, f"{run_dir}/restored"
    )
    value_columns = "candidates", "least_value", "greatest_value", "value"
    return restored_df.selectExpr(
        "bigint(file_id) AS file_id", "ref", "branch", *value_columns
    )


def migrate_compat_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate stored rows from compat keys to the current key; ``status`` explains why a row was not migrated."""
    tables = Tables(spark, data_dir)
    run_dir = run_folder(spark, "migration")
    output_paths = f"{run_dir}/store", f"{run_dir}/leftovers"
    result_df = rescue.migrate_compat_codes(
        tables.read("coded_amounts"), tables.key_ring(), *output_paths
    )
    return result_df.dropna(subset="status").select(
        "coded_id", "old_key_id", "candidates", "status", "key_id", "code"
    )


def recover_lost_key_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows with no known key, recovering the ID if exactly one issued key could produce the code."""
    tables = Tables(spark, data_dir)
    run_dir = run_folder(spark, "recovery")
    output_paths = f"{run_dir}/store", f"{run_dir}/leftovers"
    result_df = rescue.recover_key_ids(
        tables.read("coded_amounts"), tables.key_ring(), AMOUNT_DECIMALS, *output_paths
    )
    return result_df.dropna(subset="status").select(
        "coded_id", "old_key_id", "fitting_keys", "status", "key_id"
    )


def renew_store_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new key from the encoded store and the new amounts, and encode both with it."""
    tables = Tables(spark, data_dir)
    run_dir = run_folder(spark, "renewal")
    inputs = tables.read("coded_amounts"), tables.read("amounts"), tables.key_ring()
    df = rescue.renew_store_key(
        *inputs,
        DEFAULT_THRESHOLD,
        AMOUNT_DECIMALS,
        f"{run_dir}/keys",
        f"{run_dir}/renewed",
    )
    return df.drop("key_id")
