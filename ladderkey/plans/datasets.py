"""Queries over the datasets in ``dataset_values``, each with its own threshold and key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.jobs import dataset_keys
from ladderkey.operators.profiling import (
    Datasets,
    count_dataset_values,
    validate_datasets,
)
from ladderkey.operators.scaling import MONOTONE_KEY_COLUMNS
from ladderkey.sources.tables import Tables
from ladderkey.workspace import run_folder


def validate_key_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dataset and report whether it is ``ready``. Run this before building keys."""
    tables = Tables(spark, data_dir)
    return validate_datasets(
        tables.read("datasets"), count_dataset_values(tables.read("dataset_values"))
    ).drop("fingerprint")


def build_dataset_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write an order-preserving key for each ready dataset, using its own values and threshold."""
    tables = Tables(spark, data_dir)
    run_dir = run_folder(spark, "dataset-keys")
    inputs = tables.read("datasets"), tables.read("dataset_values")
    keys_df = dataset_keys.build_dataset_keys(
        *inputs, f"{run_dir}/keys", f"{run_dir}/skipped"
    )
    return keys_df.select("dataset_id", *MONOTONE_KEY_COLUMNS).drop("width")


def encode_dataset_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and write each entry using its dataset's key; entries with no key or numeric value get a null code."""
    entries_df = Tables(spark, data_dir).read("dataset_values")
    keys_df = build_dataset_keys(spark, data_dir)
    encoded_df = dataset_keys.encode_datasets(
        entries_df, keys_df, run_folder(spark, "coded-datasets")
    )
    return encoded_df.select("entry_id", "dataset_id", "bucket_id", "code")


def audit_compat_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the compat formulas and count buckets by fault type for each ready dataset.

    Failed lookups and null scale factors block a key build; negative factors and decreasing curves only degrade it.
    """
    tables = Tables(spark, data_dir)
    return Datasets(
        tables.read("datasets"), tables.read("dataset_values")
    ).compat_faults()
