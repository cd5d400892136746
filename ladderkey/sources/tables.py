"""Readers for the standard tables, each stored as a Parquet file or directory ``NAME.parquet`` in one data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ladderkey.functions.numbers import finite_numbers
from ladderkey.operators.key_ring import KeyRing
from ladderkey.operators.range_search import deduplicate_requests

# Explicit schemas avoid a schema inference job on every read, and streaming sources require them.
SCHEMAS = {
    "amounts": "record_id long, account_id long, category string, value string, booked_at timestamp_ntz, "
    "exported_at timestamp_ntz, memo string",
    "amount_changes": "change_id long, record_id long, change_kind string, value string, changed_at timestamp_ntz",
    "accounts": "account_id long, segment string, spend_limit string",
    "csv_lines": "file_id long, line_no long, line_text string",
    "datasets": "dataset_id long, title string, threshold int",
    "dataset_values": "entry_id long, dataset_id long, value string",
    "issued_keys": "key_id long, key_mode string, valid_from timestamp_ntz",
    "key_buckets": "key_id long, bucket_no long, min_value double, max_value double, quadratic_coefficient double, "
    "scale_factor double, built_rows long, min_encrypted_value double, max_encrypted_value double",
    "coded_amounts": "coded_id long, account_id long, key_id long, code double, stored_at timestamp_ntz",
    "disclosed_values": "coded_id long, known_value double",
    "range_requests": "request_id long, account_id long, low_value double, high_value double, "
    "requested_at timestamp_ntz",
    "events": "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string",
    "lineitem": "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string, "
    "l_shipdate timestamp_ntz",
}

# Maximum number of decimal places in an amount.
AMOUNT_DECIMALS = 6

# Limit each micro-batch to about one input split per core, so a backlog is processed in retryable increments.
BATCH_BYTES_PER_CORE = 128 << 20


def max_bytes_per_batch(spark: SparkSession) -> int:
    """Return the maximum number of bytes to read from a file stream per micro-batch."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class Tables:
    """Reader for the standard tables in ``folder``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_bytes_per_batch(self.spark)
        )
        # A streaming file source accepts a single file only if the path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def numbers(self, *extra_cols: str) -> DataFrame:
        """Return the finite numbers in ``amounts`` as ``value``, along with ``extra_cols``."""
        return finite_numbers(self.read("amounts"), "value", *extra_cols)

    def requests(self) -> DataFrame:
        """Return the deduplicated range requests."""
        return deduplicate_requests(self.read("range_requests"))

    def key_ring(self) -> KeyRing:
        return KeyRing(self.read("key_buckets"), self.read("issued_keys"))
