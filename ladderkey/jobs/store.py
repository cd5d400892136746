"""Maintenance jobs for the encoded store: key rotation, sorted layout for range searches, and key versioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ladderkey.functions.numbers import is_finite
from ladderkey.operators.coded_analytics import account_statements
from ladderkey.operators.key_ring import KeyRing
from ladderkey.operators.leakage import filter_keyed_codes
from ladderkey.operators.scans import with_row_number
from ladderkey.sources.files import (
    check_outputs_disjoint_from_tables,
    glob_paths,
    overwrite_writer,
    write_concurrently,
    write_table,
)

ROWS_PER_FILE = 4_000_000


def rotate_key(
    store: DataFrame, ring: KeyRing, output_path: str, unresolved_path: str
) -> DataFrame:
    """Write and return a copy of the store, re-encoded with the current key where possible.

    ``status`` is ``kept``, ``rotated``, ``out_of_range`` or ``unreadable``. Out-of-range and unreadable rows are
    left unchanged and also written to ``unresolved_path``. Decoded values exist only inside tasks. The source is
    not modified, so an interrupted job is safe to rerun.
    """
    check_outputs_disjoint_from_tables(
        [store, *ring.tables], output_path, unresolved_path
    )
    current_key_id = ring.current.key_id
    store = store.drop("old_key_id", "status")
    decoded = (
        ring.open(ring.monotone)
        .decode(store)
        .withColumnsRenamed({"key_id": "old_key_id", "code": "old_code"})
    )
    key, decoded = ring.under_current(decoded)
    status = f"""CASE WHEN old_key_id = {current_key_id}L THEN 'kept' WHEN value IS NULL THEN 'unreadable'
                      WHEN code IS NULL THEN 'out_of_range' ELSE 'rotated' END"""
    result_columns = {
        name: expr(f"IF(status = 'rotated', {name}, old_{name})")
        for name in ("key_id", "code")
    }
    rotated = (
        key.encode(decoded)
        .withColumn("status", expr(status))
        .withColumns(result_columns)
    )
    written = write_table(
        rotated.select(*store.columns, "old_key_id", "status"), output_path
    )
    write_table(
        written.filter("status IN ('out_of_range', 'unreadable')"), unresolved_path
    )
    return written


def write_sorted_codes(
    store: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write the store to ``path`` sorted by code, and return its rows with their per-key ``sort_position``.

    ``codes`` is partitioned by key, and each file holds a contiguous range of positions; a frequent code may span
    several files. ``index`` records each file's key, row count and code range so that searches can skip files.
    ``set_aside`` holds rows missing a key or a finite code. Use ``SortedStore`` to search and update the result.
    """
    check_outputs_disjoint_from_tables([store], path)
    invalid_rows = store.filter(
        f"key_id IS NULL OR code IS NULL OR NOT {is_finite('code')}"
    )
    invalid_rows = invalid_rows.withColumn(
        "reason", expr("IF(key_id IS NULL, 'no_key', 'no_finite_code')")
    )
    written, _ = write_concurrently(
        store.sparkSession,
        lambda: _write_sorted(filter_keyed_codes(store), path, rows_per_file),
        lambda: write_table(invalid_rows, f"{path}/set_aside"),
    )
    return written


def _write_sorted(df: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    with_position = with_row_number(
        df, ["code", "coded_id"], "sort_position", by=["key_id"]
    )
    writer = overwrite_writer(
        with_position.sortWithinPartitions("key_id", "sort_position")
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(
        f"{path}/codes", partitionBy="key_id"
    )
    written = df.sparkSession.read.schema(with_position.schema).parquet(f"{path}/codes")
    index = written.groupBy("key_id", expr("_metadata.file_name AS file_name")).agg(
        expr("count(*) AS row_count"),
        expr("min(sort_position) AS first_position"),
        expr("min(code) AS least_code"),
        expr("max(code) AS greatest_code"),
    )
    write_table(index, f"{path}/index")
    return written


def write_statements(
    store: DataFrame, ring: KeyRing, decimals: int, output_path: str
) -> DataFrame:
    """Overwrite ``output_path`` with the result of ``account_statements``. Decoded rows exist only inside tasks."""
    check_outputs_disjoint_from_tables([store, *ring.tables], output_path)
    return write_table(account_statements(store, ring, decimals), output_path)


def publish_key_version(
    buckets: DataFrame, ring: KeyRing, versions_path: str
) -> DataFrame:
    """Save a refined or extended key with a new ``key_id`` and its ``parent_key_id``, and return it.

    Issued keys and earlier versions are never modified. The new version takes effect once the owner issues it.
    """
    spark = buckets.sparkSession
    key_id = next_key_id(ring, versions_path)
    version = buckets.withColumnRenamed("key_id", "parent_key_id")
    key_path = f"{versions_path}/key_id={key_id}"
    version.write.parquet(key_path, mode="errorifexists")
    return (
        spark.read.schema(version.schema)
        .parquet(key_path)
        .withColumn("key_id", expr(f"{key_id}L"))
    )


def next_key_id(ring: KeyRing, versions_path: str) -> int:
    """Return one more than the highest id among issued keys and saved versions."""
    versions = glob_paths(ring.buckets.sparkSession, f"{versions_path}/key_id=*")
    return 1 + max(
        [key.key_id for key in ring.keys]
        + [int(path.rpartition("=")[2]) for path in versions],
        default=0,
    )
