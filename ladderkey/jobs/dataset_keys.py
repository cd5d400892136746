"""Build order-preserving keys for multiple datasets in one job, and encode their entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ladderkey.functions.numbers import with_number
from ladderkey.operators.codec import Key
from ladderkey.operators.joins import broadcast_if_small, join_sized, union_by_name
from ladderkey.operators.profiling import Datasets
from ladderkey.operators.scaling import BOUNDS_INCREASING_SQL, scale_monotone_buckets
from ladderkey.sources.files import (
    check_outputs_disjoint_from_tables,
    glob_paths,
    write_table,
)
from ladderkey.workspace import SizedFrame, materialize, materialize_with_count

_STORED_KEY_SCHEMA = (
    "bucket_id long, min_id long, max_id long, min_value double, max_value double, width double, n long, "
    "quadratic_coefficient double, k double, scale_factor double, min_encrypted_value double, "
    "max_encrypted_value double, fingerprint long, bucket_count long, retired boolean, dataset_id long"
)
_FINGERPRINT_JOIN_KEYS = ["dataset_id", "fingerprint"]


def build_dataset_keys(
    datasets_df: DataFrame, entries_df: DataFrame, keys_path: str, skipped_path: str
) -> DataFrame:
    """Write one key per ready dataset, partitioned by ``dataset_id``, and return those datasets' keys.

    A stored key is reused if it is complete and was built from the same values and threshold, so a restart
    builds only missing keys and later runs overwrite only those of changed datasets. Datasets for which no key
    can be built are written to ``skipped_path`` with a ``reason``. Their existing keys are marked ``retired``
    and retained so that old codes can still be decoded.
    """
    check_outputs_disjoint_from_tables(
        [datasets_df, entries_df], keys_path, skipped_path
    )
    spark = datasets_df.sparkSession
    datasets = Datasets(datasets_df, entries_df)
    pending = SizedFrame(datasets.ready(), datasets.count)
    existing_paths = glob_paths(spark, keys_path)
    if existing_paths:
        stored_df = (
            _read_active_keys(spark, keys_path)
            .groupBy(*_FINGERPRINT_JOIN_KEYS, "bucket_count")
            .count()
        )
        pending = materialize_with_count(
            datasets.ready().join(
                stored_df.filter("count = bucket_count"),
                _FINGERPRINT_JOIN_KEYS,
                "left_anti",
            )
        )
    skipped_df = datasets.statuses.filter("status != 'ready'").selectExpr(
        "dataset_id", "status AS reason"
    )
    if pending.rows:
        skipped_df = skipped_df.union(
            _store_keys(datasets, pending, keys_path).selectExpr(
                "dataset_id", "'faulty_bounds'"
            )
        )
    write_table(skipped_df, skipped_path)
    ready_df = broadcast_if_small(SizedFrame(datasets.ready(), datasets.count))
    if existing_paths:
        stale_df = materialize(
            _read_active_keys(spark, keys_path).join(
                ready_df, _FINGERPRINT_JOIN_KEYS, "left_anti"
            )
        )
        _overwrite_key_partitions(stale_df.withColumn("retired", lit(True)), keys_path)
    return _read_active_keys(spark, keys_path).join(
        ready_df, _FINGERPRINT_JOIN_KEYS, "left_semi"
    )


def encode_datasets(
    entries_df: DataFrame, keys_df: DataFrame, output_path: str
) -> DataFrame:
    """Encode entries with their dataset's key and write them partitioned by ``dataset_id``.

    ``bucket_id`` and ``code`` replace the ``value`` column.
    """
    check_outputs_disjoint_from_tables([entries_df, keys_df], output_path)
    key = Key(materialize_with_count(keys_df), by=["dataset_id"])
    return write_table(
        key.encode(with_number(entries_df)).drop("value"), output_path, by="dataset_id"
    )


def _store_keys(datasets: Datasets, pending: SizedFrame, path: str) -> DataFrame:
    """Overwrite the keys of ``pending`` datasets. Skip and return those with overflowing or non-increasing bounds."""
    buckets_df = scale_monotone_buckets(
        datasets.buckets(pending.frame), "overflows"
    ).frame
    buckets_df = materialize(buckets_df.withColumnRenamed("column_id", "dataset_id"))
    checks_df = (
        union_by_name(buckets_df, pending.frame.select(*_FINGERPRINT_JOIN_KEYS))
        .groupBy("dataset_id")
        .agg(
            expr("max(fingerprint) AS fingerprint"),
            expr("count(bucket_id) AS bucket_count"),
            expr(
                f"count(bucket_id) = count_if({BOUNDS_INCREASING_SQL} AND NOT overflows) AS rises"
            ),
        )
    )
    valid_df = join_sized(
        buckets_df,
        SizedFrame(checks_df.filter("rises").drop("rises"), pending.rows),
        ["dataset_id"],
    )
    _overwrite_key_partitions(valid_df.withColumn("retired", lit(False)), path)
    return checks_df.filter("NOT rises")


def _overwrite_key_partitions(keys_df: DataFrame, path: str) -> None:
    keys_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy="dataset_id"
    )


def _read_active_keys(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored keys, excluding retired ones."""
    keys_df = spark.read.schema(_STORED_KEY_SCHEMA).parquet(*glob_paths(spark, path))
    return keys_df.filter("retired IS NOT TRUE").drop("retired")
