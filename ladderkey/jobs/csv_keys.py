"""Jobs that ingest CSV deliveries, build compat key files, and encode and decode CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ladderkey.errors import InvalidKeyError
from ladderkey.jobs.protect import check_no_column_conflicts, check_row_count
from ladderkey.operators.codec import VALUE_BOUNDS, Key
from ladderkey.operators.curve import build_curve
from ladderkey.operators.flattening import CompatKey, compat_threshold
from ladderkey.operators.joins import join_sized
from ladderkey.operators.ranking import count_by
from ladderkey.operators.splitting import check_threshold, split
from ladderkey.sources.deliveries import WRITE_OPTIONS, CsvLayout, CsvDelivery
from ladderkey.sources.files import (
    check_paths_disjoint,
    write_concurrently,
    write_table,
)
from ladderkey.sources.key_files import load_key, read_key_file, write_key_file
from ladderkey.sources.member_files import read_members, recover_buckets, write_members
from ladderkey.workspace import (
    SizedFrame,
    materialize,
    materialize_with_metrics,
    materialize_with_count,
    run_folder,
)


def ingest_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    layout: CsvLayout | None = None,
) -> DataFrame:
    """Validate CSV rows and write them under ``output_path`` in a single pass. Return the accepted rows.

    ``lines/outcome=accepted`` holds the typed table. Rejected rows go to ``lines/outcome=quarantined`` and
    files with an invalid header are listed in ``refused_files``, each with a ``reason``.
    """
    check_paths_disjoint(spark, [input_path], [output_path])
    delivery = CsvDelivery(spark, input_path, layout)
    check_no_column_conflicts(delivery.text(), "value_text", "reason", "outcome")
    validated_df = delivery.judged().withColumn(
        "outcome", expr("IF(reason IS NULL, 'accepted', 'quarantined')")
    )
    output_df, _ = write_concurrently(
        spark,
        lambda: write_table(validated_df, f"{output_path}/lines", by="outcome"),
        lambda: write_table(delivery.refused.frame, f"{output_path}/refused_files"),
    )
    return output_df.filter("outcome = 'accepted'").drop(
        "source_file", "value_text", "reason", "outcome"
    )


def build_key_file(
    spark: SparkSession,
    input_path: str | CsvDelivery,
    output_path: str,
    threshold: int | None = None,
    members_path: str | None = None,
    layout: CsvLayout | None = None,
) -> DataFrame:
    """Build a compat key from the CSV value column, write it to a single file, and return the file's contents.

    The default threshold yields a few hundred buckets. The job also overwrites the member folder, which
    defaults to a new directory in the shared folder. If the formulas fail for a bucket, the error identifies
    that bucket and any existing key file is left intact.
    """
    if threshold is not None:
        check_threshold(threshold)
    members_path = members_path or run_folder(spark, "members")
    delivery = _opened(spark, input_path, layout)
    check_paths_disjoint(spark, [delivery.path], [output_path, members_path])
    curve = build_curve(delivery.accepted())
    tree = split(curve, threshold or compat_threshold(curve.point_count))
    _, bounds = write_concurrently(
        spark,
        lambda: write_members(tree, members_path),
        lambda: CompatKey(tree.leaves()).checked_bounds(),
    )
    write_key_file(bounds, output_path)
    return read_key_file(spark, output_path)


def resume_key_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    members_path: str,
    layout: CsvLayout | None = None,
) -> DataFrame:
    """Resume a ``build_key_file`` run interrupted after writing its member folder, without recomputing the splits.

    Raises unless the folder is complete and its members exactly match the distinct input values.
    """
    check_paths_disjoint(spark, [input_path, members_path], [output_path])
    members_df = materialize(read_members(spark, members_path).distinct())
    buckets_df, count = recover_buckets(members_df)
    sizes_df = _count_rows_per_bucket(
        members_df, count_by(CsvDelivery(spark, input_path, layout).accepted(), "value")
    )
    write_key_file(
        CompatKey(
            SizedFrame(buckets_df.join(sizes_df, "min_id"), count)
        ).checked_bounds(),
        output_path,
    )
    return read_key_file(spark, output_path)


def reload_buckets(df: DataFrame, members_path: str) -> SizedFrame:
    """Load buckets from a member folder and add ``n``, the number of ``df`` rows within each one's inclusive bounds.

    Also raises if any value falls outside all buckets, since a folder missing its trailing buckets looks complete.
    """
    buckets = recover_buckets(read_members(df.sparkSession, members_path))
    sizes_df = (
        Key(buckets)
        .with_every_bucket(df, how="left")
        .groupBy("bucket.bucket_id")
        .agg(expr("count(*) AS n"))
    )
    buckets_df, metrics = materialize_with_metrics(
        buckets.frame.join(sizes_df, "bucket_id", "full").fillna(0, ["n"]),
        outside="sum(IF(bucket_id IS NULL, n, 0))",
    )
    if metrics["outside"]:
        raise InvalidKeyError(
            f"{metrics['outside']} input rows lie outside the buckets of the member folder"
        )
    return SizedFrame(buckets_df, buckets.rows)


def encode_csv(
    spark: SparkSession,
    input_path: str | CsvDelivery,
    key_path: str,
    output_path: str,
    layout: CsvLayout | None = None,
) -> DataFrame:
    """Write the accepted rows to CSV with ``bucket_id`` and ``code`` replacing the value column, and return them."""
    delivery = _opened(spark, input_path, layout)
    check_paths_disjoint(spark, [delivery.path, key_path], [output_path])
    accepted_df = delivery.accepted()
    check_no_column_conflicts(accepted_df, "bucket_id", "code")
    encoded_df = load_key(spark, key_path).encode(accepted_df).drop("value")
    encoded_df.write.options(**WRITE_OPTIONS).csv(output_path, mode="overwrite")
    return spark.read.csv(output_path, encoded_df.schema, header=True)


def restore_csv(
    spark: SparkSession,
    coded_path: str,
    key_path: str,
    members_path: str,
    output_path: str,
) -> DataFrame:
    """Restore exact values by joining ``encode_csv`` output to the encoded members, and return the restored rows.

    A compat key is not invertible and can map several members to the same code. The CSV files in ``lines`` under
    ``output_path`` therefore replace bucket and code with the ``candidates`` count, ``least_value`` and
    ``greatest_value``. ``value`` is set only when there is exactly one candidate. Codes with multiple candidates are
    written to ``ambiguous_codes``, with their row count in the ``lines`` column.
    """
    check_paths_disjoint(spark, [coded_path, key_path, members_path], [output_path])
    key = load_key(spark, key_path)
    members_df = materialize(read_members(spark, members_path).distinct())
    columns = ["bucket_id", "min_id", "max_id", *VALUE_BOUNDS]
    bounds_df = (
        recover_buckets(members_df)
        .frame.select(columns)
        .union(read_key_file(spark, key_path).select(columns))
    )
    if (
        first_mismatch := bounds_df.groupBy(columns)
        .count()
        .filter("count != 2")
        .agg(F.min("bucket_id"))
        .first()[0]
    ):
        raise InvalidKeyError(
            f"the member folder and the key file differ from bucket {first_mismatch} on"
        )

    agg_exprs = (
        "count(*) AS candidates",
        "min(value) AS least_value",
        "max(value) AS greatest_value",
    )
    lookup = (
        key.encode(members_df.select("value").distinct())
        .groupBy("code")
        .agg(*map(expr, agg_exprs))
    )
    lookup = materialize_with_count(
        lookup.withColumn("value", expr("IF(candidates = 1, least_value, NULL)"))
    )
    encoded_df = (
        CsvDelivery(spark, coded_path, value_column="code")
        .text()
        .drop("source_file", "bucket_id")
    )
    check_no_column_conflicts(encoded_df, *lookup.frame.columns[1:])
    joined_df = join_sized(
        encoded_df.withColumn("code", expr("try_cast(code AS double)")),
        lookup,
        ["code"],
        "left",
    )
    ambiguous_df = (
        joined_df.filter("candidates > 1")
        .groupBy(lookup.frame.columns[:-1])
        .agg(expr("count(*) AS lines"))
    )
    write_table(ambiguous_df, f"{output_path}/ambiguous_codes")
    joined_df = joined_df.withColumn(
        "candidates", expr("coalesce(candidates, 0)")
    ).drop("code")
    joined_df.write.options(**WRITE_OPTIONS).csv(
        f"{output_path}/lines", mode="overwrite"
    )
    restored_df = spark.read.csv(f"{output_path}/lines", joined_df.schema, header=True)
    check_row_count(restored_df, encoded_df.count())
    return restored_df


def _count_rows_per_bucket(members_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return each bucket's row count ``n`` by ``min_id``. Raises if the members differ from the counted values."""
    grouped = (
        members_df.select("value", "min_id")
        .join(counts_df, "value", "full")
        .groupBy("min_id")
    )
    grouped = grouped.agg(
        *map(expr, ["sum(cnt) AS n", "count(*) AS numbers", "count(cnt) AS delivered"])
    )
    sizes_df, stats = materialize_with_metrics(
        grouped,
        foreign="sum(numbers - delivered)",
        lacking="sum(IF(min_id IS NULL, numbers, 0))",
    )
    if stats["foreign"] or stats["lacking"]:
        raise InvalidKeyError(
            f"the member folder is from another input: it has {stats['foreign']} members that are not among the numbers, "
            f"and lacks {stats['lacking']} numbers"
        )
    return sizes_df.select("min_id", "n")


def _opened(
    spark: SparkSession, files: str | CsvDelivery, layout: CsvLayout | None
) -> CsvDelivery:
    """Open a ``CsvDelivery``, or reuse the given one so that consecutive jobs validate its headers only once."""
    return (
        files if isinstance(files, CsvDelivery) else CsvDelivery(spark, files, layout)
    )
