"""Streaming jobs that monitor how incoming values fit the current key and collect statistics for the next key build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderkey.functions.numbers import finite_numbers
from ladderkey.operators.key_ring import KeyRing
from ladderkey.operators.ranking import count_by
from ladderkey.operators.scans import scan, total
from ladderkey.sources.batch_table import BatchTable
from ladderkey.sources.deliveries import CsvLayout, refused_files, exclude_files
from ladderkey.sources.tables import max_bytes_per_batch
from ladderkey.sources.text_files import read_text_lines
from ladderkey.streaming.job import SMALL_STATE_CONF, StreamJob


def count_buckets(
    records_df: DataFrame, key_ring: KeyRing, output_dir: str
) -> StreamJob:
    """Maintain the row count, min and max per bucket of the current key; a shared boundary value counts in both."""
    key, values_df = key_ring.under_current(finite_numbers(records_df))
    schema = "bucket_no long, n long, least_seen double, greatest_seen double"
    table = BatchTable(
        records_df.sparkSession, f"{output_dir}/counts", schema, _sum_counts_by_bucket
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        select_exprs = [
            "bucket.bucket_no",
            "1L AS n",
            "value AS least_seen",
            "value AS greatest_seen",
        ]
        table.add(
            _sum_counts_by_bucket(
                key.with_every_bucket(batch_df).selectExpr(*select_exprs)
            ),
            batch_id,
        )

    return StreamJob(values_df, output_dir, write_batch, table)


def _sum_counts_by_bucket(counts: DataFrame) -> DataFrame:
    agg_exprs = [
        "sum(n) AS n",
        "min(least_seen) AS least_seen",
        "max(greatest_seen) AS greatest_seen",
    ]
    return counts.groupBy("bucket_no").agg(*map(expr, agg_exprs))


def monitor_key_range(
    records_df: DataFrame,
    key_ring: KeyRing,
    output_dir: str,
    days: int = 7,
    threshold_denominator: int = 200,
) -> StreamJob:
    """Count rows outside the current key's range in sliding windows of ``days`` days, starting at each midnight.

    ``renew`` is set when the out-of-range fraction exceeds ``1 / threshold_denominator``. The state holds one row
    per day, from which the windows are recomputed in every micro-batch, including late rows.
    """
    key = key_ring.current
    daily_df = (
        _select_dated_values(records_df)
        .groupBy("day")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"count_if({key.is_below('value')}) AS below_rows"),
            expr(f"count_if({key.is_above('value')}) AS above_rows"),
        )
    )
    schema = "window_start date, row_count long, below_rows long, above_rows long, renew boolean"
    table = BatchTable(records_df.sparkSession, f"{output_dir}/windows", schema)

    def write_batch(totals_df: DataFrame, batch_id: int) -> None:
        windows_df = totals_df.withColumn(
            "window_start", expr(f"explode(sequence(date_sub(day, {days - 1}), day))")
        )
        sums_df = windows_df.groupBy("window_start").agg(
            *[expr(f"sum({name}) AS {name}") for name in daily_df.columns[1:]]
        )
        table.replace(
            sums_df.withColumn(
                "renew",
                expr(
                    f"{threshold_denominator} * (below_rows + above_rows) > row_count"
                ),
            ),
            batch_id,
        )

    return StreamJob(
        daily_df,
        output_dir,
        write_batch,
        table,
        mode="complete",
        settings=SMALL_STATE_CONF,
    )


def track_first_seen_dates(records_df: DataFrame, output_dir: str) -> StreamJob:
    """Maintain the earliest booking date (``first_day``) of each distinct value; a late row can move it earlier."""
    schema = "value double, first_day date"
    table = BatchTable(
        records_df.sparkSession,
        f"{output_dir}/first_days",
        schema,
        _min_first_day_by_value,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(_min_first_day_by_value(batch_df), batch_id)

    return StreamJob(
        _select_dated_values(records_df).withColumnRenamed("day", "first_day"),
        output_dir,
        write_batch,
        table,
    )


def _min_first_day_by_value(days: DataFrame) -> DataFrame:
    return days.groupBy("value").agg(expr("min(first_day) AS first_day"))


def compute_domain_growth(first_seen_df: DataFrame) -> DataFrame:
    """Compute new and cumulative distinct value counts per day from the ``track_first_seen_dates`` table."""
    daily_df = scan(
        count_by(first_seen_df, "first_day"), ["first_day"], {"earlier": total("cnt")}
    )
    return daily_df.selectExpr(
        "first_day", "cnt AS new_values", "earlier + cnt AS total_values"
    )


def _select_dated_values(records_df: DataFrame) -> DataFrame:
    dated_df = records_df.filter("booked_at IS NOT NULL").selectExpr(
        "value", "date(booked_at) AS day"
    )
    return finite_numbers(dated_df, "value", "day")


def count_csv_values(
    spark: SparkSession, input_path: str, layout: CsvLayout, output_dir: str
) -> StreamJob:
    """Maintain line and file counts per value for a watched CSV directory; quarantine files with invalid headers.

    Each file is read entirely within one micro-batch, so both counts are additive across batches.
    """
    table = BatchTable(
        spark,
        f"{output_dir}/counts",
        "value double, cnt long, file_count long",
        _summed_per_value,
    )
    quarantine = BatchTable(
        spark, f"{output_dir}/quarantine", "source_file string, reason string"
    )

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        rejected_files = refused_files(lines_df, layout)
        quarantine.add(rejected_files.frame, batch_id)
        values_df = layout.with_value(exclude_files(lines_df, rejected_files)).filter(
            "value IS NOT NULL"
        )
        per_file_df = count_by(values_df, "value", "source_file").withColumn(
            "file_count", expr("1L")
        )
        table.add(_summed_per_value(per_file_df), batch_id)

    source_df = spark.readStream.option(
        "maxBytesPerTrigger", max_bytes_per_batch(spark)
    ).text(input_path, recursiveFileLookup=True)
    return StreamJob(
        read_text_lines(source_df), output_dir, write_batch, table, quarantine
    )


def _summed_per_value(counts: DataFrame) -> DataFrame:
    return counts.groupBy("value").agg(
        expr("sum(cnt) AS cnt"), expr("sum(file_count) AS file_count")
    )
