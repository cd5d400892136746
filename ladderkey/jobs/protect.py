"""Encode sensitive table columns as order-preserving codes and decode them back."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from ladderkey.errors import InvalidKeyError, LadderKeyError, UnusableInput
from ladderkey.functions.numbers import finite_numbers, quoted, with_number
from ladderkey.operators.codec import Key
from ladderkey.operators.curve import build_curves
from ladderkey.operators.joins import join_sized, join_unsized
from ladderkey.operators.key_ring import KeyRing
from ladderkey.operators.ranking import count_by
from ladderkey.operators.scaling import (
    BOUNDS_INCREASING_SQL,
    fit_monotone_key,
    scale_monotone_buckets,
)
from ladderkey.operators.splitting import check_threshold, split_columns
from ladderkey.sources.files import (
    check_paths_disjoint,
    check_outputs_disjoint_from_tables,
    write_table,
)
from ladderkey.workspace import SizedFrame, materialize, materialize_with_metrics


def build_monotone_key(
    table: DataFrame, column: str, threshold: int, key_path: str
) -> Key:
    """Build and save an order-preserving key for a string or numeric column. An invalid key is never written."""
    check_outputs_disjoint_from_tables([table], key_path)
    buckets, bucket_count = fit_monotone_key(finite_numbers(table, column), threshold)
    return Key(SizedFrame(write_table(buckets, key_path), bucket_count))


def read_key(spark: SparkSession, key_path: str) -> Key:
    """Load a key saved by ``build_monotone_key`` or ``encode_table``."""
    buckets = spark.read.parquet(key_path)
    return Key(SizedFrame(buckets, buckets.count()))


def encode_table(
    table: DataFrame, column: str, threshold: int, key_path: str, output_path: str
) -> DataFrame:
    """Build a key from ``column`` and write the table with that column replaced by ``bucket_id`` and ``code``.

    Rows without a finite value are kept, with nulls in both columns. Returns the written table.
    """
    check_outputs_disjoint_from_tables([table], key_path, output_path)
    check_no_column_conflicts(table.drop(column), "bucket_id", "code")
    key = build_monotone_key(table, column, threshold, key_path)

    def encode(df: DataFrame) -> DataFrame:
        return key.encode(
            with_number(df, column, "_number").drop(column), "_number"
        ).drop("_number")

    return _write_with_count_check(table, encode, output_path)


def decode_table(
    coded: DataFrame, key_path: str, output_path: str, column: str = "value"
) -> DataFrame:
    """Decode the output of ``encode_table``, then write and return it with ``column`` alongside ``code``.

    Reads only the encoded table and its saved key. Decoded values are subject to rounding error; see
    ``write_decoding_report``.
    """
    spark = coded.sparkSession
    check_outputs_disjoint_from_tables([coded], output_path)
    check_paths_disjoint(spark, [key_path], [output_path])
    check_no_column_conflicts(coded, column)
    key = read_key(spark, key_path)
    return _write_with_count_check(
        coded, lambda df: key.decode_extended(df, value=column), output_path
    )


def _write_with_count_check(
    source: DataFrame, transform: Callable[[DataFrame], DataFrame], path: str
) -> DataFrame:
    """Transform and write ``source``, then validate the row count. An ``Observation`` avoids a second source scan."""
    observation = Observation()
    written = write_table(
        transform(source.observe(observation, expr("count(*) AS rows"))), path
    )
    try:
        check_row_count(written, observation.get["rows"])
    except (LadderKeyError, Py4JJavaError):
        # Upstream of a shuffle, Spark double-counts retried tasks and drops the metric for an empty source.
        check_row_count(written, source.count())
    return written


def write_decoding_report(
    decoded: DataFrame, source: DataFrame, id_column: str, column: str, report_path: str
) -> DataFrame:
    """Compare the output of ``decode_table`` with its ``source`` and write a report under ``report_path``.

    Source rows that share an id are assumed to be duplicates. ``summary`` contains the maximum error, and
    ``shared_codes`` lists the codes that map to multiple values. Returns the decoded rows with their ``error``, the
    table-wide ``max_error``, and ``code_numbers``, the number of distinct values sharing the row's code. The joined
    rows are materialized once, so select only the columns you need beforehand.
    """
    check_outputs_disjoint_from_tables([decoded, source], report_path)
    check_no_column_conflicts(decoded, "error", "max_error", "code_numbers")
    originals = (
        finite_numbers(source, column, id_column).toDF("_id", "_number").distinct()
    )
    comparison = join_unsized(
        decoded.withColumn("_id", col(quoted(id_column))), originals, ["_id"], "left"
    )
    comparison = materialize(comparison.drop("_id")).withColumn(
        "error", expr(f"abs({quoted(column)} - _number)")
    )
    agg_exprs = (
        "count(DISTINCT _number) AS code_numbers",
        "count(*) AS row_count",
        "max(error) AS max_error",
    )
    code_stats = (
        comparison.filter("code IS NOT NULL").groupBy("code").agg(*map(expr, agg_exprs))
    )
    code_stats, metrics = materialize_with_metrics(
        code_stats, worst="max(max_error)", shared="count_if(code_numbers > 1)"
    )
    max_error = lit(metrics["worst"]).cast("double")
    counts = expr(f"{metrics['row_count']}L AS codes"), expr(
        f"{metrics['shared']}L AS shared_codes"
    )
    summary = decoded.sparkSession.range(1, numPartitions=1).select(
        max_error.alias("max_error"), *counts
    )
    write_table(summary, f"{report_path}/summary")
    collisions = write_table(
        code_stats.filter("code_numbers > 1"), f"{report_path}/shared_codes"
    ).select("code", "code_numbers")
    report_columns = {
        "max_error": max_error,
        "code_numbers": expr("IF(code IS NULL, NULL, coalesce(code_numbers, 1))"),
    }
    comparison = join_sized(
        comparison.drop("_number"),
        SizedFrame(collisions, metrics["shared"]),
        ["code"],
        "left",
    )
    return comparison.withColumns(report_columns)


def encode_columns(
    table: DataFrame, thresholds: Mapping[str, int], key_path: str, output_path: str
) -> DataFrame:
    """Write the table with each column in ``thresholds`` replaced by ``<column>_code``, using one key per column.

    All keys are built in a single scan and saved partitioned by ``column_name``. A column with fewer than two
    distinct finite values has no key and gets null codes. Returns the written table.
    """
    check_outputs_disjoint_from_tables([table], key_path, output_path)
    check_no_column_conflicts(table, *(f"{name}_code" for name in thresholds))
    keys = _build_column_keys(table, thresholds, key_path)
    encoded = table
    for name, key in keys.items():
        encoded = key.encode(
            with_number(encoded, name, "_number"), "_number", name, "_place"
        ).drop("_number", "_place")
    return write_table(
        encoded.withColumnsRenamed({name: f"{name}_code" for name in keys}), output_path
    )


def _build_column_keys(
    table: DataFrame, thresholds: Mapping[str, int], key_path: str
) -> dict[str, Key]:
    names = list(thresholds)
    for threshold in thresholds.values():
        check_threshold(threshold)
    stack_args = ", ".join(
        f"{column_id}L, try_cast({quoted(name)} AS double)"
        for column_id, name in enumerate(names)
    )
    unpivoted = table.selectExpr(
        f"stack({len(names)}, {stack_args}) AS (column_id, value)"
    )
    values = finite_numbers(unpivoted, "value", "column_id")
    thresholds_df = table.sparkSession.createDataFrame(
        pa.table(
            {"column_id": range(len(names)), "threshold": list(thresholds.values())}
        )
    )
    tree = split_columns(
        build_curves(count_by(values, "column_id", "value")),
        SizedFrame(thresholds_df, len(names)),
    )
    buckets = scale_monotone_buckets(tree.leaves()).frame.withColumn(
        "column_name", lit(names)[expr("int(column_id)")]
    )
    size_exprs = {
        f"size_{column_id}": f"count_if(column_id = {column_id})"
        for column_id in range(len(names))
    }
    buckets, metrics = materialize_with_metrics(
        buckets,
        faulty=f"min(IF({BOUNDS_INCREASING_SQL}, NULL, column_id))",
        **size_exprs,
    )
    if metrics["faulty"] is not None:
        raise InvalidKeyError(
            f"the encrypted bounds for {names[metrics['faulty']]} are not finite or do not rise"
        )
    write_table(buckets.drop("column_id"), key_path, by="column_name")
    return {
        name: Key(
            SizedFrame(
                buckets.filter(f"column_id = {column_id}"), metrics[f"size_{column_id}"]
            )
        )
        for column_id, name in enumerate(names)
    }


def encode_with_current_key(
    table: DataFrame, ring: KeyRing, output_path: str
) -> DataFrame:
    """Encode the string column ``value`` with the current key and return every row with its ``status``.

    A single pass writes encoded rows to the ``outcome=coded`` partition of ``output_path`` and all other rows to
    ``outcome=quarantined``. Neither partition contains plaintext values.
    """
    check_outputs_disjoint_from_tables([table, *ring.tables], output_path)
    check_no_column_conflicts(table, "key_id", "bucket_no", "code", "status", "outcome")
    encoded = ring.encode(with_number(table)).drop("value")
    with_outcome = encoded.withColumn(
        "outcome", expr("IF(status = 'coded', 'coded', 'quarantined')")
    )
    return write_table(with_outcome, output_path, by="outcome")


def check_row_count(written: DataFrame, expected: int) -> None:
    """Raise if the row count differs from ``expected``, meaning that a job dropped or duplicated rows."""
    if (actual := written.count()) != expected:
        raise LadderKeyError(
            f"the written table has {actual} rows, but its source has {expected}"
        )


def check_no_column_conflicts(table: DataFrame, *new_columns: str) -> None:
    """Raise if the table already has any of ``new_columns``, which encoding would silently overwrite."""
    conflicts = sorted(
        {name.lower() for name in table.columns}
        & {name.lower() for name in new_columns}
    )
    if conflicts:
        raise UnusableInput(
            f"rename the columns {', '.join(conflicts)} first: encoding adds columns of these names"
        )
