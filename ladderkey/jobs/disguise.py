"""Target-distribution and frequency-hiding encodings, which leak less information than flattened codes."""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    sha2,
    substring,
    unhex,
)

from ladderkey.functions.formulas import rescale
from ladderkey.functions.numbers import double_sql, finite_numbers, quoted, with_number
from ladderkey.jobs.protect import (
    build_monotone_key,
    check_no_column_conflicts,
    check_row_count,
)
from ladderkey.operators import range_search
from ladderkey.operators.codec import CODE_BOUNDS, Key
from ladderkey.operators.joins import join_unsized, union_by_name
from ladderkey.operators.ranking import count_by
from ladderkey.operators.scaling import fit_monotone_key
from ladderkey.operators.scans import max_aggregate, scan, scan_materialized, total
from ladderkey.sources.files import (
    check_outputs_disjoint_from_tables,
    write_concurrently,
    write_table,
)
from ladderkey.workspace import (
    SizedFrame,
    count_stored_rows,
    materialize,
    materialize_with_count,
)

# Hash prefix length used to break ties between equal values. Collision probability is below 1e-11 for a billion ties.
RANDOM_DRAW_BYTES = 12


class FrequencyHidingResult(NamedTuple):
    """The encoded records, their code ranges, and the number of records that fail to decode.

    ``ranges`` holds each record's id, ``bucket_id``, ``low_code``, ``high_code`` and ``code``. ``ranges_by_number`` is
    the stored lookup table required for decoding and searching.
    """

    coded: DataFrame
    ranges: DataFrame
    undecodable: int
    ranges_by_number: DataFrame


def encode_to_target(
    df: DataFrame,
    column: str,
    target_df: DataFrame,
    target_column: str,
    threshold: int,
    keys_path: str,
    output_path: str,
) -> DataFrame:
    """Write ``df`` with ``column`` replaced by order-preserving codes that match the distribution of ``target_column``.

    The source key flattens the distribution, and the inverse of the target key maps it to the target distribution.
    Once both keys are built, they are written to ``source`` and ``target`` under ``keys_path``. Adds
    ``target_bucket_id`` and ``code``, which are null for rows without a finite value.
    """
    check_outputs_disjoint_from_tables([df, target_df], keys_path, output_path)
    check_no_column_conflicts(df.drop(column), "target_bucket_id", "code")
    fitted_buckets = write_concurrently(
        df.sparkSession,
        lambda: fit_monotone_key(finite_numbers(df, column), threshold),
        lambda: fit_monotone_key(finite_numbers(target_df, target_column), threshold),
    )
    source_key, target_key = (
        _store_key(bucket_id_column, buckets, f"{keys_path}/{name}")
        for name, bucket_id_column, buckets in zip(
            ("source", "target"), ("_place", "target_bucket_id"), fitted_buckets
        )
    )
    flat_df = source_key.encode(
        with_number(df, column, "_number").drop(column), "_number", "_flat"
    )
    ranges = (
        tuple(map(double_sql, key.code_range)) for key in (source_key, target_key)
    )
    encoded_df = target_key.decode_extended(
        flat_df.withColumn("_flat", rescale("_flat", *ranges)), "_flat", "code"
    )
    output_df = write_table(encoded_df.drop("_number", "_place", "_flat"), output_path)
    check_row_count(output_df, df.count())
    return output_df


def encode_hiding_repeats(
    df: DataFrame,
    id_column: str,
    column: str,
    threshold: int,
    secret: str,
    keys_path: str,
    output_path: str,
) -> FrequencyHidingResult:
    """Write each record with ``column`` replaced by a ``bucket_id`` and a unique ``code``.

    Codes within a bucket are evenly spaced in value order, so a frequent value spans a code range whose boundaries
    cannot be inferred from the codes. Within that range, records are ordered by a hash of ``secret`` and the id.
    Rows are deduplicated by id, and records without a finite value get nulls. The ``key`` and the per-value ``ranges``
    needed by ``decode_frequency_hiding`` are written under ``keys_path``. The secret is never persisted.
    """
    check_outputs_disjoint_from_tables([df], keys_path, output_path)
    check_no_column_conflicts(
        df.drop(column), "bucket_id", "code", "low_code", "high_code"
    )
    key = build_monotone_key(df, column, threshold, f"{keys_path}/key")
    quoted_id = quoted(id_column)
    records = (
        with_number(df, column, "_number").drop(column).dropDuplicates([id_column])
    )
    records = materialize_with_count(
        records.withColumn("_draw", _draw(secret, quoted_id))
    )

    ranges_df = write_table(
        _allocate_code_ranges(
            records.frame.selectExpr("_number AS value"), key, threshold
        ),
        f"{keys_path}/ranges",
    )
    encoded_df = materialize(_placed(records, ranges_df))
    output_df = write_table(
        encoded_df.drop("_number", "low_code", "high_code"), output_path
    )
    check_row_count(output_df, records.rows)

    decoded_df = decode_frequency_hiding(
        output_df.select(quoted_id, "code").toDF("id", "code"), ranges_df
    ).select("id", "value")
    undecodable_count = (
        encoded_df.select(quoted_id, "_number").exceptAll(decoded_df).count()
    )
    record_ranges_df = encoded_df.select(
        quoted_id, "bucket_id", "low_code", "high_code", "code"
    )
    return FrequencyHidingResult(
        output_df, record_ranges_df, undecodable_count, ranges_df
    )


def decode_frequency_hiding(encoded_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Add the exact ``value`` for each ``code`` produced by ``encode_hiding_repeats``, using its stored ranges.

    ``encoded_df`` is scanned several times, so pass a materialized table.
    """
    starts_df = ranges_df.selectExpr("low_code AS code", "value AS _begun")
    combined = count_stored_rows(
        union_by_name(encoded_df.filter("code IS NOT NULL"), starts_df)
    )
    combined = scan_materialized(
        combined, ["code", "_begun"], {"value": max_aggregate("_begun")}
    )
    return union_by_name(
        combined.filter("_begun IS NULL").drop("_begun"),
        encoded_df.filter("code IS NULL"),
    )


def rewrite_frequency_hiding_queries(
    requests_df: DataFrame, ranges_df: DataFrame
) -> DataFrame:
    """Rewrite each distinct range request as ``low_code`` and ``high_code`` bounds covering exactly its values' codes.

    A value maps to many codes, so even a point query becomes a range query. Output bounds are endpoints from
    ``ranges_df`` or negative infinity, and both are null if no stored value matches. Null request bounds are unbounded;
    NaN and inverted bounds match nothing. Bounds are unioned and sorted with the values to avoid a range join.
    """
    low = "coalesce(low_value + 0D, double('-inf'))"
    high = "coalesce(high_value + 0D, double('inf'))"
    endpoints_df = range_search.deduplicate_requests(requests_df).selectExpr(
        "request_id",
        "account_id",
        f"stack(2, {low}, -1, nanvl({high}, double('-inf')), 1) AS (value, side)",
    )
    combined = count_stored_rows(
        union_by_name(
            ranges_df.selectExpr("value", "0 AS side", "high_code"),
            materialize(endpoints_df),
        )
    )
    combined = scan_materialized(
        combined,
        ["value", "side", "request_id"],
        {"passed": max_aggregate("high_code")},
    ).filter("side != 0")
    bounds_df = combined.groupBy("request_id", "account_id").agg(
        expr("coalesce(max(IF(side < 0, passed, NULL)), double('-inf')) AS low"),
        expr("max(IF(side > 0, passed, NULL)) AS high"),
    )
    bound_exprs = [
        f"IF(low < high, {bound}, NULL) AS {bound}_code" for bound in ("low", "high")
    ]
    return bounds_df.selectExpr("request_id", "account_id", *bound_exprs)


def search_frequency_hiding(
    requests_df: DataFrame, encoded_df: DataFrame, ranges_df: DataFrame
) -> DataFrame:
    """Count ``matches`` per range request in ``encode_hiding_repeats`` output, which must include ``account_id``.

    The search runs on codes. Only the first and last matches are decoded, giving the exact ``least_value`` and
    ``greatest_value`` (null if nothing matches). Cost is linear in the number of requests plus records.
    """
    constant_key = {"key_id": lit(0)}
    queries_df = materialize_with_count(
        rewrite_frequency_hiding_queries(requests_df, ranges_df).withColumns(
            constant_key
        )
    ).frame
    codes_df = (
        encoded_df.select("account_id", "code")
        .dropna(subset="code")
        .withColumns(constant_key)
    )
    matches_df = range_search.summarize_range_matches(
        range_search.build_scoped_ranges(queries_df).frame, codes_df, ["code"]
    )
    endpoints_df = materialize_with_count(
        matches_df.selectExpr(
            "request_id", "matches", "stack(2, first.code, last.code) AS code"
        )
    ).frame
    decoded_df = join_unsized(
        endpoints_df,
        decode_frequency_hiding(
            materialize(endpoints_df.select("code").distinct()), ranges_df
        ),
        ["code"],
    )
    agg_exprs = (
        "coalesce(max(matches), 0) AS matches",
        "min(value) AS least_value",
        "max(value) AS greatest_value",
    )
    return (
        union_by_name(decoded_df, queries_df.select("request_id"))
        .groupBy("request_id")
        .agg(*map(expr, agg_exprs))
    )


def _store_key(bucket_id_column: str, buckets: SizedFrame, path: str) -> Key:
    stored_df = write_table(buckets.frame, path).withColumnRenamed(
        "bucket_id", bucket_id_column
    )
    return Key(SizedFrame(stored_df, buckets.rows), number=bucket_id_column)


def _draw(secret: str, quoted_id: str) -> Column:
    """Return the keyed hash prefix that breaks ties between records with equal values; empty for a null id."""
    hash_input = concat(
        lit(hashlib.sha256(secret.encode()).hexdigest()), col(quoted_id).cast("string")
    )
    return unhex(
        substring(coalesce(sha2(hash_input, 256), lit("")), 1, 2 * RANDOM_DRAW_BYTES)
    )


def _allocate_code_ranges(values_df: DataFrame, key: Key, threshold: int) -> DataFrame:
    """Count the ``records`` for each ``value`` and allocate it a proportional share of its bucket's code range."""
    counts_df = key.with_bucket(count_by(values_df.dropna(), "value"))
    counts_df = counts_df.select(
        "value", "cnt", *(f"bucket.{name}" for name in ("bucket_id", *CODE_BOUNDS))
    )
    counts_df = scan(
        counts_df,
        ["value"],
        {"below": total("cnt")},
        {"held": total("cnt")},
        ["bucket_id"],
        threshold,
    )
    offsets = {"low_code": "below", "high_code": "below + cnt"}
    bound_exprs = [
        rescale(offset, ("0", "held"), CODE_BOUNDS).alias(name)
        for name, offset in offsets.items()
    ]
    return counts_df.select(
        "value", "bucket_id", col("cnt").alias("records"), *bound_exprs
    )


def _placed(records: SizedFrame, ranges_df: DataFrame) -> DataFrame:
    """Replace each record's ``_draw`` with the bucket and range for its ``_number``, and a unique ``code`` within it.

    Range rows have a null ``_draw``, so each sorts immediately before its records. A single shuffle therefore both
    ranks the records and forward-fills their range.
    """
    range_rows = count_stored_rows(
        ranges_df.selectExpr("value AS _number", "struct(* EXCEPT (value)) AS _opened")
    )
    combined = SizedFrame(
        union_by_name(records.frame, range_rows.frame), records.rows + range_rows.rows
    )
    running_aggs = {
        "_range": max_aggregate("_opened"),
        "_earlier": total("int(_opened IS NULL)"),
    }
    combined = scan_materialized(
        combined, ["_draw"], running_aggs, by=["_number"]
    ).filter("_opened IS NULL")
    combined = combined.select(
        "*", "_range.bucket_id", "_range.low_code", "_range.high_code"
    )
    code = expr(
        "low_code + (_earlier + 0.5D) / _range.records * (high_code - low_code)"
    )
    return combined.withColumn("code", code).drop("_draw", "_opened", *running_aggs)
