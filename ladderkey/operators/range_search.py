"""Run plaintext range queries against a store that contains only codes.

A request has ``request_id``, ``account_id`` (null for all accounts), ``low_value`` and ``high_value``. Both
bounds are inclusive, null is unbounded and NaN matches nothing. The store has ``coded_id``, ``account_id``,
``key_id`` and ``code``. A request may match most of the store, so requests are never joined to all of their
matches. The cost is linear in the number of requests plus stored rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit, struct, to_json

from ladderkey.functions.searching import count_below, long_array_literal
from ladderkey.operators.codec import decode_in_bucket
from ladderkey.operators.joins import join_sized, union_by_name
from ladderkey.operators.key_ring import (
    IssuedKey,
    KeyRing,
    cross_join_keys,
    key_filter_sql,
    with_key_bounds,
)
from ladderkey.operators.scans import (
    max_aggregate,
    scan,
    scan_materialized,
    sorted_array_literal,
    total,
    sum_weights_in_ranges,
)
from ladderkey.sources.files import open_in_task, write_table
from ladderkey.workspace import (
    SizedFrame,
    materialize_with_metrics,
    materialize_with_count,
    run_folder,
)

# Codes are only comparable within a key, and a request searches either one account or all accounts.
_SCOPE = ["key_id", "everyone", "account"]
_REQUEST_SCOPE = [
    "account_id IS NULL AS everyone",
    "coalesce(account_id, 0) AS account",
]

# Sort by account first, so a single index partition usually serves a request across all keys.
_INDEX_GROUP = [*_SCOPE[::-1], "lane"]
_INDEX_ORDER = [*_INDEX_GROUP, "code"]
# Rows per index partition, as a multiple of the square root of the indexed row count.
PART_ROWS_PER_ROOT = 16


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop retried requests, which are exact duplicates."""
    return requests.select(
        "request_id", "account_id", "low_value", "high_value"
    ).distinct()


def rewrite_requests(
    requests: DataFrame, ring: KeyRing, keys: Sequence[IssuedKey]
) -> DataFrame:
    """Return one row per request and key, with the range clipped to the key's bounds and encoded.

    Adds ``key_id``, ``is_empty``, ``low_end``, ``low_code``, ``low_bucket`` and their ``high`` counterparts.
    The endpoint columns are null for empty ranges. Reversed bounds are treated as empty rather than swapped.
    """
    low_sql = "greatest(low_value, least_value)"
    high_sql = "least(high_value, greatest_value)"
    clipped = (
        with_key_bounds(cross_join_keys(requests, keys), keys)
        .withColumn(
            "is_empty",
            expr(f"isnan(low_value) OR isnan(high_value) OR {low_sql} > {high_sql}"),
        )
        .selectExpr(
            *requests.columns,
            "key_id",
            "is_empty",
            f"IF(is_empty, NULL, {low_sql}) AS low_end",
            f"IF(is_empty, NULL, {high_sql}) AS high_end",
        )
    )
    for endpoint in ("low", "high"):
        clipped = ring.open(keys).encode(
            clipped, f"{endpoint}_end", f"{endpoint}_code", f"{endpoint}_bucket"
        )
    return clipped


def count_matches(requests: DataFrame, store: DataFrame, ring: KeyRing) -> DataFrame:
    """Count the matching rows and their distinct keys for each request, without decoding."""
    stored = _expand_scopes(
        store.filter(f"{key_filter_sql(ring.monotone)} AND code IS NOT NULL")
    )
    code_counts = stored.groupBy(*_SCOPE, expr("code AS x")).agg(
        expr("count(*) AS weight")
    )
    ranges = build_code_ranges(requests, ring).frame.withColumnsRenamed(
        {"low_code": "low", "high_code": "high"}
    )
    counts_by_key = sum_weights_in_ranges(code_counts, ranges, _SCOPE, ["request_id"])
    return _aggregate_by_request(
        requests,
        counts_by_key,
        "coalesce(sum(weight), 0) AS matches",
        "count_if(weight > 0) AS keys_hit",
    )


def get_first_page(
    requests: DataFrame, store: DataFrame, ring: KeyRing, size: int
) -> DataFrame:
    """Return the ``size`` smallest decoded matches per request across keys, breaking ties by lowest ``coded_id``.

    Stored rows are numbered in output order within their scope and sorted together with the range endpoints.
    Each request then reads only the few positions after its lower bound.
    """
    rank_in_code_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(_SCOPE)}, code ORDER BY coded_id)"
    )
    stored = _expand_scopes(ring.readable(store)).selectExpr(
        *_SCOPE, "code", "coded_id", f"{rank_in_code_sql} AS place"
    )
    stored = stored.filter(f"place <= {size}").selectExpr(
        *_SCOPE, "code", "coded_id", "0 AS side"
    )
    endpoints = with_key_bounds(
        build_code_ranges(requests, ring).frame, ring.monotone
    ).selectExpr(
        *_SCOPE,
        "request_id",
        "low_code",
        "high_code",
        """stack(4, false, low_code, -1, true, least(high_code, greatest_code), -1,
                    false, low_code, 1, true, least(high_code, greatest_code), 1) AS (is_high, code, side)""",
    )
    combined = _decode_with_level(union_by_name(stored, endpoints), ring).filter(
        "level IS NOT NULL"
    )
    sort_cols = [*_SCOPE, "level", "side", "value", "coded_id", "request_id"]
    combined = materialize_with_count(
        scan(
            combined, sort_cols, {"position": total("IF(side = 0 AND lane = 0, 1, 0)")}
        )
    )

    # Several codes can share an endpoint's level, so read those levels in full and filter by code.
    page_end_sql = f"max(IF(is_high, NULL, position)) + {size - 1}"
    request_pages = (
        combined.frame.filter("side != 0")
        .groupBy(*_SCOPE, "request_id", "low_code", "high_code")
        .agg(
            expr("min(position) AS first"),
            expr(
                f"IF(min(IF(is_high, position, NULL)) <= {page_end_sql}, max(position), {page_end_sql}) AS last"
            ),
        )
        .withColumn(
            "page", expr(f"explode(sequence(first div {size}, last div {size}))")
        )
    )
    page_sql = f"position div {size} AS page"
    paged_rows = combined.frame.filter("side = 0").selectExpr(
        *_SCOPE, page_sql, "code", "coded_id", "value"
    )
    matches = join_sized(
        request_pages,
        SizedFrame(paged_rows, combined.rows),
        [*_SCOPE, "page"],
        where="code BETWEEN low_code AND high_code",
    )
    rank_sql = "row_number() OVER (PARTITION BY request_id ORDER BY value, coded_id)"
    return matches.selectExpr(
        "request_id", f"{rank_sql} AS place", "coded_id", "value"
    ).filter(f"place <= {size}")


class RangeMinMaxIndex:
    """Precomputed index that answers range min/max queries with two lookups per request and key.

    For each scope, the index holds the codes, their decoded ``value`` and the running maximum ``highest_value``.
    A range's first match gives its minimum and its last match gives its maximum. Codes are stored in sorted
    partitions whose count and size both grow with the square root of the store size. They are never shuffled
    again: each batch's ranges are sent to tasks that read only the partitions containing their endpoints.
    """

    def __init__(self, store: DataFrame, ring: KeyRing):
        self._ring = ring
        decoded = _expand_scopes(_decode_with_level(ring.readable(store), ring))
        # Break ties by source partition to spread very frequent codes across tasks and avoid skew.
        codes = decoded.selectExpr(
            *_INDEX_ORDER, "value", "spark_partition_id() AS source"
        )
        codes, metrics = materialize_with_metrics(
            codes, lanes="array_join(collect_set(lane), ' ')"
        )
        self._lanes = [int(lane) for lane in metrics["lanes"].split()]
        row_count = metrics["row_count"]

        # Duplicates are adjacent after the sort, so deduplicating needs no extra shuffle.
        running_aggs = {
            "previous_code": max_aggregate("code"),
            "previous_value": max_aggregate("value"),
        }
        index = (
            scan_materialized(
                SizedFrame(codes, row_count),
                ["code", "source"],
                running_aggs,
                by=_INDEX_GROUP,
            )
            .filter("NOT (code <=> previous_code AND value <=> previous_value)")
            .selectExpr(
                *_INDEX_ORDER,
                "value",
                "greatest(value, previous_value) AS highest_value",
                f"monotonically_increasing_id() div {PART_ROWS_PER_ROOT * math.isqrt(row_count + 1)} AS part",
            )
        )
        index = write_table(
            index, run_folder(store.sparkSession, "extremes"), by="part"
        ).withColumn("side", lit(0))
        sort_key = struct(*_INDEX_ORDER, "side")
        agg_exprs = (
            collect_set("_metadata.file_path"),
            to_json(F.min(sort_key)),
            to_json(F.max(sort_key)),
        )
        partitions = sorted(
            index.select("*", "_metadata").groupBy("part").agg(*agg_exprs).collect()
        )
        self._files = [files for _, files, _, _ in partitions]
        self._firsts = sorted_array_literal(
            index.select(*_INDEX_ORDER, "side"),
            [first for _, _, first, _ in partitions],
        )
        self._lasts = sorted_array_literal(
            index.select(*_INDEX_ORDER, "side"), [last for *_, last in partitions]
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the minimum and maximum decoded amount matching each request, or null if nothing matches."""
        ranges = build_code_ranges(requests, self._ring).frame.withColumn(
            "lane", explode(long_array_literal(self._lanes))
        )
        partitioned = (
            self._in_end_parts(ranges)
            .repartitionByRange("part", "request_id")
            .sortWithinPartitions("part")
        )
        matches = partitioned.mapInArrow(
            partial(_search_partitions, files=self._files),
            "request_id long, value double",
        )
        return _aggregate_by_request(
            requests,
            matches,
            "min(value) AS least_value",
            "max(value) AS greatest_value",
        )

    def _in_end_parts(self, ranges: DataFrame) -> DataFrame:
        """Assign each range to the first and last partition (``part``) it overlaps, only once if they are the same.

        A bound that falls in the other partition filters nothing from this one, so that side is left unbounded.
        """

        def count_partitions_before(
            boundaries: Column, code_col: str, side: int
        ) -> Column:
            endpoint = struct(
                *_INDEX_GROUP, col(code_col).alias("code"), lit(side).alias("side")
            )
            return count_below(boundaries, len(self._files), endpoint)

        endpoint_partitions = {
            "low_part": count_partitions_before(self._lasts, "low_code", -1),
            "high_part": count_partitions_before(self._firsts, "high_code", 1) - 1,
        }
        partitions_sql = "explode(IF(low_part <= high_part, array_distinct(array(low_part, high_part)), NULL))"
        exploded = ranges.withColumns(endpoint_partitions).withColumn(
            "part", expr(partitions_sql)
        )
        return exploded.selectExpr(
            "request_id",
            "part",
            *_INDEX_GROUP,
            "part = low_part AS has_low",
            "part = high_part AS has_high",
            "IF(part = low_part, low_code, double('-inf')) AS low_code",
            "IF(part = high_part, high_code, double('inf')) AS high_code",
        )


def _search_partitions(
    batches: Iterator[pa.RecordBatch], files: Sequence[list[str]]
) -> Iterator[pa.RecordBatch]:
    """Binary search each range endpoint's index partition and yield the value at the nearest match, if any."""
    cached_partition_id = None
    for batch in batches:
        batch_ranges = _to_record_array(batch)
        for partition_id in np.unique(batch_ranges["part"]):
            if partition_id != cached_partition_id:
                tables = [
                    pq.ParquetFile(path, filesystem=fs).read()
                    for fs, path in map(open_in_task, files[partition_id])
                ]
                codes = _to_record_array(
                    pa.concat_tables(tables).sort_by(
                        [(name, "ascending") for name in _INDEX_ORDER]
                    )
                )
                cached_partition_id = partition_id
                sort_keys = np.rec.fromarrays([codes[name] for name in _INDEX_ORDER])
            ranges = batch_ranges[batch_ranges["part"] == partition_id]
            group_keys = [ranges[name] for name in _INDEX_GROUP]
            start = sort_keys.searchsorted(
                np.rec.fromarrays([*group_keys, ranges["low_code"]], sort_keys.dtype),
                "left",
            )
            stop = sort_keys.searchsorted(
                np.rec.fromarrays([*group_keys, ranges["high_code"]], sort_keys.dtype),
                "right",
            )
            for flag_col, match_indices, value_col in ("has_low", start, "value"), (
                "has_high",
                stop - 1,
                "highest_value",
            ):
                has_match = ranges[flag_col] & (start < stop)
                yield pa.record_batch(
                    {
                        "request_id": ranges["request_id"][has_match],
                        "value": codes[value_col][match_indices[has_match]],
                    }
                )


def _to_record_array(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert Arrow data to a NumPy record array. Null doubles become NaN."""
    return np.rec.fromarrays(
        list(map(np.asarray, table.columns)), names=table.column_names
    )


def summarize_range_matches(
    ranges: DataFrame, store: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Return the count of ``matches`` and the ``first`` and ``last`` match in code order for each range.

    ``ranges`` comes from ``build_code_ranges``; ranges without matches are omitted. ``first`` and ``last`` are
    structs of ``output_cols``, which also break ties between equal codes. Range endpoints are sorted together with
    the stored rows, so the running row count at each endpoint gives the match count and identifies the adjacent row.
    Only those adjacent rows are kept after the sort, so the store is shuffled once and never copied. Both inputs
    are read several times and must be materialized.
    """
    stored = _expand_scopes(store).selectExpr(
        *_SCOPE, "code", "0 AS side", f"struct({', '.join(output_cols)}) AS row"
    )
    endpoints = ranges.selectExpr(
        *_SCOPE, "request_id", "stack(2, low_code, -1, high_code, 1) AS (code, side)"
    )
    combined = SizedFrame(
        union_by_name(stored, endpoints), 2 * (store.count() + ranges.count())
    )
    running_aggs = {"passed": total("IF(side = 0, 1, 0)")}
    neighbour_exprs = {"side_before": "lag(side)", "side_after": "lead(side)"}
    combined = scan_materialized(
        combined,
        ["code", "side", "row", "request_id"],
        running_aggs,
        by=_SCOPE[::-1],
        beside=neighbour_exprs,
    )
    combined = combined.filter(
        "NOT (side = 0 AND side_before <=> 0 AND side_after <=> 0)"
    )
    combined, row_count = materialize_with_count(
        combined.select(*_SCOPE, "request_id", "side", "passed", "row")
    )
    agg_exprs = (
        "min(passed) AS first",
        "max(passed) - 1 AS last",
        "max(passed) - min(passed) AS matches",
    )
    summary = (
        combined.filter("side != 0")
        .groupBy("request_id", *_SCOPE)
        .agg(*map(expr, agg_exprs))
        .filter("matches > 0")
    )
    numbered = SizedFrame(
        combined.filter("side = 0").select(*_SCOPE, "passed", "row"), row_count
    )
    for endpoint in ("first", "last"):
        summary = join_sized(
            summary.withColumnRenamed(endpoint, "passed"), numbered, [*_SCOPE, "passed"]
        )
        summary = summary.drop("passed").withColumnRenamed("row", endpoint)
    return summary.drop("everyone", "account")


def build_code_ranges(requests: DataFrame, ring: KeyRing) -> SizedFrame:
    """Return ``low_code`` and ``high_code`` for each request and monotone key, omitting empty ranges."""
    return build_scoped_ranges(rewrite_requests(requests, ring, ring.monotone))


def build_scoped_ranges(encoded_requests: DataFrame) -> SizedFrame:
    """Materialize the non-empty ranges (``key_id``, ``low_code``, ``high_code``) with their search scope columns."""
    ranges = encoded_requests.filter("low_code <= high_code")
    return materialize_with_count(
        ranges.selectExpr(
            "request_id", "key_id", *_REQUEST_SCOPE, "low_code", "high_code"
        )
    )


def _expand_scopes(stored: DataFrame) -> DataFrame:
    """Emit each stored row once for the all-accounts scope and once for its own account, if it has one."""
    expanded = stored.selectExpr(
        "*", "stack(2, true, 0L, false, account_id) AS (everyone, account)"
    )
    return expanded.filter("account IS NOT NULL")


def _decode_with_level(rows: DataFrame, ring: KeyRing) -> DataFrame:
    """Add the decoded ``value`` and the helper columns needed to sort by it exactly.

    Rounding can make a bucket's last code decode just above its upper bound, exceeding the first values of the
    next bucket. ``level`` is the value clamped to that bound and is non-decreasing in code order. ``lane`` is the
    bucket number for such codes and 0 otherwise, so values are non-decreasing within each ``lane``.
    """
    bucketed = ring.open(ring.monotone).with_code_bucket(rows)
    decoded = bucketed.withColumn("value", decode_in_bucket("bucket", "code"))
    sort_cols = {
        "level": expr("least(value, bucket.max_value)"),
        "lane": expr("IF(value > bucket.max_value, bucket.bucket_no, 0)"),
    }
    return decoded.withColumns(sort_cols).drop("bucket")


def _aggregate_by_request(
    requests: DataFrame, matches: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Aggregate ``matches`` by request, including requests with no matches."""
    combined = union_by_name(matches, requests.select("request_id"))
    return combined.groupBy("request_id").agg(*map(expr, agg_exprs))
