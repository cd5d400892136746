"""Registry of an owner's issued keys, tracking the current key, validity periods, and value and code ranges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, explode, expr, get

from ladderkey.errors import NoCurrentKeyError
from ladderkey.functions.numbers import double_sql, epoch_microseconds
from ladderkey.functions.searching import count_below, long_array_literal
from ladderkey.operators.codec import BucketUpperBounds, Key
from ladderkey.operators.intervals import group_cell
from ladderkey.operators.joins import left_join_lookup, union_by_name
from ladderkey.workspace import SizedFrame

MONOTONE, COMPAT = "monotone", "compat"
# Row limit for collecting buckets to the driver. Larger inputs are aggregated in Spark.
FETCHED_BUCKETS = 200_000

# Aggregate function for each field of a key's summary.
_SUMMARY = {
    "mode": "max",
    "valid_from": "max",
    "bucket_count": "sum",
    "built_rows": "sum",
    "least_value": "min",
    "greatest_value": "max",
    "least_code": "min",
    "greatest_code": "max",
}


class IssuedKey(NamedTuple):
    """Metadata and aggregated bucket statistics for a key. ``valid_from`` is in epoch microseconds."""

    key_id: int
    mode: str | None
    valid_from: int | None
    bucket_count: int
    built_rows: int
    least_value: float
    greatest_value: float
    least_code: float
    greatest_code: float

    def is_below(self, value: str) -> str:
        """Return a SQL predicate that checks whether ``value`` is below this key's range."""
        return f"{value} < {double_sql(self.least_value)}"

    def is_above(self, value: str) -> str:
        """Return a SQL predicate that checks whether ``value`` is above this key's range."""
        return f"{value} > {double_sql(self.greatest_value)}"


def key_filter_sql(keys: Sequence[IssuedKey]) -> str:
    """Return a SQL predicate that checks whether ``key_id`` is in ``keys`` and never evaluates to null."""
    ids = ", ".join(f"{key.key_id}L" for key in keys)
    return f"(key_id IS NOT NULL AND key_id IN ({ids}))" if keys else "false"


def cross_join_keys(rows: DataFrame, keys: Sequence[IssuedKey]) -> DataFrame:
    """Replicate each row once per key in ``keys``, adding ``key_id``."""
    ids = [key.key_id for key in keys]
    return rows.withColumn(
        "key_id",
        expr(f"{ids[0]}L") if len(ids) == 1 else explode(long_array_literal(ids)),
    )


def with_key_bounds(rows: DataFrame, keys: Sequence[IssuedKey]) -> DataFrame:
    """Add the value and code bounds of each row's key, or nulls if the key is not in ``keys``."""
    bound_fields = dict.fromkeys(
        ["least_value", "greatest_value", "least_code", "greatest_code"], pa.float64()
    )
    key_bounds = pa.Table.from_pylist(
        [key._asdict() for key in keys],
        pa.schema({"key_id": pa.int64(), **bound_fields}),
    )
    return left_join_lookup(rows, key_bounds, "key_id")


class KeyRing:
    """A table of buckets by ``key_id``, with the ``key_mode`` and ``valid_from`` of each key if ``issued_df`` is given.

    Supports any number of keys. Jobs that need only the ``current`` key can select it in Spark, while jobs that
    iterate over ``keys`` hold one summary per key on the driver.
    """

    def __init__(self, buckets: DataFrame, issued_df: DataFrame | None = None):
        self.buckets = buckets
        self.tables = [buckets] if issued_df is None else [buckets, issued_df]
        self._facts = _facts(buckets, issued_df)
        self._fetched = _collect_if_small(self._facts, FETCHED_BUCKETS)
        self._opened: dict[tuple[int, ...], Key] = {}

    @cached_property
    def keys(self) -> list[IssuedKey]:
        """The keys that have buckets, ordered by ``valid_from``."""
        return _collect_issued_keys(
            _merge_key_stats(self._facts).toArrow()
            if self._fetched is None
            else self._fetched
        )

    @cached_property
    def monotone(self) -> list[IssuedKey]:
        """The order-preserving subset of ``keys``."""
        return [key for key in self.keys if key.mode == MONOTONE]

    @cached_property
    def current(self) -> IssuedKey:
        """The order-preserving key with the latest ``valid_from``, breaking ties by highest ``key_id``."""
        if self._fetched is None:
            monotone_df = _merge_key_stats(self._facts).filter(
                f"mode = '{MONOTONE}' AND bucket_count > 0"
            )
            sorted_df = monotone_df.orderBy(
                expr("coalesce(valid_from, 0)").desc(), desc("key_id")
            )
            candidates = _collect_issued_keys(sorted_df.limit(1).toArrow())
        else:
            candidates = self.monotone
        if not candidates:
            raise NoCurrentKeyError("no monotone key has been issued")
        return candidates[-1]

    @property
    def latest_compat(self) -> list[IssuedKey]:
        """A list containing the compat key with the latest ``valid_from``, or an empty list if there is none."""
        return [key for key in self.keys if key.mode == COMPAT][-1:]

    @property
    def largest(self) -> int:
        """The maximum bucket count across all keys."""
        return max((key.bucket_count for key in self.keys), default=0)

    def ids(self) -> DataFrame:
        """Return one row per key, containing its ``key_id``."""
        return self.buckets.filter("bucket_no = 1").select("key_id")

    def open(self, keys: Sequence[IssuedKey]) -> Key:
        """Return a cached ``Key`` over the buckets of ``keys``, for encoding or decoding rows by ``key_id``."""
        ids = tuple(key.key_id for key in keys)
        if ids not in self._opened:
            buckets = SizedFrame(
                self.buckets.filter(key_filter_sql(keys)),
                sum(key.bucket_count for key in keys),
            )
            self._opened[ids] = Key(
                buckets, by=["key_id"], number="bucket_no", ends=self._ends(ids)
            )
        return self._opened[ids]

    def _ends(self, ids: Sequence[int]) -> BucketUpperBounds | None:
        if self._fetched is None:
            return None
        buckets = self._fetched.filter(self._fetched["cell"].is_valid())
        key_buckets = buckets.filter(np.isin(buckets["key_id"], ids))
        return BucketUpperBounds(
            key_buckets.select(["cell", "greatest_value"]),
            key_buckets.select(["cell", "greatest_code"]),
        )

    def under_current(self, rows: DataFrame) -> tuple[Key, DataFrame]:
        """Return the current key and ``rows`` with that key's ``key_id`` added."""
        return self.open([self.current]), cross_join_keys(rows, [self.current])

    def in_force(self, timestamp: str) -> Column:
        """Return the ID of the key (of either mode) active at the timezone-naive ``timestamp``, or null if none was."""
        dated_keys = [key for key in self.keys if key.valid_from is not None]
        start_times = long_array_literal([key.valid_from for key in dated_keys])
        ids = long_array_literal([key.key_id for key in dated_keys])
        return get(
            ids,
            count_below(
                start_times, len(dated_keys), expr(epoch_microseconds(timestamp)) + 1
            )
            - 1,
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode ``value`` (finite or null) with the current key, adding ``key_id``, ``bucket_no`` and ``code``.

        ``status`` is ``coded`` on success, or the failure reason: ``no_number``, ``below`` or ``above``.
        """
        key, rows = self.under_current(rows)
        status = f"""CASE WHEN value IS NULL THEN 'no_number'
                          WHEN {self.current.is_below("value")} THEN 'below'
                          WHEN {self.current.is_above("value")} THEN 'above' ELSE 'coded' END"""
        return key.encode(rows.withColumn("status", expr(status)))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode each ``code`` using its row's ``key_id``, adding ``bucket_no`` and ``value``.

        ``status`` is ``decoded`` on success, or the failure reason: ``unknown_key``, ``unsafe_key`` (the key
        is not order-preserving, so it has no inverse), ``no_code`` or ``no_bucket``.
        """
        status = f"""CASE WHEN NOT {key_filter_sql(self.keys)} THEN 'unknown_key'
                          WHEN NOT {key_filter_sql(self.monotone)} THEN 'unsafe_key'
                          WHEN code IS NULL THEN 'no_code'
                          WHEN bucket_no IS NULL THEN 'no_bucket' ELSE 'decoded' END"""
        return (
            self.open(self.monotone)
            .decode(encoded_df)
            .withColumn("status", expr(status))
        )

    def readable(self, encoded_df: DataFrame) -> DataFrame:
        """Filter to decodable rows. No bucket join is needed because a monotone key's code ranges are contiguous."""
        with_bounds_df = with_key_bounds(
            encoded_df.filter(key_filter_sql(self.monotone)), self.monotone
        )
        return with_bounds_df.filter(
            "least_code <= code AND code <= greatest_code"
        ).select(*encoded_df.columns)


def _facts(buckets: DataFrame, issued_df: DataFrame | None) -> DataFrame:
    """Build the input to the ``_SUMMARY`` aggregation, with one row per bucket and one per issued key."""
    stats_df = buckets.selectExpr(
        "key_id",
        f"{group_cell(['key_id'])} AS cell",
        "string(NULL) AS mode",
        "bigint(NULL) AS valid_from",
        "1L AS bucket_count",
        "built_rows",
        "min_value AS least_value",
        "max_value AS greatest_value",
        "least(min_encrypted_value, max_encrypted_value) AS least_code",
        "greatest(min_encrypted_value, max_encrypted_value) AS greatest_code",
    )
    if issued_df is None:
        return stats_df
    valid_from = f"{epoch_microseconds('valid_from')} AS valid_from"
    return union_by_name(
        stats_df, issued_df.selectExpr("key_id", "key_mode AS mode", valid_from)
    )


def _collect_if_small(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table, or return ``None`` if it exceeds ``max_rows``."""
    table = frame.coalesce(1).limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def _merge_key_stats(stats_df: DataFrame) -> DataFrame:
    return stats_df.groupBy("key_id").agg(
        *[expr(f"{agg_func}({name}) AS {name}") for name, agg_func in _SUMMARY.items()]
    )


def _collect_issued_keys(stats: pa.Table) -> list[IssuedKey]:
    summary = stats.group_by("key_id").aggregate(list(_SUMMARY.items())).to_pylist()
    columns = {name: f"{name}_{agg_func}" for name, agg_func in _SUMMARY.items()}
    keys = [
        IssuedKey(
            row["key_id"], **{name: row[column] for name, column in columns.items()}
        )
        for row in summary
    ]
    return sorted(
        (key for key in keys if key.bucket_count),
        key=lambda key: (key.valid_from or 0, key.key_id),
    )
