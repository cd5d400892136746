"""Encode and decode numeric DataFrame columns using a key's buckets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, greatest, least, when

from ladderkey.functions.formulas import quadratic_curve, rescale
from ladderkey.operators.intervals import IntervalIndex
from ladderkey.workspace import SizedFrame

VALUE_BOUNDS = ("min_value", "max_value")
CODE_BOUNDS = ("min_encrypted_value", "max_encrypted_value")


def encode_in_bucket(bucket_col: str, value: str) -> Column:
    """Encode a value by linear interpolation between the encrypted bounds in the ``bucket_col`` struct."""
    return rescale(
        value, _fields(bucket_col, VALUE_BOUNDS), _fields(bucket_col, CODE_BOUNDS)
    )


def decode_in_bucket(bucket_col: str, code: str) -> Column:
    """Decode a code using the ``bucket_col`` struct. Inverts ``encode_in_bucket`` up to rounding error."""
    return rescale(
        code, _fields(bucket_col, CODE_BOUNDS), _fields(bucket_col, VALUE_BOUNDS)
    )


def _fields(bucket_col: str, bounds: tuple[str, str]) -> tuple[str, str]:
    return f"{bucket_col}.{bounds[0]}", f"{bucket_col}.{bounds[1]}"


class BucketUpperBounds(NamedTuple):
    """Upper bounds of a key's buckets in the format ``IntervalIndex`` expects, if already available in memory."""

    values: pa.Table | None = None
    codes: pa.Table | None = None


class Key:
    """Encoder and decoder for the buckets of one key, or of several keys identified by the ``by`` columns.

    Each key's buckets are numbered from 1 in the ``number`` column and cover contiguous value ranges.
    DataFrames to encode or decode must also have the ``by`` columns. Small keys are broadcast to avoid
    shuffling the input; large keys use a shuffle join.
    """

    def __init__(
        self,
        buckets: SizedFrame,
        by: Sequence[str] = (),
        number: str = "bucket_id",
        ends: BucketUpperBounds | None = None,
    ):
        self.buckets = buckets
        self.by = by
        self.number = number
        self._ends = ends or BucketUpperBounds()

    def encode(
        self,
        df: DataFrame,
        value: str = "value",
        code: str = "code",
        number: str | None = None,
    ) -> DataFrame:
        """Add the code and bucket number for the double column ``value``. Both are null outside the key's range."""
        new_columns = {
            number or self.number: expr(f"_bucket.{self.number}"),
            code: encode_in_bucket("_bucket", value),
        }
        return (
            self.with_bucket(df, value, "_bucket")
            .withColumns(new_columns)
            .drop("_bucket")
        )

    def decode(
        self, df: DataFrame, code: str = "code", value: str = "value"
    ) -> DataFrame:
        """Add the decoded value and bucket number, or nulls if no bucket matches. The key must be order-preserving."""
        new_columns = {
            self.number: expr(f"_bucket.{self.number}"),
            value: decode_in_bucket("_bucket", code),
        }
        return (
            self.with_code_bucket(df, code, "_bucket")
            .withColumns(new_columns)
            .drop("_bucket")
        )

    def decode_extended(
        self, df: DataFrame, code: str = "code", value: str = "value"
    ) -> DataFrame:
        """Decode with a single key, extrapolating from its first or last bucket for codes rounded out of range."""
        min_code, max_code = self.code_range
        clamped = (
            when(col(code) < min_code, min_code)
            .when(col(code) > max_code, max_code)
            .otherwise(col(code))
        )
        joined_df = self.with_code_bucket(
            df.withColumn("_inside", clamped), "_inside", "_bucket"
        )
        new_columns = {
            self.number: expr(f"_bucket.{self.number}"),
            value: decode_in_bucket("_bucket", code),
        }
        return joined_df.withColumns(new_columns).drop("_bucket", "_inside")

    def with_every_reading(self, df: DataFrame) -> DataFrame:
        """Return one row per candidate ``value`` for ``code``, with its bucket number. Supports both key modes.

        Encrypted ranges may be reversed or overlap. A code equal to a bound decodes to exactly the corresponding
        value bound, so a zero-width range yields both value bounds.
        """
        low, high = CODE_BOUNDS
        sorted_bounds = {"_least": least(low, high), "_greatest": greatest(low, high)}
        ranges = self.buckets._replace(
            frame=self.buckets.frame.withColumns(sorted_bounds)
        )
        index = IntervalIndex(ranges, *sorted_bounds, self.by, overlapping=True)
        boundary_values = [
            expr(f"IF(code = _bucket.{a}, _bucket.{b}, NULL)")
            for a, b in zip(CODE_BOUNDS, VALUE_BOUNDS)
        ]
        interior_value = when(
            expr("_bucket._least < code AND code < _bucket._greatest"),
            decode_in_bucket("_bucket", "code"),
        )
        candidates_df = index.join(df, "code", "_bucket").withColumn(
            self.number, expr(f"_bucket.{self.number}")
        )
        candidates_df = candidates_df.withColumn(
            "value", explode(array(*boundary_values, interior_value))
        ).drop("_bucket")
        return candidates_df.filter("value IS NOT NULL")

    def encode_along_curve(self, df: DataFrame, value: str = "value") -> DataFrame:
        """Add ``code`` using the bucket's quadratic curve, and ``predicted``, the curve evaluated at the raw value."""
        coefficients = ("_bucket.quadratic_coefficient", "_bucket.scale_factor")
        new_columns = {
            self.number: expr(f"_bucket.{self.number}"),
            "code": expr("_bucket.min_encrypted_value")
            + quadratic_curve(f"{value} - _bucket.min_value", *coefficients),
            "predicted": quadratic_curve(value, *coefficients),
        }
        return (
            self.with_bucket(df, value, "_bucket")
            .withColumns(new_columns)
            .drop("_bucket")
        )

    def with_bucket(
        self, df: DataFrame, value: str = "value", bucket_col: str = "bucket"
    ) -> DataFrame:
        """Add the lowest-numbered bucket containing the value as the ``bucket_col`` struct, or null if none matches."""
        return self._values.join(
            df,
            value,
            bucket_col,
            "left",
            self._is_lowest(bucket_col, value, VALUE_BOUNDS),
        )

    def with_code_bucket(
        self, df: DataFrame, code: str = "code", bucket_col: str = "bucket"
    ) -> DataFrame:
        """Add the code's bucket as the ``bucket_col`` struct, or null if none matches. The key must be order-preserving."""
        return self._codes.join(
            df, code, bucket_col, "left", self._is_lowest(bucket_col, code, CODE_BOUNDS)
        )

    def with_every_bucket(
        self, df: DataFrame, value: str = "value", how: str = "inner"
    ) -> DataFrame:
        """Return one row per ``bucket`` containing the value. A value on a shared boundary matches two buckets."""
        return self._values.join(df, value, "bucket", how)

    def with_every_code_bucket(self, df: DataFrame, code: str = "code") -> DataFrame:
        """Return one row per ``bucket`` whose encrypted range is increasing and contains the code, in either key mode."""
        increasing_buckets = SizedFrame(
            self.buckets.frame.filter("min_encrypted_value < max_encrypted_value"),
            self.buckets.rows,
        )
        index = IntervalIndex(
            increasing_buckets,
            *CODE_BOUNDS,
            self.by,
            overlapping=True,
            ends=self._ends.codes,
        )
        return index.join(df, code, "bucket")

    @cached_property
    def code_range(self) -> tuple[float, float]:
        """The minimum and maximum code of a single order-preserving key."""
        return tuple(
            self.buckets.frame.agg(F.min(CODE_BOUNDS[0]), F.max(CODE_BOUNDS[1])).first()
        )

    @cached_property
    def _values(self) -> IntervalIndex:
        return IntervalIndex(
            self.buckets, *VALUE_BOUNDS, self.by, ends=self._ends.values
        )

    @cached_property
    def _codes(self) -> IntervalIndex:
        return IntervalIndex(self.buckets, *CODE_BOUNDS, self.by, ends=self._ends.codes)

    def _is_lowest(
        self, bucket_col: str, lookup_col: str, bounds: tuple[str, str]
    ) -> str:
        """Build a SQL predicate that assigns a shared boundary to the lower bucket."""
        return (
            f"{lookup_col} > {bucket_col}.{bounds[0]} OR {bucket_col}.{self.number} = 1"
        )
