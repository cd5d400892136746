"""Compat keys: the legacy formulas that map values into the flat, encrypted space.

The formulas are preserved exactly, including their quirks, because existing keys depend on them. A bucket's width
is looked up as if it were a value, so it usually resolves to another bucket's curve, and rounding determines whether
the last width is subtracted. The resulting bounds are not guaranteed to increase. New keys should be monotone.
"""

from __future__ import annotations

import logging
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from ladderkey.errors import InvalidKeyError
from ladderkey.functions.formulas import quadratic_curve
from ladderkey.functions.numbers import is_finite
from ladderkey.operators.codec import Key
from ladderkey.operators.scaling import DEFAULT_THRESHOLD, scale_buckets
from ladderkey.workspace import SizedFrame, materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

# Each bucket lists every bucket up to itself, so a compat key file with this many buckets is already about 20 GB.
MANY_COMPAT_BUCKETS = 10_000
LIST_ENTRIES_PER_TASK = 2_000_000
TARGET_PARTS = 200


def compat_threshold(distinct_count: int) -> int:
    """Return a threshold that limits a compat key to a few hundred buckets, as its size is quadratic in bucket count."""
    return max(DEFAULT_THRESHOLD, -(-distinct_count // TARGET_PARTS))


class CompatKey:
    """A compat key built from one column's buckets, which must include their line coefficients and ``n``."""

    def __init__(self, buckets: SizedFrame):
        if buckets.rows > MANY_COMPAT_BUCKETS:
            logger.warning(
                "%d buckets make a huge compat key; consider a greater threshold",
                buckets.rows,
            )
        scaled_df = scale_buckets(buckets).frame
        self.scaled, metrics = materialize_with_metrics(
            scaled_df, least="min(min_value)"
        )
        self.bucket_count = metrics["row_count"]
        self.min_plaintext = metrics["least"]
        curves = self.scaled.select(
            "bucket_id",
            "min_value",
            "max_value",
            "quadratic_coefficient",
            "scale_factor",
        )
        self._curves = Key(SizedFrame(curves, self.bucket_count))

    @cached_property
    def entries(self) -> DataFrame:
        """The scaled buckets, each with the coefficients of the bucket containing its width, or nulls if none does."""
        lookup_columns = {
            "source_bucket_id": expr("bucket.bucket_id"),
            "listed_q": expr("bucket.quadratic_coefficient"),
            "listed_z": expr("bucket.scale_factor"),
        }
        return materialize(
            self._curves.with_bucket(self.scaled, "width")
            .withColumns(lookup_columns)
            .drop("bucket")
        )

    def lists(self) -> DataFrame:
        """Return one row per bucket and list entry. The list for bucket ``k`` holds the widths of buckets 1 to ``k``."""
        entries = self.entries.withColumnsRenamed(
            {"bucket_id": "list_position", "width": "listed_width"}
        )
        if (num_partitions := self.bucket_count**2 // (2 * LIST_ENTRIES_PER_TASK)) > 1:
            entries = entries.repartition(num_partitions, "list_position")
        return entries.selectExpr(
            f"explode(sequence(list_position, {self.bucket_count}L)) AS bucket_id",
            "list_position",
            "listed_width",
            "source_bucket_id",
            "listed_q",
            "listed_z",
        )

    def flatten(self, df: DataFrame) -> DataFrame:
        """Add ``bucket_id``, ``predicted``, ``remainder`` and ``flat_value`` for each ``value`` in the key's range."""
        joined_df = self._curves.with_bucket(df).withColumns(
            {
                "bucket_id": expr("bucket.bucket_id"),
                "predicted": quadratic_curve(
                    "value", "bucket.quadratic_coefficient", "bucket.scale_factor"
                ),
            }
        )
        return self._with_flat_values(
            joined_df.drop("bucket"), {"value": ("remainder", "flat_value")}
        )

    def bounds(self) -> DataFrame:
        """Return the entries with both bounds flattened. A failed lookup or a zero denominator produces nulls."""
        column_mapping = {
            f"{bound}_value": (f"{bound}_remainder", f"{bound}_encrypted_value")
            for bound in ("min", "max")
        }
        coefficients = ("quadratic_coefficient", "scale_factor")
        predicted_df = self._with_flat_values(self.entries, column_mapping).withColumns(
            {
                "min_predict": quadratic_curve("min_value", *coefficients),
                "max_predict": quadratic_curve("max_value", *coefficients),
            }
        )
        flat_min_value = expr(
            "min_by(min_predict, bucket_id) OVER (PARTITION BY column_id)"
        )
        return predicted_df.withColumn("flat_min_value", flat_min_value)

    def checked_bounds(self) -> DataFrame:
        """Materialize and validate ``bounds``, raising ``InvalidKeyError`` with the first bucket that fails a check."""
        error_conditions = {
            "failed_lookup": "source_bucket_id IS NULL",
            "zero_denominator": "scale_factor IS NULL",
            "numeric_overflow": f"NOT coalesce({is_finite('max_encrypted_value - min_encrypted_value')}, false)",
        }
        first_failure_aggs = {
            error: f"min(IF({condition}, bucket_id, NULL))"
            for error, condition in error_conditions.items()
        }
        bounds, metrics = materialize_with_metrics(self.bounds(), **first_failure_aggs)
        for error in error_conditions:
            if metrics[error] is not None:
                message = f"{error.replace('_', ' ')} in bucket {metrics[error]}"
                raise InvalidKeyError(f"{message}: these numbers have no compat key")
        return bounds

    def _with_flat_values(
        self, df: DataFrame, column_mapping: dict[str, tuple[str, str]]
    ) -> DataFrame:
        """Add the remainder and flat value of each input column in ``column_mapping``, using the list for ``bucket_id``."""
        df = df.withColumns(
            {
                flat_col: self._walk(value_col, "bucket_id")
                for value_col, (_, flat_col) in column_mapping.items()
            }
        )
        coefficients = ("bucket.quadratic_coefficient", "bucket.scale_factor")
        for remainder_col, flat_col in column_mapping.values():
            remainder_field = f"{flat_col}.remain"
            new_columns = {
                remainder_col: expr(
                    f"named_struct('remain', {remainder_field}, 'q', {coefficients[0]}, 'z', {coefficients[1]})"
                ),
                flat_col: expr(f"{flat_col}.passed")
                + quadratic_curve(remainder_field, *coefficients),
            }
            df = (
                self._curves.with_bucket(df, remainder_field)
                .withColumns(new_columns)
                .drop("bucket")
            )
        return df

    @cached_property
    def _walk(self):
        """A vectorized UDF that takes a value and a list length and subtracts widths from that prefix of the shared list."""
        increment = quadratic_curve("width", "listed_q", "listed_z").alias("gain")
        entries = (
            self.entries.select("bucket_id", "width", increment)
            .toArrow()
            .sort_by("bucket_id")
        )
        widths = entries["width"].to_numpy()
        increments = entries["gain"].to_numpy()
        increment_is_null = entries["gain"].is_null().to_numpy()
        min_plaintext = self.min_plaintext

        @arrow_udf("remain double, passed double")
        def subtract_widths_udf(value: pa.Array, length: pa.Array) -> pa.Array:
            values = value.to_numpy(zero_copy_only=False)
            lengths = length.fill_null(0).to_numpy()
            return _subtract_widths(
                values, lengths, min_plaintext, widths, increments, increment_is_null
            )

        return subtract_widths_udf


def _subtract_widths(
    values: np.ndarray,
    lengths: np.ndarray,
    min_plaintext: float,
    widths: np.ndarray,
    increments: np.ndarray,
    increment_is_null: np.ndarray,
) -> pa.StructArray:
    """Subtract each width that still fits, in list order, and accumulate its increment. Vectorized over ``values``.

    The remainder and the offset from ``min_plaintext`` are equivalent in exact arithmetic but round differently,
    so each is checked against the width separately. No closed form or window sum gives bit-identical results.
    """
    remainder = values.copy()
    offset = values - min_plaintext
    running_total = np.full(len(values), min_plaintext)
    null_mask = np.zeros(len(values), bool)
    for position in range(lengths.max(initial=0)):
        in_list = lengths > position
        width = widths[position]
        np.subtract(
            remainder,
            width,
            out=remainder,
            where=in_list & (remainder - width >= min_plaintext),
        )
        width_fits = in_list & (offset >= width)
        np.subtract(offset, width, out=offset, where=width_fits)
        np.add(running_total, increments[position], out=running_total, where=width_fits)
        if increment_is_null[position]:
            null_mask |= width_fits
    fields = [pa.array(remainder), pa.array(running_total, mask=null_mask)]
    return pa.StructArray.from_arrays(
        fields, ["remain", "passed"], mask=pa.array(lengths == 0)
    )
