"""Build a key by assigning each bucket a curve and a share of the code space proportional to its row count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from ladderkey.errors import InvalidKeyError
from ladderkey.functions import formulas
from ladderkey.operators.curve import build_curve
from ladderkey.operators.scans import (
    ROW_COUNT,
    max_aggregate,
    min_aggregate,
    scan,
    total,
)
from ladderkey.operators.splitting import check_threshold, split
from ladderkey.workspace import SizedFrame, materialize_with_metrics

DEFAULT_THRESHOLD = 256

MONOTONE_KEY_COLUMNS = (
    "bucket_id",
    "min_id",
    "max_id",
    "min_value",
    "max_value",
    "width",
    "n",
    "quadratic_coefficient",
    "k",
    "scale_factor",
    "min_encrypted_value",
    "max_encrypted_value",
)

# Invariant for every bucket of an order-preserving key. NaN sorts above infinity, so it also fails this check.
BOUNDS_INCREASING_SQL = (
    "coalesce(double('-inf') < min_encrypted_value AND min_encrypted_value < max_encrypted_value"
    " AND max_encrypted_value < double('inf'), false)"
)


def scale_buckets(buckets: SizedFrame, *, rising: bool = False) -> SizedFrame:
    """Number each column's buckets and compute their curve parameters.

    ``buckets`` has ``column_id``, the bounds, ``gradient``, ``intercept`` and ``n``. Adds ``bucket_id``,
    ``quadratic_coefficient``, ``min_scale_factor``, ``minimum_width``, ``k`` (the column's largest
    minimum width, used as the code space per row), ``scale_factor``, ``min_plaintext`` (the column's minimum
    value) and ``n_before`` (the sum of ``n`` over preceding buckets). If ``rising`` is true, curves that are
    non-monotonic within their bucket are replaced with a linear mapping.
    """
    coeff_col = "quadratic_coefficient"
    bucket_curves = buckets.frame.withColumn(
        coeff_col, formulas.quadratic_coefficient("gradient", "intercept")
    )
    if rising:
        bucket_curves = bucket_curves.withColumn(
            coeff_col,
            when(formulas.is_non_monotonic(coeff_col, "width"), 0.0).otherwise(
                expr(coeff_col)
            ),
        )
    bucket_curves = bucket_curves.withColumn(
        "min_scale_factor", formulas.min_scale_factor(coeff_col, "width")
    )
    bucket_curves = bucket_curves.withColumn(
        "minimum_width",
        formulas.quadratic_curve("width", coeff_col, "min_scale_factor"),
    )
    numbered = scan(
        bucket_curves,
        order=["min_id"],
        before={"earlier": ROW_COUNT, "n_before": total("n")},
        overall={
            "k": max_aggregate("minimum_width"),
            "min_plaintext": min_aggregate("min_value"),
        },
        by=["column_id"],
        group_rows=buckets.rows,
    )
    scaled = numbered.withColumns(
        {
            "bucket_id": expr("earlier + 1"),
            "scale_factor": formulas.scale_factor(
                "k", "n", coeff_col, "width", "min_scale_factor"
            ),
        }
    )
    return SizedFrame(scaled.drop("earlier"), buckets.rows)


def scale_monotone_buckets(buckets: SizedFrame, *extra_cols: str) -> SizedFrame:
    """Build each column's order-preserving key by assigning its buckets consecutive code ranges of ``k`` per row."""
    key_buckets = scale_buckets(buckets, rising=True).frame.withColumns(
        {
            "min_encrypted_value": expr("min_plaintext + k * n_before"),
            "max_encrypted_value": expr("min_plaintext + k * (n_before + n)"),
        }
    )
    return SizedFrame(
        key_buckets.select("column_id", *MONOTONE_KEY_COLUMNS, *extra_cols),
        buckets.rows,
    )


def build_validated_monotone_key(buckets: SizedFrame) -> SizedFrame:
    """Materialize one column's order-preserving key, raising unless its bounds are finite and strictly increasing."""
    key = scale_monotone_buckets(buckets).frame.drop("column_id")
    key, metrics = materialize_with_metrics(
        key, faulty=f"min(IF({BOUNDS_INCREASING_SQL}, NULL, bucket_id))"
    )
    if metrics["faulty"] is not None:
        raise InvalidKeyError(
            f"the encrypted bounds of bucket {metrics['faulty']} are not finite or do not rise"
        )
    return SizedFrame(key, buckets.rows)


def fit_monotone_key(
    numbers: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> SizedFrame:
    """Fit and validate an order-preserving key on the ``value`` column, which must contain finite numbers."""
    check_threshold(threshold)
    return build_validated_monotone_key(split(build_curve(numbers), threshold).leaves())
