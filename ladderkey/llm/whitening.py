"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

The covariance matrix is never materialized. ``chebyshev`` only needs its product with a tall, skinny matrix ``Q``,
computed in one pass over the centred vectors ``X`` by summing ``X.T @ (X @ Q)`` across batches. Each task holds one
batch and one partial sum. Spark aggregates those sums, so the collected result is the size of ``Q`` for any row count.
Fitting takes about twenty passes, so the vectors are first staged as binary, which Spark transfers without decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from ladderkey.errors import UnusableInput
from ladderkey.llm.arrays import lengths_to_offsets
from ladderkey.llm.chebyshev import leading_eigenpairs
from ladderkey.llm.frames import wrap_docs, staged, unwrap_docs
from ladderkey.llm.vectors import (
    as_matrix,
    pack_vectors,
    unpack_vectors,
    valid_vector_or_null,
    most_common_width,
)

# Variances below this fraction of the largest variance are numerically indistinguishable from zero.
MIN_VARIANCE = 1e-11
# Startup overhead dominates tasks that process far fewer vector elements than this.
ENTRIES_PER_TASK = 2_000_000


class ShiftedMean(NamedTuple):
    """The mean of ``rows`` vectors, stored as one of those vectors (``origin``) and the summed differences from it.

    Shifting avoids precision loss when the vectors are far from zero, and is exact for integer values.
    """

    rows: int
    origin: np.ndarray
    sums: np.ndarray

    def removed_from(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.origin
        centred -= self.sums / max(self.rows, 1)
        return centred


class WhiteningModel(NamedTuple):
    """A fitted whitening transform. ``components`` has one unit-length column per variance, in descending order.

    ``identity_error`` is the maximum absolute element-wise difference between the covariance of the whitened
    training vectors and the identity matrix.
    """

    centre: ShiftedMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (
            self.centre.removed_from(vectors)
            @ self.components
            / np.sqrt(self.variances)
        )


def fit_whitening(
    df: DataFrame,
    num_components: int,
    column: str = "embedding",
    tolerance: float = 1e-13,
) -> WhiteningModel:
    """Fit up to ``num_components`` principal components of ``column``, using the population covariance (divisor ``n``).

    Vectors are deduplicated first so that repeats do not bias the fit. Vectors that are null, contain a null or
    non-finite element, or differ from the most common length are excluded. Zero-variance components are dropped, so
    ``n`` vectors yield fewer than ``n`` components and an empty input yields none. Components with equal variances may
    form any orthonormal basis of their subspace. Each component's largest-magnitude element is positive, and its
    residual is at most ``tolerance`` times the largest variance.
    """
    if num_components < 1 or tolerance <= 0:
        raise UnusableInput("needs at least one component and a tolerance above 0")
    width = most_common_width(df, df[column])
    deduplicated = staged(
        pack_vectors(
            df.select(valid_vector_or_null(df[column], width).alias("vector"))
            .dropna()
            .distinct(),
            width,
        )
    )
    packed_df = deduplicated.frame.coalesce(
        deduplicated.rows * width // ENTRIES_PER_TASK + 1
    )
    count = deduplicated.rows
    if not count:
        return WhiteningModel(
            ShiftedMean(0, np.zeros(width), np.zeros(width)),
            np.zeros((width, 0)),
            np.zeros(0),
        )
    (origin,) = unpack_vectors(
        deduplicated.frame.limit(1).toArrow().to_batches()[0], width
    )
    centre = ShiftedMean(
        count,
        origin,
        _sum_over_batches(packed_df, width, lambda batch: (batch - origin).sum(axis=0)),
    )

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        def multiply_batch(batch: np.ndarray) -> np.ndarray:
            centred = centre.removed_from(batch)
            return centred.T @ (centred @ block)

        return (
            _sum_over_batches(packed_df, width, multiply_batch).reshape(block.shape)
            / count
        )

    eigenpairs = leading_eigenpairs(
        multiply_by_covariance, width, num_components, tolerance
    )
    variances, axes, _ = eigenpairs.part(
        eigenpairs.values > MIN_VARIANCE * eigenpairs.values[0]
    )
    model = WhiteningModel(
        centre, axes * np.where(axes.max(axis=0) >= -axes.min(axis=0), 1, -1), variances
    )
    model = _with_fit_metrics(model, packed_df)
    deduplicated.discard()
    return model


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` column, which has one double per component, without a shuffle.

    All rows are preserved, including duplicates. The result is null for vectors that ``fit_whitening`` treats as invalid.
    """
    width = len(model.centre.origin)

    def project(vectors: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            np.asarray(vectors.is_valid()) * len(model.variances)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            model.apply(as_matrix(vectors, width)).ravel(),
            mask=vectors.is_null(),
        )

    whitened = arrow_udf(project, "array<double>")(
        valid_vector_or_null(col("doc")[column], width)
    )
    return unwrap_docs(wrap_docs(df).withColumn("whitened", whitened), "whitened")


def _with_fit_metrics(model: WhiteningModel, packed_df: DataFrame) -> WhiteningModel:
    """Return the model with ``total_variance`` and ``identity_error`` computed in one additional pass."""

    def compute_batch_moments(batch: np.ndarray) -> np.ndarray:
        whitened = model.apply(batch)
        return np.append(
            whitened.T @ whitened, np.square(model.centre.removed_from(batch)).sum()
        )

    moments = (
        _sum_over_batches(packed_df, len(model.centre.origin), compute_batch_moments)
        / model.centre.rows
    )
    error = np.abs(moments[:-1] - np.eye(len(model.variances)).ravel()).max(initial=0)
    return model._replace(
        total_variance=float(moments[-1]), identity_error=float(error)
    )


def _sum_over_batches(
    packed_df: DataFrame, width: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Unpack each batch of vectors, apply ``batch_fn`` and return the flattened element-wise sum of the results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.ravel(
            sum((batch_fn(unpack_vectors(batch, width)) for batch in batches), 0.0)
        )
        yield pa.record_batch(
            {"cell": np.arange(len(partial_sum)), "part": partial_sum}
        )

    totals_df = (
        packed_df.mapInArrow(sum_partition, "cell long, part double")
        .groupBy("cell")
        .agg(F.sum("part").alias("total"))
    )
    return totals_df.toArrow().sort_by("cell")["total"].to_numpy()
