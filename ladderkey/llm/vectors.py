"""Validation, binary packing and NumPy conversion for embedding vector columns."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, mode, size, when

# Element dtype of each binary column in a packed vector DataFrame.
_PACKED_DTYPES = {"singles": np.dtype("<f4"), "doubles": np.dtype("<f8")}


def most_common_width(df: DataFrame, vector: Column) -> int:
    """Return the most common length among non-empty vectors (the smallest on a tie), or 1 if there are none."""
    return (
        df.select(
            mode(when(size(vector) > 0, size(vector)), deterministic=True)
        ).first()[0]
        or 1
    )


def valid_vector_or_null(vector: Column, width: int) -> Column:
    """Cast the vector to doubles, returning null unless it has exactly ``width`` elements and all are finite."""
    doubles = vector.cast("array<double>")
    return when(
        (size(doubles) == width) & forall(doubles, lambda x: F.abs(x) < math.inf),
        doubles,
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list array to a NumPy matrix with one row per non-null vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, width)


def pack_vectors(df: DataFrame, width: int) -> DataFrame:
    """Serialize each ``vector`` to ``singles`` (float32) if that is lossless, otherwise to ``doubles`` (float64).

    The unused column holds empty bytes. Spark converts arrays element by element when sending them to Python,
    but copies binary values in bulk.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"], width)
            with np.errstate(over="ignore"):
                fits_float32 = (matrix.astype(_PACKED_DTYPES["singles"]) == matrix).all(
                    axis=1
                )
            columns = (
                _as_bytes(matrix, mask, dtype)
                for mask, dtype in zip(
                    (fits_float32, ~fits_float32), _PACKED_DTYPES.values()
                )
            )
            yield pa.record_batch(dict(zip(_PACKED_DTYPES, columns)))

    return df.mapInArrow(
        pack_batches, ", ".join(f"{name} binary" for name in _PACKED_DTYPES)
    )


def unpack_vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Deserialize a batch from ``pack_vectors`` to a float64 matrix with one row per vector, in no guaranteed order."""
    parts = []
    for name, dtype in _PACKED_DTYPES.items():
        column = batch[name].cast(pa.large_binary())
        _, offsets, data = column.buffers()
        start, stop = np.frombuffer(offsets, np.int64)[
            [column.offset, column.offset + len(column)]
        ]
        parts.append(np.frombuffer(data[start:stop] if stop > start else b"", dtype))
    return np.concatenate(parts, dtype=float).reshape(-1, width)


def _as_bytes(matrix: np.ndarray, mask: np.ndarray, dtype: np.dtype) -> pa.Array:
    offsets = np.append(0, np.cumsum(mask * matrix.shape[1] * dtype.itemsize))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(matrix[mask].astype(dtype).tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )
