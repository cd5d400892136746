"""Pair each document with the next in descending ID order, with wraparound and without a global window."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    get,
    lead,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.types import StructType

from ladderkey.functions.searching import count_below, long_array_literal


def compare_with_next(
    docs: DataFrame, compute_features: Callable[[DataFrame], DataFrame], lead_col: str
) -> DataFrame:
    """Apply ``compute_features`` to the documents and add the next row's ``lead_col`` as ``next_<lead_col>``.

    ``compute_features`` receives ``doc_id``, ``text``, ``next_text`` and ``is_guest``. It must select one row per input
    row and preserve ``is_guest``. This way an expensive feature, such as a fingerprint, is computed once and used by
    two rows, and the texts are shuffled once. Null text is treated as empty, null IDs sort last, and the last row
    wraps around to the first.
    """
    texts = _range_partition_with_overlap(
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    )
    window = Window.partitionBy("slice").orderBy("is_guest", desc("doc_id"), "text")
    features = compute_features(
        texts.withColumn("next_text", coalesce(lead("text").over(window), "text"))
    )
    return _with_next(features, lead_col).filter("NOT is_guest").drop("is_guest")


def _range_partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Range-partition by ID, giving each partition a copy of the row after its minimum ID, flagged as ``is_guest``.

    Null IDs sort last. Range boundaries are approximate quantiles, which are always IDs present in the data.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = percentile_approx(
        "doc_id",
        [i / n_partitions for i in range(1, n_partitions + 1)],
        100 * n_partitions,
    )
    quantile_ids, max_id = docs.agg(quantiles, F.max("doc_id")).first()
    bounds = sorted({*(quantile_ids or ()), max_id or 0})
    range_idx = count_below(long_array_literal(bounds), len(bounds), col("doc_id"))
    copy_flags = when(
        get(long_array_literal(bounds), range_idx) == col("doc_id"), lit([False, True])
    ).otherwise(lit([False]))
    with_overlap = docs.withColumn("is_guest", explode(copy_flags))
    with_overlap = with_overlap.withColumn(
        "slice", (range_idx + col("is_guest").cast("int")) % len(bounds)
    )
    return with_overlap.repartitionById(len(bounds), "slice")


def _with_next(df: DataFrame, column: str) -> DataFrame:
    """Add the next row's ``column`` as ``next_<column>``. The last row of each partition uses its own value."""

    def append_lead_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        while batch is not None:
            next_batch = next(batches, None)
            boundary_value = (
                batch[column][-1:] if next_batch is None else next_batch[column][:1]
            )
            yield batch.append_column(
                f"next_{column}", pa.concat_arrays([batch[column][1:], boundary_value])
            )
            batch = next_batch

    return df.mapInArrow(
        append_lead_column,
        StructType(list(df.schema)).add(f"next_{column}", df.schema[column].dataType),
    )
