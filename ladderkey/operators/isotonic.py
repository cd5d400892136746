"""Exact weighted isotonic regression for sequences too large for a single task.

Each chunk is fitted independently. The global fit equals the local fit clamped between a lower and
an upper bound per chunk, so only those bounds remain to be computed. They are found by pooling coarse
blocks of the local fits and iteratively splitting every block that straddles a bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ladderkey.operators.curve import rebatch
from ladderkey.operators.joins import broadcast_if_small
from ladderkey.workspace import SizedFrame, materialize

CHUNK_ROWS = 1 << 20
# Maximum sub-blocks per split, and the approximate limit on blocks added per pass.
MAX_PARTS = 512
BLOCKS_PER_PASS = 1 << 20


def pool_adjacent_violators(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit of ``values``."""
    is_violator = (np.maximum.accumulate(values) > values) | (
        np.minimum.accumulate(values[::-1])[::-1] < values
    )
    block_means = []
    block_weights = []
    block_sizes = []
    for mean, weight in zip(
        values[is_violator].tolist(), weights[is_violator].tolist()
    ):
        size = 1
        while block_means and block_means[-1] > mean:
            previous_weight = block_weights.pop()
            weight += previous_weight
            mean += (block_means.pop() - mean) * (previous_weight / weight)
            size += block_sizes.pop()
        block_means.append(mean)
        block_weights.append(weight)
        block_sizes.append(size)
    fitted = values.copy()
    fitted[is_violator] = np.repeat(block_means, block_sizes)
    return np.maximum.accumulate(fitted)


def isotonic_fit(rows: DataFrame, x: str, y: str, weight: str) -> DataFrame:
    """Add ``id`` (the zero-based rank of ``x``) and ``fitted`` (the isotonic fit of ``y``).

    ``x`` and ``y`` must be double columns, and ``x`` must be unique.
    """

    def fit_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, CHUNK_ROWS):
            local_fit = pool_adjacent_violators(
                chunk[y].to_numpy(), chunk[weight].to_numpy()
            )
            new_columns = {
                "chunk": pa.repeat(chunk[x][0], len(local_fit)),
                "place": np.arange(len(local_fit)),
                "local": local_fit,
            }
            yield from pa.table(
                {**dict(zip(chunk.column_names, chunk.columns)), **new_columns}
            ).to_batches()

    schema = (
        StructType(list(rows.schema))
        .add("chunk", "double")
        .add("place", "long")
        .add("local", "double")
    )
    local_fit_df = materialize(
        rows.repartitionByRange(x)
        .sortWithinPartitions(x)
        .mapInArrow(fit_chunks, schema)
    )

    blocks = _summarize_blocks(local_fit_df.withColumn("start", expr("0L")), weight)
    while True:
        chunk_bounds = _levels(blocks)
        split_mask = _is_cut(blocks, chunk_bounds)
        if not split_mask.any():
            break
        sub_blocks = _summarize_blocks(
            _split_blocks(local_fit_df, blocks[split_mask]), weight
        )
        blocks = pd.concat([blocks[~split_mask], sub_blocks]).sort_values(
            ["chunk", "start"], ignore_index=True
        )

    return _join_by_chunk(local_fit_df, chunk_bounds).selectExpr(
        "first_id + place AS id",
        *rows.columns,
        "least(greatest(local, floor), ceiling) AS fitted",
    )


def _summarize_blocks(rows: DataFrame, weight: str) -> pd.DataFrame:
    blocks_df = rows.groupBy("chunk", "start").agg(
        expr("count(*) AS length"),
        expr(f"sum({weight}) AS mass"),
        expr("min(local) AS least"),
        expr("max(local) AS greatest"),
        expr(f"sum(local * {weight}) / sum({weight}) AS level"),
    )
    return (
        blocks_df.toArrow()
        .to_pandas()
        .sort_values(["chunk", "start"], ignore_index=True)
    )


def _levels(blocks: pd.DataFrame) -> pd.DataFrame:
    """Pool ``blocks`` and return each chunk's ``first_id`` and clamping bounds (``floor`` and ``ceiling``)."""
    means = blocks["level"].clip(blocks["least"], blocks["greatest"]).to_numpy()
    by_chunk = blocks.assign(
        pooled=pool_adjacent_violators(means, blocks["mass"].to_numpy())
    ).groupby("chunk")
    next_chunk_min = by_chunk["pooled"].first().shift(-1, fill_value=np.inf)
    ceiling = (
        by_chunk["greatest"].last().clip(by_chunk["pooled"].last(), next_chunk_min)
    )
    lengths = by_chunk["length"].sum()
    chunk_bounds = {
        "first_id": lengths.cumsum() - lengths,
        "floor": ceiling.shift(fill_value=-np.inf),
        "ceiling": ceiling,
    }
    return pd.DataFrame(chunk_bounds).reset_index()


def _is_cut(blocks: pd.DataFrame, chunk_bounds: pd.DataFrame) -> pd.Series:
    merged = blocks.merge(chunk_bounds, on="chunk")
    block_min = merged["least"]
    block_max = merged["greatest"]
    straddles_bound = [
        merged[bound].between(block_min, block_max, inclusive="neither")
        for bound in ("floor", "ceiling")
    ]
    return straddles_bound[0] | straddles_bound[1]


def _split_blocks(local: DataFrame, blocks: pd.DataFrame) -> DataFrame:
    """Return the rows in ``blocks``, with ``start`` set to the offset of each row's sub-block."""
    num_splits = min(max(BLOCKS_PER_PASS // len(blocks), 2), MAX_PARTS)
    split_ranges = blocks[["chunk", "start", "length"]].assign(
        stride=-(-blocks["length"] // num_splits)
    )
    block_rows_df = _join_by_chunk(local, split_ranges).where(
        "place >= start AND place < start + length"
    )
    return block_rows_df.withColumn("start", expr("place - (place - start) % stride"))


def _join_by_chunk(local: DataFrame, lookup: pd.DataFrame) -> DataFrame:
    lookup_df = local.sparkSession.createDataFrame(
        pa.Table.from_pandas(lookup, preserve_index=False)
    )
    return local.join(broadcast_if_small(SizedFrame(lookup_df, len(lookup))), "chunk")
