"""Lookup joins that broadcast tables known to be small and use salting otherwise."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ladderkey.functions.searching import count_below, long_array_literal
from ladderkey.workspace import SizedFrame, materialize, materialize_with_count

# Lookup rows have only a few numeric columns, so this limit corresponds to roughly 100 MB.
BROADCAST_ROWS = 1_000_000
HASHED_ROWS_PER_TASK = 500_000
HOT_KEY_SAMPLE = 0.001
# Minimum sample count for a hot key. Lower counts may be sampling noise.
HOT_KEY_DRAWS = 5
STREAM_SALTS = 16
# Number of 64-bit words per Bloom filter row. Each key sets a few bits in one word.
SIEVE_WORDS = 8
SIEVE_BITS_SET = 4
SIEVE_KEYS_PER_WORD = 6
# Maximum Bloom filter rows (64 MB of bits). Past this cap, the false positive rate grows instead.
SIEVE_ROWS = 1_000_000


def is_broadcastable(table: SizedFrame) -> bool:
    """Return whether the known row count is within the broadcast threshold."""
    return table.rows <= BROADCAST_ROWS


def broadcast_if_small(table: SizedFrame) -> DataFrame:
    """Return the table, with a broadcast hint if it is small. Intended for joins without key skew."""
    return broadcast(table.frame) if is_broadcastable(table) else table.frame


def lookup_table(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert an Arrow table to a DataFrame, with a broadcast hint if it is small."""
    return broadcast_if_small(SizedFrame(spark.createDataFrame(table), table.num_rows))


def left_join_lookup(rows: DataFrame, table: pa.Table, on: str) -> DataFrame:
    """Left-join ``rows`` to an Arrow table using the join key ``on``."""
    return rows.join(lookup_table(rows.sparkSession, table), on, "left")


def join_sized(
    rows: DataFrame,
    table: SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Equi-join ``rows`` to ``table`` with the additional SQL join condition ``where``.

    ``rows`` may be arbitrarily skewed; ``table`` must have few rows per key. ``how`` is any inner or left join type.
    """
    lookup_df = broadcast_if_small(table)
    if not is_broadcastable(table) and rows.isStreaming:
        # A stream's hot keys are not known in advance, so apply a small salt factor to every key.
        rows = rows.withColumn("_salt", expr(f"spark_partition_id() % {STREAM_SALTS}"))
        lookup_df = lookup_df.withColumn(
            "_salt", expr(f"explode(sequence(0, {STREAM_SALTS - 1}))")
        )
        on = [*on, "_salt"]
    elif not is_broadcastable(table):
        rows, lookup_df = _salt_hot_keys(rows, lookup_df, on, _find_hot_keys(rows, on))
        on = [*on, "_salt"]
        # If a lookup partition fits in memory, use a shuffle hash join to avoid sorting the large side.
        if table.rows <= HASHED_ROWS_PER_TASK * _num_shuffle_partitions(rows):
            lookup_df = lookup_df.hint("shuffle_hash")
    key_aliases = {name: f"_other_{name}" for name in on}
    condition = " AND ".join(
        [*(f"{name} = {alias}" for name, alias in key_aliases.items()), f"({where})"]
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop("_salt", *key_aliases.values())


def join_salted(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle equi-join against a table of any size, salting the hot keys of ``rows``."""
    if not (hot_keys := _find_hot_keys(rows, on)):
        return rows.join(table, list(on), how)
    rows, table = _salt_hot_keys(rows, table, on, hot_keys)
    return rows.join(table, [*on, "_salt"], how).drop("_salt")


def join_unsized(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize and count a table of unknown size, then join it with ``join_sized``."""
    return join_sized(rows, materialize_with_count(table), on, how)


def bloom_prefilter(rows: DataFrame, table: SizedFrame, on: Sequence[str]) -> DataFrame:
    """Drop most ``rows`` with no match in ``table``, without shuffling them. Matching rows are always kept.

    Uses a broadcast Bloom filter, which avoids most of the shuffle in a selective inner join. The filter is skipped
    if the table itself can be broadcast. Each column in ``on`` is cast to its type in ``table`` before hashing.
    """
    if is_broadcastable(table):
        return rows
    num_slots = min(SIEVE_ROWS, table.rows // (SIEVE_WORDS * SIEVE_KEYS_PER_WORD) + 1)
    key_hash = xxhash64(
        *(col(name).try_cast(table.frame.schema[name].dataType) for name in on)
    ).alias("_hash")
    slot = expr(f"(_hash >>> 32) % {num_slots}")
    word_index = f"(_hash >>> {6 * SIEVE_BITS_SET}) % {SIEVE_WORDS}"
    bitmask = " | ".join(
        f"shiftleft(1L, int((_hash >>> {6 * i}) & 63))" for i in range(SIEVE_BITS_SET)
    )
    word_aggs = [
        expr(f"bit_or(IF({word_index} = {i}, {bitmask}, 0)) AS _word_{i}")
        for i in range(SIEVE_WORDS)
    ]
    hashes_df = table.frame.select(key_hash).withColumn("_slot", slot)
    bloom_df = materialize(
        hashes_df.repartition("_slot").groupBy("_slot").agg(*word_aggs)
    )
    selected_word = " ".join(
        [
            f"CASE {word_index}",
            *(f"WHEN {i} THEN _word_{i}" for i in range(SIEVE_WORDS)),
            "END",
        ]
    )
    might_contain = (slot == col("_slot")) & expr(
        f"(({bitmask}) & ~({selected_word})) = 0"
    )
    return (
        rows.select("*", key_hash)
        .join(broadcast(bloom_df), might_contain, "left_semi")
        .drop("_hash")
    )


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Union ``parts`` by name, filling missing columns with nulls. Aggregating the result can replace outer joins."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of shuffle partitions it would fill, in ascending hash order.

    A key is hot if it would fill more than one partition, so there are fewer hot keys than partitions.
    Sampling affects only load balancing, not the join result.
    """
    num_partitions = _num_shuffle_partitions(rows)
    sample_df = rows.sample(HOT_KEY_SAMPLE, seed=0).select(xxhash64(*on).alias("key"))
    counts = dict(
        sample_df.rollup("key")
        .count()
        .orderBy(desc("count"), "key")
        .limit(num_partitions)
        .collect()
    )
    total = counts.pop(None, 1)
    salt_counts = {
        key: -(-counts[key] * num_partitions // total)
        for key in sorted(counts)
        if counts[key] >= HOT_KEY_DRAWS
    }
    return {key: num_salts for key, num_salts in salt_counts.items() if num_salts > 1}


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, on: Sequence[str], hot_keys: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Salt the ``hot_keys`` in ``rows`` and replicate the matching ``table`` rows for every salt value.

    The salt is derived from the input partition ID, so exact duplicates are also distributed and a retried task
    sends its rows to the same shuffle partitions.
    """
    key_hash = xxhash64(*on)
    hot_hashes = long_array_literal(list(hot_keys))
    index = count_below(hot_hashes, len(hot_keys) or 1, key_hash)
    num_salts = when(
        get(hot_hashes, index) == key_hash,
        get(long_array_literal(list(hot_keys.values())), index),
    ).otherwise(1)
    return (
        rows.withColumn("_salt", pmod(spark_partition_id(), num_salts)),
        table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
    )
