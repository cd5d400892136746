"""Analytical queries on encoded amounts, using order and equality comparisons on their codes."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ladderkey.functions.numbers import to_fixed_point
from ladderkey.operators.codec import Key
from ladderkey.operators.joins import (
    broadcast_if_small,
    join_sized,
    join_unsized,
    bloom_prefilter,
    union_by_name,
)
from ladderkey.operators.key_ring import (
    KeyRing,
    cross_join_keys,
    key_filter_sql,
    with_key_bounds,
)
from ladderkey.operators.ranking import weighted_medians
from ladderkey.operators.scans import max_aggregate, min_aggregate
from ladderkey.workspace import SizedFrame, materialize_with_count


def top_amounts_per_account(
    store: DataFrame, key_ring: KeyRing, top_n: int
) -> DataFrame:
    """Return the ``top_n`` largest readable amounts per account across keys, breaking ties by lowest ``coded_id``.

    Spark applies the limit before the shuffle, so even a skewed account shuffles at most ``top_n`` rows per task.
    """
    decoded_df = key_ring.decode(
        key_ring.readable(store).filter("account_id IS NOT NULL")
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY account_id ORDER BY value DESC, coded_id)"
    )
    ranked_df = decoded_df.selectExpr(
        "account_id", f"{rank_sql} AS place", "coded_id", "key_id", "value"
    )
    return ranked_df.filter(f"place <= {top_n}")


def order_statistics(
    store: DataFrame, accounts: DataFrame, key_ring: KeyRing
) -> DataFrame:
    """Compute the exact min, median and max readable amount per key and segment, decoding only those three values."""
    joined_df = join_unsized(
        key_ring.readable(store),
        accounts.select("account_id", "segment"),
        ["account_id"],
        "left",
    )
    min_max_aggs = {
        "min_code": min_aggregate("code"),
        "max_code": max_aggregate("code"),
    }
    stats_df = weighted_medians(
        joined_df.select("key_id", "segment", "code"),
        "code",
        "1L",
        ["key_id", "segment"],
        min_max_aggs,
    )
    stats_df = stats_df.withColumnRenamed("median", "median_code")
    for stat in ("min", "median", "max"):
        stats_df = key_ring.open(key_ring.monotone).decode(
            stats_df, f"{stat}_code", f"{stat}_value"
        )
    return stats_df.select(
        "key_id",
        "segment",
        "row_count",
        "median_code",
        "min_value",
        "median_value",
        "max_value",
    )


def band_histogram(
    store: DataFrame, key_ring: KeyRing, bin_edges: Sequence[float]
) -> DataFrame:
    """Count readable rows and distinct accounts per month and ``band``.

    The plaintext ``bin_edges`` are encoded per key, and ``band`` is the number of edges at or below a row's code.
    """
    edges_df = store.sparkSession.createDataFrame(
        pa.table({"value": pa.array(bin_edges, pa.float64())})
    ).coalesce(1)
    encoded_edges = key_ring.open(key_ring.monotone).encode(
        with_key_bounds(cross_join_keys(edges_df, key_ring.monotone), key_ring.monotone)
    )
    out_of_range_sql = "IF(value < least_value, double('-inf'), double('inf'))"
    edges_per_key = encoded_edges.groupBy("key_id").agg(
        expr(f"collect_list(coalesce(code, {out_of_range_sql})) AS limits")
    )
    band_sql = " + ".join(
        ["0", *(f"int(code >= limits[{i}])" for i in range(len(bin_edges)))]
    )
    return (
        key_ring.readable(store)
        .join(
            broadcast_if_small(
                SizedFrame(edges_per_key, len(key_ring.monotone) * len(bin_edges))
            ),
            "key_id",
        )
        .groupBy(
            expr("trunc(date(stored_at), 'month') AS month_start"),
            expr(f"{band_sql} AS band"),
        )
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT account_id) AS account_count"),
        )
    )


def find_matching_amounts(
    records: DataFrame, store: DataFrame, key_ring: KeyRing
) -> DataFrame:
    """Find the records (``record_id``, ``account_id``, ``value``) whose amount is already stored for that account.

    Each value is encoded with every monotone key. The store is pre-aggregated to one row per join key to avoid
    fan-out when an account has the same amount many times. Few of the new codes have a match, so a Bloom filter
    prunes non-matching rows before the join.
    """
    join_keys = ["account_id", "key_id", "code"]
    stored_codes = (
        store.filter(key_filter_sql(key_ring.monotone))
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
    )
    stored_codes = materialize_with_count(
        stored_codes.agg(
            expr("count(*) AS matches"), expr("min(coded_id) AS first_coded_id")
        )
    )
    encoded_df = key_ring.open(key_ring.monotone).encode(
        cross_join_keys(records.filter("account_id IS NOT NULL"), key_ring.monotone)
    )
    matched_df = join_sized(
        bloom_prefilter(encoded_df, stored_codes, join_keys), stored_codes, join_keys
    )
    # Deduplicate after the join, once most rows have been filtered out.
    matched_df = matched_df.select(
        "record_id", "account_id", "matches", "first_coded_id"
    ).distinct()
    return matched_df.groupBy("record_id", "account_id").agg(
        expr("sum(matches) AS matches"), expr("min(first_coded_id) AS first_coded_id")
    )


def compare_with_limits(amounts: DataFrame, limits: DataFrame, key: Key) -> DataFrame:
    """For each account with a limit, count the amounts that exceed it by comparing codes under one shared key.

    Both DataFrames have ``account_id`` and ``value``; ``limits`` has one row per account.
    """
    encoded_limits = materialize_with_count(
        key.encode(limits, code="limit_code").select("account_id", "limit_code")
    )
    joined_df = join_sized(
        key.encode(amounts).select("account_id", "code"), encoded_limits, ["account_id"]
    )
    return (
        union_by_name(joined_df, encoded_limits.frame)
        .groupBy("account_id", "limit_code")
        .agg(
            expr("count(code) AS coded_rows"),
            expr("count_if(code > limit_code) AS over_rows"),
            expr("max(code) AS top_code"),
        )
    )


def account_statements(store: DataFrame, key_ring: KeyRing, decimals: int) -> DataFrame:
    """Compute readable and unreadable row counts, ``total`` and running ``balance`` per account and ``stored_at`` month.

    Decoded amounts are rounded to ``decimals`` places and summed as fixed-point integers, so the sums are exact and
    order-independent. ``is_complete`` is true until the account's first month with an unreadable row. Null account IDs
    form their own group, and rows with a null timestamp go into a null month that sorts last. Each window partition
    holds only one account's monthly aggregates.
    """
    # Convert via longs, because a direct cast from double to decimal is not exact.
    high_bits_sql = f"bigint(units / {2**62})"
    exact_units_sql = f"{high_bits_sql}::decimal(19) * {2**62}::decimal(19) + bigint(units - {high_bits_sql} * {2**62}D)"
    amounts = key_ring.decode(store).selectExpr(
        "account_id",
        "trunc(date(stored_at), 'month') AS month_start",
        f"{to_fixed_point('value', decimals)} AS units",
    )
    count_aggs = (
        "count(units) AS readable_rows",
        "count_if(units IS NULL) AS unreadable_rows",
    )
    monthly_df = amounts.groupBy("account_id", "month_start").agg(
        *map(expr, [*count_aggs, f"sum({exact_units_sql}) AS units"])
    )
    running_window = "OVER (PARTITION BY account_id ORDER BY month_start NULLS LAST ROWS UNBOUNDED PRECEDING)"
    return monthly_df.selectExpr(
        "* EXCEPT (units)",
        f"double(coalesce(units, 0) || 'e-{decimals}') AS total",
        f"double(coalesce(sum(units) {running_window}, 0) || 'e-{decimals}') AS balance",
        f"sum(unreadable_rows) {running_window} = 0 AS is_complete",
    )
