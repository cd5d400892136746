"""Measure what stored codes leak to an attacker without the key through frequency, rank and known-plaintext attacks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ladderkey.functions.numbers import is_finite
from ladderkey.operators.isotonic import pool_adjacent_violators
from ladderkey.operators.joins import broadcast_if_small, union_by_name
from ladderkey.operators.key_ring import KeyRing
from ladderkey.operators.piecewise import LINE_SCHEMA, interpolate, lines_from_knots
from ladderkey.operators.ranking import count_by, weighted_medians
from ladderkey.operators.scans import (
    ROW_COUNT,
    max_aggregate,
    scan,
    scan_materialized,
    total,
)
from ladderkey.workspace import (
    SizedFrame,
    materialize_with_metrics,
    materialize_with_count,
)


def filter_keyed_codes(store: DataFrame) -> DataFrame:
    """Return rows with a finite code and a non-null ``key_id``, whether or not that key is known."""
    return store.filter("key_id IS NOT NULL").filter(is_finite("code"))


def profile_code_frequencies(store: DataFrame, exposure_threshold: int) -> DataFrame:
    """Summarize code frequencies per key. Codes with at least ``exposure_threshold`` rows count as exposed."""
    return (
        count_by(filter_keyed_codes(store), "key_id", "code")
        .groupBy("key_id")
        .agg(
            expr("sum(cnt) AS row_count"),
            expr("count(*) AS distinct_codes"),
            expr("count_if(cnt = 1) AS single_rows"),
            expr(f"sum(IF(cnt >= {exposure_threshold}, cnt, 0)) AS exposed_rows"),
            expr("max(cnt) AS top_rows"),
            expr(
                "IF(count(*) = 1, 0D, log2(sum(cnt)) - sum(cnt * log2(cnt)) / sum(cnt)) AS entropy_bits"
            ),
        )
    )


def evaluate_rank_attack(
    store: DataFrame, auxiliary_df: DataFrame, ring: KeyRing
) -> DataFrame:
    """Measure, per key, how well amounts are estimated by the value at the same relative rank in ``auxiliary_df``."""
    auxiliary_counts, metrics = materialize_with_metrics(
        count_by(auxiliary_df, "value"), numbers="coalesce(sum(cnt), 0)"
    )
    auxiliary_counts = scan_materialized(
        SizedFrame(auxiliary_counts, metrics["row_count"]),
        ["value"],
        {"below": total("cnt")},
    )
    code_counts = count_by(ring.readable(store), "key_id", "code")
    code_counts = scan(
        code_counts, ["code"], {"below": total("cnt")}, {"m": total("cnt")}, ["key_id"]
    )
    position_sql = (
        f"(CAST(below + cnt AS decimal(19, 0)) * {metrics['numbers']}BD + m - 1) div m"
    )
    combined = union_by_name(
        auxiliary_counts.selectExpr("below + 1 AS position", "value AS number"),
        code_counts.selectExpr(f"{position_sql} AS position", "key_id", "code", "cnt"),
    )
    # Auxiliary values have a null key_id, so they sort before codes at the same position.
    estimates = scan(
        combined, ["position", "key_id", "code"], {"guess": max_aggregate("number")}
    )
    errors = ring.decode(
        estimates.filter("key_id IS NOT NULL AND guess IS NOT NULL")
    ).selectExpr(
        "key_id",
        "cnt",
        "abs(guess - value) AS error",
        "error <= 0.01D + 0.1D * abs(value) AS is_close",
    )
    error_stats = weighted_medians(
        errors,
        "error",
        "cnt",
        ["key_id"],
        {"close_rows": total("IF(is_close, cnt, 0)")},
    )
    return error_stats.selectExpr(
        "key_id", "row_count", "close_rows", "median AS median_error"
    )


def estimate_from_labels(
    store: DataFrame, labels: DataFrame, labels_per_knot: float = 5
) -> DataFrame:
    """Estimate the amount for each unlabelled code from the ``known_value`` of other rows with the same key.

    Knots are medians of neighbouring labels, which limits the effect of incorrect labels. Isotonic regression
    makes the knots non-decreasing, and estimates are linearly interpolated between them. Keys without labels
    get null estimates. No key table is used.

    For a key with ``m`` labels, each median covers ``labels_per_knot * (1 + sqrt(m) / 100)`` of them. More labels
    therefore give more knots with less noise, while the knot count grows only as ``sqrt(m)``. This matters because
    a single task fits all knots of a key.
    """
    store = filter_keyed_codes(store).select("coded_id", "key_id", "code")
    labels = labels.filter(is_finite("known_value")).groupBy("coded_id")
    labels = broadcast_if_small(
        materialize_with_count(
            labels.agg(expr("percentile_approx(known_value, 0.5) AS label"))
        )
    )
    labelled = store.join(labels, "coded_id")
    labelled = scan(
        labelled,
        ["code", "coded_id"],
        {"place": ROW_COUNT},
        {"m": ROW_COUNT},
        by=["key_id"],
    )
    knot_index_sql = (
        f"place * ceil(m / ({labels_per_knot} * (1 + sqrt(m) / 100))) div m"
    )
    knots = labelled.groupBy("key_id", expr(f"{knot_index_sql} AS run")).agg(
        expr("percentile_approx(code, 0.5) AS code"),
        expr("percentile_approx(label, 0.5) AS label"),
        expr("count(*) AS weight"),
    )
    segments = materialize_with_count(
        knots.groupBy("key_id").applyInArrow(
            _fit_isotonic_lines, f"{LINE_SCHEMA}, key_id long"
        )
    )
    return interpolate(
        store.join(labels, "coded_id", "left_anti"),
        segments,
        "code",
        "estimated_value",
        ["key_id"],
    )


def _fit_isotonic_lines(knots: pa.Table) -> pa.Table:
    knots = knots.sort_by("run")
    fitted_values = pool_adjacent_violators(
        knots["label"].to_numpy(), knots["weight"].to_numpy()
    )
    segments = lines_from_knots(knots["code"].to_numpy(), fitted_values)
    return segments.append_column(
        "key_id", pa.repeat(knots["key_id"][0], segments.num_rows)
    )
