"""Single-pass estimates. Tasks shuffle fixed-size sketches, never rows or distinct values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ladderkey.operators.intervals import IntervalIndex
from ladderkey.operators.scans import max_aggregate, scan, total
from ladderkey.workspace import materialize_with_count

# The relative rank error of a quantile is at most 1 / ACCURACY.
ACCURACY = 2000
# Number of evenly spaced quantiles that summarize a column; each represents an equal fraction of its rows.
SUMMARY_TOTAL_WEIGHT = 1000
# Coalesce to at most this many partitions, so the number of sketches to merge does not grow with the input.
MAX_SKETCHES = 10_000
# 2^14 registers give a standard error of 0.8%.
HLL_BITS = 14


def _quantiles_sql(column: str, probabilities: Iterable[float]) -> str:
    probabilities_str = " ".join(map(repr, probabilities))
    return f"percentile_approx({column}, CAST(split('{probabilities_str}', ' ') AS array<double>), {ACCURACY})"


def _quantiles_by(
    df: DataFrame, column: str, probabilities: Iterable[float], by: Sequence[str]
) -> DataFrame:
    """Return each group's ``row_count`` and an array of approximate quantiles, aliased as ``column``."""
    grouped = df.coalesce(MAX_SKETCHES).groupBy(*by)
    return grouped.agg(
        expr("count(*) AS row_count"),
        expr(f"{_quantiles_sql(column, probabilities)} AS {column}"),
    )


def estimate_distinct_counts(numbers_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's exact ``finite_rows`` and a HyperLogLog ``distinct_estimate`` of ``value``."""
    return numbers_df.groupBy(*by).agg(
        expr("count(*) AS finite_rows"),
        expr(
            f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {HLL_BITS})) AS distinct_estimate"
        ),
    )


def equi_depth_boundaries(numbers_df: DataFrame, num_bins: int) -> DataFrame:
    """Return ``num_bins + 1`` input values as approximate equi-depth bounds, including the exact min and max."""
    inner_bounds_sql = _quantiles_sql(
        "value", (i / num_bins for i in range(1, num_bins))
    )
    bounds_df = numbers_df.coalesce(MAX_SKETCHES).selectExpr(
        f"array(min(value)) || {inner_bounds_sql} || array(max(value)) AS cuts"
    )
    return bounds_df.selectExpr("posexplode(cuts) AS (cut_no, cut_value)")


def approx_percentiles(
    df: DataFrame, column: str, percentiles: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Return the exact ``row_count`` and the approximate percentile of ``column`` for each group and ``pct``."""
    quantiles_df = _quantiles_by(df, column, [pct / 100 for pct in percentiles], by)
    return quantiles_df.withColumn("pct", lit(list(percentiles))).selectExpr(
        *by, "row_count", f"inline(arrays_zip(pct, {column}))"
    )


def weighted_summary(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Summarize each group as its exact ``row_count`` and quantiles whose ``weight`` sums to ``SUMMARY_TOTAL_WEIGHT``.

    The fraction of the weight in any range, even a single value, is within 0.2% of that range's fraction of the rows.
    """
    quantiles_df = _quantiles_by(
        df,
        column,
        [(i + 0.5) / SUMMARY_TOTAL_WEIGHT for i in range(SUMMARY_TOTAL_WEIGHT)],
        by,
    )
    exploded_df = quantiles_df.selectExpr(
        *by, "row_count", f"explode({column}) AS {column}"
    )
    return exploded_df.groupBy(*by, "row_count", column).agg(expr("count(*) AS weight"))


def frequent_values(
    df: DataFrame, column: str, min_fraction: float, by: Sequence[str]
) -> DataFrame:
    """Return values estimated to make up at least ``min_fraction`` of their group, with their ``estimated_rows``."""
    frequent_df = weighted_summary(df, column, by).filter(
        f"weight >= {min_fraction * SUMMARY_TOTAL_WEIGHT}"
    )
    return frequent_df.withColumn(
        "estimated_rows", expr(_weight_to_rows_sql("weight", "row_count"))
    ).drop("weight")


def estimate_range_rows(requests_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add ``estimated_rows`` between ``low_value`` and ``high_value``, using the ``weighted_summary`` of ``value``."""
    columns = ["value", "weight", "row_count"]
    with_sentinel_df = summary_df.select(*columns).union(
        summary_df.selectExpr("double('inf')", "0L", "max(row_count)")
    )
    running_aggs = {"below": total("weight"), "previous": max_aggregate("value")}
    cumulative_df = scan(
        with_sentinel_df,
        ["value"],
        running_aggs,
        by=["row_count"],
        group_rows=SUMMARY_TOTAL_WEIGHT + 1,
    )
    index = IntervalIndex(
        materialize_with_count(cumulative_df.fillna({"previous": float("-inf")})),
        "previous",
        "value",
    )
    bounds = {
        "low": "coalesce(low_value, double('-inf'))",
        "high": "coalesce(high_value, double('inf'))",
    }
    for name, bound_sql in bounds.items():
        requests_df = index.join(
            requests_df,
            bound_sql,
            name,
            "left",
            f"{bound_sql} > {name}.previous OR {name}.below = 0",
        )
    weight_sql = "high.below + IF(high_value = high.value, high.weight, 0) - low.below"
    estimate_sql = f"greatest({_weight_to_rows_sql(weight_sql, 'low.row_count')}, 0)"
    return requests_df.withColumn("estimated_rows", expr(estimate_sql)).drop(*bounds)


def _weight_to_rows_sql(weight: str, row_count: str) -> str:
    return f"(({weight}) * {row_count} + {SUMMARY_TOTAL_WEIGHT // 2}) div {SUMMARY_TOTAL_WEIGHT}"
