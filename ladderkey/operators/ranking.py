"""Value counts, dense ranks and exact weighted medians."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ladderkey.operators.joins import join_sized
from ladderkey.operators.scans import MergeableAggregate, with_row_number, scan, total
from ladderkey.workspace import SizedFrame, materialize, materialize_with_count

# Number of bins per factor of e in the log-scale histogram used to locate the median.
BINS_PER_E = 512

_SAME_BIN = ("_group", "_bin")


def count_by(rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row per distinct combination of ``columns``, with its row count as ``cnt``.

    Most jobs start here to reduce skew: partial aggregation collapses even a value that makes up
    a third of the table to one row per task before the shuffle.
    """
    return rows.groupBy(*columns).agg(expr("count(*) AS cnt"))


def rank_values(counts: DataFrame) -> DataFrame:
    """Add ``id``, the zero-based dense rank of ``value``. The input must be unique on ``value``."""
    return with_row_number(counts, ["value"], "id")


def weighted_medians(
    rows: DataFrame,
    x: str,
    weight: str,
    by: Sequence[str],
    extra_aggs: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Return ``row_count``, the weighted ``median`` of ``x`` and the aggregates in ``extra_aggs`` for each group.

    Each row counts ``weight`` times, and the median of ``m`` rows is the ``ceil(m/2)``-th smallest value.
    A histogram locates the bin containing the median, so only that bin is sorted.
    """
    rows = materialize(rows).selectExpr(
        "*",
        f"struct({', '.join(by)}) AS _group",
        f"floor(signum({x}) * log1p(abs({x})) * {BINS_PER_E}) AS _bin",
    )
    aggs = {"row_count": total(weight), **extra_aggs}
    bins = rows.groupBy(*_SAME_BIN).agg(
        *[expr(f"{agg.sql} AS _{name}") for name, agg in aggs.items()]
    )
    bins, bin_count = materialize_with_count(bins)
    merge_aggs = {
        name: MergeableAggregate(agg.function, f"_{name}") for name, agg in aggs.items()
    }
    bins = scan(
        bins,
        ["_bin"],
        {"_below": total("_row_count")},
        merge_aggs,
        ["_group"],
        bin_count,
    )
    bins = bins.withColumn("_place", expr("(row_count + 1) div 2 - _below"))
    median_bins = SizedFrame(bins.filter("_place BETWEEN 1 AND _row_count"), bin_count)

    candidates = join_sized(
        rows.selectExpr(*_SAME_BIN, x, f"{weight} AS _weight"), median_bins, _SAME_BIN
    )
    candidates = candidates.groupBy(
        "_group", "_place", *aggs, expr(f"{x} AS median")
    ).agg(expr("sum(_weight) AS _weight"))
    candidates, candidate_count = materialize_with_count(candidates)
    candidates = scan(
        candidates,
        ["median"],
        {"_below": total("_weight")},
        by=["_group"],
        group_rows=candidate_count,
    )
    return candidates.filter("_place - _below BETWEEN 1 AND _weight").select(
        "_group.*", "median", *aggs
    )
