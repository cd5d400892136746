"""Ranks, running totals and running min/max over ordered groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    inline,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ladderkey.functions.numbers import quoted
from ladderkey.operators.joins import is_broadcastable, union_by_name
from ladderkey.workspace import SizedFrame, checkpoint_measured, materialize_with_count

# Groups guaranteed to have at most this many rows use a regular window function.
WINDOW_ROWS = 250_000
# Use one slice (range partition) per shuffle partition, subject to these min and max rows per slice.
SLICE_ROWS = 20_000, 5_000_000
SAMPLED_ROWS_PER_SLICE = 100

# Always-true key that puts a table with one row per slice into a single window partition.
_ALL_SLICES = ("_slice >= 0",)


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged."""

    function: str
    argument: str

    @property
    def sql(self) -> str:
        return f"{self.function}({self.argument})"

    def merged(self, *parts: str) -> str:
        """Return SQL that combines partial results, any of which may be null."""
        if self.function == "sum":
            return " + ".join(f"coalesce({part}, 0)" for part in parts)
        return f"{'greatest' if self.function == 'max' else 'least'}({', '.join(parts)}, NULL)"


def total(expr: str) -> MergeableAggregate:
    """Build a sum aggregate of a SQL expression; it evaluates to 0 on empty input."""
    return MergeableAggregate("sum", expr)


def max_aggregate(expr: str) -> MergeableAggregate:
    """Build a max aggregate of a SQL expression; it evaluates to null on empty input."""
    return MergeableAggregate("max", expr)


def min_aggregate(expr: str) -> MergeableAggregate:
    """Build a min aggregate of a SQL expression; it evaluates to null on empty input."""
    return MergeableAggregate("min", expr)


ROW_COUNT = total("1")


def scan(
    rows: DataFrame,
    order: Sequence[str],
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
    by: Sequence[str] = (),
    group_rows: int | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows of a group (``before``) and over the whole group (``overall``).

    A window would send a whole group to one task. Instead, the rows are range-partitioned into slices,
    each slice is scanned by its own task, and partial aggregates from the other slices are joined back.
    Only the first and last group of a slice can cross its boundaries, so the joined table has at most
    two rows per task. The result has one slice per partition, in order.

    Ties in ``order`` are broken arbitrarily and are never split across tasks, so end ``order`` with a unique
    column if there can be many. ``group_rows`` is a guaranteed upper bound on the group size, if known.
    """
    if by and group_rows is not None and group_rows <= WINDOW_ROWS:
        return _with_window_aggregates(rows, by, order, before, overall or {})
    return scan_materialized(materialize_with_count(rows), order, before, overall, by)


def scan_materialized(
    rows: SizedFrame,
    order: Sequence[str],
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
    by: Sequence[str] = (),
    beside: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``scan`` on rows that are already materialized or read from a stored table.

    The slice bounds are computed first, so per-slice totals are aggregated before repartitioning and the rows
    are shuffled only once. ``beside`` adds ``lag`` or ``lead`` expressions, which are null at slice boundaries.
    """
    # Put _slice last: it is constant within a task, and sorting is fastest when the first column distinguishes rows.
    overall, partition_cols, (min_rows, max_rows) = (
        overall or {},
        [*by, "_slice"],
        SLICE_ROWS,
    )
    shuffle_partitions = int(
        rows.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = max(
        min(shuffle_partitions, rows.rows // min_rows), rows.rows // max_rows + 1
    )
    if num_slices == 1:
        single_slice_df = rows.frame.coalesce(1).withColumn(
            "_slice", spark_partition_id()
        )
        return _with_window_aggregates(
            single_slice_df, partition_cols, order, before, overall, beside
        ).drop("_slice")
    bounds = _slice_bounds(rows, [*by, *order], num_slices)
    sliced_df = _with_slice(rows.frame, [*by, *order], bounds, num_slices)
    cross_slice_df = _cross_slice_aggregates(
        _filter_multi_slice_groups(sliced_df, by, bounds), before, overall, by
    )
    merge_exprs = [
        f"{agg.merged(name, f'_beyond_{name}')} AS {name}"
        for name, agg in {**before, **overall}.items()
    ]
    return (
        _with_window_aggregates(
            sliced_df.repartitionById(num_slices, "_slice"),
            partition_cols,
            order,
            before,
            overall,
            beside,
        )
        .join(
            broadcast(cross_slice_df),
            _cross_slice_join_condition(partition_cols),
            "left",
        )
        .selectExpr(*map(quoted, rows.frame.columns), *merge_exprs, *(beside or {}))
    )


def sorted_array_literal(keys_df: DataFrame, json_rows: Sequence[str]) -> Column:
    """Build a sorted array literal from rows of ``keys_df`` collected as JSON, which supports any column type."""
    return sort_array(
        from_json(lit(f"[{','.join(json_rows)}]"), ArrayType(keys_df.schema))
    )


def with_row_number(
    rows: DataFrame, order: Sequence[str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row number within each group as ``name``; cheaper than ``scan`` with ``ROW_COUNT``.

    Sorted rows get sequential ids, so only an offset per slice and group is needed, not a window over the rows.
    """
    sorted_df = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    numbered_df = sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        f"monotonically_increasing_id() AS {name}",
    )
    numbered_df, metrics = checkpoint_measured(numbered_df, last_slice="max(_slice)")
    if not by and not metrics["last_slice"]:
        return numbered_df.drop("_slice")
    partition_cols = ["_slice", *by]
    slice_stats_df = numbered_df.groupBy(*partition_cols).agg(
        F.expr("count(*) AS _rows"), F.expr(f"min({name}) AS _first")
    )
    preceding_sql = _window_sql(total("_rows"), by or _ALL_SLICES, ["_slice"])
    offsets = materialize_with_count(
        slice_stats_df.selectExpr(
            *_cross_slice_aliases(partition_cols),
            f"coalesce({preceding_sql}, 0) - _first AS _shift",
        )
    )
    if not is_broadcastable(offsets):
        return scan(numbered_df.drop("_slice", name), order, {name: ROW_COUNT}, by=by)
    joined_df = numbered_df.join(
        broadcast(offsets.frame), _cross_slice_join_condition(partition_cols), "left"
    )
    return joined_df.selectExpr(
        *map(quoted, rows.columns), f"{name} + _shift AS {name}"
    )


def sum_weights_in_ranges(
    points: DataFrame, ranges: DataFrame, by: Sequence[str], ids: Sequence[str]
) -> DataFrame:
    """Sum the ``weight`` of the points in each closed range, per group, without a range join.

    ``points`` has ``by``, ``x`` and ``weight``; ``ranges`` has ``by``, ``ids`` and ``low <= high``. The range
    endpoints are sorted together with the points, and the result is the difference in cumulative weight
    between the two endpoints, so the cost does not depend on range width or overlap.
    """
    endpoints_df = ranges.selectExpr(
        *by, *ids, "stack(2, low, -1, high, 1) AS (x, side)"
    )
    events_df = union_by_name(
        points.selectExpr(*by, "x", "weight", "0 AS side"), endpoints_df
    )
    cumulative_df = scan(
        events_df, [*by, "x", "side", *ids], {"passed": total("weight")}
    )
    return (
        cumulative_df.filter("side != 0")
        .groupBy(*by, *ids)
        .agg(F.expr("sum(side * passed) AS weight"))
    )


def _slice_bounds(rows: SizedFrame, order: Sequence[str], num_slices: int) -> Column:
    """Return a sorted array of bounds that divide a sample evenly. Sampling only affects partition balance."""
    keys_df = rows.frame.select(*order)
    sample_df = keys_df.sample(
        min(1.0, SAMPLED_ROWS_PER_SLICE * num_slices / rows.rows), seed=0
    )
    bound_sql = f"to_json(get(drawn, int(bigint(at) * size(drawn) div {num_slices})))"
    all_bounds_sql = f"transform(sequence(1, {num_slices - 1}), at -> {bound_sql})"
    (bounds,) = (
        sample_df.selectExpr("sort_array(collect_list(struct(*))) AS drawn")
        .selectExpr(all_bounds_sql)
        .collect()[0]
    )
    return sorted_array_literal(keys_df, list(filter(None, bounds)))


def _with_slice(
    rows: DataFrame, order: Sequence[str], bounds: Column, num_slices: int
) -> DataFrame:
    """Add ``_slice`` by binary search. One projection per step keeps codegen working for any number of slices."""
    # The fields of the bounds are nullable, so cast once here to avoid an implicit cast at every step.
    search_key = struct(*order).cast(rows.select(*order).schema.toNullable())
    sliced_df = rows.withColumns({"_sought": search_key, "_slice": lit(0)})
    for bit in reversed(range((num_slices - 1).bit_length())):
        exceeds_bound = get(bounds, col("_slice") + ((1 << bit) - 1)) < col("_sought")
        sliced_df = sliced_df.withColumn(
            "_slice", col("_slice") + when(exceeds_bound, 1 << bit).otherwise(0)
        )
    return sliced_df.drop("_sought")


def _filter_multi_slice_groups(
    sliced_df: DataFrame, by: Sequence[str], bounds: Column
) -> DataFrame:
    """Keep a superset of the groups that span multiple slices; each such group contains one of the ``bounds``."""
    if not by:
        return sliced_df
    boundary_hashes_df = (
        sliced_df.sparkSession.range(1, numPartitions=1)
        .select(inline(bounds))
        .select(xxhash64(*by))
    )
    return sliced_df.filter(
        xxhash64(*by).isin(
            {group_hash for (group_hash,) in boundary_hashes_df.collect()}
        )
    )


def _with_window_aggregates(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate],
    beside: Mapping[str, str] | None = None,
) -> DataFrame:
    window = f"PARTITION BY {', '.join(by)} ORDER BY {', '.join(order)}"
    return rows.selectExpr(
        "*",
        *[
            f"{agg.merged(_window_sql(agg, by, order))} AS {name}"
            for name, agg in before.items()
        ],
        *[
            f"{agg.merged(_window_sql(agg, by))} AS {name}"
            for name, agg in overall.items()
        ],
        *[f"{expr} OVER ({window}) AS {name}" for name, expr in (beside or {}).items()],
    )


def _cross_slice_aliases(part: Sequence[str]) -> list[str]:
    return [f"{name} AS _beyond_{name}" for name in part]


def _cross_slice_join_condition(part: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{name} <=> _beyond_{name}" for name in part))


def _window_sql(
    agg: MergeableAggregate, by: Sequence[str], order: Sequence[str] = ()
) -> str:
    """Return SQL for ``agg`` over a whole window partition, or over the preceding rows if ``order`` is given."""
    partition = f"PARTITION BY {', '.join(by)}" if by else ""
    frame = (
        f"ORDER BY {', '.join(order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        if order
        else ""
    )
    return f"{agg.sql} OVER ({partition} {frame})"


def _cross_slice_aggregates(
    sliced_df: DataFrame,
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate],
    by: Sequence[str],
) -> DataFrame:
    """For each slice of a multi-slice group, aggregate the preceding slices (``before``) or all others (``overall``)."""
    partials_df = sliced_df.groupBy("_slice", *by).agg(
        *[F.expr(f"{agg.sql} AS {name}") for name, agg in {**before, **overall}.items()]
    )
    group_keys = by or _ALL_SLICES
    preceding_exprs = {
        name: _window_sql(
            MergeableAggregate(agg.function, name), group_keys, ["_slice"]
        )
        for name, agg in before.items()
    }
    other_slice_exprs = {
        name: _window_sql(MergeableAggregate(agg.function, name), group_keys)
        + (f" - coalesce({name}, 0)" if agg.function == "sum" else "")
        for name, agg in overall.items()
    }
    return partials_df.selectExpr(
        f"{_window_sql(ROW_COUNT, group_keys)} AS _beyond_slices",
        *_cross_slice_aliases(["_slice", *by]),
        *[
            f"{sql} AS _beyond_{name}"
            for name, sql in {**preceding_exprs, **other_slice_exprs}.items()
        ],
    ).filter("_beyond_slices > 1")
