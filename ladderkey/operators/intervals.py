"""Range join implemented as an equi-join, for any number and distribution of intervals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, struct

from ladderkey.functions.numbers import is_finite, quoted
from ladderkey.operators.joins import left_join_lookup, join_sized, lookup_table
from ladderkey.workspace import SizedFrame, materialize_with_count

# A cell is subdivided while it contains more than this many interval upper bounds.
CROWDED = 24
MAX_LEVELS = 6
# Maximum interval count for fitting the grid on the driver. Larger inputs use Spark aggregations.
IN_MEMORY_ENDS = 500_000
# Maximum cells split per level, densest first. This bounds the broadcast size.
CELLS_PER_LEVEL = 250_000
# Cells with more upper bounds than this are split coarsely first, so no interval is replicated to too many cells.
FINE_DIVISION_ENDS = 200_000


def group_cell(by: Sequence[str]) -> str:
    """Return a SQL expression for the ID of a group's root cell."""
    return f"xxhash64({', '.join(['0', *by])})"


class IntervalIndex:
    """Grid index for joining rows to the closed intervals that contain a numeric column's value.

    Each group's value range is split into cells based on the quartiles of its intervals, and dense
    cells are split recursively. An interval is replicated to every cell it overlaps and a row maps to
    exactly one, so joining on the cell leaves a few candidates per row for the exact range predicate.
    The grid affects only the performance of the join, never its result.

    Intervals may share more than an endpoint only if ``overlapping`` is set. If their ``group_cell``
    and upper bounds are already in memory, pass these two columns as ``ends`` to save a Spark job.
    """

    def __init__(
        self,
        intervals: SizedFrame,
        low: str,
        high: str,
        by: Sequence[str] = (),
        *,
        overlapping: bool = False,
        ends: pa.Table | None = None,
    ):
        self._intervals = intervals
        self._low = low
        self._high = high
        self._by = list(by)
        self._overlapping = overlapping
        if ends is not None:
            self._levels = list(_fit_in_memory(ends))
        else:
            bounds_df = intervals.frame.selectExpr(
                f"{self._first_cell(high)} AS _cell", f"{high} AS _end"
            )
            fits_in_memory = intervals.rows <= IN_MEMORY_ENDS
            self._levels = list(
                _fit_in_memory(bounds_df.toArrow())
                if fits_in_memory
                else _fit_by_aggregation(bounds_df)
            )
        self._lookups = [
            lookup_table(intervals.frame.sparkSession, level) for level in self._levels
        ]

    def join(
        self,
        rows: DataFrame,
        x: str,
        name: str,
        how: str = "inner",
        where: str = "true",
    ) -> DataFrame:
        """Join rows to the intervals in their group that contain ``x``, adding each match as the struct ``name``.

        ``where`` is an additional SQL join condition. Null and NaN never match an interval.
        """
        cell_intervals = SizedFrame(
            self._listed.frame.withColumnRenamed("_interval", name), self._listed.rows
        )
        return join_sized(
            self._placed(rows, x),
            cell_intervals,
            ["_cell"],
            how,
            self._contains(x, name, where),
        ).drop("_cell")

    def _first_cell(self, x: str) -> str:
        # NaN maps to no cell. The check also stops a single group's cell from being a constant, which cannot be a join key.
        return f"IF(isnan({x}), NULL, {group_cell(self._by)})"

    def _placed(self, rows: DataFrame, x: str) -> DataFrame:
        rows = rows.withColumn("_cell", expr(self._first_cell(x)))
        for level in self._lookups:
            rows = _descend_level(rows, level, _subcell_sql(x))
        return rows

    def _contains(self, x: str, name: str, where: str) -> str:
        # Express group equality as a range to keep it out of the join key, since a single long hashes much faster.
        ranges = [
            (self._low, x, self._high),
            *((column, column, column) for column in self._by),
        ]
        predicates = [
            f"{name}.{low} <= {value} AND {value} <= {name}.{high}"
            for low, value, high in ranges
        ]
        return " AND ".join([*predicates, f"({where})"])

    @cached_property
    def _listed(self) -> SizedFrame:
        """The intervals, exploded to one row per cell. Without overlaps, at most one interval crosses into any cell."""
        cell_exprs = [
            f"{self._first_cell(self._low)} AS _cell",
            f"{self._low} AS _low",
            f"{self._high} AS _high",
        ]
        cells_df = self._intervals.frame.selectExpr("*", *cell_exprs)
        for level in self._lookups:
            cells_df = _descend_level(
                cells_df,
                level,
                f"explode(sequence({_subcell_sql('_low')}, {_subcell_sql('_high')}))",
            )
        # Build the struct last, because Spark can lose track of nested fields when pruning through a generator.
        cells_df = cells_df.select(
            "_cell",
            struct(*map(quoted, self._intervals.frame.columns)).alias("_interval"),
        )
        if self._overlapping:
            return materialize_with_count(cells_df)
        return SizedFrame(
            cells_df,
            self._intervals.rows
            + sum(2 * int(np.sum(level["_size"])) for level in self._levels),
        )


def _subcell_sql(x: str) -> str:
    """Return SQL mapping ``x`` to its subcell with a non-decreasing sigmoid whose resolution peaks at the median."""
    relative_offset = (
        f"signum({x} - _middle) * (1 - 1 / (1 + abs({x} - _middle) / _spread))"
    )
    return f"coalesce(_base + floor({relative_offset} * _size), _cell)"


def _descend_level(frame: DataFrame, level: DataFrame, cell: str) -> DataFrame:
    return (
        frame.join(level, "_cell", "left")
        .withColumn("_cell", expr(cell))
        .drop(*level.columns[1:])
    )


def _build_level(
    depth: int, cells: np.ndarray, sizes: np.ndarray, quartiles: np.ndarray
) -> pa.Table:
    """Build the split parameters for ``cells``. Each gets a disjoint range of subcell IDs centered on its ``_base``."""
    sizes = np.where(
        sizes > FINE_DIVISION_ENDS, 10 * sizes // FINE_DIVISION_ENDS, sizes
    )
    half_iqr = quartiles[:, 2] / 2 - quartiles[:, 0] / 2
    return pa.table(
        {
            "_cell": cells,
            "_base": (depth << 56) + np.cumsum(2 * sizes + 1) - sizes,
            "_size": sizes,
            "_middle": quartiles[:, 1],
            "_spread": np.where(half_iqr > 0, half_iqr, 1.0),
        }
    )


def _fit_in_memory(table: pa.Table) -> Iterator[pa.Table]:
    cells, ends = (column.to_numpy() for column in table.columns)
    order = np.lexsort((ends, cells))
    order = order[np.isfinite(ends[order])]
    cells, ends = cells[order], ends[order]
    for depth in range(MAX_LEVELS):
        cells, starts, sizes = np.unique(cells, return_index=True, return_counts=True)
        split_mask = sizes > CROWDED
        if not split_mask.any():
            return
        quartiles = ends[
            starts[split_mask, None] + sizes[split_mask, None] * [1, 2, 3] // 4
        ]
        level = _build_level(depth, cells[split_mask], sizes[split_mask], quartiles)
        yield level
        ends = ends[np.repeat(split_mask, sizes)]
        base, size, median, half_iqr = (
            np.repeat(column.to_numpy(), sizes[split_mask])
            for column in level.columns[1:]
        )
        with np.errstate(over="ignore"):
            relative_offset = np.sign(ends - median) * (
                1 - 1 / (1 + np.abs(ends - median) / half_iqr)
            )
        cells = base + np.floor(relative_offset * size).astype(np.int64)


def _fit_by_aggregation(ends: DataFrame) -> Iterator[pa.Table]:
    ends = ends.filter(is_finite("_end"))
    for depth in range(MAX_LEVELS):
        counts_df = ends.groupBy("_cell").count().filter(f"count > {CROWDED}")
        dense_cells = counts_df.orderBy(desc("count")).limit(CELLS_PER_LEVEL).toArrow()
        if not dense_cells.num_rows:
            return
        cell_stats = (
            left_join_lookup(ends, dense_cells, "_cell")
            .filter("count IS NOT NULL")
            .groupBy("_cell", "count")
        )
        cell_stats = cell_stats.agg(
            expr("percentile_approx(_end, array(0.25, 0.5, 0.75), 100) AS quartiles")
        ).toArrow()
        quartiles = np.stack(cell_stats["quartiles"].to_numpy())
        level = _build_level(
            depth,
            cell_stats["_cell"].to_numpy(),
            cell_stats["count"].to_numpy(),
            quartiles,
        )
        yield level
        ends = _descend_level(
            ends, lookup_table(ends.sparkSession, level), _subcell_sql("_end")
        )
