"""A Parquet table updated in numbered batches with exactly-once semantics.

Each subdirectory holds a range of batches and becomes visible only after Spark writes its ``_SUCCESS``
marker. Writes are idempotent: retrying a batch overwrites its directory, so rows are neither lost nor
duplicated. A directory supersedes all earlier ones within its range. A writer deletes the superseded
directories it wrote itself one batch later; those from earlier runs are listed by ``superseded``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ladderkey.sources.files import glob_paths, remove_output_folder, overwrite_writer

# Compaction merges this many directories of the same tier, so a row is rewritten only a logarithmic number of times.
FOLDED_AT_ONCE = 16

_COMPLETE = re.compile(r"/batches-(\d+)-(\d+)/_SUCCESS$")


class _BatchRange(NamedTuple):
    first: int
    last: int


def without_repeats(rows: DataFrame) -> DataFrame:
    """Deduplicate rows. Use as a table's ``fold`` to keep rows unique across batches."""
    return rows.distinct()


@dataclass(frozen=True)
class BatchTable:
    """A batch table stored at ``path``. ``fold`` merges rows across batches; without it, batches are just appended."""

    spark: SparkSession
    path: str
    schema: str | StructType
    fold: Callable[[DataFrame], DataFrame] | None = None
    _written: set[_BatchRange] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def next_number(self) -> int:
        """Return the batch number after the last committed batch, or 0 for a new table."""
        return max(
            (batch_range.last + 1 for batch_range in self._visible(math.inf)), default=0
        )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch number ``before``."""
        batch_ranges = self._visible(before)
        return (
            self.fold(self._rows(batch_ranges))
            if self.fold and len(batch_ranges) > 1
            else self._rows(batch_ranges)
        )

    def add(self, rows: DataFrame, number: int) -> None:
        """Append a batch of ``rows`` with ``fold`` already applied. Cost scales with batch size, not table size."""
        compaction_width = 1
        while self.fold and (number + 1) % (compaction_width * FOLDED_AT_ONCE) == 0:
            compaction_width *= FOLDED_AT_ONCE
        ranges_to_compact = (
            [
                batch_range
                for batch_range in self._visible(number)
                if batch_range.last > number - compaction_width
            ]
            if compaction_width > 1
            else []
        )
        if ranges_to_compact:
            rows = self.fold(rows.unionByName(self._rows(ranges_to_compact)))
        first_batch = min(
            (batch_range.first for batch_range in ranges_to_compact), default=number
        )
        self._write(rows, _BatchRange(first_batch, number))

    def replace(self, rows: DataFrame, number: int) -> None:
        """Overwrite the table with ``rows``. Readers see the previous snapshot until the write commits."""
        self._write(rows, _BatchRange(0, number))

    def superseded(self) -> list[str]:
        """List directories a retention policy can delete: those not needed by readers or a retry of the last batch."""
        return sorted(map(self._folder, self._hidden(self.next_number() - 1)))

    def _write(self, rows: DataFrame, batch_range: _BatchRange) -> None:
        overwrite_writer(rows).parquet(self._folder(batch_range))
        self._written.add(batch_range)
        for superseded_range in self._written & self._hidden(batch_range.last):
            remove_output_folder(self.spark, self._folder(superseded_range))
            self._written.remove(superseded_range)

    def _hidden(self, before: int) -> set[_BatchRange]:
        return {
            batch_range for batch_range in self._complete() if batch_range.last < before
        } - set(self._visible(before))

    def _folder(self, batch_range: _BatchRange) -> str:
        return f"{self.path}/batches-{batch_range.first}-{batch_range.last}"

    def _complete(self) -> list[_BatchRange]:
        markers = map(
            _COMPLETE.search, glob_paths(self.spark, f"{self.path}/batches-*/_SUCCESS")
        )
        return [_BatchRange(*map(int, marker.groups())) for marker in markers if marker]

    def _visible(self, before: float) -> list[_BatchRange]:
        visible_ranges = []
        for batch_range in sorted(
            self._complete(), key=lambda batch_range: -batch_range.last
        ):
            if batch_range.last < before:
                visible_ranges.append(batch_range)
                before = batch_range.first
        return visible_ranges

    def _rows(self, batch_ranges: list[_BatchRange]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ranges)
        )
