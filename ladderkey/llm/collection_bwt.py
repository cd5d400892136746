"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array for a collection of short strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino ("Lightweight LCP Construction for Next-Generation
Sequencing Datasets", 2012). Strings are left-aligned, and each round inserts the suffixes starting at one column,
from the last column to the first, so a short string costs nothing until its columns are reached. Each round reads
the previous round's file sequentially, writes the merged rows to a new file, and computes the next round's insert
positions in the same pass. Suffixes are never compared directly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ladderkey.llm.arrays import RaggedArray, lengths_to_offsets
from ladderkey.llm.frames import open_folder

# Start-of-string sentinel. This byte never occurs in UTF-8.
START = 0xFF
# Longest common prefix (LCP) lengths are stored in one byte.
LONGEST_STRING = 254
BLOCK_ROWS = 1 << 17


class _RoundChanges(NamedTuple):
    """One round's changes, sorted by ``row``: insert a row for ``string``, or only update ``lcp`` if ``string`` < 0."""

    row: np.ndarray
    lcp: np.ndarray
    string: np.ndarray


def longest_repeats(strings: RaggedArray, folder: str) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position, within string boundaries.

    Strings must be non-empty, at most ``LONGEST_STRING`` bytes long, and must not contain ``START``. Temporary files
    are written under ``folder`` and cleaned up afterwards.
    """
    bwt, lcp = build_bwt_and_lcp(strings, folder)
    max_lcp = np.maximum(lcp, np.append(lcp[1:], np.uint8(0)))
    num_strings = len(strings.lengths)
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
        num_strings, num_strings + len(bwt), dtype=np.int32
    )

    repeat_lengths = np.zeros(len(strings.values), np.uint8)
    row = np.arange(num_strings)
    position = strings.offsets[1:]
    while len(row):
        row, position = lf_mapping[row], position - 1
        repeat_lengths[position] = max_lcp[row]
        is_active = bwt[row] != START
        row = row[is_active]
        position = position[is_active]
    return repeat_lengths


def build_bwt_and_lcp(
    strings: RaggedArray, folder: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sorted suffix's preceding symbol (BWT) and common prefix length with the previous suffix (LCP).

    Empty suffixes sort first, and ties are broken by string index.
    """
    lengths, size = strings.lengths, 0
    pending = _RoundChanges(
        np.zeros(0, np.int64), np.zeros(0, np.uint8), np.zeros(0, np.int32)
    )
    with _working_folder(folder) as (file_system, temp_dir):
        file_system.open_output_stream(f"{temp_dir}/{lengths.max() + 1}").close()
        for column in range(lengths.max(), -1, -1):
            (active,) = (lengths >= column).nonzero()
            (ending,) = (lengths[active] == column).nonzero()
            empty_suffixes = _RoundChanges(
                ending, np.zeros(len(ending), np.uint8), active[ending]
            )
            changes = _RoundChanges(
                *map(
                    np.append,
                    empty_suffixes,
                    pending._replace(row=pending.row + len(active)),
                )
            )
            symbols = strings.values.take(
                strings.offsets[:-1] + column - 1, mode="clip"
            )
            size += len(active)
            in_path, out_path = f"{temp_dir}/{column + 1}", f"{temp_dir}/{column}"
            with file_system.open_input_stream(
                in_path
            ) as source, file_system.open_output_stream(out_path) as sink:
                pending = _run_round(
                    source,
                    sink,
                    size,
                    changes,
                    symbols if column else np.full_like(symbols, START),
                )
            file_system.delete_file(in_path)
        with file_system.open_input_stream(f"{temp_dir}/0") as source:
            return _split(_read_rows(source, size))


def _run_round(
    source: pa.NativeFile,
    sink: pa.NativeFile,
    size: int,
    changes: _RoundChanges,
    symbols: np.ndarray,
) -> _RoundChanges:
    """Merge ``source`` with ``changes``, write all ``size`` rows to ``sink``, and return the next round's changes."""
    planner = _RoundPlanner()
    for block_start in range(0, size, BLOCK_ROWS):
        in_block = slice(
            *np.searchsorted(changes.row, [block_start, block_start + BLOCK_ROWS])
        )
        row = changes.row[in_block] - block_start
        lcp = changes.lcp[in_block]
        string_ids = changes.string[in_block]
        new_rows = row[string_ids >= 0]
        new_string_ids = string_ids[string_ids >= 0]
        block = np.empty(min(BLOCK_ROWS, size - block_start), "<u2")
        is_old = np.ones(len(block), bool)
        is_old[new_rows] = False
        block[is_old] = _read_rows(source, len(block) - len(new_rows))
        block[new_rows] = symbols[new_string_ids]
        block.view(np.uint8)[2 * row + 1] = lcp
        sink.write(block.data)
        planner.scan(*_split(block), is_old, new_rows, new_string_ids)
    return planner.changes()


class _RoundPlanner:
    """Scans one round's rows to compute the insert position and LCP values of each new suffix's left extension.

    Suffixes starting with the same symbol are ordered by that symbol's occurrences in the BWT (LF mapping). The LCP
    of two such adjacent suffixes is one plus the minimum LCP between the corresponding occurrences.
    """

    def __init__(self) -> None:
        self.seen = np.zeros(256, np.int64)
        self.least_since = np.full(256, -1, np.int16)
        self.found: list[tuple[np.ndarray, ...]] = []

    def scan(
        self,
        bwt: np.ndarray,
        lcp: np.ndarray,
        is_old: np.ndarray,
        new_rows: np.ndarray,
        new_string_ids: np.ndarray,
    ) -> None:
        order = np.argsort(bwt, kind="stable")
        bounds = np.append(
            np.searchsorted(bwt, np.arange(256, dtype=np.uint8), sorter=order), len(bwt)
        )
        present_symbols = np.flatnonzero(np.diff(bounds))

        # An inserted row affects its own LCP and that of its symbol's next occurrence, which may be in a later block.
        affected = ~is_old.take(order)
        affected[1:] |= affected[:-1].copy()
        affected[bounds[present_symbols]] = True
        affected_indices = np.flatnonzero(affected[: bounds[START]])
        row = order[affected_indices]
        symbol = bwt[row]
        rank = affected_indices - bounds[symbol]
        min_lcp = _range_minima(
            lcp, np.where(rank > 0, order[affected_indices - 1] + 1, 0), row + 1
        )
        min_lcp = np.where(
            rank > 0, min_lcp, np.minimum(min_lcp, self.least_since[symbol])
        )
        string_ids = np.full(len(bwt), -1, np.int32)
        string_ids[new_rows] = new_string_ids
        self.found.append(
            (symbol, self.seen[symbol] + rank, min_lcp + 1, string_ids[row])
        )

        self.seen += np.diff(bounds)
        self.least_since = np.minimum(self.least_since, lcp.min())
        last_rows = order[bounds[present_symbols + 1] - 1]
        self.least_since[present_symbols] = _range_minima(
            lcp, last_rows + 1, np.full(len(last_rows), len(lcp))
        )

    def changes(self) -> _RoundChanges:
        """Return the next round's changes, with row indices relative to the first non-empty suffix."""
        symbol, rank, lcp, string_ids = map(np.concatenate, zip(*self.found))
        row = lengths_to_offsets(self.seen)[symbol] + rank
        order = np.argsort(symbol, kind="stable")
        return _RoundChanges(row[order], lcp[order].astype(np.uint8), string_ids[order])


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum byte in each half-open range, or 255 for an empty range at the end of ``values``."""
    # Reverse the ascending ranges so that ``reduceat`` does not also reduce the gaps between them.
    indices = np.column_stack([starts, ends])[::-1].ravel()
    return np.minimum.reduceat(np.append(values, np.uint8(255)), indices)[::2][::-1]


def _read_rows(source: pa.NativeFile, rows: int) -> np.ndarray:
    """Read the next ``rows`` rows, each packed as one BWT byte and one LCP byte."""
    return np.frombuffer(source.read(2 * rows), "<u2")


def _split(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return rows.astype(np.uint8), (rows >> 8).astype(np.uint8)


@contextmanager
def _working_folder(folder: str) -> Iterator[tuple[fs.FileSystem, str]]:
    """Create a temporary directory unique to this task attempt, and delete it on exit."""
    file_system, path = open_folder(folder)
    temp_dir = f"{path}/bwt-{uuid.uuid4().hex}"
    file_system.create_dir(temp_dir)
    try:
        yield file_system, temp_dir
    finally:
        file_system.delete_dir(temp_dir)
