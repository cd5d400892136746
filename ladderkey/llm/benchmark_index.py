"""Distributed index for a benchmark of any size, with a bounded-size prefilter that tasks use to search texts.

Each item is indexed as a word-level *pattern*, plus a character-level one if its words are not space-delimited. Long
patterns are split into parts: a match within a given edit ratio always has a part within that same ratio. Each part
has one ``cgk`` key per repetition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    md5,
    monotonically_increasing_id,
)

from ladderkey.llm import arrays, cgk, symbols
from ladderkey.llm.arrays import RaggedArray
from ladderkey.llm.frames import staged, utf8_bytes

# The prefilter uses one bit per part length, up to this maximum.
LONGEST_PART = 64
# Items with fewer words are also matched by character if they have enough letters for this many typical words.
FEW_WORDS = 4
# Maximum number of 8-byte slots in each of the two prefilter tables. Collisions cost time but never lose a match.
MOST_SLOTS = 1 << 21
# Batch sizes: windows filtered at a time, and CGK walks embedded at a time (sized to fit the CPU cache).
SLAB_WINDOWS = 4096
SLAB_WALKS = 1 << 14
CHUNK_BYTES = 1 << 18

# Padding symbol for window positions outside the document.
_OUTSIDE = arrays.GOLDEN_GAMMA
_PATTERN = (
    "item string, item_length int, by_characters boolean, pattern_symbols array<long>, "
    "parts array<struct<offset int, length int, pairs array<long>, keys array<long>>>"
)


class EditTolerance(NamedTuple):
    """The maximum fraction of edited symbols, and the LSH ``repetitions`` for lengths up to each power of two."""

    edit_share: float
    repetitions: tuple[int, ...]

    def edits(self, length: int) -> int:
        return int(self.edit_share * length + 1e-9)

    def edits_sql(self, length: str) -> str:
        return f"int({self.edit_share!r}D * {length} + 1e-9)"

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return LSH keys (columns) for equal-length strings (rows), or one exact hash each if no edits are allowed."""
        length = strings.shape[1]
        if not self.edits(length):
            return arrays.hash_columns(*strings.T)[:, None]
        repetitions = range(self.repetitions[(length - 1).bit_length()])
        batches = _batch_slices(len(strings), SLAB_WALKS // len(repetitions) + 1)
        return arrays.mix64(
            np.hstack(
                [cgk.bucket_keys(strings[batch], repetitions) for batch in batches]
            )
        ).T


class WindowPrefilter(NamedTuple):
    """Bit tables of the parts' bigram hashes (``pairs``, tracked per part length) and LSH ``keys``.

    Every window that could match a part passes, with few false positives. ``lengths`` holds one dict for words and one
    for characters, each mapping a part length to the minimum number of distinct bigrams in parts of that length.
    """

    tolerance: EditTolerance
    lengths: tuple[dict[int, int], dict[int, int]]
    pairs: np.ndarray
    keys: np.ndarray

    def probes(self, texts: RaggedArray, by_characters: bool) -> np.ndarray:
        """Return candidate matches as three rows: text index, window start, and a key that may be in the benchmark.

        A window is assigned to the text containing its midpoint, and may extend past either end of that text.
        """
        bigrams = arrays.window_hashes(np.append(texts.values, _OUTSIDE), 2)
        masks = self.pairs.take(_slots(bigrams, self.pairs))
        (hit_positions,) = (masks != 0).nonzero()
        hit_masks = masks[hit_positions]
        results = [np.zeros((3, 0), np.int64)]
        for length, min_bigrams in self.lengths[by_characters].items():
            bit = np.uint64(1 << length - 1)
            min_hits = min_bigrams - 2 * self.tolerance.edits(length)
            starts = self._possible_starts(
                hit_positions[hit_masks & bit != 0], length, len(texts.values)
            )
            for batch in _batch_slices(len(starts), SLAB_WINDOWS):
                # Repetitive text has many bigram hits but few distinct ones, so filter on the distinct count.
                positions = starts[batch, None] + np.arange(length - 1)
                hits = np.sort(
                    np.where(
                        masks.take(positions, mode="clip") & bit,
                        bigrams.take(positions, mode="clip"),
                        0,
                    )
                )
                candidates = starts[batch][
                    np.count_nonzero(np.diff(hits, prepend=np.uint64(0)), axis=1)
                    >= min_hits
                ]
                if len(candidates):
                    results.append(self._known_keys(texts, candidates, length))
        return np.hstack(results)

    def _known_keys(
        self, texts: RaggedArray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        doc_idx = np.searchsorted(texts.offsets, starts + length // 2, side="right") - 1
        positions = starts[:, None] + np.arange(length)
        doc_starts = texts.offsets[doc_idx]
        in_bounds = (doc_starts[:, None] <= positions) & (
            positions < texts.offsets[doc_idx + 1, None]
        )
        keys = self.tolerance.keys(
            np.where(in_bounds, texts.values.take(positions, mode="clip"), _OUTSIDE)
        )
        window_idx, repetition = (
            self.keys.take(_slots(keys, self.keys)) >> (keys >> 58) & 1
        ).nonzero()
        return np.stack(
            [
                doc_idx[window_idx],
                (starts - doc_starts)[window_idx],
                keys[window_idx, repetition].view(np.int64),
            ]
        )

    def _possible_starts(
        self, hit_positions: np.ndarray, length: int, size: int
    ) -> np.ndarray:
        """Return the start offsets of windows with enough bigram hits to be the beginning or end of a match.

        An insertion breaks one bigram and shifts another out of the window; any other edit breaks at most two.
        """
        min_hits = length - 1 - 2 * self.tolerance.edits(length)
        min_start = -(length // 2)
        if min_hits < 1:
            return np.arange(min_start, min_start + size)
        earliest = np.maximum(hit_positions[min_hits - 1 :] + 2 - length, min_start)
        latest = np.minimum(hit_positions[: len(earliest)], min_start + size - 1)
        earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        return arrays.ranges(earliest, latest - earliest + 1)


class BenchmarkIndex:
    """The ``ids``, ``patterns`` and ``keys`` tables and the prefilter (``sieve``). Items are deduplicated by text."""

    def __init__(self, benchmark: DataFrame, edit_share: float, recall: float):
        tolerance = _calibrate_tolerance(float(edit_share), recall)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in arrays.iter_text_chunks(batches, CHUNK_BYTES):
                yield from _build_patterns(chunk, tolerance)

        items = benchmark.select(
            col("item_id").cast("long").alias("item_id"),
            utf8_bytes("text").alias("text"),
        )
        items = items.withColumn("item", md5("text"))
        self.ids = staged(items.drop("text"))
        indexed = items.drop("item_id").distinct().mapInArrow(index_partition, _PATTERN)
        indexed = staged(indexed.withColumn("pattern", monotonically_increasing_id()))
        parts = indexed.frame.selectExpr(
            "pattern", "by_characters", "size(pattern_symbols) AS size", "inline(parts)"
        )
        part_stats = parts.groupBy("by_characters", "length").agg(
            F.min(F.size(array_distinct("pairs"))), F.count("*")
        )
        lengths, symbol_count = ({}, {}), 0
        for by_characters, length, min_bigrams, count in part_stats.collect():
            lengths[by_characters][length] = min_bigrams
            symbol_count += length * count

        # Size the table by symbol count so that a few very long patterns are not considered small enough to broadcast.
        self.patterns = indexed._replace(
            frame=indexed.frame.drop("parts"), rows=symbol_count
        )
        self.keys = staged(
            parts.selectExpr("explode(keys) AS key", "pattern", "offset", "size")
        )
        bigram_bits = _build_bit_table(
            parts.selectExpr("explode(pairs) AS hash", "length - 1 AS bit"),
            symbol_count,
        )
        key_bits = _build_bit_table(
            self.keys.frame.selectExpr("key AS hash", "int(key >>> 58) AS bit"),
            self.keys.rows,
        )
        self.sieve = WindowPrefilter(tolerance, lengths, bigram_bits, key_bits)


@cache
def _calibrate_tolerance(edit_share: float, recall: float) -> EditTolerance:
    """Calibrate repetitions at each power of two. Longer parts need more, so each result also covers shorter lengths."""
    lengths = [1 << power for power in range(LONGEST_PART.bit_length())]
    uncalibrated = EditTolerance(edit_share, ())
    counts = [
        (
            cgk.estimate_repetitions(n, math.ceil(edit_share * n), recall)
            if uncalibrated.edits(n)
            else 1
        )
        for n in lengths
    ]
    return EditTolerance(edit_share, tuple(counts))


def _build_patterns(
    items: pa.RecordBatch, tolerance: EditTolerance
) -> Iterator[pa.RecordBatch]:
    texts = [text.decode(errors="replace") for text in items["text"].to_pylist()]
    words = symbols.words(items["text"])
    lengths = np.maximum(words.lengths, list(map(symbols.ordinary_words, texts)))
    is_unspaced = (words.lengths < FEW_WORDS) & (lengths >= FEW_WORDS) | [
        bool(symbols.UNSPACED_SCRIPT_PATTERN.search(t)) for t in texts
    ]
    characters, _ = symbols.character_hashes(items["text"].filter(is_unspaced))
    for by_characters, mask, patterns in (
        (False, np.ones(len(texts), bool), words),
        (True, is_unspaced, characters),
    ):
        columns = {
            "item": items["item"].filter(mask),
            "item_length": lengths[mask].astype(np.int32),
            "by_characters": np.full(mask.sum(), by_characters),
            "pattern_symbols": patterns._replace(
                values=patterns.values.view(np.int64)
            ).to_arrow(),
        }
        if len(patterns.values):
            yield pa.record_batch(columns | {"parts": _parts(patterns, tolerance)})


def _parts(patterns: RaggedArray, tolerance: EditTolerance) -> pa.ListArray:
    """Split each pattern into as few roughly equal parts as ``LONGEST_PART`` allows."""
    counts = -(-patterns.lengths // LONGEST_PART)
    pattern_idx = np.arange(len(counts)).repeat(counts)
    part_idx = arrays.ranges(np.zeros_like(counts), counts)
    offsets, ends = (
        (
            (part_idx + step) * patterns.lengths[pattern_idx] // counts[pattern_idx]
        ).astype(np.int32)
        for step in (0, 1)
    )
    lengths = ends - offsets
    starts = patterns.offsets[pattern_idx] + offsets
    keys = {}
    for length in np.unique(lengths).tolist():
        (indices,) = (lengths == length).nonzero()
        keys |= zip(
            indices,
            tolerance.keys(
                patterns.values[starts[indices, None] + np.arange(length)]
            ).astype(np.int64),
        )
    bigrams = arrays.window_hashes(patterns.values, 2).view(np.int64)[
        arrays.ranges(starts, lengths - 1)
    ]
    fields = [
        offsets,
        lengths,
        RaggedArray(bigrams, arrays.lengths_to_offsets(lengths - 1)).to_arrow(),
    ]
    fields.append(pa.array([keys[part] for part in range(len(lengths))]))
    parts = pa.StructArray.from_arrays(fields, ["offset", "length", "pairs", "keys"])
    return pa.ListArray.from_arrays(
        arrays.lengths_to_offsets(counts).astype(np.int32), parts
    )


def _build_bit_table(entries: DataFrame, count: int) -> np.ndarray:
    """Build a bit table sized for ``count`` entries, setting each entry's ``bit`` in the slot for its ``hash``."""
    table = np.zeros(min(4 << max(count.bit_length(), 15), MOST_SLOTS), np.uint64)
    slots = (
        entries.groupBy(expr(f"hash & {len(table) - 1}"))
        .agg(expr("bit_or(1L << bit)"))
        .toArrow()
    )
    table[slots[0].to_numpy()] = slots[1].to_numpy().view(np.uint64)
    return table


def _batch_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (hashes & len(table) - 1).astype(np.int64)
