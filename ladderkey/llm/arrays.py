"""Vectorized NumPy helpers for Arrow text columns: byte views, word tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lookup tables for word bytes: everything except ASCII whitespace, or except ASCII whitespace and punctuation.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
CHUNK_BYTES = 1 << 20


class RaggedArray(NamedTuple):
    """One variable-length sequence per document. Document ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.ChunkedArray) -> RaggedArray:
        return cls(
            pc.list_flatten(lists).to_numpy(),
            lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The document index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Serialize each sequence to an Arrow binary value."""
        buffers = map(
            pa.py_buffer,
            (self.offsets * self.values.itemsize, self.values.view(np.uint8)),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, *buffers]
        ).cast(pa.binary())


def rows_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to an Arrow binary value."""
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each to limit task memory usage. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_bounds(lengths_to_offsets(sizes)[:-1] // chunk_bytes).tolist()
        )
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying ``chunk_slices`` to its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in chunk_slices(batch["text"], chunk_bytes)
    )


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of a string or binary column, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def fold_case(texts: pa.Array) -> pa.Array:
    """Decode UTF-8 texts and apply Unicode case folding."""
    return pa.array(
        [text.decode(errors="replace").casefold() for text in texts.to_pylist()],
        pa.large_string(),
    )


def word_bounds(
    texts: RaggedArray, is_word_byte: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word in ``texts.values``."""
    in_word = is_word_byte.take(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_columns(*columns: np.ndarray) -> np.ndarray:
    """Combine integer columns into one uint64 hash per row."""
    hashes = GOLDEN_GAMMA
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def word_hashes(texts: pa.Array, is_word_byte: np.ndarray = NOT_SPACE) -> RaggedArray:
    """Tokenize each text and return one uint64 hash per word."""
    data = text_bytes(texts)
    starts, ends = word_bounds(data, is_word_byte)
    lengths = ends - starts
    blocks = uint64_windows(data.values)
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    pending = slice(None)
    for offset in range(0, 32, 8):
        block = (
            blocks[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = np.flatnonzero(lengths > offset + 8)
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data.values[starts[word_idx] : ends[word_idx]]
        )
    return RaggedArray(hashes, np.searchsorted(starts, data.offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def window_starts(sequences: RaggedArray, width: int) -> RaggedArray:
    """Return the start offsets in ``sequences.values`` of all windows that do not cross a document boundary."""
    counts = np.maximum(sequences.lengths - width + 1, 0)
    return RaggedArray(
        ranges(sequences.offsets[:-1], counts), lengths_to_offsets(counts)
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = merged[-1][0], end
    return merged


def gap_slices(spans: list[tuple[int, int]]) -> list[slice]:
    """Return slices for the gaps before, between and after the spans produced by ``merge_spans``."""
    return [
        slice(*gap)
        for gap in zip(
            [0, *(end for _, end in spans)], [*(start for start, _ in spans), None]
        )
    ]
