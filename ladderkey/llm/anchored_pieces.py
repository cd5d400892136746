"""Content-defined partitioning of text windows, so that duplicate windows end up in the same small suffix sort.

Each window selects an *anchor*, a long substring determined only by the window's content, from ``choices`` candidate
offsets. Consecutive windows that share an anchor form a *piece*. Identical windows have the same anchor at the same
offset, so a window can only match pieces with its anchor, and only the *flanks* (the bytes on either side) can differ.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from ladderkey.llm import arrays
from ladderkey.llm.arrays import RaggedArray
from ladderkey.llm.collection_bwt import START, longest_repeats

# ``lead`` is the anchor's byte offset within the piece, and ``content`` is a hash of the entire piece.
PIECE = np.dtype(
    [
        ("anchor", "<i8"),
        ("content", "<i8"),
        ("row", "<i8"),
        ("start", "<i4"),
        ("windows", "i1"),
        ("lead", "i1"),
    ]
)
# The suffix sort is quadratic in string length, so each piece is split into bands of this many windows.
BAND_WINDOWS = 16

# A band's shared substring is replaced by a short name: a marker byte that never occurs in UTF-8 and three lower bytes.
_NAME_MARK = 0xFE
_NAME_BYTES = 4


class AnchorConfig(NamedTuple):
    """Anchoring for ``length``-byte windows. ``choices`` is a power of two, at most 64 and at most about ``length / 2``."""

    length: int
    choices: int

    @property
    def anchor_bytes(self) -> int:
        return self.length - self.choices + 1

    def pieces(self, rows: np.ndarray, texts: RaggedArray) -> np.ndarray:
        """Return one ``PIECE`` record for each run of consecutive windows that share an anchor."""
        windows = arrays.window_starts(texts, self.length)
        # Select the candidate with the lowest prefix hash, breaking ties by leftmost position.
        priority = (
            arrays.uint64_windows(texts.values)
            & arrays.LOW_BYTE_MASKS[min(self.anchor_bytes, 8)]
        ) * arrays.GOLDEN_GAMMA
        priority = priority & ~arrays.LOW_BYTE_MASKS[4] | np.arange(
            len(priority), dtype=np.uint64
        )
        minimizers = arrays.window_minima(priority, self.choices).astype(np.uint32)[
            windows.values
        ]
        bounds = arrays.run_bounds(minimizers)
        starts = windows.values[bounds[:-1]]
        anchor_starts = minimizers[bounds[:-1]].astype(np.int64)
        counts = np.diff(bounds)
        doc_idx = np.searchsorted(texts.offsets, starts, side="right") - 1
        data = texts.values.tobytes()
        anchor_hashes = _hash_spans(
            data, anchor_starts, anchor_starts + self.anchor_bytes
        )
        content_hashes = _hash_spans(data, starts, starts + counts + self.length - 1)
        fields = [
            anchor_hashes,
            content_hashes,
            rows[doc_idx],
            starts - texts.offsets[doc_idx],
            counts,
            anchor_starts - starts,
        ]
        return np.rec.fromarrays(fields, PIECE).view(np.ndarray)

    def flanks(self, data: np.ndarray, anchor_starts: np.ndarray) -> np.ndarray:
        """Return the ``choices - 1`` bytes on each side of every anchor."""
        flank_bytes = self.choices - 1
        padded = sliding_window_view(np.pad(data, flank_bytes), flank_bytes)
        return np.hstack(
            [
                padded[anchor_starts],
                padded[anchor_starts + flank_bytes + self.anchor_bytes],
            ]
        )

    def repeated_windows(
        self,
        anchors: np.ndarray,
        flanks: np.ndarray,
        anchor_offsets: np.ndarray,
        window_counts: np.ndarray,
        folder: str,
    ) -> np.ndarray:
        """Suffix-sort the pieces and return a bitmask for each one, marking the windows that occur more than once.

        The windows in a band share all but a few bytes. Each band is encoded as its left bytes, a name for the shared
        substring, and its right bytes, so two windows are equal exactly when their suffixes match up to the window end.
        """
        width = min(BAND_WINDOWS, self.choices)
        first_window = self.choices - 1 - anchor_offsets
        band_counts = (
            (first_window + window_counts - 1) // width - first_window // width + 1
        )
        piece_idx = np.arange(len(band_counts)).repeat(band_counts)
        band_starts = arrays.ranges(first_window // width, band_counts) * width
        band_bytes = sliding_window_view(flanks, self.choices + width - 2, axis=1)[
            piece_idx, band_starts
        ]
        left, common, right = np.hsplit(band_bytes, [width - 1, self.choices - 1])
        names = _encode_names(
            np.column_stack(
                [
                    anchors[piece_idx, None].view(np.uint8),
                    band_starts.astype(np.uint8),
                    common,
                ]
            )
        )
        # The reserved byte can only occur in invalid UTF-8.
        strings = np.minimum(np.hstack([left, names, right]), START - 1)

        encoded_len = width - 1 + _NAME_BYTES
        col_idx = np.arange(strings.shape[1])
        skipped = first_window[piece_idx] - band_starts
        in_piece = (skipped[:, None] <= col_idx) & (
            col_idx < (skipped + window_counts[piece_idx] + encoded_len - 1)[:, None]
        )
        repeats = np.zeros(strings.shape, np.uint8)
        repeats[in_piece] = longest_repeats(
            RaggedArray(
                strings[in_piece], arrays.lengths_to_offsets(in_piece.sum(axis=1))
            ),
            folder,
        )
        bits = (repeats[:, :width] >= encoded_len) @ (
            1 << np.arange(width, dtype=np.uint64)
        ) << band_starts.astype(np.uint64)
        return (
            np.bitwise_or.reduceat(bits, arrays.lengths_to_offsets(band_counts)[:-1])
            >> first_window.astype(np.uint64)
        ).view(np.int64)


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.array(
        [digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64
    ).view(np.int64)


def _encode_names(parts: np.ndarray) -> np.ndarray:
    codes = arrays.rows_to_binary(parts).dictionary_encode().indices.to_numpy()
    digits = [
        codes // _NAME_MARK**power % _NAME_MARK for power in range(_NAME_BYTES - 1)
    ]
    return np.column_stack([np.full(len(codes), _NAME_MARK), *digits]).astype(np.uint8)
