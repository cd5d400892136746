"""Word and character hashing that ignores case and punctuation, and edit distance between the hashed sequences."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from ladderkey.llm import arrays
from ladderkey.llm.arrays import RaggedArray

# The length of a typical word, and the number of letters that a wide character (e.g. Chinese) counts as.
WORD_LETTERS = 5
WIDE_LETTERS = 3

# Scripts without spaces between words: Thai to Burmese, Khmer, Tai, Balinese, Javanese, Chinese, Japanese and Yi.
UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u1950-\u1aaf\u1b00-\u1b7f\ua980-\ua9ff"
    r"\u3040-\ua4cf\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)


def words(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text."""
    return arrays.word_hashes(arrays.fold_case(texts), arrays.ALPHANUMERIC)


def character_hashes(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's character hashes, skipping spaces and punctuation, and each character's 1-based word index."""
    utf8 = arrays.text_bytes(arrays.fold_case(texts))
    code_points = np.frombuffer(
        utf8.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    is_content = np.bincount(code_points) > 0
    is_content[is_content] = [
        _is_content_character(chr(code_point))
        for code_point in np.flatnonzero(is_content)
    ]
    content_mask = is_content[code_points]
    offsets = np.flatnonzero(utf8.values & 0xC0 != 0x80)[content_mask]
    hashes = RaggedArray(
        arrays.hash_columns(code_points[content_mask]),
        np.searchsorted(offsets, utf8.offsets),
    )
    starts, _ = arrays.word_bounds(utf8, arrays.ALPHANUMERIC)
    return (
        hashes,
        np.searchsorted(starts, offsets, side="right")
        - np.searchsorted(starts, utf8.offsets)[hashes.owners],
    )


def ordinary_words(text: str) -> int:
    """Estimate the word count of a text from its letter count, assuming words of typical length."""
    widths = map(unicodedata.east_asian_width, filter(_is_content_character, text))
    return sum(WIDE_LETTERS if width == "W" else 1 for width in widths) // WORD_LETTERS


def substring_edit_distance(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and the first best match's end.

    Implements Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching" (1999). Each column of the distance
    matrix is stored as two bit vectors, ``v_pos`` and ``v_neg``, marking the rows whose vertical delta is +1 or -1.
    """
    symbol_masks: dict[int, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    distance = len(pattern)
    last_row = len(pattern) - 1
    full_mask = (1 << distance) - 1
    best = (distance, 0)
    v_pos, v_neg = full_mask, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = ((match_or_neg & v_pos) + v_pos ^ v_pos | match_or_neg) & full_mask
        h_pos = v_neg | full_mask ^ (diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += (h_pos >> last_row) - (h_neg >> last_row)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero
        if distance < best[0]:
            best = distance, end
    return best


def _is_content_character(character: str) -> bool:
    return (
        character.isalnum()
        if character.isascii()
        else unicodedata.category(character)[0] not in "PZ"
    )
