from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ladderkey.llm import anchored_pieces, collection_bwt, suffixes
from ladderkey.llm.arrays import text_bytes
from tests.llm.corpora import assert_columns_preserved, documents, make_overlapping_rows


@pytest.mark.parametrize("block_rows", [7, 1 << 17])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0abcdefgh"])
def test_bwt_and_lcp_match_sorted_suffixes(tmp_path, monkeypatch, alphabet, block_rows):
    monkeypatch.setattr(collection_bwt, "BLOCK_ROWS", block_rows)
    rng = random.Random(1)
    strings = [bytes(rng.choices(alphabet, k=rng.randrange(1, 20))) for _ in range(25)]
    sorted_suffixes = sorted(
        (text[pos:], i, pos)
        for i, text in enumerate(strings)
        for pos in range(len(text) + 1)
    )
    bwt, lcp = collection_bwt.build_bwt_and_lcp(
        text_bytes(pa.array(strings)), str(tmp_path)
    )
    assert bwt.tolist() == [
        strings[i][pos - 1] if pos else collection_bwt.START
        for _, i, pos in sorted_suffixes
    ]
    assert lcp.tolist() == [
        0,
        *(
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]
    assert not list(tmp_path.iterdir())


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[pos : pos + length])
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if window_counts[hash(text[pos : pos + length])] > 1:
                removed[pos : pos + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        yield doc_id, len(text), sum(removed), (b"\0" + removed).count(
            b"\0\1"
        ), kept_bytes


@pytest.mark.parametrize(
    "length, pieces_per_collection", [(400, 20_000), (400, 12), (9, 20_000)]
)
def test_matches_brute_force(spark, monkeypatch, length, pieces_per_collection):
    monkeypatch.setattr(suffixes, "PIECES_PER_COLLECTION", pieces_per_collection)
    monkeypatch.setattr(suffixes, "PARCEL_TEXT_BYTES", 20_000)
    monkeypatch.setattr(suffixes, "TEXT_BYTES_PER_BUCKET", 50_000)
    rows = make_overlapping_rows()
    actual = suffixes.remove_repeated_bytes(documents(spark, rows), length).collect()
    summaries = Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.removed_spans), bytes(r.kept_bytes))
        for r in actual
    )
    assert summaries == Counter(brute_force(rows, length))
    assert_columns_preserved(actual, "n_removed")


@pytest.mark.parametrize(
    "length, choices", [(1, 1), (3, 2), (40, 16), (70, 32), (127, 64)]
)
def test_single_collection_flags_exactly_the_repeated_windows(
    tmp_path, length, choices
):
    rng = random.Random(2)
    config = anchored_pieces.AnchorConfig(length, choices)
    base = bytes(rng.choices(b"\0abcdefg", k=900))
    texts = [
        base[start : start + 200] + bytes([100 + start % 17]) + base[:150]
        for start in range(0, 900, 71)
    ]
    flat_bytes = text_bytes(pa.array(texts))
    pieces = config.pieces(np.arange(len(texts)), flat_bytes)
    anchor_offsets = pieces["lead"].astype(int)
    window_counts = pieces["windows"].astype(int)
    contexts = config.flanks(
        flat_bytes.values,
        flat_bytes.offsets[pieces["row"]] + pieces["start"] + anchor_offsets,
    )
    masks = config.repeated_windows(
        pieces["anchor"], contexts, anchor_offsets, window_counts, str(tmp_path)
    )
    all_windows = [
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    ]
    is_repeated = [
        mask >> window & 1
        for mask, count in zip(masks.tolist(), window_counts)
        for window in range(count)
    ]
    assert is_repeated == [all_windows.count(window) > 1 for window in all_windows]


def test_zero_lcp_removes_nothing_even_for_exact_duplicates(spark, monkeypatch):
    monkeypatch.setattr(
        anchored_pieces,
        "longest_repeats",
        lambda strings, _: np.zeros_like(strings.values),
    )
    rows = make_overlapping_rows()
    assert {
        row.n_removed
        for row in suffixes.remove_repeated_bytes(documents(spark, rows * 2)).collect()
    } == {0}


def test_empty_table(spark):
    assert suffixes.remove_repeated_bytes(documents(spark, [])).collect() == []
