from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from ladderkey.llm import passages
from ladderkey.llm.frames import with_row_key, utf8_bytes
from tests.llm.corpora import assert_columns_preserved, documents, make_overlapping_rows


def brute_force(rows, window):
    def get_words_and_ngrams(text):
        words = (text or "").encode().split()
        return words, [
            tuple(words[i : i + window]) for i in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_words_and_ngrams(text)[1] if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, ngrams = get_words_and_ngrams(text)
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        kept_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        ).decode()
        yield doc_id, len(words), len(removed), kept_text


@pytest.mark.parametrize("window, small_tasks", [(13, False), (13, True), (2, True)])
def test_matches_brute_force(spark, monkeypatch, window, small_tasks):
    if small_tasks:
        monkeypatch.setattr(passages, "CHUNK_BYTES", 3000)
        monkeypatch.setattr(passages, "TEXT_BYTES_PER_BUCKET", 40_000)
        monkeypatch.setattr(passages, "HELD_EDGES", 4000)
    rows = make_overlapping_rows(window)
    actual = passages.remove_repeated_passages(documents(spark, rows), window).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in actual
    ) == Counter(brute_force(rows, window))
    assert all(
        sum(end - start for start, end in r.removed_spans) == r.n_removed
        for r in actual
    )
    assert_columns_preserved(actual, "n_removed")


def test_paths_split_where_an_overlapping_document_starts_or_ends(spark, monkeypatch):
    monkeypatch.setattr(passages, "CHUNK_BYTES", 1)
    monkeypatch.setattr(passages, "TEXT_BYTES_PER_BUCKET", 200)
    words = [f"w{i}" for i in range(100)]
    docs = documents(
        spark, [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(words[40:70]))]
    )
    pieces = passages._path_pieces(
        with_row_key(docs).select(
            "row", "doc.doc_id", utf8_bytes("doc.text").alias("text")
        ),
        13,
    )
    paths = sorted(
        (r.source_start, r.words, r.start)
        for r in passages._merge_path_pieces(pieces, 13).collect()
    )
    assert paths == [(0, 52, 0), (40, 30, 0), (40, 30, 40), (58, 42, 58)]
    assert pieces.count() > len(paths)


def test_candidate_passage_is_not_removed_on_digest_mismatch():
    candidates = [
        [{"start": 0, "words": 2, "digest": passages._digest([b"a", word], 0, 2)}]
        for word in (b"b", b"x")
    ]
    actual = passages._remove_verified_passages(
        pa.array([b"a b c"] * 2), pa.array(candidates)
    )
    assert actual.field("kept_text").to_pylist() == [b"c", b"a b c"]


def test_empty_table(spark):
    assert passages.remove_repeated_passages(documents(spark, [])).collect() == []
