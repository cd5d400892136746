from __future__ import annotations

import random

import pytest

from ladderkey.llm.fingerprints import (
    fingerprint_similarity,
    phrase_fingerprint,
    lz78_phrases,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_overlapping_rows,
    random_words,
)


def compute_similarities(spark, pairs, size):
    pairs_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    similarity = fingerprint_similarity(
        phrase_fingerprint("one", size), phrase_fingerprint("other", size), size
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


def trie_phrases(text):
    """Return the LZ78 phrases of ``text`` using a reference trie: follow the longest known prefix, then add a leaf."""
    root, phrases, start = {}, set(), 0
    node = root
    for end, character in enumerate(text, 1):
        if character in node:
            node = node[character]
        else:
            node[character] = {}
            phrases.add(text[start:end])
            node, start = root, end
    return phrases


def test_lz78_phrases_are_shortest_unseen_prefixes():
    assert lz78_phrases("aababcabcaé") == {"a", "ab", "abc", "abca", "é"}
    assert lz78_phrases("aaaa") == {"a", "aa"}


def test_similarity_approximates_jaccard_of_full_phrase_sets(spark):
    rng = random.Random(0)
    text_a, text_b = (" ".join(random_words(rng, 20_000)) for _ in range(2))
    pairs = [
        (text_a, text_b),
        (text_a, text_a[:70_000] + text_b[70_000:]),
        (text_a, text_a + "!"),
        ("abc", "abd"),
    ]
    exact_jaccard = [
        len(a & b) / len(a | b) for a, b in (map(trie_phrases, pair) for pair in pairs)
    ]
    assert compute_similarities(spark, pairs, 10**6) == pytest.approx(
        exact_jaccard, abs=1e-3
    )
    estimates = compute_similarities(spark, pairs, 128)
    assert estimates == pytest.approx(exact_jaccard, abs=0.12)
    assert estimates[0] < estimates[1] < estimates[2]


def test_null_is_treated_as_empty_and_identical_texts_have_similarity_one(spark):
    assert compute_similarities(
        spark, [(None, ""), (None, None), ("", "text"), ("text", "text")], 128
    ) == [1, 1, 0, 1]
    assert compute_similarities(spark, [], 128) == []


def test_duplicate_rows_are_preserved_with_identical_fingerprints(spark):
    rows = make_overlapping_rows() * 2
    result_rows = (
        documents(spark, rows)
        .withColumn("fingerprint", phrase_fingerprint("text"))
        .collect()
    )
    assert len(result_rows) == len(rows)
    assert len({(row.text, bytes(row.fingerprint)) for row in result_rows}) == len(
        {text for _, text in rows}
    )
    assert all(
        len(row.fingerprint) == 4 * min(len(trie_phrases(row.text or "")), 128)
        for row in result_rows
    )
    assert_columns_preserved(result_rows)
