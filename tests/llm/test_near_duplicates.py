from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ladderkey.llm import components, frames, minhash, near_duplicates, overlaps
from ladderkey.llm.arrays import RaggedArray
from ladderkey.operators import joins
from ladderkey.workspace import SizedFrame
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    make_overlapping_rows,
    random_words,
)


def partition(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return groups


def brute_force(rows, width):
    words = [(text or "").encode().lower().split() for _, text in rows]
    sets = [
        {
            tuple(w[i : i + width])
            for i in range(max(len(w) - width + 1, min(len(w), 1)))
        }
        for w in words
    ]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b]))
    ]
    for row_idx, group in partition(range(len(rows)), edges).items():
        min_doc_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield rows[row_idx][0], len(sets[row_idx]), min_doc_id, rows[row_idx][
            0
        ] == min_doc_id


def make_borderline_rows():
    """Build a cluster near the similarity threshold, a chain with disjoint ends, and texts sharing a long passage."""
    rng = random.Random(3)
    base = random_words(rng, 90)
    chain_words = random_words(rng, 400)
    passage = random_words(rng, 60)
    texts = [apply_random_edits(rng, base, rng.randrange(1, 5)) for _ in range(120)]
    texts += [chain_words[start : start + 93] for start in range(0, 300, 10)]
    texts += [passage + random_words(rng, rng.randrange(3, 30)) for _ in range(60)]
    texts += [["Two", "WORDS"], ["two", "words"], ["two"], ["É"], ["é"]]
    rng.shuffle(texts)
    return [(1000 + i, " ".join(words)) for i, words in enumerate(texts)]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(near_duplicates, "VISITOR_SHINGLES", 4000)
    monkeypatch.setattr(near_duplicates, "LEAST_SHINGLES", 100)
    monkeypatch.setattr(near_duplicates, "CHUNK_BYTES", 5000)
    monkeypatch.setattr(frames, "LOOKUP_ROWS", 100)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    rows = make_overlapping_rows() + make_borderline_rows()
    actual = near_duplicates.group_near_duplicates(
        documents(spark, rows), shingle_words=4
    ).collect()
    assert Counter(
        (r.doc_id, r.n_shingles, r.component_id, r.kept) for r in actual
    ) == Counter(brute_force(rows, 4))
    assert_columns_preserved(actual, "kept")


def test_skewed_bucket_is_split_into_balanced_tiles_covering_all_candidate_pairs(spark):
    bucket_expr = "IF(id < 1500, 0, id div 2)"
    set_cols = (
        "xxhash64(id) AS set",
        "set AS component",
        "100L AS size",
        "IF(id % 100 = 7, 85L, 95L) AS shared",
    )
    bucket_cols = (
        f"{bucket_expr} AS bucket",
        "xxhash64(2 * bucket) AS largest",
        "IF(id < 1500, 1499L, 1L) AS strays",
    )
    members = spark.range(4500).selectExpr(*set_cols, *bucket_cols)
    tiles = near_duplicates._assign_comparison_blocks(
        members, Fraction(4, 5)
    ).toPandas()
    sizes = tiles.groupby(["block", "lane"]).size()
    assert len(sizes) > 20 and sizes.max() < 2 * sizes.mean()

    hot_bucket = members.where("bucket = 0").toPandas().set_index("set")
    indexed, probes = (
        side[side.set.isin(hot_bucket.index)]
        for side in (tiles[tiles.is_stray], tiles[~tiles.is_stray])
    )
    assert set(probes.set) == set(hot_bucket.index[hot_bucket.shared == 95])
    assert (
        len(
            indexed.merge(probes, on=["block", "lane"]).drop_duplicates(
                ["set_x", "set_y"]
            )
        )
        == 1499 * 1485
    )


def test_keeps_one_row_per_group(spark):
    text = " ".join(random_words(random.Random(0), 100))
    rows = [
        (None, text),
        (7, text),
        *[(4, text + " more")] * 2,
        (5, None),
        (6, None),
        (8, ""),
        (None, "x"),
    ]
    deduplicated = near_duplicates.drop_near_duplicates(
        documents(spark, rows)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(rows[3:])
    assert_columns_preserved(deduplicated)


def test_overlaps_count_common_and_rare_elements(monkeypatch):
    monkeypatch.setattr(overlaps, "SLAB_SETS", 7)
    rng = random.Random(0)
    sets = [
        list({int(rng.paretovariate(0.3)) % 10**9 for _ in range(rng.randrange(1, 60))})
        for _ in range(150)
    ]
    batches = overlaps.iter_overlap_counts(
        RaggedArray.of(pa.chunked_array([sets[:100]])),
        RaggedArray.of(pa.chunked_array([sets[90:]])),
    )
    counts = np.vstack([overlap for _, overlap in batches])
    assert counts.tolist() == [
        [len(set(probe) & set(indexed)) for indexed in sets[:100]]
        for probe in sets[90:]
    ]


def test_empty_table(spark):
    assert near_duplicates.group_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [3, 60, 3000])
def test_densified_minhash_estimates_jaccard_similarity(size):
    def make_text(pair, start):
        return " ".join(f"{pair}-{i}" for i in range(start, start + size))

    texts = pa.array(
        [make_text(pair, start) for pair in range(40) for start in (0, size // 3)]
    )
    signatures = minhash.minhash_signatures(
        minhash.shingle_sets(texts.cast(pa.binary()), 1), 256
    )
    assert signatures.all()
    assert np.mean(signatures[0::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("task_edges", [30, 10_000])
def test_connected_components_of_path_and_star_graphs(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(200)] + [
        (-1, -node) for node in range(2, 200)
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    actual = components.connected_components(
        SizedFrame(spark.createDataFrame(edges, "a long, b long"), len(edges))
    ).collect()
    expected = partition({node for edge in edges for node in edge}, edges)
    assert len(actual) == len(expected)
    assert all(
        {other for other, label in actual if label == component} == expected[node]
        for node, component in actual
    )
