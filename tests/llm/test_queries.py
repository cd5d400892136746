"""Tests for the built-in queries on the standard tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ladderkey.llm import queries, queries_sql
from tests.comparing import assert_same_rows
from tests.llm.test_suffixes import brute_force


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def result(spark, folder):
    """Return a result lookup by query name. Queries run concurrently because a single one leaves most cores idle."""
    names = [
        "near_duplicate_groups",
        "repeated_bytes",
        "repeated_passages",
        "source_mix",
    ]
    names += ["benchmark_leaks", "ring_shards", "token_round_trip"]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda name: getattr(queries, name)(spark, folder).toArrow(), name
            )
            for name in names
        }
    return lambda name: futures[name].result()


@pytest.mark.parametrize("name", ["repeated_passages", "near_duplicate_groups"])
def test_matches_reference_sql(result, folder, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{folder}/documents.parquet')"
        )
        assert_same_rows(
            result(name),
            connection.sql(getattr(queries_sql, name.upper())).to_arrow_table(),
        )


def test_repeated_bytes(result, texts):
    expected = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest())
        for row in brute_force(list(texts.items()), 400)
    ]
    columns = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert_same_rows(
        result("repeated_bytes"), pa.table(list(zip(*expected)), names=columns)
    )


def test_benchmark_leaks(result, folder, texts):
    items = pq.read_table(f"{folder}/benchmark.parquet").to_pylist()
    exact_matches = {
        (doc_id, item["item_id"])
        for doc_id, text in texts.items()
        for item in items
        if item["text"] in text
    }
    actual = {
        (row["doc_id"], row["item_id"]) for row in result("benchmark_leaks").to_pylist()
    }
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.2 * len(exact_matches)
    )


def test_source_mix(result, texts):
    mixed = result("source_mix").to_pandas()
    assert list(mixed["size"]) == [
        len(texts[doc_id].encode().split()) for doc_id in mixed.doc_id
    ]
    assert sorted(mixed.doc_id) == sorted(texts)
    sources = mixed.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(1.5 * mixed["size"].sum())
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.01)


def test_ring_shards(result, texts):
    rows = result("ring_shards").to_pylist()
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    assert set(Counter(row["shard"] for row in rows).values()) <= {
        len(texts) // 16,
        len(texts) // 16 + 1,
    }


def test_token_round_trip(result, texts):
    actual = result("token_round_trip").sort_by("doc_id").to_pandas()
    assert list(actual.doc_id) == sorted(texts)
    assert list(actual.start) == list(actual.n_tokens.cumsum() - actual.n_tokens)


def test_held_out_toxicity(spark, data_root):
    folder = f"{data_root}/sf0.1"
    held_out = queries.toxicity_scores(spark, folder).where("held_out")
    scored = held_out.join(queries.read_table(spark, folder, "labels"), "doc_id")
    confusion_matrix = Counter((row.toxic, row.predicted) for row in scored.collect())
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 10
    )
