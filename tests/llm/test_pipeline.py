"""End-to-end pipeline tests on a synthetic corpus that exercises all five stages."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_columns_preserved,
    random_words,
)
from tests.llm.test_sharding import assert_balanced
from tests.llm.test_toxicity import make_labelled_rows


def write_tables(data_dir, docs, labels, benchmark_items):
    long, string = pa.int64(), pa.string()
    tables = {
        "documents": (
            docs,
            {
                "doc_id": long,
                "text": string,
                "source": string,
                **dict.fromkeys(CONFLICTING_COLUMNS, string),
            },
        ),
        "labels": (labels, {"doc_id": long, "toxic": pa.int32()}),
        "benchmark": (benchmark_items, {"item_id": long, "text": string}),
    }
    for name, (rows, schema) in tables.items():
        records = [
            dict.fromkeys(CONFLICTING_COLUMNS, "mine") | dict(zip(schema, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_applies_all_stages(spark, tmp_path):
    rng = random.Random(0)
    labelled = list(make_labelled_rows(rng, 200))
    original, benchmark_text, long_text = (
        " ".join(random_words(rng, num_words)) for num_words in (100, 20, 20_000)
    )
    clean = [(doc_id, text) for doc_id, text, toxic in labelled if not toxic]
    clean += [
        (300, original),
        (301, long_text),
        (302, None),
        (303, ""),
        (None, "no id"),
    ]
    rejected = [(doc_id, text) for doc_id, text, toxic in labelled if toxic]
    rejected += [
        *[(300, original)] * 2,
        (304, f"{original} again"),
        (305, f"before {benchmark_text.upper()} after"),
    ]
    docs = [(*row, None) for row in clean + rejected]
    rows = corpus_pipeline.run(
        spark,
        write_tables(
            tmp_path, docs, [row[::2] for row in labelled], [(1, benchmark_text)]
        ),
    ).collect()

    copies = Counter((row.doc_id, row.text) for row in rows)
    assert set(copies) == set(clean) and set(copies.values()) == {1, 2}
    word_counts = {row: len((row[1] or "").split()) for row in clean}
    assert sum(word_counts[row] * copies[row] for row in clean) == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.1
    )
    assert_balanced(rows, 16)
    assert_columns_preserved(rows, "shard")


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls, work_dir = [], str(tmp_path / "work")

    def make_stage(name):
        def drop_matching_row(spark, docs, sf_dir):
            calls.append(name)
            failure_expr = (
                raise_error("stopped for the test").isNull()
                if calls == ["a", "b"]
                else lit(True)
            )
            return docs.filter(col("text") != name).filter(failure_expr)

        return name, drop_matching_row

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
    data_dir = write_tables(
        tmp_path, [(doc_id, text, None) for doc_id, text in enumerate("abcd")], [], []
    )
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    for _ in range(2):
        assert [
            row.text for row in corpus_pipeline.run(spark, data_dir, work_dir).collect()
        ] == ["d"]
    assert calls == ["a", "b", "b", "c"]

    write_tables(tmp_path, [(1, "changed input", None)], [], [])
    assert [
        row.text for row in corpus_pipeline.run(spark, data_dir, work_dir).collect()
    ] == ["changed input"]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, [], [], [])).collect() == []
    )
