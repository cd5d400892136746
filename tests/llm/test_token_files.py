from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext, cloudpickle
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ladderkey.llm import range_coder, token_files, tokenizing
from ladderkey.llm.arrays import RaggedArray
from ladderkey.llm.range_coder import BLOCK_IDS
from tests.llm.corpora import documents, make_overlapping_rows


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(tokenizer, texts):
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("vocabulary", [1, 3, 50_257, (1 << 20) - 1])
@pytest.mark.parametrize("count", [1, 17, BLOCK_IDS, 40 * BLOCK_IDS + 5])
def test_coder_round_trip(vocabulary, count):
    rng = np.random.default_rng(count)
    frequent = rng.zipf(1.5, count) % vocabulary
    rare = rng.integers(vocabulary, size=count)
    ids = np.where(rng.random(count) < 0.5, frequent, rare)
    assert np.array_equal(
        range_coder.decode(range_coder.encode(ids, vocabulary), count, vocabulary), ids
    )


def test_each_context_order_improves_compression():
    def bits_per_token(ids):
        return (
            32
            * len(range_coder.encode(np.resize(ids, BLOCK_IDS), 50_000).values)
            / BLOCK_IDS
        )

    rng = np.random.default_rng(0)
    assert bits_per_token(rng.integers(50_000, size=BLOCK_IDS)) < 16.2
    assert bits_per_token(rng.integers(16, size=BLOCK_IDS) * 999) < 5
    assert bits_per_token(rng.permutation(32) * 999) < 1
    # Every bigram occurs once in this cycle, so predicting the next token requires an order-2 context.
    assert (
        bits_per_token(np.array([0, 0, 1, 0, 2, 0, 3, 1, 1, 2, 1, 3, 2, 2, 3, 3]) + 7)
        < 0.5
    )


def test_block_decodes_independently():
    ids = np.random.default_rng(0).zipf(1.3, 3 * BLOCK_IDS) % 5000
    encoded = range_coder.encode(ids, 5000)
    middle_block = encoded.values[encoded.offsets[1] : encoded.offsets[2]]
    decoded = range_coder.decode(
        RaggedArray(middle_block, np.array([0, len(middle_block)])), BLOCK_IDS, 5000
    )
    assert np.array_equal(decoded, ids[BLOCK_IDS : 2 * BLOCK_IDS])


def test_detects_truncation_and_bit_flips():
    ids = RaggedArray(np.arange(30, dtype=np.uint32), np.array([0, 9, 30]))
    content = token_files.pack_file(pa.array([5, None]), ids, vocabulary=99)
    # Deliberately corrupt the file at each byte offset.
    for pos in range(len(content)):
        for corrupted in (
            content[:pos],
            content[:pos] + bytes([content[pos] ^ 1]) + content[pos + 1 :],
        ):
            with pytest.raises(token_files.CorruptTokenFileError):
                token_files.unpack_file(corrupted)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_tokenization_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 300)
    tokenizer_json = Path(tokenizer_path(name)).read_text()
    reference = Tokenizer.from_str(tokenizer_json)
    task_tokenizer = tokenizing.TaskTokenizer(tokenizer_json)
    parts = [
        *"aZs é×ß字😀1²'.,\n\t\r\x0b\x1c\x85\xa0 ́\0",
        "  ",
        "'ll",
        "'t",
        "the",
        " of",
        "<|endoftext|>",
    ]

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(parts), max_size=30).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        assert task_tokenizer.encode(
            pa.array(texts).cast(pa.binary())
        ).to_arrow().to_pylist() == reference_token_ids(reference, texts)

    assert_ids_match()


def test_round_trip_returns_all_rows_in_order_after_task_retries(
    spark, tmp_path, monkeypatch
):
    pickled_original = cloudpickle.dumps(token_files._file_contents)

    def fail_after_first_file(*args):
        for content in cloudpickle.loads(pickled_original)(*args):
            yield content
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost for the test")

    monkeypatch.setattr(token_files, "_file_contents", fail_after_first_file)
    monkeypatch.setattr(token_files, "TASK_TEXT_BYTES", (10**9, 100_000))
    monkeypatch.setattr(token_files, "CHUNK_BYTES", 10_000)
    monkeypatch.setattr(token_files, "FILE_IDS", 5000)
    rows = make_overlapping_rows()
    token_files.write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer_path(), end_id=2
    )
    actual = sorted(
        token_files.read_token_files(spark, str(tmp_path)).collect(),
        key=lambda row: row.start,
    )

    expected_ids = reference_token_ids(
        Tokenizer.from_file(tokenizer_path()), [text or "" for _, text in rows]
    )
    expected = sorted(
        (str(doc_id), [*ids, 2]) for (doc_id, _), ids in zip(rows, expected_ids)
    )
    assert sorted((str(r.doc_id), r.ids) for r in actual) == expected
    assert [r.doc_id for r in actual] == sorted(
        (r[0] for r in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [r.start for r in actual] == np.cumsum(
        [0, *(r.n_tokens for r in actual[:-1])]
    ).tolist()
    assert all(
        (r.n_tokens, r.ids_crc32) == (len(r.ids), zlib.crc32(np.array(r.ids, "<u4")))
        for r in actual
    )
    assert len(list(tmp_path.glob("*.ids"))) > 3


def test_empty_table_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    token_files.write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path(), end_id=2
    )
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path(), end_id=2
        )
