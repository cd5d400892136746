from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ladderkey.errors import UnusableInput
from ladderkey.llm import packing
from ladderkey.llm.bin_plan import plan_bins
from ladderkey.llm.tokenizing import WordEndTokenizer, create_task_tokenizer
from tests.llm.corpora import assert_columns_preserved, documents, make_overlapping_rows

PIECE_SCHEMA = "doc_id long, piece int, length int"


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def tokenizers():
    return create_task_tokenizer(
        Path(tokenizer_path()).read_text()
    ), Tokenizer.from_file(tokenizer_path())


def library_ids(text):
    return tokenizers()[1].encode(text or "", add_special_tokens=False).ids


def reference_bin_packing(lengths, capacity):
    """Pack items one at a time: pair those over a third of the capacity, then place the rest by best-fit decreasing."""
    pending, bins = sorted(lengths, reverse=True), []
    while pending and 3 * pending[0] > capacity:
        bins.append([pending.pop(0)])
        paired_length = next(
            (
                other
                for other in pending
                if capacity / 3 < other <= capacity - bins[-1][0]
            ),
            None,
        )
        if paired_length:
            bins[-1].append(pending.pop(pending.index(paired_length)))
    for length in pending:
        candidate_bins = [items for items in bins if sum(items) + length <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def validate_and_group_bins(placements):
    """Return the item lengths per bin from (bin, offset, length) tuples, asserting there are no gaps or overlaps."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        assert offset == sum(bins[bin_id])
        bins[bin_id].append(length)
    assert list(bins) == list(range(len(bins)))
    return list(bins.values())


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([1, 2, 12, 31]),
    st.dictionaries(st.integers(1, 31), st.integers(1, 25)),
)
def test_plan_matches_reference_bin_packing(capacity, counts):
    counts = {length: count for length, count in counts.items() if length <= capacity}
    placements = [
        (first_bin + item // per_bin, offset + item % per_bin * length, length)
        for length, count, per_bin, first_bin, offset in plan_bins(counts, capacity)
        for item in range(count)
    ]
    assert validate_and_group_bins(placements) == reference_bin_packing(
        Counter(counts).elements(), capacity
    )


def test_plan_for_a_trillion_items_is_compact_with_low_padding():
    rng = random.Random(0)
    counts = {
        length: rng.randrange(10**12 // (length + 200)) + 1 for length in range(1, 4097)
    }
    plan = plan_bins(counts, 4096)
    assert len(plan) < 4096 * 12 and sum(placement.count for placement in plan) == sum(
        counts.values()
    )
    num_bins = max(
        placement.first_bin + placement.count // placement.per_bin for placement in plan
    )
    assert 4096 * num_bins < 1.001 * sum(
        length * count for length, count in counts.items()
    )


COMBINING_MARKS = (
    "\N{COMBINING ACUTE ACCENT}\N{COMBINING CARON}\N{COMBINING LONG SOLIDUS OVERLAY}"
)
SNIPPETS = [
    *"aJZs é'İǰΣ×1²,<\n\t\0\xa0😀中",
    *COMBINING_MARKS,
    "'re",
    "'S",
    " the",
    "<|endoftext|>",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SNIPPETS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(texts):
    assert isinstance(tokenizers()[0], WordEndTokenizer)
    encoded = tokenizers()[0].encode(pa.array([text.encode() for text in texts]))
    assert encoded.to_arrow().to_pylist() == list(map(library_ids, texts))


def test_documents_round_trip_through_packed_sequences(spark):
    rows, capacity = make_overlapping_rows(), 512
    sequences = packing.pack_documents(
        documents(spark, rows), tokenizer_path(), 1, capacity
    ).collect()
    expected = Counter(
        (doc_id, start // capacity, start, tuple(ids[start : start + capacity]))
        for doc_id, ids in ((doc_id, [*library_ids(text), 1]) for doc_id, text in rows)
        for start in range(0, len(ids), capacity)
    )
    actual = Counter(
        (
            doc_id,
            piece,
            start,
            tuple(
                np.frombuffer(sequence.ids, "<u4")[offset : offset + length].tolist()
            ),
        )
        for sequence in sequences
        for offset, length, doc_id, piece, start in sequence.pieces
    )
    assert actual == expected
    assert all(4 * sequence.length == len(sequence.ids) for sequence in sequences)
    bins = validate_and_group_bins(
        (row.sequence_id, piece.offset, piece.length)
        for row in sequences
        for piece in row.pieces
    )
    assert bins == reference_bin_packing(
        [len(ids) for *_, ids in expected.elements()], capacity
    )


def test_assignment_is_unaffected_by_hot_key_and_repartitioning(
    spark, large_data_plans
):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(1, 100)) for doc_id in range(400)] + [
        (None, None, 7)
    ] * 200
    assigned = packing.assign_pieces_to_sequences(
        documents(spark, rows, PIECE_SCHEMA), 100
    ).collect()
    bins = validate_and_group_bins(
        (row.sequence_id, row.offset, row.length) for row in assigned
    )
    assert bins == reference_bin_packing([length for *_, length in rows], 100)
    assert_columns_preserved(assigned)
    reassigned_df = packing.assign_pieces_to_sequences(
        spark.createDataFrame(assigned[::-1]).repartition(5), 100
    )
    assert Counter(reassigned_df.collect()) == Counter(assigned)


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(UnusableInput, match="3 pieces"):
        packing.assign_pieces_to_sequences(
            documents(
                spark, [(1, 0, length) for length in (None, 0, 8, 9)], PIECE_SCHEMA
            ),
            8,
        )


def test_empty_table(spark):
    assert (
        packing.pack_documents(documents(spark, []), tokenizer_path(), 1, 8).collect()
        == []
    )
