"""Pack documents into fixed-capacity training sequences without splitting any document that fits in one.

Implements the packing from Ding et al., "Fewer Truncations Improve Language Modeling" (2024), except that pieces
longer than a third of the capacity are paired first. Packing is global rather than per partition: ``bin_plan``
works on a histogram of piece lengths, and each piece is mapped to a slot in that plan by its length rank.
Texts are tokenized once, and ranking uses only piece lengths and identifiers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from ladderkey.errors import UnusableInput
from ladderkey.functions.searching import count_below, long_array_literal
from ladderkey.llm import arrays
from ladderkey.llm.bin_plan import Placement, plan_bins
from ladderkey.llm.frames import wrap_docs, staged, unwrap_docs, utf8_bytes
from ladderkey.llm.tokenizing import create_task_tokenizer
from ladderkey.operators.joins import left_join_lookup
from ladderkey.operators.scans import with_row_number

CHUNK_BYTES = 4 << 20
TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Return one row per training sequence, with its ``sequence_id``, ``length``, token ``ids`` and ``pieces``.

    ``ids`` holds unpadded little-endian uint32 values. Each element of ``pieces`` has its ``offset`` and ``length``
    in the sequence, which can be used to build attention masks, along with its ``doc_id``, ``piece`` and ``start``.
    See ``tokenize_into_pieces`` for how nulls, duplicates and other edge cases are handled.
    """
    assigned = assign_pieces_to_sequences(
        tokenize_into_pieces(docs, tokenizer_path, eos_token_id, capacity), capacity
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "start", "ids"))
    )
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("held")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("held.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        transform("held", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``. Null or empty text produces one piece containing only the EOS token. Document IDs may be null,
    duplicate rows each produce their own pieces, other columns are ignored, and empty input produces empty output.
    Long texts are tokenized before splitting, which needs task memory of about 30 times the text size.
    """
    if capacity < 1 or not 0 <= eos_token_id <= np.iinfo(TOKEN_ID_DTYPE).max:
        raise UnusableInput(
            "needs a capacity of at least one token, and an end id that fits in 32 bits"
        )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the tokenizer here preserves its word cache.
        if "tokenizer" not in broadcast.value:
            broadcast.value["tokenizer"] = create_task_tokenizer(
                broadcast.value["definition"]
            )
        for chunk in arrays.iter_text_chunks(batches, CHUNK_BYTES):
            yield _pieces(
                chunk["doc_id"],
                broadcast.value["tokenizer"].encode(chunk["text"]),
                eos_token_id,
                capacity,
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), utf8_bytes("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` within it to rows with ``doc_id``, ``piece`` and ``length``.

    Each sequence is contiguous and holds at most ``capacity`` tokens. Pieces of equal length are assigned in ``doc_id``
    and ``piece`` order, so the result is deterministic except among rows that tie on all three columns. Existing
    columns with the output names are overwritten. Raises ``UnusableInput`` if any length is null, below 1 or
    above ``capacity``.
    """
    staged_pieces = staged(
        wrap_docs(pieces).withColumn("key", monotonically_increasing_id())
    ).frame
    sort_keys = staged_pieces.selectExpr(
        "bigint(doc.length) AS length", "doc.doc_id", "doc.piece", "key"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(sort_keys.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise UnusableInput(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    plan = sorted(plan_bins(length_counts, capacity))
    first_ranks = list(accumulate((placement.count for placement in plan), initial=0))
    entries = np.column_stack(
        [
            np.reshape(plan, (-1, len(Placement._fields))),
            first_ranks[:-1],
            np.arange(len(plan)),
        ]
    )
    entries = pa.table(
        list(entries.astype(np.int64).T), [*Placement._fields, "first_rank", "entry"]
    )
    ranked = with_row_number(sort_keys, sort_keys.columns, "rank").select("key", "rank")
    ranked = ranked.withColumn(
        "entry",
        count_below(long_array_literal(first_ranks[1:]), len(plan), col("rank") + 1),
    )
    assignments = left_join_lookup(ranked, entries, "entry").selectExpr(
        "key",
        "first_bin + (rank - first_rank) div per_bin AS sequence_id",
        "offset + (rank - first_rank) % per_bin * length AS offset",
    )
    return unwrap_docs(staged_pieces.join(assignments, "key"), "sequence_id", "offset")


def _pieces(
    doc_ids: pa.Array, encoded: arrays.RaggedArray, eos_token_id: int, capacity: int
) -> pa.RecordBatch:
    ids = np.insert(
        encoded.values.astype(TOKEN_ID_DTYPE), encoded.offsets[1:], eos_token_id
    )
    n_tokens = encoded.lengths + 1
    n_pieces = -(-n_tokens // capacity)
    doc_idx = np.arange(len(n_tokens)).repeat(n_pieces)
    piece_idx = arrays.ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": arrays.RaggedArray(
                ids, arrays.lengths_to_offsets(lengths)
            ).to_binary(),
        }
    )
