"""Substring deduplication by compacting the De Bruijn graph of a corpus.

Each window of words is an edge from its prefix (all but the last word) to its suffix (all but the first word), and
each document is a walk through the graph. An edge's *source* is its first occurrence in the document with the
minimum ID. A path is *nonbranching* if the same set of walks traverses all of its edges.

1. Partition edges into buckets by minimizer, which co-locates identical edges and most adjacent ones.
2. Compact the duplicate edges in each bucket into pieces of nonbranching paths.
3. Merge the pieces into complete paths by joining on their shared end nodes.
4. Hash each path's text at its source, and remove it only from documents whose text has the same digest.

Each input chunk compacts its own graph before step 1 and emits only its source edges. This limits skew: a passage
that occurs in a third of all documents reaches a bucket only once per chunk, and has one source per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_set,
    inline,
    lead,
    lit,
    octet_length,
    struct,
)

from ladderkey.errors import UnusableInput
from ladderkey.llm import arrays
from ladderkey.llm.arrays import RaggedArray
from ladderkey.llm.frames import with_row_key, staged, unwrap_docs, utf8_bytes

CHUNK_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 8 << 20
# Once a bucket has buffered this many edges, it compacts them before reading more input.
HELD_EDGES = 2_000_000
MINIMIZER_WORDS = 4

_PIECE = "walk long, row long, start int, end int, source_row long, source_start int"
_PARCEL = (
    "bucket int, edge array<long>, doc_id array<long>, row array<long>, start array<int>, length array<int>, "
    f"pieces array<struct<{_PIECE}>>"
)
_REMAINDER = "n_words long, n_removed long, removed_spans array<struct<start int, end int>>, kept_text binary"


class _EdgeVisits(NamedTuple):
    """Occurrences of edges in documents, stored as parallel arrays."""

    edge: np.ndarray
    doc_id: np.ndarray
    row: np.ndarray
    position: np.ndarray

    def take(self, indexer: np.ndarray) -> _EdgeVisits:
        return _EdgeVisits(*(column[indexer] for column in self))


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ID.

    Text is split into words on ASCII whitespace. Adds ``n_words``, ``n_removed``, ``removed_spans`` (half-open word
    ranges) and ``kept_text`` (the remaining words joined by spaces). Null text has no words. Rows with the same ID
    are not deduplicated against each other, and rows with a null ID are excluded from matching. Existing columns with
    the output names are overwritten, and empty input produces empty output. Long texts are searched without
    splitting, which needs task memory of about 40 times the text size.
    """
    if window < 1:
        raise UnusableInput("a window has at least one word")
    rows = with_row_key(docs)
    texts = rows.select(
        "row",
        col("doc.doc_id").cast("long").alias("doc_id"),
        utf8_bytes("doc.text").alias("text"),
    )
    texts = texts.filter("doc_id IS NOT NULL")
    pieces = staged(_path_pieces(texts, window))
    paths = staged(_merge_path_pieces(pieces.frame, window))
    candidates = staged(_with_source_digests(paths.frame, texts))
    pieces.discard()
    paths.discard()

    dedup_expr = arrow_udf(_remove_verified_passages, _REMAINDER)(
        utf8_bytes("doc.text"), "claims"
    )
    deduped = (
        rows.join(candidates.frame, "row", "left")
        .select("doc", dedup_expr.alias("cut"))
        .select("doc", "cut.*")
    )
    deduped = deduped.withColumn("kept_text", col("kept_text").cast("string"))
    return unwrap_docs(deduped, "n_words", "n_removed", "removed_spans", "kept_text")


def _path_pieces(texts: DataFrame, window: int) -> DataFrame:
    """Find the pieces of nonbranching paths that each document shares with a source document with a smaller ID."""
    n_buckets = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_BUCKET + 1

    def bucket_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches, CHUNK_BYTES):
            edges, minimizers = _extract_edges(chunk, window)
            if len(minimizers):
                pieces, is_source = _compact_edges(edges, final=False)
                yield _pack_edges(
                    edges.take(is_source),
                    arrays.mix64(minimizers[is_source]) % n_buckets,
                    pieces,
                )

    def compact_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer, remaining_capacity = [], HELD_EDGES
        for batch in batches:
            yield pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            edge_buffer.append(_unpack_edges(batch))
            remaining_capacity -= len(edge_buffer[-1].edge)
            if remaining_capacity < 0:
                edges = _drain_edge_buffer(edge_buffer)
                pieces, is_source = _compact_edges(edges, final=False)
                edge_buffer.append(edges.take(is_source))
                remaining_capacity = max(HELD_EDGES, len(edge_buffer[0].edge))
                yield pieces
        if edge_buffer:
            yield _compact_edges(_drain_edge_buffer(edge_buffer), final=True)[0]

    return (
        texts.mapInArrow(bucket_edges, _PARCEL)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(compact_bucket, _PIECE)
    )


def _extract_edges(
    chunk: pa.RecordBatch, window: int
) -> tuple[_EdgeVisits, np.ndarray]:
    """Return the edge occurrences in a chunk of documents and the minimizer of each."""
    words = arrays.word_hashes(chunk["text"])
    starts = arrays.window_starts(words, window)
    doc_idx = starts.owners
    minimizer_len = min(MINIMIZER_WORDS, window)
    minimizers = arrays.window_minima(
        arrays.window_hashes(words.values, minimizer_len), window - minimizer_len + 1
    )
    edges = _EdgeVisits(
        arrays.window_hashes(words.values, window)[starts.values].view(np.int64),
        chunk["doc_id"].to_numpy()[doc_idx],
        chunk["row"].to_numpy()[doc_idx],
        (starts.values - words.offsets[doc_idx]).astype(np.int32),
    )
    return edges, minimizers[starts.values]


def _compact_edges(
    edges: _EdgeVisits, final: bool
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return duplicate edges merged into path pieces, and a mask of the occurrences with each edge's minimum ID.

    Consecutive pieces of a path share a ``walk`` ID. Only a ``final`` compaction has seen all remaining walks through
    its edges, so each piece from a partial compaction gets a unique ``walk`` ID.
    """
    order = np.argsort(edges.edge)
    counts = np.diff(arrays.run_bounds(edges.edge[order]))
    order, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]
    repeated = edges.take(order)
    group_starts = arrays.lengths_to_offsets(counts)[:-1]

    def reduce_by_edge(reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(reduction.reduceat(values, group_starts), counts)

    is_duplicate = repeated.doc_id > reduce_by_edge(np.minimum, repeated.doc_id)
    position_key = (repeated.position.astype(np.int64) << 32) | np.arange(len(order))
    source_idx = (
        reduce_by_edge(
            np.minimum, np.where(is_duplicate, np.iinfo(np.int64).max, position_key)
        )
        & 0xFFFFFFFF
    )
    # Adjacent edges have the same hash sum if and only if no walk enters or leaves at the node between them.
    walk_hash = arrays.hash_columns(
        repeated.row, repeated.position - repeated.position[source_idx]
    )
    walk_id = arrays.hash_columns(
        reduce_by_edge(np.add, walk_hash), walk_hash, repeated.row[source_idx]
    )

    dup_idx = np.flatnonzero(is_duplicate)
    dup_idx = dup_idx[np.lexsort((repeated.position[dup_idx], walk_id[dup_idx]))]
    dup_idx = dup_idx[
        arrays.run_bounds(walk_id[dup_idx], repeated.position[dup_idx])[:-1]
    ]
    bounds = arrays.run_bounds(
        walk_id[dup_idx], repeated.position[dup_idx] - np.arange(len(dup_idx))
    )
    head_idx = dup_idx[bounds[:-1]]
    start = repeated.position[head_idx]
    end = repeated.position[dup_idx[bounds[1:] - 1]] + 1
    pieces = {
        "walk": (
            walk_id[head_idx]
            if final
            else arrays.hash_columns(walk_id[head_idx], start, end)
        ).view(np.int64),
        "row": repeated.row[head_idx],
        "start": start,
        "end": end,
        "source_row": repeated.row[source_idx[head_idx]],
        "source_start": repeated.position[source_idx[head_idx]],
    }
    is_source = np.ones(len(edges.edge), bool)
    is_source[order[is_duplicate]] = False
    return pa.record_batch(pieces), is_source


def _pack_edges(
    edges: _EdgeVisits, bucket: np.ndarray, pieces: pa.RecordBatch
) -> pa.RecordBatch:
    """Pack edges into one row per bucket with run-length encoded positions, spreading ``pieces`` across the rows."""
    order = np.argsort(bucket, kind="stable")
    edges, bucket = edges.take(order), bucket[order]
    runs = arrays.run_bounds(bucket, edges.row, edges.position - np.arange(len(order)))
    run_heads = edges.take(runs[:-1])
    bucket_offsets = arrays.run_bounds(bucket)
    run_offsets = np.searchsorted(runs, bucket_offsets)
    return pa.record_batch(
        {
            "bucket": bucket[bucket_offsets[:-1]].astype(np.int32),
            "edge": RaggedArray(edges.edge, bucket_offsets).to_arrow(),
            "doc_id": RaggedArray(run_heads.doc_id, run_offsets).to_arrow(),
            "row": RaggedArray(run_heads.row, run_offsets).to_arrow(),
            "start": RaggedArray(run_heads.position, run_offsets).to_arrow(),
            "length": RaggedArray(
                np.diff(runs).astype(np.int32), run_offsets
            ).to_arrow(),
            "pieces": RaggedArray(
                pieces.to_struct_array(), bucket_offsets * len(pieces) // len(order)
            ).to_arrow(),
        }
    )


def _unpack_edges(batch: pa.RecordBatch) -> _EdgeVisits:
    edge, doc_id, row, start, length = (
        batch[name].flatten().to_numpy()
        for name in ("edge", "doc_id", "row", "start", "length")
    )
    return _EdgeVisits(
        edge,
        doc_id.repeat(length),
        row.repeat(length),
        arrays.ranges(start, length).astype(np.int32),
    )


def _drain_edge_buffer(held: list[_EdgeVisits]) -> _EdgeVisits:
    edges = _EdgeVisits(*map(np.concatenate, zip(*held)))
    held.clear()
    return edges


def _merge_path_pieces(pieces: DataFrame, window: int) -> DataFrame:
    """Merge each walk's pieces into paths by joining on shared nodes. Unmatched nodes are the path endpoints."""
    join_keys = ["walk", "node"]
    heads = pieces.selectExpr(
        "walk", "start AS node", "row", "source_row", "source_start"
    ).dropDuplicates(join_keys)
    tails = (
        pieces.selectExpr("walk", "end AS node")
        .distinct()
        .withColumn("is_tail", lit(True))
    )
    endpoints = heads.join(tails, join_keys, "full").filter(
        "row IS NULL OR is_tail IS NULL"
    )
    edge_count = lead("node").over(Window.partitionBy("walk").orderBy("node")) - col(
        "node"
    )
    paths = endpoints.withColumn("words", edge_count + window - 1).filter(
        "row IS NOT NULL"
    )
    return paths.selectExpr(
        "row", "node AS start", "words", "source_row", "source_start"
    )


def _with_source_digests(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect each document's candidate duplicate spans into ``claims``, each with the digest of its source text."""
    join_keys = ["source_row", "source_start", "words"]
    source_spans = paths.groupBy("source_row").agg(
        collect_set(struct("source_start", "words")).alias("place")
    )
    source_digests = (
        texts.selectExpr("row AS source_row", "text")
        .join(source_spans, "source_row")
        .withColumn(
            "digest", arrow_udf(_digest_passages, "array<binary>")("text", "place")
        )
        .select("source_row", inline(arrays_zip("place", "digest")))
        .select("source_row", "place.*", "digest")
        .distinct()
    )
    candidate = struct("start", "words", "digest")
    return (
        paths.join(source_digests, join_keys)
        .groupBy("row")
        .agg(collect_set(candidate).alias("claims"))
    )


def _digest(words: list[bytes], start: int, count: int) -> bytes:
    return hashlib.sha256(b" ".join(words[start : start + count])).digest()


def _digest_passages(texts: pa.Array, places: pa.Array) -> pa.Array:
    def hash_spans(words: list[bytes], spans: list[dict]) -> list[bytes]:
        return [_digest(words, span["source_start"], span["words"]) for span in spans]

    digests = [
        hash_spans(text.as_py().split(), spans.as_py())
        for text, spans in zip(texts, places)
    ]
    return pa.array(digests, pa.list_(pa.binary()))


def _remove_verified_passages(texts: pa.Array, claims: pa.Array) -> pa.Array:
    def remove_spans(words: list[bytes], candidates: list[dict]) -> tuple:
        verified = (
            span
            for span in candidates
            if _digest(words, span["start"], span["words"]) == span["digest"]
        )
        spans = arrays.merge_spans(
            (span["start"], span["start"] + span["words"]) for span in verified
        )
        kept_words = list(
            chain.from_iterable(words[gap] for gap in arrays.gap_slices(spans))
        )
        return len(words), len(words) - len(kept_words), spans, b" ".join(kept_words)

    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    fields = {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": spans_type,
        "kept_text": pa.binary(),
    }
    rows = (
        remove_spans(text.as_py().split(), candidates.as_py() or [])
        for text, candidates in zip(texts, claims)
    )
    return pa.array(rows, pa.struct(fields))
