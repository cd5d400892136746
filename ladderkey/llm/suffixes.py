"""Suffix-array deduplication: remove every long byte string that occurs more than once in a corpus.

A suffix array of the whole corpus does not fit on one machine, so ``anchored_pieces`` partitions the corpus by content
into collections, and each is sorted by the column-wise construction in ``collection_bwt``. A byte is removed only if a
common prefix found by that sort covers it.

The construction scans its entire output in every round, so hashes are used to prune input that cannot affect the
result. Anchors that occur only once are dropped. For identical pieces (same anchor and content), only the first and
last occurrences are sorted, and their result applies to every copy. A hot anchor, with too many distinct pieces for
one task, is partitioned recursively using longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    col,
    collect_list,
    collect_set,
    expr,
    octet_length,
    struct,
)

from ladderkey.errors import UnusableInput
from ladderkey.llm import arrays
from ladderkey.llm.anchored_pieces import PIECE, AnchorConfig
from ladderkey.llm.frames import (
    StagedTable,
    with_row_key,
    staged,
    unwrap_docs,
    utf8_bytes,
)
from ladderkey.operators.joins import union_by_name
from ladderkey.workspace import get_checkpoint_dir

# Candidate anchor positions per window, capped so that the windows of a piece fit in a 64-bit mask.
ANCHOR_CHOICES = 64
PIECES_PER_COLLECTION = 60_000
# Texts are processed in chunks that fit the CPU cache, and their pieces are packed into parcels for the shuffle.
CHUNK_BYTES = 1 << 17
PARCEL_TEXT_BYTES = 8 << 20
TEXT_BYTES_PER_BUCKET = 24 << 20

_PIECE = "anchor long, content long, row long, start int, windows byte, lead byte"
_KIND = ["anchor", "content"]
_REMAINDER = "removed_spans array<struct<start int, end int>>, kept_bytes binary"


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs elsewhere, in the same document or another.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and ``kept_bytes``, which is
    binary because a removal can split a character. Existing columns with these names are replaced.

    Null text is treated as empty. Ids are not used, so they may be null or duplicated. Duplicate rows count as
    repeats, and every occurrence is removed, including the first. Empty input gives empty output. Very long texts are
    searched whole, which takes about 50 times their size in task memory.
    """
    if length < 1:
        raise UnusableInput("a repeated string has at least one byte")
    keyed_docs = with_row_key(docs)
    config = AnchorConfig(
        length, min(ANCHOR_CHOICES, 1 << (length + 1).bit_length() - 2)
    )
    matches = _find_repeated_windows(
        keyed_docs.select("row", utf8_bytes("doc.text").alias("text")), config
    )
    runs = staged(
        matches.frame.groupBy("row").agg(
            collect_set(struct("start", "repeated")).alias("runs")
        )
    )
    matches.discard()

    def remove_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _cut(texts, runs, length)

    removal = arrow_udf(remove_repeats, _REMAINDER)(utf8_bytes("doc.text"), "runs")
    deduplicated = (
        keyed_docs.join(runs.frame, "row", "left")
        .select(
            "doc",
            octet_length(utf8_bytes("doc.text")).cast("long").alias("n_bytes"),
            removal.alias("cut"),
        )
        .selectExpr(
            "doc",
            "n_bytes",
            "n_bytes - octet_length(cut.kept_bytes) AS n_removed",
            "cut.*",
        )
    )
    return unwrap_docs(
        deduplicated, "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    )


def _find_repeated_windows(texts: DataFrame, config: AnchorConfig) -> StagedTable:
    """Return ``row``, ``start`` and a ``repeated`` window bitmask for each piece that has repeated windows."""
    pieces = staged(_filter_recurring_anchors(texts, config))
    location = "struct(row, start, windows, lead)"
    endpoints = expr(
        f"IF(count(*) > 1, array(min({location}), max({location})), array(min({location}))) AS places"
    )
    distinct_pieces = staged(pieces.frame.groupBy(*_KIND).agg(endpoints))
    hot_keys = staged(
        distinct_pieces.frame.groupBy("anchor")
        .count()
        .filter(f"4 * count > {PIECES_PER_COLLECTION}")
    )
    entries = distinct_pieces.frame.selectExpr(*_KIND, "inline(places)")
    sortable = hot_keys.joined_to(entries, ["anchor"], "left_anti")
    masks = [
        _sort_suffixes(
            _with_flanks(sortable, texts, config), 2 * distinct_pieces.rows, config
        )
    ]
    if hot_keys.rows:
        masks.append(
            _recurse_on_hot_anchors(
                hot_keys.joined_to(entries, ["anchor"], "left_semi"), texts, config
            )
        )
    masks = staged(
        union_by_name(*masks).groupBy(*_KIND).agg(bit_and("repeated").alias("repeated"))
    )
    distinct_pieces.discard()
    matches = staged(
        masks.joined_to(pieces.frame, _KIND)
        .filter("repeated != 0")
        .select("row", "start", "repeated")
    )
    for table in (pieces, hot_keys, masks):
        table.discard()
    return matches


def _filter_recurring_anchors(texts: DataFrame, config: AnchorConfig) -> DataFrame:
    """Return the pieces whose anchor occurs more than once. This shuffles all pieces, packed many to a row.

    Two pieces are enough to show that an anchor recurs. Further occurrences in the same batch are marked ``proven``
    and salted across buckets, so a passage that makes up a third of the corpus does not skew a single bucket.
    """
    buckets = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_BUCKET + 1

    def bucket_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.iter_text_chunks(batches, PARCEL_TEXT_BYTES):
            chunks = arrays.iter_text_chunks([batch], CHUNK_BYTES)
            pieces = [
                config.pieces(chunk["row"].to_numpy(), arrays.text_bytes(chunk["text"]))
                for chunk in chunks
            ]
            yield _pack_pieces(np.concatenate(pieces), buckets)

    parcels = texts.mapInArrow(
        bucket_pieces, "bucket int, proven boolean, pieces binary"
    )
    return parcels.repartitionById(buckets, "bucket").mapInArrow(
        _find_recurring_pieces, _PIECE
    )


def _pack_pieces(pieces: np.ndarray, buckets: int) -> pa.RecordBatch:
    order = np.argsort(pieces["anchor"])
    proven = np.zeros(len(pieces), bool)
    proven[order[2:]] = pieces["anchor"][order[2:]] == pieces["anchor"][order[:-2]]
    group_keys = (
        np.where(proven, pieces["anchor"] ^ pieces["row"], pieces["anchor"])
        % buckets
        * 2
        + proven
    )
    order = np.argsort(
        group_keys.astype(np.min_scalar_type(2 * buckets)), kind="stable"
    )
    bounds = arrays.run_bounds(group_keys[order])
    bucket, is_proven = np.divmod(group_keys[order[bounds[:-1]]], 2)
    packed = arrays.RaggedArray(pieces.take(order), bounds).to_binary()
    return pa.record_batch(
        {"bucket": bucket.astype(np.int32), "proven": is_proven > 0, "pieces": packed}
    )


def _find_recurring_pieces(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def unpack(packed: pa.Array) -> np.ndarray:
        return arrays.text_bytes(packed).values.view(PIECE)

    def to_record_batch(pieces: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({name: pieces[name].copy() for name in PIECE.names})

    candidates = [np.zeros(0, PIECE)]
    for batch in parcels:
        yield to_record_batch(unpack(batch["pieces"].filter(batch["proven"])))
        candidates.append(unpack(batch["pieces"].filter(pc.invert(batch["proven"]))))
    pieces = np.concatenate(candidates)
    order = np.argsort(pieces["anchor"])
    is_recurring = np.zeros(len(pieces), bool)
    (duplicate_indices,) = (np.diff(pieces["anchor"][order]) == 0).nonzero()
    is_recurring[order[duplicate_indices]] = is_recurring[
        order[duplicate_indices + 1]
    ] = True
    yield to_record_batch(pieces.take(order[is_recurring[order]]))


def _with_flanks(
    entries: DataFrame, texts: DataFrame, config: AnchorConfig
) -> DataFrame:
    """Add the bytes around each entry's anchor. Entries are grouped before the join, so each text is copied once."""

    def extract_flanks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            data = arrays.text_bytes(chunk["text"])
            pieces = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
            text_starts = data.offsets[:-1].repeat(
                chunk["wanted"].value_lengths().to_numpy()
            )
            flanks = config.flanks(
                data.values,
                text_starts + pieces["start"].to_numpy() + pieces["lead"].to_numpy(),
            )
            yield pieces.drop_columns("start").append_column(
                "flanks", arrays.rows_to_binary(flanks)
            )

    grouped = entries.groupBy("row").agg(
        collect_list(struct(*_KIND, "start", "windows", "lead")).alias("wanted")
    )
    joined = texts.join(grouped, "row").dropDuplicates(["row"])
    return joined.mapInArrow(
        extract_flanks,
        "anchor long, content long, windows byte, lead byte, flanks binary",
    )


def _sort_suffixes(
    entries: DataFrame, max_entries: int, config: AnchorConfig
) -> DataFrame:
    """Compute each entry's ``repeated`` window bitmask, with one suffix sort per collection of anchors."""
    checkpoint_dir = get_checkpoint_dir(entries.sparkSession)
    num_collections = max_entries // PIECES_PER_COLLECTION + 1

    def sort_collection(collection: pa.Table) -> pa.Table:
        anchors, leads, windows = (
            np.asarray(collection[name], np.int64)
            for name in ("anchor", "lead", "windows")
        )
        flanks = arrays.text_bytes(
            collection["flanks"].combine_chunks()
        ).values.reshape(len(anchors), -1)
        repeated = config.repeated_windows(
            anchors, flanks, leads, windows, checkpoint_dir
        )
        return collection.select(_KIND).append_column("repeated", pa.array(repeated))

    partitioned = entries.withColumn(
        "collection", expr(f"int(pmod(anchor, {num_collections}))")
    )
    partitioned = partitioned.repartitionById(num_collections, "collection").groupBy(
        "collection"
    )
    return partitioned.applyInArrow(
        sort_collection, "anchor long, content long, repeated long"
    )


def _recurse_on_hot_anchors(
    entries: DataFrame, texts: DataFrame, config: AnchorConfig
) -> DataFrame:
    """Compute ``repeated`` for the distinct pieces of hot anchors by treating their entries as a smaller corpus.

    The recursion terminates: with one choice the anchor is the whole window, so each anchor has one distinct piece.
    """
    excerpt_expr = (
        f"substring(text, start + 1, int(windows) + {config.length - 1}) AS text"
    )
    entry_counts = entries.groupBy(*entries.columns).count()
    excerpts = (
        entry_counts.join(texts, "row")
        .selectExpr(*entry_counts.columns, excerpt_expr)
        .distinct()
    )
    excerpts = staged(
        excerpts.selectExpr(*_KIND, "explode(array_repeat(text, int(count))) AS text")
    ).frame
    finer_config = config._replace(choices=max(config.choices // 8, 1))
    masks = _find_repeated_windows(
        excerpts.selectExpr("content AS row", "text"), finer_config
    ).frame
    masks = masks.groupBy(col("row").alias("content")).agg(
        expr("bit_or(shiftleft(repeated, start)) AS repeated")
    )
    return excerpts.select(*_KIND).join(masks, "content")


def _cut(texts: pa.Array, runs: pa.Array, length: int) -> pa.Array:
    # All windows of a piece overlap, so its repeated windows form a single span from the first to the last.
    starts, masks = (field.to_numpy() for field in runs.flatten().flatten())
    span_starts = starts + np.bitwise_count((~masks & masks - 1).view(np.uint64))
    span_ends = (
        starts
        + np.fromiter(map(int.bit_length, masks.view(np.uint64).tolist()), np.int64)
        + length
        - 1
    )
    offsets = arrays.lengths_to_offsets(
        runs.value_lengths().fill_null(0).to_numpy()
    ).tolist()

    def remove_spans(text: bytes, spans: slice) -> tuple:
        removed = arrays.merge_spans(
            zip(span_starts[spans].tolist(), span_ends[spans].tolist())
        )
        return removed, b"".join(text[gap] for gap in arrays.gap_slices(removed))

    fields = {
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept_bytes": pa.binary(),
    }
    rows = (
        remove_spans(text.as_py(), spans)
        for text, spans in zip(texts, map(slice, offsets, offsets[1:]))
    )
    return pa.array(rows, pa.struct(fields))
