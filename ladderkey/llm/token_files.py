"""Store a corpus as range-coded token ids, in binary files listed in order by a Parquet ``manifest``.

Each file is little-endian and has this layout:

* the magic ``LKIDS001``, the vocabulary size, the document count and the block count (32 bits each);
* per document, its id (64 bits), a flag for a non-null id (8 bits) and its token count (32 bits);
* per block, its number of 32-bit words, their CRC-32, and the CRC-32 of its decoded ids;
* the CRC-32 of all preceding bytes;
* the words of all blocks, as encoded by ``range_coder``.

Every task attempt writes uniquely named files, and the manifest lists only those of the attempt that Spark commits.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from ladderkey.errors import LadderKeyError, UnusableInput
from ladderkey.llm import range_coder
from ladderkey.llm.arrays import RaggedArray, iter_text_chunks, lengths_to_offsets
from ladderkey.llm.frames import open_folder, qualify_path, utf8_bytes
from ladderkey.llm.tokenizing import TaskTokenizer
from ladderkey.operators.scans import ROW_COUNT, scan, total

# The coder is fastest on full files, so each task gets enough text for several unless that would leave cores idle.
TASK_TEXT_BYTES = 2 << 20, 48 << 20
CHUNK_BYTES = 6 << 20
# Roll over to a new file after the chunk that brings the current one to this many ids.
FILE_IDS = 4_000_000

_MAGIC = b"LKIDS001"
_HEAD, _CRC = "<8sIII", "<I"
_HEAD_BYTES = struct.calcsize(_HEAD)
_CRC_BYTES = struct.calcsize(_CRC)
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("ids", "<u4")])
_BLOCK = np.dtype([("words", "<u4"), ("words_crc", "<u4"), ("ids_crc", "<u4")])


class CorruptTokenFileError(LadderKeyError):
    """Raised when a token file is truncated or fails a checksum."""


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids to ``folder``, ordered by ``doc_id``.

    Null text is treated as empty. Every row is written, including duplicates. Null ids sort last, and rows with the
    same id are ordered deterministically. Other columns are ignored, and empty input gives an empty manifest. Very
    long texts are never split across files, and need about 50 times their size in task memory. The write fails if the
    folder already has a manifest, so nothing is ever overwritten.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    if end_id < 0 or vocab_size >= 1 << range_coder.ID_BITS:
        raise UnusableInput(f"token ids must fit in {range_coder.ID_BITS} bits")
    folder, broadcast = qualify_path(spark, folder), spark.sparkContext.broadcast(
        {"definition": definition}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = open_folder(folder)
        part = TaskContext.get().partitionId()
        for number, (doc_ids, ids) in enumerate(
            _file_contents(batches, _tokenizer(broadcast.value), end_id)
        ):
            name = f"tokens-{part:05}-{number:03}-{uuid.uuid4().hex}.ids"
            with filesystem.open_output_stream(f"{path}/{name}") as sink:
                sink.write(pack_file(doc_ids, ids, vocab_size))
            entry = {
                "part": part,
                "number": number,
                "name": name,
                "documents": len(doc_ids),
                "ids": len(ids.values),
            }
            yield pa.RecordBatch.from_pylist([entry])

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), utf8_bytes("text").alias("text")
    )
    order = col("doc_id").asc_nulls_last(), xxhash64("text")
    ordered = texts.repartitionByRange(
        _task_count(texts), *order, spark_partition_id()
    ).sortWithinPartitions(*order)
    manifest = ordered.mapInArrow(
        write_partition, "part long, number long, name string, documents long, ids long"
    )
    manifest.write.parquet(f"{folder}/manifest", mode="errorifexists")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode a folder written by ``write_token_files``, verifying every checksum.

    Returns one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens``, ``ids_crc32``
    (computed over its ids as little-endian 32-bit integers) and, if ``with_ids`` is true, ``ids``.
    """
    folder, manifest = qualify_path(spark, folder), spark.read.parquet(
        f"{folder}/manifest"
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = open_folder(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_stream(f"{path}/{entry['name']}") as source:
                doc_ids, ids = unpack_file(source.read())
            columns = {
                "doc_id": doc_ids,
                "start": entry["start"] + ids.offsets[:-1],
                "n_tokens": ids.lengths,
            }
            columns["ids_crc32"] = _checksums(ids)
            if with_ids:
                columns["ids"] = RaggedArray(
                    ids.values.view(np.int32), ids.offsets
                ).to_arrow()
            yield pa.record_batch(columns)

    indexed = scan(
        manifest, ["part", "number"], {"start": total("ids"), "file": ROW_COUNT}
    )
    partitioned = indexed.repartitionById(
        max(manifest.count(), 1), col("file").cast("int")
    ).select("name", "start")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return partitioned.mapInArrow(
        read_partition, f"{schema}, ids array<int>" if with_ids else schema
    )


def pack_file(doc_ids: pa.Array, ids: RaggedArray, vocabulary: int) -> bytes:
    """Serialize document ids and their token ids into the bytes of one token file."""
    words = range_coder.encode(ids.values, vocabulary)
    documents = np.rec.fromarrays(
        [doc_ids.fill_null(0), doc_ids.is_valid(), ids.lengths], _DOCUMENT
    )
    blocks = np.rec.fromarrays(
        [words.lengths, _checksums(words), _checksums(_split_into_blocks(ids.values))],
        _BLOCK,
    )
    index = (
        struct.pack(_HEAD, _MAGIC, vocabulary, len(documents), len(blocks))
        + documents.tobytes()
        + blocks.tobytes()
    )
    return index + struct.pack(_CRC, zlib.crc32(index)) + words.values.tobytes()


def unpack_file(content: bytes) -> tuple[pa.Array, RaggedArray]:
    """Validate and decode one token file, returning its document ids and token ids."""
    _check_integrity(
        len(content) >= _HEAD_BYTES and content.startswith(_MAGIC), "it has no header"
    )
    _, vocab_size, document_count, block_count = struct.unpack_from(_HEAD, content)
    blocks_pos = _HEAD_BYTES + document_count * _DOCUMENT.itemsize
    crc_pos = blocks_pos + block_count * _BLOCK.itemsize
    words_pos = crc_pos + _CRC_BYTES
    _check_integrity(
        content[crc_pos:words_pos] == struct.pack(_CRC, zlib.crc32(content[:crc_pos])),
        "its index is corrupt",
    )
    documents = np.frombuffer(content, _DOCUMENT, document_count, _HEAD_BYTES)
    blocks = np.frombuffer(content, _BLOCK, block_count, blocks_pos)

    _check_integrity(
        len(content) - words_pos == 4 * blocks["words"].sum(),
        "it is not as long as its index says",
    )
    words = RaggedArray(
        np.frombuffer(content[words_pos:], "<u4"), lengths_to_offsets(blocks["words"])
    )
    corrupt_blocks = np.flatnonzero(_checksums(words) != blocks["words_crc"])
    _check_integrity(
        not len(corrupt_blocks),
        f"the blocks {corrupt_blocks.tolist()} fail their checksums",
    )
    ids = range_coder.decode(words, int(documents["ids"].sum()), vocab_size)
    _check_integrity(
        (_checksums(_split_into_blocks(ids)) == blocks["ids_crc"]).all(),
        "its decoded ids fail their checksums",
    )
    return pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]), RaggedArray(
        ids, lengths_to_offsets(documents["ids"])
    )


def _task_count(texts: DataFrame) -> int:
    size, (min_size, max_size) = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0,
        TASK_TEXT_BYTES,
    )
    return max(
        size // max_size + 1,
        min(size // min_size, texts.sparkSession.sparkContext.defaultParallelism),
    )


def _tokenizer(broadcast_value: dict) -> TaskTokenizer:
    """Get or create the tokenizer. It is stored in the broadcast value so workers reuse its word cache across tasks."""
    if "tokenizer" not in broadcast_value:
        broadcast_value["tokenizer"] = TaskTokenizer(broadcast_value["definition"])
    return broadcast_value["tokenizer"]


def _file_contents(
    batches: Iterable[pa.RecordBatch], tokenizer: TaskTokenizer, end_id: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    def flush(parts: list[tuple]) -> tuple[pa.Array, RaggedArray]:
        doc_ids, ids, lengths = zip(*parts)
        parts.clear()
        return pa.concat_arrays(doc_ids), RaggedArray(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )

    buffer = []
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        ids = tokenizer.encode(chunk["text"])
        buffer.append(
            (
                chunk["doc_id"],
                np.insert(ids.values, ids.offsets[1:], end_id),
                ids.lengths + 1,
            )
        )
        if sum(len(ids) for _, ids, _ in buffer) >= FILE_IDS:
            yield flush(buffer)
    if buffer:
        yield flush(buffer)


def _split_into_blocks(ids: np.ndarray) -> RaggedArray:
    return RaggedArray(
        ids, np.append(np.arange(0, len(ids), range_coder.BLOCK_IDS), len(ids))
    )


def _checksums(parts: RaggedArray) -> np.ndarray:
    values = parts.values.astype("<u4", copy=False)
    return np.array(
        [
            zlib.crc32(values[start:end])
            for start, end in pairwise(parts.offsets.tolist())
        ],
        np.int64,
    )


def _check_integrity(condition: bool, message: str) -> None:
    if not condition:
        raise CorruptTokenFileError(f"a token file is damaged: {message}")
