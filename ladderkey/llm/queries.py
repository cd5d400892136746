"""Predefined queries that run the corpus operators on the tables in a data directory.

``documents`` has ``doc_id, text, lang, source, n_chars``, ``labels`` has ``doc_id, toxic`` for a subset of the
documents, and ``benchmark`` has ``item_id, text``. Results contain digests instead of the full text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length

from ladderkey.llm.decontamination import find_benchmark_items
from ladderkey.llm.frames import utf8_bytes
from ladderkey.llm.mixing import mix_sources, repeating_weights
from ladderkey.llm.near_duplicates import group_near_duplicates
from ladderkey.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from ladderkey.llm.passages import remove_repeated_passages
from ladderkey.llm.sharding import assign_shards
from ladderkey.llm.suffixes import remove_repeated_bytes
from ladderkey.llm.token_files import read_token_files, write_token_files
from ladderkey.llm.toxicity import fit_toxicity, score_toxicity
from ladderkey.workspace import run_folder

SOURCE_WEIGHTS = 3, 1, 2
MIX_BUDGET = 1.5
MAX_COPIES = 2
SHARDS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling 3, 1, 2 and a budget of 150% of all words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(
        docs, repeating_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write range-coded token files and read back the position, length and checksum of each document's token ids.

    The tokenizer is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = run_folder(spark, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(_read_texts(spark, data_dir), output_dir, tokenizer_path, END_ID)
    return read_token_files(spark, output_dir, with_ids=False)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that also occur in a document with a smaller id, and summarize each document."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=13)
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain, allowing a word edit distance of up to 20%."""
    return find_benchmark_items(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with four-word shingle Jaccard similarity >= 0.8."""
    grouped = group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=4, threshold=0.8
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the 25% marked ``held_out`` are excluded from training."""
    docs = _read_texts(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once in the corpus, and summarize each document."""
    deduplicated = remove_repeated_bytes(_read_texts(spark, data_dir), length=400)
    summary_exprs = (
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return deduplicated.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards whose row counts differ by at most one."""
    size = octet_length(utf8_bytes("text")).cast("long") + 1
    checksum = crc32(utf8_bytes("text"))
    digests = _read_texts(spark, data_dir).select(
        "doc_id", size.alias("size"), checksum.alias("text_crc32")
    )
    shard_exprs = "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return assign_shards(digests, SHARDS).selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a sequence of at most 4096 tokens, splitting longer ones into pieces.

    The tokenizer is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        _read_texts(spark, data_dir), tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
