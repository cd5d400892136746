"""Finding benchmark items in documents, word for word or edited, and dropping the documents that hold one.

The corpus is read and tokenized once, whatever the size of the benchmark. Item-sized windows that the sieve of
``benchmark_index`` cannot rule out are embedded and hashed by ``cgk``. Only the documents with such a window go on:
their keys are joined to those of the items, and each item that meets a window is compared, whole, with the text around
it by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, monotonically_increasing_id

from ladderkey.errors import UnusableInput
from ladderkey.llm import arrays, symbols
from ladderkey.llm.arrays import RaggedArray
from ladderkey.llm.benchmark_index import BenchmarkIndex, WindowPrefilter
from ladderkey.llm.frames import wrap_docs, with_row_key, staged, utf8_bytes

CHUNK_BYTES = 4 << 20

_CANDIDATE_SCHEMA = (
    "copy long, row long, doc_id long, symbols array<long>, word_of array<int>, "
    "probes array<struct<start long, key long>>"
)


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.2, recall: float = 0.99
) -> DataFrame:
    """A row per document and item in it: ``doc_id``, ``item_id``, the fewest ``edits``, ``end_word``, ``item_length``.

    ``benchmark`` has ``item_id`` and ``text``. Texts are compared word by word, without case or ASCII punctuation.
    An item of ``n`` words, however few or many, may have ``floor(edit_share * n)`` of them inserted, deleted or
    replaced. Unedited items are always found. Those with the most edits allowed are found in at least the share
    ``recall`` of cases, whether the edits are spread or in one run, and also at the very start or end of a document.

    Items in a script without spaces, and those of a few very long words, are compared character by character too,
    without case, spaces or punctuation. Such a match counts its ``edits`` in characters and ends in the word
    ``end_word``. ``item_length`` counts the item's words, or the ordinary words that its letters would make if those
    are more; a very short item occurs in ordinary prose by chance.

    A null text holds nothing, and an item without a word is held by nothing. Ids may be null, repeated rows on either
    side give repeated results, other columns are ignored, and if either table is empty so is the result. A very long
    text is searched whole, for which its task needs about 30 times its size.
    """
    rows = wrap_docs(docs).withColumn("row", lit(None).cast("long"))
    return _find_matches(rows, benchmark, edit_share, recall).drop("row")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = 0.2,
    recall: float = 0.99,
    least_length: int = 3,
) -> DataFrame:
    """The rows of ``docs``, unchanged, in which ``find_benchmark_items`` finds no item of ``least_length`` or more."""
    rows = with_row_key(docs)
    leaks = _find_matches(rows, benchmark, edit_share, recall).filter(
        col("item_length") >= least_length
    )
    return rows.join(
        staged(leaks.select("row").distinct()).lookup, "row", "left_anti"
    ).select("doc.*")


def _find_matches(
    rows: DataFrame, benchmark: DataFrame, edit_share: float, recall: float
) -> DataFrame:
    if not (0 <= edit_share < 0.5 and 0 < recall < 1):
        raise UnusableInput("needs 0 <= edit_share < 0.5 and 0 < recall < 1")
    index = BenchmarkIndex(benchmark, edit_share, recall)
    suspects = _find_candidates(rows, index.sieve)
    allowed = index.sieve.tolerance.edits_sql("size")

    # Windows that put the start of a pattern at about the same place share one comparison.
    met = index.keys.joined_to(
        suspects.selectExpr("suspect", "inline(probes)"), ["key"]
    )
    regions = met.groupBy(
        "suspect", "pattern", "size", expr("(start - offset) div size")
    ).agg(
        expr(f"int(greatest(min(start - offset) - 2 * {allowed}, 0)) AS first"),
        expr(f"int(max(start - offset) + size + 2 * {allowed}) AS last"),
    )
    around = [
        f"slice({name}, first + 1, last - first) AS {name}"
        for name in ("symbols", "word_of")
    ]
    regions = regions.join(suspects, "suspect").selectExpr(
        "copy", "row", "doc_id", "pattern", "size", "first", *around
    )
    compared = index.patterns.joined_to(staged(regions).frame, ["pattern"])
    # A filter would otherwise get a call of its own.
    distances = arrow_udf(_edit_distances, "edits int, end int").asNondeterministic()
    near = compared.withColumn("best", distances("pattern_symbols", "symbols")).filter(
        f"best.edits <= {allowed}"
    )
    best = expr(
        "min(struct(best.edits, coalesce(word_of[best.end - 1], first + best.end) AS end_word)) AS best"
    )
    found = staged(
        near.groupBy("copy", "row", "doc_id", "item", "item_length").agg(best)
    ).frame
    return index.ids.joined_to(found, ["item"]).select(
        "row", "doc_id", "item_id", "best.*", "item_length"
    )


def _find_candidates(rows: DataFrame, sieve: WindowPrefilter) -> DataFrame:
    """The symbols of each document that the sieve lets through, with its ``probes``; twice if by both units."""
    tables = rows.sparkSession.sparkContext.broadcast((sieve.pairs, sieve.keys))
    tolerance = sieve.tolerance
    lengths = sieve.lengths

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WindowPrefilter(tolerance, lengths, *tables.value)
        for chunk in arrays.iter_text_chunks(batches, CHUNK_BYTES):
            yield _build_candidate_batch(chunk, own, symbols.words(chunk["text"]))
            if lengths[True]:
                yield _build_candidate_batch(
                    chunk, own, *symbols.character_hashes(chunk["text"])
                )

    ids = (
        monotonically_increasing_id().alias("copy"),
        "row",
        col("doc.doc_id").cast("long").alias("doc_id"),
    )
    searched = rows.select(*ids, utf8_bytes("doc.text").alias("text")).mapInArrow(
        search, _CANDIDATE_SCHEMA
    )
    return staged(searched.withColumn("suspect", monotonically_increasing_id())).frame


def _build_candidate_batch(
    chunk: pa.RecordBatch,
    sieve: WindowPrefilter,
    texts: RaggedArray,
    word_of: np.ndarray | None = None,
) -> pa.RecordBatch:
    probes = sieve.probes(texts, by_characters=word_of is not None)
    owners, starts, keys = probes.take(np.argsort(probes[0]), axis=1)
    bounds = arrays.run_bounds(owners)
    holders = owners[bounds[:-1]]
    probes = pa.StructArray.from_arrays([starts, keys], ["start", "key"])

    def of_holders(values: np.ndarray) -> pa.ListArray:
        return RaggedArray(values, texts.offsets).to_arrow().take(holders)

    unnumbered = pa.nulls(len(holders), pa.list_(pa.int32()))
    return pa.record_batch(
        {
            **{name: chunk[name].take(holders) for name in ("copy", "row", "doc_id")},
            "symbols": of_holders(texts.values.view(np.int64)),
            "word_of": (
                unnumbered if word_of is None else of_holders(word_of.astype(np.int32))
            ),
            "probes": pa.ListArray.from_arrays(bounds.astype(np.int32), probes),
        }
    )


def _edit_distances(patterns: pa.Array, texts: pa.Array) -> pa.Array:
    pairs = (
        [np.asarray(side.values).tolist() for side in pair]
        for pair in zip(patterns, texts)
    )
    found = [symbols.substring_edit_distance(*pair) for pair in pairs]
    return pa.array(found, pa.struct({"edits": pa.int32(), "end": pa.int32()}))
