"""Toxicity scores from a subword classifier that is fitted on a bounded sample and applied to every whole text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit, xxhash64

from ladderkey.llm.frames import StagedTable, wrap_docs, staged, unwrap_docs, utf8_bytes
from ladderkey.llm.subword_model import SubwordModel, train
from ladderkey.operators.joins import union_by_name

THRESHOLD = 0.3
ROWS_PER_LABEL = 10_000
BYTES_PER_LABEL = 16 << 20

_EXAMPLE = pa.schema(
    {
        "label": pa.int64(),
        "draw": pa.int64(),
        "text": pa.binary(),
        "importance": pa.float64(),
    }
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = ROWS_PER_LABEL,
    bytes_per_label: int = BYTES_PER_LABEL,
) -> SubwordModel:
    """Learn from the ``training_sample``. Without any labelled document, every score is about 0.

    A task does the training, and is run again if its executor is lost. Only the folded model, of at most 8 MB,
    comes back.
    """
    sample = training_sample(docs, labels, rows_per_label, bytes_per_label)
    (fitted,) = (
        sample.frame.repartition(1)
        .mapInArrow(_train_in_task, "model binary")
        .toArrow()["model"]
    )
    sample.discard()
    return SubwordModel.from_bytes(fitted.as_py())


def training_sample(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> StagedTable:
    """A ``text`` with its ``label`` for some of the documents that ``labels`` (``doc_id``, ``toxic``) marks as 0 or 1.

    Equal texts are one example per label, so copies neither crowd out nor outweigh other texts. Of each label, a
    fixed random sample of at most ``rows_per_label`` examples and ``bytes_per_label`` bytes of whole texts is drawn;
    a text longer than that is never drawn. Its ``importance`` restores the labels' shares of all examples. Null ids
    and labels are ignored, an id with both labels is toxic, and a null text is empty.
    """
    marks = labels.filter(col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    marks = staged(marks.agg(expr("max(bigint(toxic)) AS label")))
    texts = docs.select("doc_id", utf8_bytes("text").alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    examples = texts.selectExpr(
        "doc_id", "draw", "octet_length(text) + 1 AS size"
    ).join(marks.lookup, "doc_id")
    examples = staged(
        examples.groupBy("label", "draw", "size").agg(F.min("doc_id").alias("doc_id"))
    )
    marks.discard()
    labelled = examples.frame.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()

    def within_bounds(label: int) -> DataFrame:
        own = examples.frame.filter(col("label") == label).filter(
            col("size") <= bytes_per_label
        )
        sizes = (
            own.select("draw", "size").orderBy("draw").limit(rows_per_label).toArrow()
        )
        fitting = sizes[0].filter(np.cumsum(sizes[1].to_numpy()) <= bytes_per_label)
        own = own.withColumn("importance", lit(labelled[label] / max(len(fitting), 1)))
        return (
            own.filter(col("draw") <= fitting[-1].as_py())
            if len(fitting)
            else own.limit(0)
        )

    drawn = texts.join(
        broadcast(union_by_name(within_bounds(0), within_bounds(1))), ["doc_id", "draw"]
    )
    sample = staged(drawn.select(*_EXAMPLE.names).distinct())
    examples.discard()
    return sample


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, 1 from ``threshold`` on; columns of these names are replaced.

    Only the text counts, and null is empty. Every row is scored by itself, repeated ones too, and an empty table
    stays empty. A very long text is scored whole, for which its task needs about 60 times its size.
    """
    scored = wrap_docs(docs).withColumn(
        "score", _make_scoring_udf(docs, model)(utf8_bytes("doc.text"))
    )
    return unwrap_docs(
        scored.withColumn("predicted", (col("score") >= threshold).cast("int")),
        "score",
        "predicted",
    )


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows of ``docs``, unchanged, that ``score_toxicity`` scores below ``threshold``."""
    return docs.filter(_make_scoring_udf(docs, model)(utf8_bytes("text")) < threshold)


def _train_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sample = pa.Table.from_batches(
        [batch.cast(_EXAMPLE) for batch in batches], _EXAMPLE
    )
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    model = train(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        sample["importance"].to_numpy(),
    )
    # The worker lives on, and both Arrow and the C library would keep the memory for it.
    del sample
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    yield pa.record_batch({"model": [model.folded().to_bytes()]})


def _make_scoring_udf(
    docs: DataFrame, model: SubwordModel
) -> Callable[[Column], Column]:
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(model.folded()))

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(SubwordModel(*shipped.value).predict(texts))

    return arrow_udf(scores, "double")
