"""Five-stage pipeline that turns raw documents into balanced training shards.

Each stage consumes the full output of the previous one, processes texts without truncation, and returns an empty
DataFrame for empty input. All stages except the last return ``documents`` rows unmodified, including any extra
columns regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.llm.decontamination import drop_contaminated
from ladderkey.llm.mixing import build_mixed_corpus, repeating_weights
from ladderkey.llm.near_duplicates import drop_near_duplicates
from ladderkey.llm.queries import (
    MAX_COPIES,
    MIX_BUDGET,
    SHARDS,
    SOURCE_WEIGHTS,
    read_table,
)
from ladderkey.llm.sharding import assign_shards
from ladderkey.llm.stages import run_stages
from ladderkey.llm.toxicity import drop_toxic, fit_toxicity

INPUT_TABLES = "documents", "labels", "benchmark"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null text is treated as empty, and duplicate rows are kept or dropped together. Without labels, all rows are kept.
    """
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates, linking documents that share 80% of their five-word shingles.

    The document with the lowest id (nulls last) is kept exactly once, even if its row is duplicated. Null and blank
    texts never match other documents.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of an item from the benchmark in ``sf_dir``.

    Items of one or two common words, such as "yes", do not count as contamination. Null text never matches,
    and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    A null source is its own group, null or blank texts are included once, and duplicate rows are counted separately.
    """
    return build_mixed_corpus(
        docs, repeating_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, overwriting existing columns with those names.

    Every row gets a unique slot, including duplicate rows and rows with a null id.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, checkpointing each stage's output to Parquet.

    If ``work_dir`` is set, checkpoints are kept there and an interrupted run resumes after its last completed stage.
    """
    return run_stages(
        STAGES,
        [read_table(spark, sf_dir, name) for name in INPUT_TABLES],
        sf_dir,
        work_dir,
    )
