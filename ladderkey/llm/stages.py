"""Run a pipeline of stages over a corpus, checkpointing each result so that an interrupted run can resume."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ladderkey.llm.frames import staged
from ladderkey.sources.files import (
    check_outputs_disjoint_from_tables,
    input_files,
    glob_paths,
    overwrite_writer,
)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    stages: Sequence[Stage],
    inputs: Sequence[DataFrame],
    data_dir: str,
    work_dir: str | None,
) -> DataFrame:
    """Apply ``stages`` in order to ``inputs[0]``. ``inputs`` must list every stored table that the stages read.

    Without a ``work_dir``, each result is staged in the shared directory until the next one is written. With one, it
    is checkpointed in a subdirectory keyed by the input files and the stages so far, and completed stages are skipped.
    Changed input therefore invalidates the checkpoints, but a changed stage needs a new name or another ``work_dir``.
    """
    docs, previous = inputs[0], None
    if work_dir is not None:
        check_outputs_disjoint_from_tables(inputs, work_dir)
        return _run_with_checkpoints(
            stages,
            docs,
            data_dir,
            work_dir,
            " ".join(map(_file_metadata_digest, inputs)),
        )
    for _, stage in stages:
        stage_output = staged(stage(docs.sparkSession, docs, data_dir))
        if previous:
            previous.discard()
        docs, previous = stage_output.frame, stage_output
    return docs


def _run_with_checkpoints(
    stages: Sequence[Stage],
    docs: DataFrame,
    data_dir: str,
    work_dir: str,
    lineage_hash: str,
) -> DataFrame:
    spark = docs.sparkSession
    for name, stage in stages:
        lineage_hash = hashlib.sha256(f"{lineage_hash} {name}".encode()).hexdigest()
        checkpoint_dir = f"{work_dir}/{name}-{lineage_hash[:16]}"
        if not glob_paths(spark, f"{checkpoint_dir}/_SUCCESS"):
            overwrite_writer(stage(spark, docs, data_dir)).parquet(
                checkpoint_dir, compression="zstd"
            )
        docs = spark.read.parquet(checkpoint_dir)
    return docs


def _file_metadata_digest(table: DataFrame) -> str:
    """Hash the path, size and modification time of the table's files without opening them."""
    files = table.sparkSession.read.format("binaryFile").load(
        list(map(unquote, input_files(table)))
    )
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )
