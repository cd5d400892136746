"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ladderkey.errors import NoSharedFolderError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Results with at most this many rows are coalesced to one partition to avoid downstream shuffles.
ONE_TASK_ROWS = 20_000


class SizedFrame(NamedTuple):
    """A DataFrame with a guaranteed upper bound on its row count, used to choose join and window strategies."""

    frame: DataFrame
    rows: int


def count_stored_rows(stored: DataFrame) -> SizedFrame:
    """Count a DataFrame read directly from stored tables, which is cheaper to re-read than to materialize."""
    return SizedFrame(stored, stored.count())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``, setting it on first use.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    sc.setCheckpointDir(
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or _get_local_checkpoint_dir(sc.master)
    )
    return sc.getCheckpointDir()


def _get_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise NoSharedFolderError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="ladderkey-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def run_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for this run under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_measured(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``frame`` to a reliable checkpoint and evaluate SQL aggregates over it in the same pass."""
    get_checkpoint_dir(frame.sparkSession)
    observation = Observation()
    metric_exprs = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return frame.observe(observation, *metric_exprs).checkpoint(), observation.get


def materialize_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``checkpoint_measured`` with an added ``row_count`` metric.

    Results with few rows are coalesced to one partition, which assumes rows of typical size.
    """
    checkpointed_df, metrics = checkpoint_measured(
        frame, **aggregates, row_count="count(*)"
    )
    return (
        checkpointed_df.coalesce(1)
        if metrics["row_count"] <= ONE_TASK_ROWS
        else checkpointed_df
    ), metrics


def materialize_with_count(frame: DataFrame) -> SizedFrame:
    """Materialize ``frame`` and count its rows."""
    checkpointed_df, metrics = materialize_with_metrics(frame)
    return SizedFrame(checkpointed_df, metrics["row_count"])


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that it can be reused without recomputation."""
    return materialize_with_count(frame).frame
