"""DataFrame helpers shared by the corpus operators for preserving input columns and staging intermediate results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct

from ladderkey.operators.joins import join_salted
from ladderkey.sources.files import remove_output_folder, resolve_hadoop_path
from ladderkey.workspace import run_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW_GROUP_BYTES = 16 << 20
# A job broadcasts several lookup tables at once, so limit each to about 10 MB.
LOOKUP_ROWS = 100_000


def wrap_docs(docs: DataFrame) -> DataFrame:
    """Nest all columns in a ``doc`` struct so that temporary columns cannot collide with input columns."""
    return docs.select(struct("*").alias("doc"))


def unwrap_docs(rows: DataFrame, *added: str) -> DataFrame:
    """Flatten the struct from ``wrap_docs`` and append the ``added`` columns, replacing any with the same name."""
    return rows.select(col("doc").dropFields(*added).alias("doc"), *added).select(
        "doc.*", *added
    )


def utf8_bytes(text: str | Column) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Apply ``wrap_docs`` and add ``row``, a non-null surrogate key that distinguishes texts with the same id.

    Unique ids are hashed one-to-one, so their keys never collide with each other regardless of row count. The text
    is included in the hash only for rows with a null or duplicate id.
    """
    wrapped_df = wrap_docs(docs).withColumn("id", col("doc.doc_id").cast("long"))
    dup_ids = staged(
        wrapped_df.groupBy("id").count().filter("count > 1 AND id IS NOT NULL")
    )
    wrapped_df = (
        dup_ids.joined_to(wrapped_df, ["id"], "left")
        if dup_ids.rows
        else wrapped_df.withColumn("count", lit(1))
    )
    return wrapped_df.selectExpr(
        "doc",
        "IF(id IS NULL OR count > 1, xxhash64(id, doc.text, 0), xxhash64(id)) AS row",
    )


class StagedTable(NamedTuple):
    """An intermediate table materialized in shared storage so that it survives executor loss."""

    frame: DataFrame
    rows: int
    folder: str

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it has at most ``LOOKUP_ROWS`` rows. Assumes narrow numeric rows."""
        return broadcast(self.frame) if self.rows <= LOOKUP_ROWS else self.frame

    def joined_to(
        self, rows: DataFrame, on: list[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to this table, handling key skew with a broadcast if it is small or a salted join otherwise."""
        if self.rows <= LOOKUP_ROWS:
            return rows.join(self.lookup, on, how)
        return join_salted(rows, self.frame, on, how)

    def discard(self) -> None:
        """Delete the staged files. Call only when the table will not be read again."""
        remove_output_folder(self.frame.sparkSession, self.folder)


def staged(frame: DataFrame) -> StagedTable:
    """Materialize ``frame`` as a compressed Parquet table that is deleted when the application exits.

    Upstream shuffle files are removed immediately, so a multi-step job only needs disk space for its largest step.
    """
    spark = frame.sparkSession
    observation = Observation()
    folder = run_folder(spark, "staged")
    writer = frame.observe(observation, count("*").alias("rows")).write.option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    with _CLEANUP.during(spark):
        writer.parquet(folder, compression="zstd")
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return StagedTable(
        spark.read.schema(frame.schema).parquet(folder), observation.get["rows"], folder
    )


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark folder URI to a PyArrow file system and path for use inside a task."""
    scheme, colon, path = uri.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + (path or uri).lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified URI that resolves the same way on every node."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


class _ShuffleCleanup:
    """Enable ``SHUFFLE_CLEANUP`` while any thread is staging, then restore the session's original setting."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._users = Counter()
        self._own_setting = {}

    @contextmanager
    def during(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._own_setting.setdefault(spark, spark.conf.get(SHUFFLE_CLEANUP))
            self._users[spark] += 1
            spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            yield
        finally:
            with self._lock:
                self._users -= Counter([spark])
                if spark not in self._users:
                    spark.conf.set(SHUFFLE_CLEANUP, self._own_setting.pop(spark))


_CLEANUP = _ShuffleCleanup()
