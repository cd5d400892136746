"""Shared job runner, state store configuration and deduplication for streaming jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from ladderkey.sources.batch_table import BatchTable

# For small state (about one row per day). One partition is enough, and each extra one writes files in every batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "1"}

_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


def get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings for state that grows with the data, omitting any already set on the session."""
    return {
        key: value
        for key, value in _ROCKSDB_CONF.items()
        if spark.conf.get(key, None) is None
    }


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose ``store`` callback writes to ``table``, with an optional ``quarantine`` for rejected rows.

    After a restart, Spark replays an unfinished micro-batch with the same batch ID, and table writes are
    idempotent per batch ID. To restart a job, recreate it with the same ``folder``. ``settings`` apply
    only to this stream.
    """

    stream: DataFrame
    folder: str
    store: Callable[[DataFrame, int], None]
    table: BatchTable
    quarantine: BatchTable | None = None
    mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger; it runs until stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.table.read()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = (
            self.stream.writeStream.outputMode(self.mode)
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        # A streaming query copies the session configuration when it starts.
        with _START_LOCK, _temporary_conf(self.stream.sparkSession, self.settings):
            return writer.start(checkpointLocation=f"{self.folder}/progress")


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop exact duplicates, however late they arrive. Run in ``update`` mode with ``get_state_store_config``.

    Unlike ``dropDuplicates``, an aggregation combines duplicates map-side, so a heavily duplicated row cannot
    overload the task that holds its state. A row counts as new while it has appeared in only one micro-batch.
    """
    grouped = stream_df.withColumn("_batch", current_timestamp()).groupBy(
        *stream_df.columns
    )
    flagged_df = grouped.agg(expr("min(_batch) = max(_batch) AS _is_new"))
    return flagged_df.filter("_is_new").drop("_is_new")
