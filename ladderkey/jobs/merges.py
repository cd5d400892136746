"""Idempotent merges of a plaintext change feed into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderkey.functions.numbers import finite_numbers, with_number
from ladderkey.operators import changes as feed
from ladderkey.operators.joins import broadcast_if_small, join_sized, union_by_name
from ladderkey.operators.key_ring import KeyRing
from ladderkey.operators.ranking import count_by
from ladderkey.sources.batch_table import BatchTable, without_repeats
from ladderkey.sources.files import write_concurrently
from ladderkey.workspace import SizedFrame, materialize, materialize_with_count


class EncodedRecordTable:
    """A table stored at ``path`` with one code per record. Plaintext values are never written to it.

    The table is merge-on-read: base records are never rewritten. Each feed appends its latest change per record as
    a batch, so merge cost depends only on the feed size, and readers apply those batches to the base records.
    """

    def __init__(self, spark: SparkSession, path: str, key_ring: KeyRing):
        self._ring = key_ring
        self._records = BatchTable(spark, f"{path}/records", feed.ENCODED_RECORD_SCHEMA)
        self._changes: BatchTable | None = None
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", feed.INVALID_CHANGE_SCHEMA, without_repeats
        )

    def load(self, records_df: DataFrame) -> None:
        """Run a full load from plaintext ``record_id`` and ``value``. Rows sharing an id must be exact duplicates."""
        encoded_df = self._ring.encode(
            with_number(records_df.select("record_id", "value")).distinct()
        )
        defaults = [
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS change_id",
            "false AS deleted",
        ]
        self._records.replace(
            encoded_df.selectExpr("record_id", *defaults, "key_id", "code"),
            self._records.next_number(),
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Apply inserts, updates and deletes using the current key, and quarantine invalid changes."""
        latest_df = feed.latest_per_record(feed.encode_changes(changes_df, self._ring))
        change_log = self._applied()
        write_concurrently(
            changes_df.sparkSession,
            lambda: change_log.add(latest_df, change_log.next_number()),
            lambda: self.quarantine.add(
                feed.invalid_changes(changes_df), self.quarantine.next_number()
            ),
        )

    def read(self) -> DataFrame:
        """Return the non-deleted records, each with its latest ``change_id`` (null if unchanged since the load)."""
        current_df = feed.upsert_records(self._records.read(), self._applied().read())
        return current_df.filter("NOT deleted").select(
            "record_id", "key_id", "code", "change_id"
        )

    def _applied(self) -> BatchTable:
        """Return the table of changes applied since the last completed full load."""
        changes_path = f"{self._records.path}-changes-{self._records.next_number()}"
        if self._changes is None or self._changes.path != changes_path:
            self._changes = BatchTable(
                self._records.spark,
                changes_path,
                feed.ENCODED_RECORD_SCHEMA,
                feed.latest_per_record,
            )
        return self._changes


class ValueCountTable:
    """Record counts per finite value, stored at ``path`` and updated incrementally from a change feed.

    ``source`` is the initial snapshot of ``record_id`` and string ``value``, and is counted when ``path``
    is first used. Applied changes are also stored, to track each record's current value and to detect
    stale or replayed changes in later feeds.
    """

    def __init__(self, source: DataFrame, path: str):
        spark = source.sparkSession
        self._source = finite_numbers(source, "value", "record_id")
        self._counts = BatchTable(spark, f"{path}/counts", "value double, cnt long")
        self._applied = BatchTable(
            spark, f"{path}/applied", feed.PLAIN_RECORD_SCHEMA, feed.latest_per_record
        )
        if self._counts.next_number() == 0:
            self._counts.replace(count_by(self._source.distinct(), "value"), 0)

    def read(self) -> DataFrame:
        """Return ``value`` and ``cnt`` in the format expected by ``build_curve_from_counts``."""
        return self._counts.read(before=self._next_merge())

    def merge(self, changes_df: DataFrame) -> DataFrame:
        """Apply a feed incrementally and return ``value``, ``old_count`` and ``new_count`` for each changed count."""
        batch_number = self._next_merge()
        updates_df = materialize(self._moves(changes_df))
        deltas_df = updates_df.selectExpr(
            "stack(2, old_value, -1L, value, 1L) AS (value, step)"
        ).filter("value IS NOT NULL")
        counts_df = (
            union_by_name(self.read(), deltas_df)
            .groupBy("value")
            .agg(
                expr("coalesce(sum(cnt), 0) AS old_count"),
                expr("old_count + coalesce(sum(step), 0) AS new_count"),
            )
        )
        counts_df = materialize(counts_df)
        self._counts.replace(
            counts_df.filter("new_count > 0").selectExpr("value", "new_count AS cnt"),
            batch_number,
        )
        # This write commits the merge: the counts above are not visible to readers until it completes.
        self._applied.add(updates_df.drop("old_value"), batch_number)
        return counts_df.filter("old_count != new_count")

    def _next_merge(self) -> int:
        return max(1, self._applied.next_number())

    def _moves(self, changes_df: DataFrame) -> DataFrame:
        """Return each record's latest valid change, if newer than its current version, with the ``old_value``."""
        latest = materialize_with_count(
            feed.latest_per_record(feed.valid_changes(changes_df))
        )
        changed_ids = SizedFrame(latest.frame.select("record_id"), latest.rows)
        state_df = union_by_name(
            join_sized(self._source, changed_ids, ["record_id"], "left_semi"),
            self._applied.read().join(
                broadcast_if_small(changed_ids), "record_id", "left_semi"
            ),
        )
        version = "(changed_at, change_id)"
        state_df = feed.latest_per_record(state_df).selectExpr(
            "record_id", "value AS old_value", f"{version} AS held"
        )
        return (
            latest.frame.join(state_df, "record_id", "left")
            .filter(f"held IS NULL OR {version} > held")
            .drop("held")
        )
