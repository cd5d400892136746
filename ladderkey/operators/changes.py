"""Change data capture (CDC): validate a change feed, deduplicate it and merge it into a table of records.

A change has ``change_id``, ``record_id``, ``change_kind``, ``value`` and ``changed_at``. A record's latest version
depends only on the set of changes seen, so merges are idempotent and order-independent. To guarantee this,
deleted records are retained as tombstones: a late-arriving older upsert must not restore them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ladderkey.functions.numbers import with_number
from ladderkey.operators.joins import broadcast_if_small
from ladderkey.operators.key_ring import KeyRing
from ladderkey.workspace import SizedFrame

PLAIN_RECORD_SCHEMA = "record_id long, changed_at timestamp_ntz, change_id long, deleted boolean, value double"
ENCODED_RECORD_SCHEMA = "record_id long, changed_at timestamp_ntz, change_id long, deleted boolean, key_id long, code double"
INVALID_CHANGE_SCHEMA = "change_id long, record_id long, change_kind string, changed_at timestamp_ntz, reason string"

_INVALID_REASON_SQL = """CASE WHEN record_id IS NULL THEN 'no_record'
                 WHEN changed_at IS NULL THEN 'no_time'
                 WHEN change_kind IS NULL OR change_kind NOT IN ('upsert', 'delete') THEN 'unknown_kind' END"""


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that fail validation, with a ``reason`` and without the plaintext value."""
    return (
        changes.withColumn("reason", expr(_INVALID_REASON_SQL))
        .filter("reason IS NOT NULL")
        .drop("value")
        .distinct()
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes with a ``deleted`` flag. ``value`` is null unless an upsert sets a finite number."""
    valid_df = changes.filter(f"({_INVALID_REASON_SQL}) IS NULL").selectExpr(
        "record_id",
        "changed_at",
        "change_id",
        "change_kind = 'delete' AS deleted",
        "IF(change_kind = 'delete', NULL, value) AS value",
    )
    return with_number(valid_df)


def encode_changes(changes: DataFrame, key_ring: KeyRing) -> DataFrame:
    """Encode the valid changes with the current key, returning rows that match ``ENCODED_RECORD_SCHEMA``."""
    return key_ring.encode(valid_changes(changes)).drop("value", "bucket_no", "status")


def latest_per_record(versions: DataFrame) -> DataFrame:
    """Return the latest row per ``record_id``, ordered by ``changed_at`` and then ``change_id``. Nulls sort lowest."""
    fields = [name for name in versions.columns if name != "record_id"]
    latest = expr(
        f"max_by(struct({', '.join(fields)}), (changed_at, change_id)) AS latest"
    )
    return versions.groupBy("record_id").agg(latest).select("record_id", "latest.*")


def upsert_records(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``records`` by ``record_id``. A small set of IDs is broadcast to avoid a shuffle."""
    updated_ids = broadcast_if_small(
        SizedFrame(updates.select("record_id"), updates.count())
    )
    return records.join(updated_ids, "record_id", "left_anti").unionByName(updates)
