"""Streaming jobs that encode plaintext values and answer plaintext range requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ladderkey.functions.numbers import with_number
from ladderkey.operators import changes as feed
from ladderkey.operators.key_ring import KeyRing
from ladderkey.operators.range_search import RangeMinMaxIndex
from ladderkey.sources.batch_table import BatchTable, without_repeats
from ladderkey.sources.files import write_concurrently
from ladderkey.streaming.job import (
    StreamJob,
    deduplicate_stream,
    get_state_store_config,
)
from ladderkey.workspace import materialize


def encode_records(
    records_df: DataFrame, key_ring: KeyRing, output_dir: str
) -> StreamJob:
    """Encode records with the current key and append each once; quarantine encoding failures with a ``reason``.

    Rows that share a ``record_id`` must be exact duplicates. Values are encoded before they reach the state store,
    so plaintext is never persisted.
    """
    spark = records_df.sparkSession
    base_schema = "record_id long, account_id long, key_id long"
    table = BatchTable(
        spark, f"{output_dir}/coded", f"{base_schema}, bucket_no long, code double"
    )
    quarantine = BatchTable(
        spark, f"{output_dir}/quarantine", f"{base_schema}, reason string"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        rejected_df = batch_df.filter("status != 'coded'").selectExpr(
            "record_id", "account_id", "key_id", "status AS reason"
        )
        valid_df = batch_df.filter("status = 'coded'").drop("status")
        write_concurrently(
            spark,
            lambda: table.add(valid_df, batch_id),
            lambda: quarantine.add(rejected_df, batch_id),
        )

    encoded_df = key_ring.encode(
        with_number(records_df.select("record_id", "account_id", "value"))
    ).drop("value")
    return StreamJob(
        deduplicate_stream(encoded_df),
        output_dir,
        write_batch,
        table,
        quarantine,
        "update",
        get_state_store_config(spark),
    )


def replicate_changes(
    changes_df: DataFrame, key_ring: KeyRing, output_dir: str
) -> StreamJob:
    """Maintain the latest change per record, encoded with the current key, and quarantine invalid changes."""
    spark = changes_df.sparkSession
    table = BatchTable(
        spark,
        f"{output_dir}/replica",
        feed.ENCODED_RECORD_SCHEMA,
        feed.latest_per_record,
    )
    quarantine = BatchTable(
        spark, f"{output_dir}/quarantine", feed.INVALID_CHANGE_SCHEMA, without_repeats
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = feed.latest_per_record(feed.encode_changes(batch_df, key_ring))
        invalid_df = feed.invalid_changes(batch_df)
        write_concurrently(
            spark,
            lambda: table.add(latest_df, batch_id),
            lambda: quarantine.add(invalid_df, batch_id),
        )

    return StreamJob(changes_df, output_dir, write_batch, table, quarantine)


def answer_requests(
    requests_df: DataFrame, encoded_df: DataFrame, key_ring: KeyRing, output_dir: str
) -> StreamJob:
    """Append the min and max amount in each distinct request's range; ``encoded_df`` is indexed once, up front."""
    index = RangeMinMaxIndex(encoded_df, key_ring)
    schema = "request_id long, least_value double, greatest_value double"
    table = BatchTable(requests_df.sparkSession, f"{output_dir}/answers", schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(index.answer(materialize(batch_df)), batch_id)

    deduplicated_df = deduplicate_stream(
        requests_df.select("request_id", "account_id", "low_value", "high_value")
    )
    return StreamJob(
        deduplicated_df,
        output_dir,
        write_batch,
        table,
        mode="update",
        settings=get_state_store_config(table.spark),
    )
