"""Tests that streaming queries match their reference SQL across micro-batches, out-of-order rows and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ladderkey.operators import range_search
from ladderkey.operators.range_search import RangeMinMaxIndex
from ladderkey.plans import streams, streams_sql
from ladderkey.plans.catalog import all_queries, get_reference_sql
from ladderkey.sources import batch_table, tables
from ladderkey.sources.batch_table import BatchTable
from ladderkey.sources.deliveries import BRANCH_FILES, restore_files
from ladderkey.sources.files import open_in_task
from ladderkey.sources.tables import Tables
from ladderkey.streaming import encoding, monitoring
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples
from tests.metering import metered

STREAMED_TABLES = {
    "stream_encode_amounts": "amounts",
    "stream_bucket_counts": "amounts",
    "stream_out_of_range_windows": "amounts",
    "stream_domain_growth": "amounts",
    "stream_merge_changes": "amount_changes",
    "stream_range_answers": "range_requests",
}


@pytest.fixture
def stop_once_in_second_batch(monkeypatch):
    """Read one file per micro-batch and fail once, after the second batch is written but before Spark commits it."""
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr(batch_table, "FOLDED_AT_ONCE", 2)
    pending_errors = [RuntimeError("stopped for the test")]

    def inject_failure(write):
        def write_then_fail(table, df, batch_id):
            write(table, df, batch_id)
            if (
                batch_id == 1
                and pending_errors
                and not table.path.endswith("quarantine")
            ):
                raise pending_errors.pop()

        return write_then_fail

    for name in ("add", "replace"):
        monkeypatch.setattr(BatchTable, name, inject_failure(getattr(BatchTable, name)))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, monkeypatch, stop_once_in_second_batch, name
):
    query = all_queries()[name]
    table = f"{STREAMED_TABLES[name]}.parquet"
    data_dir = shutil.copytree(
        odd_dir, tmp_path / "data", ignore=shutil.ignore_patterns(table)
    )
    monkeypatch.setattr(streams, "run_folder", lambda *_: str(tmp_path / "job"))
    rows = pq.read_table(Path(odd_dir, table))
    (data_dir / table).mkdir()

    def write_input_file(part):
        pq.write_table(
            rows.take(list(range(part, rows.num_rows, 3))),
            data_dir / table / f"{part}.parquet",
        )

    write_input_file(2)
    write_input_file(0)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        query(spark, str(data_dir))
    write_input_file(1)
    assert_same_rows(
        query(spark, str(data_dir)).toArrow(),
        run_sql(get_reference_sql(query), odd_dir),
    )
    assert not any(
        "value" in pq.read_schema(path).names
        for path in tmp_path.glob("job/quarantine/*/*.parquet")
    )


def test_input_files_are_not_double_counted_after_restart(
    spark, odd_dir, tmp_path, monkeypatch, stop_once_in_second_batch
):
    monkeypatch.setattr(
        tables, "BATCH_BYTES_PER_CORE", 100_000 // spark.sparkContext.defaultParallelism
    )
    restore_files(Tables(spark, odd_dir).read("csv_lines"), f"{tmp_path}/files")

    def make_job():
        return monitoring.count_csv_values(
            spark, f"{tmp_path}/files", BRANCH_FILES, f"{tmp_path}/job"
        )

    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        make_job().catch_up()
    assert_same_rows(
        make_job().catch_up().toArrow(),
        run_sql(streams_sql.STREAM_CSV_VALUE_COUNTS, odd_dir),
    )
    assert make_job().quarantine.read().count() == 6


def test_every_record_is_either_encoded_or_quarantined(spark, odd_dir, tmp_path):
    source = Tables(spark, odd_dir)
    job = encoding.encode_records(
        source.stream("amounts"), source.key_ring(), str(tmp_path)
    )
    original_conf = spark.conf.getAll
    query = job.start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        "rocksdbSstFileSize" in query.recentProgress[0].stateOperators[0].customMetrics
    )
    assert spark.conf.getAll == original_conf
    output_ids_df = (
        job.table.read()
        .select("record_id")
        .union(job.quarantine.read().select("record_id"))
    )
    assert collect_sorted_tuples(output_ids_df) == collect_sorted_tuples(
        source.read("amounts").select("record_id").distinct()
    )


def test_small_batch_prunes_index_files_and_does_not_shuffle_index(
    spark, data_root, monkeypatch
):
    files_opened = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        range_search,
        "open_in_task",
        lambda uri: files_opened.add(1) or open_in_task(uri),
    )
    source = Tables(spark, f"{data_root}/sf0.1")
    index = RangeMinMaxIndex(source.read("coded_amounts"), source.key_ring())
    request_df = spark.range(1).selectExpr(
        "id AS request_id", "7L AS account_id", "1D AS low_value", "50D AS high_value"
    )
    with metered(spark) as metrics:
        index.answer(request_df).collect()
    assert 0 < files_opened.value <= len(index._files) / 4
    assert metrics.rows_shuffled < 100
