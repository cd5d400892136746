"""Tests for searching and updating the sorted store: file pruning, selective rewrites and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ladderkey.errors import NoCurrentKeyError
from ladderkey.jobs import sorted_store, store
from ladderkey.jobs.sorted_store import SortedStore
from ladderkey.operators.key_ring import KeyRing
from ladderkey.sources.tables import SCHEMAS
from tests.comparing import collect_sorted_tuples

# With three rows per file, code 20 spans the end of the first file, all of the second and the start of the third.
CODES = [10, 12, 20, 20, 20, 20, 20, 30, 32, 50, 52, 54, 70, 72, 74]


def make_key_ring(spark, mode="monotone"):
    """Build a key ring with a single key that encodes values from 0 to 64 as ``2 * value``."""
    buckets_df = spark.createDataFrame(
        [(1, 1, 0.0, 64.0, 0.0, 1.0, 2, 0.0, 128.0)], SCHEMAS["key_buckets"]
    )
    return KeyRing(
        buckets_df, spark.createDataFrame([(1, mode, None)], SCHEMAS["issued_keys"])
    )


def records(spark, values_by_id):
    rows = [(record_id, 7, str(value)) for record_id, value in values_by_id.items()]
    return spark.createDataFrame(
        rows * 2, "record_id long, account_id long, value string"
    ).coalesce(1)


@pytest.fixture
def laid_out(spark, tmp_path):
    rows = [
        (i, i % 2 or None, 1, float(code), None) for i, code in enumerate(CODES)
    ] + [(99, 1, 2, 20.0, None)]
    store.write_sorted_codes(
        spark.createDataFrame(rows, SCHEMAS["coded_amounts"]),
        str(tmp_path),
        rows_per_file=3,
    )
    return SortedStore(spark, str(tmp_path))


def get_files_by_min_code(code_store, tmp_path):
    index = code_store.index().collect()
    return {
        (row.key_id, row.least_code): Path(tmp_path, "codes", row.folder, row.file_name)
        for row in index
    }


def stopping(index, path):
    index.limit(1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    raise RuntimeError("stopped for the test")


def test_search_prunes_files_and_fails_if_required_file_is_missing(
    spark, laid_out, tmp_path
):
    files = get_files_by_min_code(laid_out, tmp_path)
    key_ring = make_key_ring(spark)
    for pruned_entry in ((1, 50), (2, 20)):
        files[pruned_entry].write_text("damaged for the test")
    requests = [
        (1, None, 6.0, 10.0),
        (1, None, 6.0, 10.0),
        (2, 1, None, 15.0),
        (3, None, 36.0, None),
        (4, 1, 20.0, 21.0),
    ]
    requests_df = spark.createDataFrame(
        [(*request, None) for request in requests], SCHEMAS["range_requests"]
    )
    expected = [
        (1, 1, 6, 1, 6, 1, 6),
        (2, 1, 4, 1, 7, 1, 7),
        (3, 1, 2, 13, 14, 13, 14),
        (4, 1, 0, *[None] * 4),
    ]
    assert collect_sorted_tuples(laid_out.search(requests_df, key_ring)) == expected
    files[1, 70].unlink()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        laid_out.search(requests_df, key_ring)


def test_append_rewrites_only_affected_files_and_recovers_from_failure(
    spark, laid_out, tmp_path, monkeypatch
):
    key_ring = make_key_ring(spark)
    files_before = get_files_by_min_code(laid_out, tmp_path)
    first_batch = {5: 10, 1: 1, 2: 60, 8: "N/A", 9: 65}
    second_batch = {0: 10, 2: 60, 3: 35.5, 8: "N/A"}

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(sorted_store, "write_table", stopping)
        laid_out.append(records(spark, first_batch), key_ring)
    assert laid_out.read().count() == len(CODES) + 1

    for batch in (first_batch, second_batch):
        laid_out.append(records(spark, batch), key_ring, rows_per_file=3)
    index = collect_sorted_tuples(laid_out.index())
    laid_out.append(records(spark, first_batch | second_batch), key_ring)
    assert collect_sorted_tuples(laid_out.index()) == index

    new_rows = [
        (2 * value, True, record_id)
        for record_id, value in (first_batch | second_batch).items()
        if record_id < 8
    ]
    expected = sorted(
        [(code, False, row_id) for row_id, code in enumerate(CODES)] + new_rows
    )
    result_df = (
        laid_out.read()
        .filter("key_id = 1")
        .selectExpr("sort_position", "code", "origin = 'new'", "row_id")
    )
    assert collect_sorted_tuples(result_df) == [
        (position, *row) for position, row in enumerate(expected)
    ]
    files_after = get_files_by_min_code(laid_out, tmp_path)
    assert [
        entry
        for entry in sorted(files_before)
        if files_before[entry] in files_after.values()
    ] == [(1, 50), (2, 20)]
    assert all(
        "value" not in pq.read_schema(path).names for path in files_after.values()
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (8, 7, "no_number"),
        (9, 7, "above"),
    ]
    with pytest.raises(NoCurrentKeyError):
        laid_out.append(records(spark, first_batch), make_key_ring(spark, "compat"))


def test_delete_rewrites_only_affected_files_and_recovers_from_failure(
    spark, laid_out, tmp_path, monkeypatch
):
    files_before = get_files_by_min_code(laid_out, tmp_path)
    deleted_ids = [1, 9, 10, 11, 99]
    row_keys = [("stored", row_id) for row_id in [*deleted_ids, 1, 500, None]] + [
        ("new", 3),
        (None, 4),
        ("other", 5),
    ]
    deletes_df = spark.createDataFrame(row_keys, "origin string, row_id long").coalesce(
        1
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(sorted_store, "write_table", stopping)
        laid_out.delete(deletes_df)
    assert laid_out.read().count() == len(CODES) + 1

    assert [laid_out.delete(deletes_df), laid_out.delete(deletes_df)] == [
        len(deleted_ids),
        0,
    ]
    remaining_rows = [
        (row_id, code) for row_id, code in enumerate(CODES) if row_id not in deleted_ids
    ]
    expected = [(1, position, *row) for position, row in enumerate(remaining_rows)]
    unchanged_files = {
        row.file_name
        for row in laid_out.index().filter("folder = 'key_id=1'").collect()
    }
    assert len(unchanged_files) == 3 and not unchanged_files & {
        files_before[1, 10].name,
        files_before[1, 50].name,
    }

    # Expect the three files that contained a deleted row, plus the one written by the failed run.
    superseded = [
        Path(row.path.removeprefix("file:"))
        for row in laid_out.superseded_files().collect()
    ]
    assert len(superseded) == 4
    for path in superseded:
        path.write_text("damaged for the test")
    assert (
        collect_sorted_tuples(
            laid_out.read(), "key_id", "sort_position", "row_id", "code"
        )
        == expected
    )


def test_append_succeeds_after_deleting_all_rows(spark, laid_out):
    assert laid_out.delete(laid_out.read()) == len(CODES) + 1
    assert laid_out.read().isEmpty() and laid_out.compact() == 0
    laid_out.append(records(spark, {4: 3, 5: 1}), make_key_ring(spark))
    assert collect_sorted_tuples(
        laid_out.read(), "sort_position", "row_id", "code"
    ) == [(0, 5, 2), (1, 4, 6)]


def test_compaction_merges_adjacent_small_files_and_preserves_row_positions(
    laid_out, tmp_path
):
    rows = collect_sorted_tuples(laid_out.read().fillna(0))
    files_before = get_files_by_min_code(laid_out, tmp_path)
    assert [laid_out.compact(rows_per_file) for rows_per_file in (6, 20, 20)] == [
        0,
        5,
        0,
    ]
    assert collect_sorted_tuples(
        laid_out.index(), "key_id", "first_position", "row_count"
    ) == [(1, 0, 15), (2, 0, 1)]
    assert get_files_by_min_code(laid_out, tmp_path)[2, 20] == files_before[2, 20]
    assert collect_sorted_tuples(laid_out.read().fillna(0)) == rows
