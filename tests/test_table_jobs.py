"""Tests for table-writing jobs: output contents, write safeguards, and rerun behavior."""

from datetime import datetime
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from ladderkey.cli import main
from ladderkey.errors import (
    InvalidKeyError,
    NoCurrentKeyError,
    OverlappingPathsError,
    UnusableInput,
)
from ladderkey.functions.numbers import with_number
from ladderkey.jobs import protect, store
from ladderkey.jobs.dataset_keys import build_dataset_keys
from ladderkey.jobs.merges import EncodedRecordTable, ValueCountTable
from ladderkey.jobs.sorted_store import SortedStore
from ladderkey.operators.key_ring import KeyRing, cross_join_keys
from ladderkey.operators.key_upkeep import extend_key, refine_key
from ladderkey.sources import batch_table
from ladderkey.sources.batch_table import BatchTable
from ladderkey.sources.tables import SCHEMAS, Tables
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def test_encode_table_preserves_other_columns_and_value_order(spark, tmp_path):
    source_path, key_path, output_path = (
        str(tmp_path / name) for name in ("source", "key", "output")
    )
    spark.range(500).selectExpr(
        "id", "id * id AS `net pay`", "'x' AS value", "1 AS bucket"
    ).write.parquet(source_path)
    for threshold in ("4", "16"):
        assert (
            main(
                [
                    "encode-table",
                    source_path,
                    "net pay",
                    threshold,
                    key_path,
                    output_path,
                ]
            )
            == 0
        )
    encoded_df = spark.read.parquet(output_path)
    assert encoded_df.columns == ["id", "value", "bucket", "bucket_id", "code"]
    codes = [code for _, code in collect_sorted_tuples(encoded_df, "id", "code")]
    assert len(codes) == 500
    assert all(low < high for low, high in pairwise(codes))
    decoded_df = protect.read_key(spark, key_path).decode(encoded_df, value="pay")
    assert decoded_df.filter("abs(pay - id * id) < 1e-6").count() == 500


def test_encode_table_rejects_column_name_collision(spark, tmp_path):
    source_df = spark.range(9).selectExpr("id", "'DE' AS Code")
    with pytest.raises(UnusableInput, match="rename the columns code"):
        protect.encode_table(
            source_df, "id", 2, f"{tmp_path}/key", f"{tmp_path}/output"
        )


def test_overflowing_key_does_not_overwrite_existing_key(spark, numbers, tmp_path):
    key_path = str(tmp_path / "key")
    protect.build_monotone_key(numbers([1, 2]), "value", 2, key_path)
    with pytest.raises(InvalidKeyError, match="bucket 1"):
        protect.build_monotone_key(numbers([1, 1e300]), "value", 2, key_path)
    assert collect_sorted_tuples(
        spark.read.parquet(key_path), "min_value", "max_value"
    ) == [(1, 2)]


@pytest.mark.parametrize(
    ("key", "output"),
    [("source", "out"), ("key", "."), ("key", "x/../source/"), ("a/key", "a")],
)
def test_encode_table_rejects_overlapping_paths(spark, numbers, tmp_path, key, output):
    numbers([1, 2]).write.parquet(f"{tmp_path}/source")
    with pytest.raises(OverlappingPathsError):
        source_df = spark.read.parquet(f"{tmp_path}/source")
        protect.encode_table(
            source_df, "value", 2, f"{tmp_path}/{key}", f"{tmp_path}/{output}"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["source"]


@pytest.mark.parametrize("output", ["one", "the other", "the other/key"])
def test_overlap_check_covers_every_source_directory(spark, numbers, tmp_path, output):
    paths = [f"{tmp_path}/one", f"{tmp_path}/the other"]
    for value, path in enumerate(paths):
        numbers([value]).write.parquet(path)
    multi_path_df = spark.read.parquet(*paths)
    union_df = spark.read.parquet(paths[0]).union(spark.read.parquet(paths[1]))
    for source_df in (multi_path_df, union_df, multi_path_df.distinct().cache()):
        with pytest.raises(OverlappingPathsError):
            protect.build_monotone_key(source_df, "value", 2, f"{tmp_path}/{output}")
    spark.catalog.clearCache()
    assert collect_sorted_tuples(spark.read.parquet(*paths)) == [(0,), (1,)]


def test_rotate_key_rejects_output_overlapping_key_tables(spark, tables, tmp_path):
    tables.read("issued_keys").write.parquet(f"{tmp_path}/issued")
    key_ring = KeyRing(
        tables.read("key_buckets"), spark.read.parquet(f"{tmp_path}/issued")
    )
    with pytest.raises(OverlappingPathsError):
        store.rotate_key(
            tables.read("coded_amounts"),
            key_ring,
            f"{tmp_path}/rotated",
            f"{tmp_path}/issued",
        )


def test_encoding_requires_current_key_and_omits_plaintext(spark, tables, tmp_path):
    compat_key_ring = KeyRing(
        tables.read("key_buckets"),
        tables.read("issued_keys").filter("key_mode = 'compat'"),
    )
    with pytest.raises(NoCurrentKeyError):
        protect.encode_with_current_key(
            tables.read("amounts"), compat_key_ring, str(tmp_path)
        )
    protect.encode_with_current_key(
        tables.read("amounts"), tables.key_ring(), str(tmp_path)
    )
    encoded_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/outcome={name}")
        for name in ("coded", "quarantined")
    )
    assert "value" not in encoded_df.columns + quarantined_df.columns
    assert encoded_df.filter("code IS NULL").isEmpty()
    assert collect_sorted_tuples(quarantined_df.select("status").distinct()) == [
        ("above",),
        ("below",),
        ("no_number",),
    ]


def test_dataset_keys_are_reused_rebuilt_or_retired_per_partition(spark, tmp_path):
    datasets_df = spark.createDataFrame(
        [(1, 2), (2, 2), (3, 2), (4, 1), (5, 2), (6, 2)],
        "dataset_id long, threshold int",
    )
    values_by_dataset = {
        1: [1, 2, 4],
        2: [1, 5, 6],
        3: [7, 8, 20],
        4: [1, 2],
        5: [1],
        6: [-1.5e308, 0, 1.5e308],
    }

    def build_keys():
        entries = [
            (dataset_id, str(value))
            for dataset_id, values in values_by_dataset.items()
            for value in values
        ]
        entries = spark.createDataFrame(entries, "dataset_id long, value string")
        keys_df = build_dataset_keys(
            datasets_df, entries, f"{tmp_path}/keys", f"{tmp_path}/skipped"
        )
        files = {
            dataset_id: list(tmp_path.glob(f"keys/dataset_id={dataset_id}/*.parquet"))
            for dataset_id in (1, 2, 3)
        }
        return collect_sorted_tuples(keys_df, "dataset_id", "max_value"), files

    _, files_before = build_keys()
    expected_skipped = [
        (4, "bad_threshold"),
        (5, "too_few_values"),
        (6, "faulty_bounds"),
    ]
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/skipped"))
        == expected_skipped
    )

    partial_key = spark.read.parquet(f"{tmp_path}/keys/dataset_id=2").limit(1).toArrow()
    spark.createDataFrame(partial_key).write.parquet(
        f"{tmp_path}/keys/dataset_id=2", mode="overwrite"
    )
    values_by_dataset[3].append(30)
    key_rows, files_after = build_keys()
    assert key_rows == [(1, 2), (1, 4), (2, 5), (2, 6), (3, 8), (3, 20), (3, 30)]
    assert [
        files_after[dataset_id] == files_before[dataset_id] for dataset_id in (1, 2, 3)
    ] == [True, False, False]

    values_by_dataset[1], values_by_dataset[2] = [1], [0, 1, 1e308]
    assert build_keys()[0] == [(3, 8), (3, 20), (3, 30)]
    retired_flags_df = (
        spark.read.parquet(f"{tmp_path}/keys")
        .select("dataset_id", "retired")
        .distinct()
    )
    assert collect_sorted_tuples(retired_flags_df) == [(1, True), (2, True), (3, False)]


def test_key_rotation_is_idempotent(spark, tables, tmp_path):
    key_ring = tables.key_ring()
    source_df = tables.read("coded_amounts")
    first_run_df = store.rotate_key(
        source_df, key_ring, f"{tmp_path}/once", f"{tmp_path}/left"
    )
    second_run_df = store.rotate_key(
        first_run_df, key_ring, f"{tmp_path}/twice", f"{tmp_path}/left"
    )
    assert (
        first_run_df.columns
        == second_run_df.columns
        == [*source_df.columns, "old_key_id", "status"]
    )
    assert (
        first_run_df.select(source_df.columns)
        .exceptAll(second_run_df.select(source_df.columns))
        .isEmpty()
    )
    failed_df = first_run_df.filter("status IN ('unreadable', 'out_of_range')")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/left"), "coded_id"
    ) == collect_sorted_tuples(failed_df, "coded_id")


def test_sorted_files_hold_contiguous_ranges_matching_index(
    spark, tables, tmp_path, either_plan
):
    source_df = tables.read("coded_amounts")
    written_df = store.write_sorted_codes(source_df, str(tmp_path), rows_per_file=150)
    file_stats = []
    for partition_dir in tmp_path.glob("codes/key_id=*"):
        files = [
            pq.read_table(path, partitioning=None).to_pydict()
            for path in sorted(partition_dir.glob("*.parquet"))
        ]
        positions = [position for file in files for position in file["sort_position"]]
        assert positions == list(range(len(positions)))
        key_id = int(partition_dir.name.partition("=")[2])
        file_stats += [
            (key_id, len(file["code"]), file["code"][0], file["code"][-1])
            for file in files
        ]
    index_df = spark.read.parquet(f"{tmp_path}/index")
    assert collect_sorted_tuples(
        index_df, "key_id", "row_count", "least_code", "greatest_code"
    ) == sorted(file_stats)
    assert (
        written_df.count() + spark.read.parquet(f"{tmp_path}/set_aside").count()
        == source_df.count()
    )

    range_df = SortedStore(spark, str(tmp_path)).code_range(3, 3.0, 50.0)
    assert collect_sorted_tuples(range_df, "coded_id") == collect_sorted_tuples(
        source_df.filter("key_id = 3 AND code BETWEEN 3 AND 50"), "coded_id"
    )
    assert len(range_df.inputFiles()) <= 3 < index_df.filter("key_id = 3").count()


@pytest.mark.parametrize("change", [refine_key, extend_key])
def test_new_key_version_preserves_existing_codes(tables, tmp_path, change):
    key_ring = tables.key_ring()
    buckets_df = change(tables.numbers(), key_ring)
    first_ring, second_ring = (
        KeyRing(store.publish_key_version(buckets_df, key_ring, str(tmp_path)))
        for _ in range(2)
    )
    assert [ring.keys[0].key_id for ring in (first_ring, second_ring)] == [6, 7]
    assert first_ring.largest > key_ring.current.bucket_count
    old_codes_df = (
        key_ring.encode(tables.numbers())
        .filter("code IS NOT NULL")
        .selectExpr("value", "code AS old_code")
    )
    new_codes_df = first_ring.open(first_ring.keys).encode(
        cross_join_keys(old_codes_df, first_ring.keys)
    )
    assert new_codes_df.filter("code IS NULL OR abs(code - old_code) > 1e-9").isEmpty()


def test_encoded_record_merge_is_order_independent_and_idempotent(
    spark, tables, tmp_path
):
    changes_df = tables.read("amount_changes")
    bulk_table, incremental_table = (
        EncodedRecordTable(spark, f"{tmp_path}/{name}", tables.key_ring())
        for name in ("whole", "parts")
    )
    for table, predicates in (
        (bulk_table, ["true"]),
        (incremental_table, ["change_id >= 150", "change_id < 150", "true"]),
    ):
        table.load(tables.read("amounts"))
        for predicate in predicates:
            table.merge(changes_df.filter(predicate))
    assert collect_sorted_tuples(incremental_table.read()) == collect_sorted_tuples(
        bulk_table.read()
    )
    assert collect_sorted_tuples(
        incremental_table.quarantine.read()
    ) == collect_sorted_tuples(bulk_table.quarantine.read())
    assert {row.reason for row in bulk_table.quarantine.read().collect()} == {
        "no_record",
        "no_time",
        "unknown_kind",
    }
    assert not any(
        "value" in pq.read_schema(path).names for path in tmp_path.rglob("*.parquet")
    )


def test_merge_writes_only_changed_rows_and_reload_discards_them(
    spark, tables, tmp_path
):
    table = EncodedRecordTable(spark, str(tmp_path), tables.key_ring())
    table.load(tables.read("amounts"))
    initial_rows = collect_sorted_tuples(table.read())
    initial_files = set(tmp_path.rglob("*.parquet"))
    deletion = (1, initial_rows[0][0], "delete", None, datetime(2024, 1, 1))
    table.merge(spark.createDataFrame([deletion], SCHEMAS["amount_changes"]))
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("*.parquet")) - initial_files
        )
        == 1
    )
    assert collect_sorted_tuples(table.read()) == initial_rows[1:]
    table.load(tables.read("amounts"))
    assert collect_sorted_tuples(table.read()) == initial_rows


def test_value_counts_handle_replays_late_changes_and_failed_merges(
    spark, tmp_path, monkeypatch
):
    source_df = spark.createDataFrame(
        [(1, "5"), (1, "5"), (2, "5.0"), (3, "7"), (4, "x")],
        "record_id long, value string",
    )

    def merge_changes(*changes):
        rows = [
            (day, record_id, kind, value, datetime(2024, 1, day))
            for day, record_id, kind, value in changes
        ]
        return collect_sorted_tuples(
            ValueCountTable(source_df, str(tmp_path)).merge(
                spark.createDataFrame(rows, SCHEMAS["amount_changes"])
            )
        )

    first_batch = [(5, 3, "delete", None), (6, 4, "upsert", "5")]
    assert merge_changes(*first_batch) == [(5, 2, 3), (7, 1, 0)]
    assert merge_changes(*first_batch) == []

    second_batch = [(2, 3, "upsert", "8"), (7, 4, "upsert", "9")]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchTable, "add", lambda *_: 1 / 0)
        merge_changes(*second_batch)
    assert collect_sorted_tuples(ValueCountTable(source_df, str(tmp_path)).read()) == [
        (5, 3)
    ]
    assert merge_changes(*second_batch) == [(5, 3, 2), (9, 0, 1)]
    assert collect_sorted_tuples(ValueCountTable(source_df, str(tmp_path)).read()) == [
        (5, 2),
        (9, 1),
    ]


def test_batch_table_deduplicates_by_batch_number_and_compacts_old_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "FOLDED_AT_ONCE", 2)
    table = BatchTable(
        spark, str(tmp_path), "n long", lambda df: df.selectExpr("sum(n) AS n")
    )
    assert table.read().isEmpty()
    for batch_number in (0, 1, 1, 2, 3, 3, 4):
        table.add(spark.range(1).selectExpr(f"{10**batch_number}L AS n"), batch_number)
    (tmp_path / "batches-4-5").mkdir()
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(table.read(before=4)),
        table.next_number(),
    ) == ([(11111,)], [(1111,)], 5)
    batches_read = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert batches_read == {"batches-0-3", "batches-4-4"}


def test_batch_table_deletes_only_its_own_superseded_directories(spark, tmp_path):
    BatchTable(spark, str(tmp_path), "id long").replace(spark.range(1), 0)
    table = BatchTable(spark, str(tmp_path), "id long")
    for batch_number in (1, 2, 3):
        table.replace(spark.range(batch_number), batch_number)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "batches-0-0",
        "batches-0-2",
        "batches-0-3",
    ]
    assert table.superseded() == [f"{tmp_path}/batches-0-0"]


def test_equivalent_numeric_strings_get_same_code(spark, tables):
    strings_df = spark.createDataFrame(
        [(text,) for text in ("7", "+7", " 007 ", "0.7e1", "0x1.cp2")], "value string"
    )
    assert (
        tables.key_ring()
        .encode(with_number(strings_df))
        .select("code")
        .dropna()
        .groupBy("code")
        .count()
        .first()[1]
        == 5
    )


def test_cli_runs_query_by_name(spark, odd_dir, tmp_path):
    assert main(["query", "validate_key_inputs", odd_dir, f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").filter("status = 'ready'").count() == 6
