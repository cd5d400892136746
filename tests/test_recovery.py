"""Hand-computed test cases for decoding, recovery and obfuscation. All keys, codes and secrets are synthetic."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from ladderkey.cli import main
from ladderkey.errors import InvalidKeyError
from ladderkey.jobs import csv_keys, disguise, protect, rescue
from ladderkey.operators.coded_analytics import account_statements
from ladderkey.plans import encoding, encoding_sql
from ladderkey.sources.tables import Tables
from tests.comparing import run_sql, collect_sorted_tuples
from tests.odd_tables import NAN, write_tables
from tests.test_csv_jobs import KEY_LINES, MEMBER_LINES, write_files

# Key ID -> (mode, value bounds and encrypted bounds of each bucket). The last key is the current one.
KEYS = {
    1: ("compat", [(0, 8, 0, 16), (8, 16, 16, 12), (16, 32, 48, 32), (32, 64, 50, 50)]),
    2: ("monotone", [(0, 16, 0, 48)]),
}


def make_recovery_tables(spark, folder, codes, amounts=()):
    """Write the standard tables with ``KEYS`` and a code store holding the given key IDs and codes."""
    buckets = [
        (
            key_id,
            bucket_no,
            *map(float, bounds[:2]),
            0.0,
            1.0,
            2,
            *map(float, bounds[2:]),
        )
        for key_id, (_, bucket_bounds) in KEYS.items()
        for bucket_no, bounds in enumerate(bucket_bounds, 1)
    ]
    rows_by_table = {
        "issued_keys": [
            (key_id, mode, datetime(2020 + key_id, 1, 1))
            for key_id, (mode, _) in KEYS.items()
        ],
        "key_buckets": buckets,
        "coded_amounts": [
            (coded_id, 7, *(*entry, None)[:3]) for coded_id, entry in enumerate(codes)
        ],
        "amounts": [
            (record_id, 7, None, text, None, None, None) for record_id, text in amounts
        ],
    }
    (folder / "in").mkdir()
    return Tables(spark, write_tables(folder / "in", rows_by_table))


def test_compat_migration_handles_reversed_overlapping_and_empty_ranges(
    spark, tmp_path
):
    codes = [(1, code) for code in (4.0, 16.0, 14.0, 40.0, 50.0, 20.0, NAN, 48.0)] + [
        (2, 4.0),
        (None, 4.0),
    ]
    tables = make_recovery_tables(spark, tmp_path, codes)
    for _ in range(2):
        paths = f"{tmp_path}/out", f"{tmp_path}/left"
        result_df = rescue.migrate_compat_codes(
            tables.read("coded_amounts"), tables.key_ring(), *paths
        )
    assert collect_sorted_tuples(
        result_df.where("status = 'moved' OR status IS NULL"),
        "coded_id",
        "key_id",
        "code",
    ) == [
        *[(0, 2, 6), (1, 2, 24), (7, 2, 48)],
        *[(8, 2, 4), (9, None, 4)],
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(paths[1]),
        "coded_id",
        "key_id",
        "status",
        "candidates",
        "buckets",
    ) == [
        (2, 1, "ambiguous", 2, [1, 2]),
        (3, 1, "out_of_range", 1, [3]),
        (4, 1, "ambiguous", 2, [4]),
        (5, 1, "unreadable", 0, None),
        (6, 1, "unreadable", 0, None),
    ]
    assert [name for name, dtype in result_df.dtypes if dtype == "double"] == ["code"]


def test_recovers_key_id_that_decodes_to_a_round_amount(spark, tmp_path):
    tables = make_recovery_tables(
        spark,
        tmp_path,
        [(None, 2.0), (9, 21.0), (None, 6.0), (None, 1.0), (9, None), (2, 2.0)],
    )
    store_df = tables.read("coded_amounts")
    key_ring = tables.key_ring()
    repaired_df = rescue.recover_key_ids(
        store_df, key_ring, 0, f"{tmp_path}/once", f"{tmp_path}/left"
    )
    assert [
        key_id for _, key_id in collect_sorted_tuples(repaired_df, "coded_id", "key_id")
    ] == [1, 2, None, None, 9, 2]
    unresolved = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/left"), "coded_id", "status", "fitting_key_ids"
    )
    assert unresolved == [
        (2, "ambiguous", [1, 2]),
        (3, "lost", None),
        (4, "lost", None),
    ]
    rerun_df = rescue.recover_key_ids(
        repaired_df, key_ring, 0, f"{tmp_path}/twice", f"{tmp_path}/left"
    )
    assert rerun_df.where("status = 'recovered'").isEmpty()


def test_interrupted_renewal_reuses_persisted_key(spark, tmp_path, monkeypatch):
    codes = [(2, 0.0), (2, 3.0000001), (1, 4.0)]
    amounts = [(0, "3"), (0, "3"), (1, "1e0"), (2, "inf")]
    tables = make_recovery_tables(spark, tmp_path, codes, amounts)
    inputs = (
        tables.read("coded_amounts"),
        tables.read("amounts"),
        tables.key_ring(),
        2,
        6,
    )
    paths = f"{tmp_path}/keys", f"{tmp_path}/out"
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(rescue, "read_key", None)
        rescue.renew_store_key(*inputs, *paths)
    monkeypatch.setattr(rescue, "split", None)
    # The values 0, 1, 1 and 3 form two buckets of three rows each, and each row spans 4 units of the code space.
    assert collect_sorted_tuples(
        rescue.renew_store_key(*inputs, *paths).drop("account_id")
    ) == [
        *[("new", 0, 3, 2, 24), ("new", 1, 3, 1, 12), ("new", 2, None, None, None)],
        *[
            ("stored", 0, 3, 1, 0),
            ("stored", 1, 3, 1, 12),
            ("stored", 2, None, None, None),
        ],
    ]
    assert [path.name for path in tmp_path.glob("keys/key_id=*")] == ["key_id=3"]
    unencoded_rows = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/without_number")
    )
    assert unencoded_rows == [
        ("new", 2, 7, None, None, "no_number"),
        ("stored", 2, 7, 1, 4, "unsafe_key"),
    ]


def test_account_statements_are_exact_and_flag_missing_rows(spark, tmp_path):
    january = datetime(2024, 1, 31, 23, 59)
    february = datetime(2024, 2, 1)
    tables = make_recovery_tables(
        spark,
        tmp_path,
        [(2, 0.3, january), (2, 0.6, january), (1, 4.0, february), (2, 3.0, None)],
    )
    assert collect_sorted_tuples(
        account_statements(tables.read("coded_amounts"), tables.key_ring(), 6)
    ) == [
        (7, None, 1, 0, 1, 1.3, False),
        (7, date(2024, 1, 1), 2, 0, 0.3, 0.3, True),
        (7, date(2024, 2, 1), 0, 1, 0, 0.3, False),
    ]


def test_decoding_reports_code_collisions(spark, tmp_path):
    rows = [(0, 0.0), (1, 1e-30), (1, 1e-30), (2, -1.0), (3, 1.0), (4, None)]
    source_df = spark.createDataFrame(rows, "id long, pay double")
    key_dir, coded_dir, restored_dir, report_dir = (
        str(tmp_path / name) for name in ("key", "coded", "restored", "report")
    )
    protect.encode_table(source_df, "pay", 4, key_dir, coded_dir)
    assert main(["decode-table", coded_dir, key_dir, restored_dir, "pay"]) == 0
    report_df = protect.write_decoding_report(
        spark.read.parquet(restored_dir), source_df, "id", "pay", report_dir
    )
    expected = [
        (0, 0, 0, 2),
        *[(1, 0, 1e-30, 2)] * 2,
        (2, -1, 0, 1),
        (3, 1, 0, 1),
        (4, None, None, None),
    ]
    assert (
        collect_sorted_tuples(report_df, "id", "pay", "error", "code_numbers")
        == expected
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{report_dir}/summary")) == [
        (1e-30, 3, 1)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{report_dir}/shared_codes"), "code_numbers", "row_count"
    ) == [(2, 3)]


@pytest.mark.parametrize(
    "values, fault",
    [("0 2 3", "has 2 members .* lacks 1"), ("0 1 2 3", "has 0 .* lacks 1")],
)
def test_resume_rejects_member_files_from_different_input(
    spark, tmp_path, values, fault
):
    input_path = write_files(tmp_path / "in", values=["value", *values.split()])
    with pytest.raises(InvalidKeyError, match=fault):
        csv_keys.resume_key_file(
            spark,
            input_path,
            f"{tmp_path}/key",
            write_files(tmp_path / "members", all=MEMBER_LINES),
        )
    assert not (tmp_path / "key").exists()


def test_restore_csv_decodes_only_unambiguous_codes(spark, tmp_path):
    # The second bucket's code range is reversed (4 to 0), so members 0 and 3 both encode to 0.
    key_path = write_files(
        tmp_path / "key",
        key=[*KEY_LINES[:2], KEY_LINES[2].replace(",4.0,6.0,", ",4.0,0.0,")],
    )
    coded_path = write_files(
        tmp_path / "coded",
        lines=["name,bucket_id,code", '" a,",9,4.0', "b,1,0.0", "c,2,0.0"],
    )
    members_path = write_files(
        tmp_path / "members", once=MEMBER_LINES, twice=MEMBER_LINES
    )
    restored_df = csv_keys.restore_csv(
        spark, coded_path, key_path, members_path, f"{tmp_path}/out"
    )
    assert collect_sorted_tuples(restored_df) == [
        (" a,", 1, 1, 1, 1),
        ("b", 2, 0, 3, None),
        ("c", 2, 0, 3, None),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/ambiguous_codes")
    ) == [(0, 2, 0, 3, 2)]
    with pytest.raises(InvalidKeyError, match="from bucket 2 on"):
        csv_keys.restore_csv(
            spark,
            coded_path,
            key_path,
            write_files(tmp_path / "few", one=MEMBER_LINES[:3]),
            f"{tmp_path}/out",
        )


def test_codes_preserve_order_and_match_target_distribution(spark, tmp_path):
    source_df = spark.range(4000).selectExpr("id", "exp(id / 400) AS pay")
    target_df = spark.range(3000).selectExpr("id * id AS y")
    coded_df = disguise.encode_to_target(
        source_df, "pay", target_df, "y", 64, f"{tmp_path}/keys", f"{tmp_path}/out"
    )
    assert coded_df.columns == ["id", "target_bucket_id", "code"]
    codes = np.array(collect_sorted_tuples(coded_df, "id", "code"))[:, 1]
    assert (np.diff(codes) > 0).all()
    np.testing.assert_allclose(np.sqrt(codes), np.linspace(0, 2999, 4000), atol=20)


def test_frequency_hiding_assigns_unique_codes_within_range_of_each_value(
    spark, odd_dir
):
    actual = (
        encoding.encode_hiding_repeats(spark, odd_dir)
        .toPandas()
        .set_index("record_id")
        .sort_index()
    )
    expected = (
        run_sql(encoding_sql.RANGES_OF_REPEATS, odd_dir)
        .to_pandas()
        .set_index("record_id")
        .sort_index()
    )
    assert actual[expected.columns].equals(expected) and actual.code.isna().equals(
        expected.low_code.isna()
    )
    for (low, high), group in actual.groupby(["low_code", "high_code"]):
        positions = (group.code - low) / (high - low) * len(group)
        assert (
            sorted(np.floor(positions)) == list(range(len(group)))
            and (positions % 1 > 0).all()
        )
        assert (
            len(group) < 50
            or abs(np.corrcoef(positions, range(len(group)))[0, 1])
            < 6 / len(group) ** 0.5
        )


def test_order_of_equal_values_depends_only_on_secret(
    spark, tmp_path, large_data_plans
):
    source_df = spark.range(300).selectExpr(
        "id", "IF(id < 100, 5, nullif(id % 17, 0)) AS pay", "'kept' AS note"
    )

    def encode(df, secret):
        result = disguise.encode_hiding_repeats(
            df, "id", "pay", 4, secret, f"{tmp_path}/keys", f"{tmp_path}/out"
        )
        assert (result.coded.columns, result.undecodable) == (
            ["id", "note", "bucket_id", "code"],
            0,
        )
        return dict(collect_sorted_tuples(result.coded, "id", "code"))

    codes = encode(source_df, "one")
    other_codes = encode(source_df, "another")
    assert codes == encode(source_df.repartition(3), "one")
    assert codes != other_codes and Counter(codes.values()) == Counter(
        other_codes.values()
    )


def test_frequency_hiding_search_matches_plaintext_search(spark, tmp_path):
    rows = [
        (i, i % 3 or None, 5.0 if i < 40 else float(i % 9) if i % 10 else None)
        for i in range(120)
    ]
    source_df = spark.createDataFrame(
        rows, "id long, account_id long, pay double"
    ).coalesce(1)
    encoded = disguise.encode_hiding_repeats(
        source_df, "id", "pay", 4, "one", f"{tmp_path}/keys", f"{tmp_path}/out"
    )
    bounds = [
        None,
        -np.inf,
        -1.0,
        -0.0,
        4.5,
        float(np.nextafter(5, 0)),
        5.0,
        8.0,
        9.0,
        np.inf,
        np.nan,
    ]
    requests = list(
        enumerate(
            (account, low, high)
            for account in (None, 1, 7)
            for low in bounds
            for high in bounds
        )
    )
    schema = "request_id long, account_id long, low_value double, high_value double"
    requests_df = spark.createDataFrame(
        [(i, *request) for i, request in requests] * 2, schema
    ).coalesce(1)

    def search_plaintext(account, low, high):
        account_values = [
            pay
            for _, row_account, pay in rows
            if pay is not None and account in (None, row_account)
        ]
        matches = [
            pay
            for pay in account_values
            if (low is None or low <= pay) and (high is None or pay <= high)
        ]
        return len(matches), min(matches, default=None), max(matches, default=None)

    result_df = disguise.search_frequency_hiding(
        requests_df, encoded.coded, spark.read.parquet(f"{tmp_path}/keys/ranges")
    )
    assert collect_sorted_tuples(result_df) == [
        (i, *search_plaintext(*request)) for i, request in requests
    ]
