"""Tests for missing keys, task failures and the physical plan properties that matter at scale."""

import re

import pytest
from pyspark import TaskContext, cloudpickle

from ladderkey.errors import NoCurrentKeyError
from ladderkey.operators import curve, splitting
from ladderkey.plans import encoding, keys, keys_sql, search
from ladderkey.plans.catalog import all_queries, get_reference_sql
from tests import odd_tables
from tests.comparing import assert_same_rows, run_sql

QUERIES = all_queries()


def write_single_mode_tables(mode, folder):
    tables = odd_tables.generate_tables()
    tables["issued_keys"] = [key for key in tables["issued_keys"] if key[1] == mode]
    key_ids = {key[0] for key in tables["issued_keys"]}
    tables["key_buckets"] = [
        bucket for bucket in tables["key_buckets"] if bucket[0] in key_ids
    ]
    return odd_tables.write_tables(folder, tables)


def test_compat_queries_return_no_rows_without_compat_key(spark, tmp_path):
    folder = write_single_mode_tables("monotone", tmp_path)
    for name in (
        "audit_range_answers",
        "repair_code_order",
        "audit_issued_keys",
        "migrate_compat_codes",
    ):
        assert QUERIES[name](spark, folder).isEmpty()


def test_reads_succeed_and_reencoding_fails_without_monotone_key(spark, tmp_path):
    folder = write_single_mode_tables("compat", tmp_path)
    for name in (
        "decode_coded_amounts",
        "coded_range_counts",
        "coded_band_histogram",
        "stream_range_answers",
    ):
        assert_same_rows(
            QUERIES[name](spark, folder).toArrow(),
            run_sql(get_reference_sql(QUERIES[name]), folder),
        )
    for name in ("rotate_key", "migrate_compat_codes"):
        with pytest.raises(NoCurrentKeyError):
            QUERIES[name](spark, folder)


def test_key_build_succeeds_when_first_task_attempts_fail(
    spark, odd_dir, large_data_plans, monkeypatch
):
    def fail_first_attempt(func):
        pickled_func = cloudpickle.dumps(func)

        def wrapper(*args):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("task lost for the test")
            return cloudpickle.loads(pickled_func)(*args)

        return wrapper

    monkeypatch.setattr(curve, "_outline", fail_first_attempt(curve._outline))
    monkeypatch.setattr(
        splitting, "_finish_piece", fail_first_attempt(splitting._finish_piece)
    )
    assert_same_rows(
        keys.build_monotone_key(spark, odd_dir).toArrow(),
        run_sql(keys_sql.BUILD_MONOTONE_KEY, odd_dir),
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        encoding.encode_quadratic,
        encoding.bucket_range_join,
        encoding.decode_coded_amounts,
    ],
)
def test_small_key_uses_broadcast_join_without_shuffle_or_python_udf(
    spark, odd_dir, query
):
    plan = get_executed_plan(query(spark, odd_dir))
    assert "BroadcastHashJoin" in plan
    assert not re.search(
        r"Exchange (hash|range|Single)|NestedLoop|Cartesian|Python|Arrow|memo|stored_at",
        plan,
    )


def test_large_key_uses_salted_equi_join(spark, odd_dir, large_data_plans):
    plan = get_executed_plan(encoding.decode_coded_amounts(spark, odd_dir))
    assert re.search(r"(SortMerge|ShuffledHash)Join \[_cell.*_salt", plan)
    assert not re.search("NestedLoop|Cartesian", plan)


def test_top_rows_per_account_are_limited_before_shuffle(spark, odd_dir):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial",
        get_executed_plan(search.coded_top_per_account(spark, odd_dir)),
    )
