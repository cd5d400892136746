"""Tests that every exact query matches its reference SQL bit for bit."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ladderkey.errors import UnusableInput
from ladderkey.plans import steps
from ladderkey.plans.catalog import all_queries, get_reference_sql
from tests import odd_tables
from tests.comparing import assert_same_rows, run_sql
from tests.limits import lowered_limits

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# Step queries only expose intermediate results of a job that is tested end to end here.
END_TO_END_JOBS = [
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__ != steps.__name__
]
QUERIES_REQUIRING_TWO_VALUES = {
    *(
        "build_key_file",
        "encode_csv_with_key_file",
        "spline_residuals",
        "bucketize_values",
        "split_tree",
    ),
    *(
        "export_bucket_members",
        "reload_bucket_members",
        "build_monotone_key",
        "scale_buckets",
        "width_lookups",
    ),
    *(
        "flat_bounds",
        "flat_values",
        "encode_table",
        "encode_event_times",
        "compare_under_shared_key",
    ),
    *(
        "bucket_fit_errors",
        "fit_bucket_lines",
        "threshold_sweep",
        "tune_threshold",
        "bucketize_by_error",
    ),
    *(
        "merge_small_buckets",
        "sampled_buckets",
        "cut_coarser_key",
        "rebuild_key_from_counts",
    ),
    *("decode_table", "resume_key_file", "restore_coded_csv", "renew_store_key"),
    *(
        "encode_to_target_distribution",
        "encode_hiding_repeats",
        "search_hidden_repeats",
    ),
}


@pytest.fixture(scope="class")
def runs(request, spark, folder):
    """Yield futures for the class's selected queries, run concurrently because one query leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, folder).toArrow(), QUERIES[name])
        for name in names
    }
    pool.shutdown(cancel_futures=True)


def assert_matches_reference_sql(runs, folder, name):
    assert_same_rows(
        runs[name].result(), run_sql(get_reference_sql(QUERIES[name]), folder)
    )


class TestStandardTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(data_root):
        return f"{data_root}/sf0.001"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_reference_sql(self, runs, folder, name):
        assert_matches_reference_sql(runs, folder, name)


class TestOddRows:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(odd_dir):
        return odd_dir

    @pytest.mark.parametrize("name", END_TO_END_JOBS)
    def test_matches_reference_sql(self, runs, folder, name):
        assert_matches_reference_sql(runs, folder, name)


class TestOddRowsUnderLargeDataPlans(TestOddRows):
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(spark, odd_dir):
        with lowered_limits(spark):
            yield odd_dir


class TestWithoutData:
    @pytest.fixture(scope="class")
    @staticmethod
    def folder(tmp_path_factory):
        """Populate the key, dataset and request tables, and leave all other tables empty."""
        populated = {"issued_keys", "key_buckets", "datasets", "range_requests"}
        tables = {
            name: rows if name in populated else []
            for name, rows in odd_tables.generate_tables().items()
        }
        return odd_tables.write_tables(tmp_path_factory.mktemp("no-data"), tables)

    @pytest.mark.parametrize(
        "name",
        [
            name
            for name in QUERIES
            if name in END_TO_END_JOBS or name not in QUERIES_WITH_SQL
        ],
    )
    def test_handles_empty_input(self, runs, folder, name):
        if name in QUERIES_REQUIRING_TWO_VALUES:
            with pytest.raises(UnusableInput, match="two distinct"):
                runs[name].result()
        elif name in QUERIES_WITH_SQL:
            assert_matches_reference_sql(runs, folder, name)
        elif name == "approx_range_counts":
            assert runs[name].result()["estimated_rows"].to_pylist() == [0] * 500
        else:
            assert runs[name].result().num_rows == 0
