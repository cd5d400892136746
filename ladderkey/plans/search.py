"""Search and reporting queries on ``coded_amounts``, which stores codes under multiple keys and no plaintext."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderkey.jobs import store
from ladderkey.jobs.sorted_store import SortedStore
from ladderkey.operators import changes, coded_analytics, range_search
from ladderkey.sources.tables import AMOUNT_DECIMALS, Tables
from ladderkey.workspace import run_folder

PAGE_SIZE = 10
TOP_PLACES = 3
BAND_CUTS = (0, 100, 1000, 10000)


def rewrite_range_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each request to code bounds under each monotone key, after clipping it to the key's value range."""
    tables = Tables(spark, data_dir)
    key_ring = tables.key_ring()
    ranges = range_search.rewrite_requests(
        tables.requests(), key_ring, key_ring.monotone
    )
    return ranges.select("request_id", "key_id", "is_empty", "low_code", "high_code")


def coded_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that match each request's code bounds and account filter, and their distinct keys."""
    tables = Tables(spark, data_dir)
    return range_search.count_matches(
        tables.requests(), tables.read("coded_amounts"), tables.key_ring()
    )


def coded_range_first_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of results for each request: up to ten decoded matches, by ascending amount."""
    tables = Tables(spark, data_dir)
    return range_search.get_first_page(
        tables.requests(), tables.read("coded_amounts"), tables.key_ring(), PAGE_SIZE
    )


def coded_top_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three decodable amounts per account, decoded so that they are comparable across keys."""
    tables = Tables(spark, data_dir)
    return coded_analytics.top_amounts_per_account(
        tables.read("coded_amounts"), tables.key_ring(), TOP_PLACES
    )


def coded_order_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and the exact minimum, lower median and maximum amount per key and account segment.

    Rows whose account is unknown or has no segment are grouped under a null segment.
    """
    tables = Tables(spark, data_dir)
    return coded_analytics.order_statistics(
        tables.read("coded_amounts"), tables.read("accounts"), tables.key_ring()
    )


def coded_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decodable rows and distinct accounts per month and ``band``, the number of ``BAND_CUTS`` <= the amount."""
    tables = Tables(spark, data_dir)
    return coded_analytics.band_histogram(
        tables.read("coded_amounts"), tables.key_ring(), BAND_CUTS
    )


def coded_equality_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate bookings: records that match a stored row on account and amount under any monotone key."""
    tables = Tables(spark, data_dir)
    records = tables.numbers("record_id", "account_id")
    return coded_analytics.find_matching_amounts(
        records, tables.read("coded_amounts"), tables.key_ring()
    )


def write_sorted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted store for range searches and return each row's ``sort_position`` by code within its key."""
    sorted_df = store.write_sorted_codes(
        Tables(spark, data_dir).read("coded_amounts"), run_folder(spark, "sorted")
    )
    return sorted_df.select("coded_id", "key_id", "code", "sort_position")


def search_sorted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sorted store matches per request and monotone key, with the position and id of the first and last match."""
    tables = Tables(spark, data_dir)
    return _sorted_store(tables).search(
        tables.read("range_requests"), tables.key_ring()
    )


def append_sorted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the amounts and merge them into the sorted store; ``origin`` distinguishes new from existing rows."""
    tables = Tables(spark, data_dir)
    sorted_store = _sorted_store(tables)
    sorted_store.append(tables.read("amounts"), tables.key_ring())
    return sorted_store.read()


def delete_sorted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store as in ``append_sorted_codes``, then remove records whose latest valid change is a delete."""
    tables = Tables(spark, data_dir)
    sorted_store = _sorted_store(tables)
    sorted_store.append(tables.read("amounts"), tables.key_ring())
    latest_changes = changes.latest_per_record(
        changes.valid_changes(tables.read("amount_changes"))
    )
    sorted_store.delete(
        latest_changes.filter("deleted").selectExpr(
            "'new' AS origin", "record_id AS row_id"
        )
    )
    return sorted_store.read()


def coded_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return statements of each account's exact monthly total and running balance across decodable keys."""
    tables = Tables(spark, data_dir)
    inputs = tables.read("coded_amounts"), tables.key_ring()
    return store.write_statements(
        *inputs, AMOUNT_DECIMALS, run_folder(spark, "statements")
    )


def _sorted_store(tables: Tables) -> SortedStore:
    folder = run_folder(tables.spark, "sorted")
    store.write_sorted_codes(tables.read("coded_amounts"), folder)
    return SortedStore(tables.spark, folder)
