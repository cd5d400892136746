"""Helpers for comparing query results against reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ladderkey.sources.tables import SCHEMAS

# Floating-point sums are order-dependent, so these are compared with a tolerance. Other doubles must match exactly.
SUMMED_COLUMNS = {
    "mean_difference",
    "mean_position",
    "entropy_bits",
    "slope",
    "center_value",
    "r_squared",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the standard tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in SUMMED_COLUMNS
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in SUMMED_COLUMNS:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatches = [
                (actual_row, expected_row)
                for actual_row, expected_row in row_pairs
                if not _values_equal(actual_row[name], expected_row[name])
            ]
            assert (
                not mismatches
            ), f"{len(mismatches)} rows differ in {name}, first {mismatches[0]}"


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _values_equal(actual: object, expected: object) -> bool:
    return actual == expected or (actual != actual and expected != expected)
