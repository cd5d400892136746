"""Tests for text column profiling results and shuffle volume, using synthetic records."""

from ladderkey.operators.profiling import profile_text
from tests.metering import metered

ROWS = 4000
SCHEMA = "id long, category string, value string"


def test_distinct_counts_limit_shuffle_and_avoid_expand(spark):
    source_df = spark.range(ROWS, numPartitions=4).selectExpr(
        "id", "'rent' AS category", "string(id % 1000) AS value"
    )
    profile_df = profile_text(source_df, "category", "id")
    with metered(spark) as metrics:
        assert profile_df.collect() == [
            ("rent", "finite", ROWS, ROWS, 1000, 1000, 0, 999)
        ]
    assert metrics.rows_shuffled < 2.5 * ROWS
    assert "Expand" not in profile_df._jdf.queryExecution().optimizedPlan().toString()


def test_counts_are_exact_with_nulls_duplicate_ids_and_equivalent_numeric_strings(
    spark,
):
    finite_rows = [
        (1, "a", "1"),
        (1, "a", "1"),
        (1, "a", " 1.0"),
        (2, "a", "-0"),
        (None, "a", "0"),
    ]
    other_rows = [
        (1, "a", "NaN"),
        (3, "a", "x"),
        (4, "a", "-inf"),
        (None, "A", None),
        (5, None, None),
        (5, None, " "),
    ]
    profile_df = profile_text(
        spark.createDataFrame([*finite_rows, *other_rows], SCHEMA), "category", "id"
    )
    assert profile_df.orderBy("category", "kind").collect() == [
        (None, "missing", 2, 1, 1, None, None, None),
        ("A", "missing", 1, 0, 0, None, None, None),
        ("a", "finite", 5, 2, 4, 2, 0, 1),
        ("a", "infinite", 1, 1, 1, None, None, None),
        ("a", "not_number", 2, 2, 2, None, None, None),
    ]


def test_empty_input_returns_empty_profile(spark):
    assert profile_text(spark.createDataFrame([], SCHEMA), "category", "id").isEmpty()
