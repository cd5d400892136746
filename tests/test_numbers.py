"""Tests for parsing strings as numbers. The malformed inputs are synthetic."""

import math
from datetime import datetime

from ladderkey.functions.numbers import (
    double_sql,
    epoch_microseconds,
    finite_numbers,
    with_number,
)

VALID_NUMBERS = {
    "+2": 2.0,
    "007": 7.0,
    ".5": 0.5,
    "5.": 5.0,
    "1E1": 10.0,
    "\x00 2\t\x1f": 2.0,
    "1.5d": 1.5,
    "0.1F": 0.1,
    "0x1p3": 8.0,
    "-0X1.8P-1f": -0.75,
    "0." + "3" * 60: 1 / 3,
    "1e-999": 0.0,
    "1e999": math.inf,
    "INF": math.inf,
    " +Infinity\t": math.inf,
    "-inf": -math.inf,
}
INVALID_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "nan",
        "-NaN",
        "N/A",
        "1,5",
        "1,200.00",
        "1_000",
        "$5",
        "1e",
        ".",
        "--4",
        "0x10",
        "infd",
    ),
    *("\N{NO-BREAK SPACE}1", "\N{FULLWIDTH DIGIT ONE}", "\N{MINUS SIGN}1", "1\x7f"),
]


def test_parses_valid_numbers_and_returns_null_for_invalid_text(spark):
    text_df = spark.createDataFrame(
        [(text,) for text in [*VALID_NUMBERS, *INVALID_NUMBERS]], "`the text` string"
    )
    parsed = dict(with_number(text_df, "the text", infinite=True).collect())
    assert parsed == {**VALID_NUMBERS, **dict.fromkeys(INVALID_NUMBERS)}
    finite_values = [row.value for row in finite_numbers(text_df, "the text").collect()]
    assert sorted(finite_values) == sorted(
        filter(math.isfinite, VALID_NUMBERS.values())
    )


def test_negative_zero_is_normalized(spark):
    (row,) = finite_numbers(
        spark.createDataFrame([("-0.0",)], "value string")
    ).collect()
    assert math.copysign(1, row.value) == 1


def test_downstream_filters_do_not_repeat_parsing(spark, odd_dir):
    filtered_df = finite_numbers(
        spark.read.parquet(f"{odd_dir}/amounts.parquet")
    ).filter("value > 1 AND value < 5")
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("try_cast")
        == 1
    )


def test_double_literals_are_exact(spark):
    doubles = [
        0.1,
        -5e-324,
        1.7976931348623157e308,
        math.nextafter(0.3, 1),
        math.inf,
        -math.inf,
    ]
    assert list(spark.range(1).selectExpr(*map(double_sql, doubles)).first()) == doubles


def test_epoch_microseconds_ignores_session_time_zone(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 0, 7)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59)
    df = spark.createDataFrame([(in_dst_gap,), (before_epoch,)], "t timestamp_ntz")
    assert [row[0] for row in df.selectExpr(epoch_microseconds("t")).collect()] == [
        1710037800000007,
        -1000000,
    ]
