"""Convert strings and timestamps to the doubles used to build keys.

A string is numeric if, after trimming characters up to U+0020, it is ASCII decimal notation (optional sign,
point, exponent and ``d`` or ``f`` suffix), a hexadecimal float, ``inf`` or ``infinity`` (case-insensitive). It is
parsed to the nearest double, with negative zero normalized to zero. ``NaN`` and all other strings are non-numeric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(number: float) -> str:
    """Return SQL for a double constant without losing precision."""
    return f"double('{float(number)!r}')"


def is_finite(column: str) -> str:
    """Return a SQL predicate that is false for NaN and infinite values, and null for null input."""
    return f"(abs({column}) < double('inf'))"


def to_fixed_point(column: str, decimals: int) -> str:
    """Return SQL for ``floor(x * 10**decimals + 0.5)`` as a double, even if the result would overflow a long."""
    scaled = f"({column} * 1e{decimals} + 0.5D)"
    return f"IF(abs({scaled}) < {2**52}, double(floor({scaled})), {scaled})"


def round_to_decimals(column: str, decimals: int) -> str:
    """Return SQL that rounds a double to ``decimals`` places, removing encode/decode round-trip error."""
    return f"({to_fixed_point(column, decimals)} / 1e{decimals})"


def epoch_microseconds(column: str) -> str:
    """Return SQL that converts a TIMESTAMP_NTZ to Unix epoch microseconds, regardless of the session time zone."""
    return f"(({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND)"


def with_number(
    df: DataFrame, column: str = "value", name: str = "value", *, infinite: bool = False
) -> DataFrame:
    """Parse ``column`` into ``name`` as a finite double, or null. Set ``infinite`` to also allow infinite values."""
    # The generator blocks predicate pushdown, so downstream filters never parse the string again.
    parsed_df = df.withColumn(
        name, expr(f"explode(array(try_cast({quoted(column)} AS double) + 0D))")
    )
    is_valid = f"NOT isnan({name})" if infinite else is_finite(name)
    return parsed_df.withColumn(name, expr(f"IF({is_valid}, {name}, NULL)"))


def finite_numbers(
    df: DataFrame, column: str = "value", *extra_columns: str
) -> DataFrame:
    """Filter to rows where ``column`` is a finite number, selecting ``extra_columns`` and the parsed ``value``."""
    non_null_df = df.filter(f"{quoted(column)} IS NOT NULL")
    return (
        with_number(non_null_df, column)
        .select(*extra_columns, "value")
        .filter("value IS NOT NULL")
    )
