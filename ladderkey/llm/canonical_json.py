"""JSON canonicalization with built-in Spark functions: sorted keys, no extra whitespace, and normalized numbers.

Numbers are formatted per RFC 8785, so ``1e2`` and ``100.0`` become ``100``, and ``0.00000010`` becomes ``1e-7``. Unlike
in the RFC, they are reformatted as text and never converted to a double, so no precision is lost. String contents are
preserved, except that unpaired surrogates, which UTF-8 cannot encode, become question marks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    exists,
    length,
    lit,
    ltrim,
    md5,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    rtrim,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a string, a number, or the text in between. Possessive quantifiers avoid backtracking, so it takes linear time.
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[-\d][-+.\deE]*+|[^-"\d]++'
_NUMBER_PATTERN = r"^(-?)(\d+)\.?(\d*)[eE]?(.*)"
_PLAIN_INTEGER_PATTERN = r"(?:0|-?[1-9]\d{0,17}+)(?![.eE\d])"
# Matches JSON whose numbers all fit in a long and are already canonical. Digits inside strings are ignored.
_PLAIN_TEXT_PATTERN = rf'^(?:{_STRING_PATTERN}|{_PLAIN_INTEGER_PATTERN}|[^-"\d]++)*+\z'


def given(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once no matter how often it is referenced."""
    # Plain indexing would recompute the data type of the whole expression for every row.
    return element_at(transform(array(value), func), 1)


def parse_strict_json(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one JSON value with no duplicate keys."""

    def parse_with_sentinel(sentinel: Column) -> Column:
        """Append a sentinel to detect trailing content, since Spark's parser stops after the first value."""

        def extract_value(pair: Column) -> Column:
            return when(
                try_variant_get(pair, "$[1]", "string") == sentinel,
                try_variant_get(pair, "$[0]", "variant"),
            )

        return given(
            try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]'))),
            extract_value,
        )

    return given(md5(text), parse_with_sentinel)


def canonicalize_json(text: Column, parsed: Column) -> Column:
    """Return the canonical form of ``text``, or null if ``parsed`` (its ``parse_strict_json`` result) is null."""

    def canonicalize_with_quoted_numbers(marker: Column) -> Column:
        """Sort keys with the parser, temporarily quoting numbers as strings so that it does not round them."""
        prefix = concat(lit('"'), marker)
        suffix = concat(marker, lit('"'))
        quoted = _transform_numbers(
            text, lambda number: concat(prefix, _spelling(number), suffix)
        )
        return replace(replace(to_json(try_parse_json(quoted)), prefix), suffix)

    use_fast_path = parsed.isNull() | text.rlike(_PLAIN_TEXT_PATTERN)
    return when(use_fast_path, to_json(parsed)).otherwise(
        given(md5(text), canonicalize_with_quoted_numbers)
    )


def comparable(value: Column) -> Column:
    """Serialize a variant so that equal values produce identical strings."""
    text = to_json(value)
    return when(text.rlike(_PLAIN_TEXT_PATTERN), text).otherwise(
        _transform_numbers(text, _spelling)
    )


def has_infinite_number(text: Column) -> Column:
    """Return whether the JSON text contains a number that overflows to infinity when parsed as a double."""
    is_infinite = exists(
        _tokenize(text),
        lambda token: F.abs(token.try_cast("double")).eqNullSafe(float("inf")),
    )
    return when(~text.rlike(_PLAIN_TEXT_PATTERN), is_infinite).otherwise(False)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _transform_numbers(text: Column, func: Callable[[Column], Column]) -> Column:
    tokens = transform(
        _tokenize(text),
        lambda token: when(token.rlike(_NUMBER_PATTERN), func(token)).otherwise(token),
    )
    return array_join(tokens, "")


def _spelling(number: Column) -> Column:
    """Canonicalize a number literal, leaving it unchanged if its exponent does not fit in 32 bits."""
    sign, integer, fraction, exponent = (
        regexp_extract(number, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    significand = ltrim(concat(integer, fraction), lit("0"))
    shift = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("long")
    point_pos = shift + length(significand) - length(fraction)
    parts = struct(
        rtrim(significand, lit("0")).alias("digits"), point_pos.alias("point")
    )
    return when(significand == "", "0").otherwise(
        coalesce(concat(sign, given(parts, _format_number)), number)
    )


def _format_number(parts: Column) -> Column:
    """Format a number from its significant ``digits`` and the position of its decimal ``point``."""
    digits = parts["digits"]
    point_pos = parts["point"]

    def insert_point(position: Column) -> Column:
        return rtrim(overlay(digits, lit("."), position.cast("int") + 1, 0), lit("."))

    def zeros(count: Column) -> Column:
        return repeat(lit("0"), count.cast("int"))

    exponent_suffix = concat(
        when(point_pos > 0, "e+").otherwise("e"), (point_pos - 1).cast("string")
    )
    return (
        when(
            point_pos.between(1, 21),
            concat(insert_point(point_pos), zeros(point_pos - length(digits))),
        )
        .when(point_pos.between(-5, 0), concat(lit("0."), zeros(-point_pos), digits))
        .otherwise(concat(insert_point(lit(1)), exponent_suffix))
    )
