"""Binary search over sorted arrays embedded in the query plan, such as partition boundaries."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    expr,
    from_json,
    get,
    lit,
    try_element_at,
    when,
)

# Unroll the search for arrays up to this size: Spark uses codegen for the unrolled form but interprets the loop.
UNROLLED_SIZE = 31


def long_array_literal(values: Sequence[int]) -> Column:
    """Return a constant array that, unlike ``array(...)``, is a single plan node regardless of its length."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def count_below(sorted_array: Column, max_size: int, value: Column) -> Column:
    """Count the elements less than ``value`` using binary search, returning 0 for null.

    ``sorted_array`` must be in ascending order and have at most ``max_size`` elements.
    """

    def search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        return when(get(sorted_array, mid) < value, search(mid + 1, high)).otherwise(
            search(low, mid)
        )

    if 0 < max_size <= UNROLLED_SIZE:
        return search(0, max_size)
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(max_size.bit_length() or 1))
    )

    def advance(offset: Column, stride: Column) -> Column:
        return when(
            try_element_at(sorted_array, offset + stride) < value, offset + stride
        ).otherwise(offset)

    return aggregate(expr(f"array({strides})"), lit(0), advance)
