"""The arithmetic of a key, as built-in expressions over column names.

Keys are compared bit for bit and one last-bit difference can move a split, so the order of the
operations in each formula is part of its definition. A zero denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def end_point_line() -> dict[str, Column]:
    """Width, gradient and intercept of the line from ``(min_id, min_value)`` to ``(max_id, max_value)``."""
    gradient = "try_divide(max_value - min_value, max_id - min_id)"
    return {
        "width": expr("max_value - min_value"),
        "gradient": expr(gradient),
        "intercept": expr(f"min_value - {gradient} * min_id"),
    }


def line_residual() -> dict[str, Column]:
    """What the line predicts at ``id``, and its vertical distance from ``value``."""
    return {
        "prediction": expr("gradient * id + intercept"),
        "difference": expr("abs(gradient * id + intercept - value)"),
    }


def quadratic_curve(x: str, q: str, z: str) -> Column:
    """A bucket's curve at ``x``, for its quadratic coefficient ``q`` and scale factor ``z``."""
    return expr(f"{z} * ({q} * ({x}) * ({x}) + ({x}))")


def quadratic_coefficient(gradient: str, intercept: str) -> Column:
    """The bend of the curve that flattens a bucket with this line; none if the line meets the origin."""
    return expr(f"IF({intercept} = 0, 0D, {gradient} / (2 * {intercept}))")


def is_non_monotonic(q: str, width: str) -> Column:
    """Whether the curve stops rising before the end of its bucket."""
    return expr(f"1 + 2 * {q} * {width} <= 0")


def min_scale_factor(q: str, width: str) -> Column:
    """The least scale factor that keeps numbers one unit apart at least two units apart."""
    return expr(f"IF({q} >= 0, 2D, try_divide(2, 1 + {q} * (2 * {width} - 1)))")


def scale_factor(k: str, n: str, q: str, width: str, least: str) -> Column:
    """The factor that stretches a bucket of ``n`` rows to ``k * n``, but not below ``least``; null if either is."""
    wanted = f"try_divide({k} * {n}, {q} * {width} * {width} + {width})"
    return expr(
        f"CASE WHEN {wanted} > {least} THEN {wanted} WHEN {wanted} <= {least} THEN {least} END"
    )


def rescale(x: str, source: tuple[str, str], target: tuple[str, str]) -> Column:
    """Map ``x`` linearly from the range ``source`` onto the range ``target``."""
    (low, high), (start, end) = source, target
    return expr(
        f"{start} + try_divide({x} - {low}, {high} - {low}) * ({end} - {start})"
    )
