"""Monetary aggregations whose results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def exact_sum(amount: str) -> Column:
    """Sum decimal amounts as decimal(38,2), returning 0 for empty or all-null input."""
    return expr(f"cast(coalesce(sum({amount}), 0) AS decimal(38,2))")


def stable_sum(amount: str) -> Column:
    """Sum double amounts without rounding, returning 0 for empty or all-null input.

    The low-order bits of a floating-point sum depend on row order, which is enough to break a
    ranking tie or cross a segment boundary. Whole cents are therefore summed separately from the
    sub-cent remainder: doubles add integers exactly (up to 2**53) in any order, with no slowdown.
    """
    cents = f"if(abs({amount}) < 1e13, rint(({amount}) * 100), 0)"
    return expr(f"coalesce(sum({cents}) / 100 + sum(({amount}) - {cents} / 100), 0)")


def is_finite(amount: str) -> Column:
    """Check that a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return expr(f"abs({amount}) < double('infinity')")


def finite_or_zero(amount: str) -> Column:
    """Replace null, NaN and infinite amounts with 0."""
    return when(is_finite(amount), expr(amount)).otherwise(0.0)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")
