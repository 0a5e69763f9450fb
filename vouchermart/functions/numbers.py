"""Exact integer arithmetic, for results that must not depend on floating-point rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_multiply,
    when,
)
from pyspark.sql.types import DecimalType


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Column inputs through unchanged."""
    return col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def floor_quotient(dividend: Column, divisor: int) -> Column:
    """Perform floor division by a positive constant, rounding towards negative infinity."""
    return quotient(dividend, divisor) - (dividend % divisor < 0).cast("int")


def wide_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two 64-bit integers exactly, using decimals to avoid overflow."""
    return as_column(left).cast("decimal(19,0)") * as_column(right).cast(
        "decimal(19,0)"
    )


def multiply_divmod(
    left: Column, right: Column, divisor: Column
) -> tuple[Column, Column]:
    """Return the quotient and remainder of ``left * right / divisor``, exact beyond 64 bits."""
    products = try_multiply(left, right), wide_product(left, right)
    return (
        coalesce(*(quotient(product, divisor) for product in products)),
        coalesce(*((product % divisor).cast("long") for product in products)),
    )


def fixed_point(units: Column | str, precision: int, scale: int) -> Column:
    """Convert an unscaled integer to a decimal, e.g. 1234 at scale 2 becomes 12.34."""
    return (as_column(units) * lit(Decimal(1).scaleb(-scale))).cast(
        DecimalType(precision, scale)
    )


def rounded_mean(value_sum: Column | str, count: Column | str) -> Column:
    """Average integers to two decimal places, rounding half away from zero; null if count is 0."""
    value_sum = as_column(value_sum)
    count = as_column(count)
    hundredths = quotient(200 * F.abs(value_sum) + count, 2 * nullif(count, lit(0)))
    return fixed_point(when(value_sum < 0, -hundredths).otherwise(hundredths), 5, 2)
