"""Monetary expressions. Sources store minor units; jobs sum them as integers, then convert."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col

from vouchermart.functions.numbers import fixed_point


def major_units(minor_units: Column | str) -> Column:
    """Convert minor units to an exact major-unit amount with two decimal places."""
    return fixed_point(minor_units, 18, 2)


def discount() -> Column:
    """Return an order's promotional discount in minor units."""
    return col("totalprice") - col("payable")


def commission() -> Column:
    """Return the marketplace's commission on an order line, in hundredths of a minor unit.

    A non-null flat commission takes precedence, even if 0; otherwise the margin percentage applies.
    Using hundredths keeps a percentage of the price an integer.
    """
    return coalesce(
        col("flatcommission") * 100, col("marginpercentage") * col("unitprice")
    )


def revenue(commission_units: Column | str) -> Column:
    """Convert a ``commission`` value or sum to exact major units with four decimal places."""
    return fixed_point(commission_units, 18, 4)
