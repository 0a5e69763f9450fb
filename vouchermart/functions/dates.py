"""Date and time helpers for the marketplace's local time zone.

Order times are epoch milliseconds. Dates are derived by integer arithmetic, with no intermediate
timestamp, so the session time zone has no effect.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    trunc,
    try_add,
    unix_date,
)

from vouchermart.functions.numbers import floor_quotient

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Local time is UTC+05:30 all year.
UTC_OFFSET_MS = 19_800_000


def _local_ms(epoch_ms_col: str) -> Column:
    return try_add(epoch_ms_col, lit(UTC_OFFSET_MS))


def local_date(epoch_ms_col: str) -> Column:
    """Convert epoch milliseconds to a local date; null if the input is null or out of range."""
    return date_from_unix_date(
        floor_quotient(_local_ms(epoch_ms_col), DAY_MS).try_cast("int")
    )


def order_date() -> Column:
    """Return the local date of an order's ``createdat``."""
    return local_date("createdat")


def order_month() -> Column:
    """Return the local order date truncated to the first day of the month."""
    return trunc(order_date(), "month")


def order_hour() -> Column:
    """Return the local hour of an order, from 0 to 23."""
    return pmod(floor_quotient(_local_ms("createdat"), HOUR_MS), lit(24)).cast("int")


def day_start_ms(day: date) -> int:
    """Return the start of a local date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS - UTC_OFFSET_MS


def ordered_before(day: date) -> Column:
    """Match orders dated before ``day``. Supports Parquet predicate pushdown."""
    return col("createdat") < day_start_ms(day)


def ordered_by(day: date) -> Column:
    """Match orders dated on or before ``day``. Supports Parquet predicate pushdown."""
    return col("createdat") < day_start_ms(day) + DAY_MS


def calendar_window(date_col: str, *keys: str) -> WindowSpec:
    """Build a window partitioned by ``keys`` and ordered by date, with range frames in days.

    Use it on data already aggregated to one row per key and day, so that partition size is bounded
    by the number of calendar days regardless of skew in the raw data.
    """
    return Window.partitionBy(*keys).orderBy(unix_date(date_col))
