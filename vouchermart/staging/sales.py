"""Sales views and measures shared across reports.

Measures stay integers through every level of aggregation and are converted to major units last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from vouchermart.functions.dates import order_date
from vouchermart.functions.money import commission, major_units, revenue
from vouchermart.functions.numbers import total
from vouchermart.operators.joins import union_by_name
from vouchermart.operators.key_groups import aggregate_by_key
from vouchermart.operators.sizing import repartition_by_keys, estimate_task_count
from vouchermart.staging.orders import paid_lines
from vouchermart.staging.outlets import daily_reports

# The key columns of a listing, as named in order lines.
MERCHANT_DEAL_KEYS = ["merchantid", "dealid"]


def dated_sales(header: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct paid lines with a non-null merchant, deal and order ``day``."""
    return paid_lines(
        header.filter(col("createdat").isNotNull()),
        lines.filter(col("merchantid").isNotNull() & col("dealid").isNotNull()),
        order_date().alias("day"),
    )


def aggregate_sales(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate order lines by ``keys`` into ``line_count``, ``billing`` and ``commission``."""
    return lines.groupBy(*keys).agg(
        count("*").alias("line_count"),
        total("unitprice").alias("billing"),
        total(commission()).alias("commission"),
    )


def union_reports_and_sales(
    outlets: DataFrame, header: DataFrame, lines: DataFrame
) -> DataFrame:
    """Union ``daily_reports`` with daily ``aggregate_sales``, partitioned by listing.

    Both sides are aggregated to one row per listing and day before the union, so a listing has at
    most two rows per day, and more listings increase the task count rather than the task size.
    """
    daily_sales = aggregate_by_key(
        dated_sales(header, lines),
        "dealid",
        lambda df: aggregate_sales(df, *MERCHANT_DEAL_KEYS, "day"),
        lines,
    )
    num_partitions = estimate_task_count(union_by_name(outlets, lines))
    return repartition_by_keys(
        union_by_name(daily_reports(outlets), daily_sales),
        num_partitions,
        *MERCHANT_DEAL_KEYS,
    )


def sales_totals() -> list[Column]:
    """Return aggregates that roll up ``aggregate_sales`` to ``line_count``, ``gb`` and ``gr``."""
    return [
        total("line_count").alias("line_count"),
        major_units(total("billing")).alias("gb"),
        revenue(total("commission")).alias("gr"),
    ]
