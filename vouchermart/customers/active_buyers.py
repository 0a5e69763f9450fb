"""Approximate distinct buyer counts for any date range, using daily HyperLogLog sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from vouchermart.functions.codes import is_paid
from vouchermart.functions.dates import order_date
from vouchermart.sources import Sources
from vouchermart.staging.orders import filter_attributable_orders
from vouchermart.storage import publish

# HyperLogLog with 2^14 registers: at most 16 KB per day and a standard error of 0.8%.
LOG2_REGISTERS = 14

TRAILING_DAYS = (1, 7, 30)


def daily_buyer_sketches(headers: DataFrame) -> DataFrame:
    """Build a ``sketch`` of paying customers per ``order_date``. Duplicate rows have no effect."""
    return (
        filter_attributable_orders(headers.filter(is_paid()))
        .groupBy(order_date().alias("order_date"))
        .agg(hll_sketch_agg("customerid", LOG2_REGISTERS).alias("sketch"))
    )


def estimate_distinct_buyers(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct buyers from ``start_date`` to ``end_date``, inclusive."""
    sketches_in_range = sketches.filter(col("order_date").between(start_date, end_date))
    return sketches_in_range.agg(_merged_estimate(col("sketch"))).first()[0]


def approx_trailing_buyers(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active buyers for every day with a purchase.

    Overwrites the ``approx_trailing_buyers`` table with the estimates and ``daily_buyer_sketches``
    with the underlying sketches, which ``estimate_distinct_buyers`` can query for any other range.
    """
    headers = Sources(spark, source_dir)["order_header"]
    sketches = publish(
        daily_buyer_sketches(headers), "daily_buyer_sketches", target_dir
    )
    age_days = col("age")
    estimates = (
        sketches.withColumn("age", explode(lit(list(range(max(TRAILING_DAYS))))))
        .withColumn("order_date", date_add("order_date", age_days))
        .join(sketches.select("order_date"), "order_date", "left_semi")
        .groupBy("order_date")
        .agg(
            *(
                _merged_estimate(when(age_days < days, col("sketch"))).alias(
                    f"buyers_{days}d"
                )
                for days in TRAILING_DAYS
            )
        )
    )
    return publish(estimates, "approx_trailing_buyers", target_dir)


def _merged_estimate(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))
