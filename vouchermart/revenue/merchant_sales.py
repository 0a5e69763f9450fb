"""Merchant sales trends and revenue concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, try_divide, when

from vouchermart.functions.dates import calendar_window, order_date
from vouchermart.functions.money import major_units, revenue
from vouchermart.functions.numbers import wide_product
from vouchermart.operators.running import (
    running_row_number,
    running_sum,
    with_running_aggregates,
)
from vouchermart.sources import Sources
from vouchermart.staging.orders import paid_lines
from vouchermart.staging.sales import aggregate_sales
from vouchermart.storage import materialize


def merchant_trailing_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily and trailing 7- and 28-day gross billing per merchant and day with sales.

    ``growth`` is the ratio of the last 28 calendar days to the prior 28.
    """
    sources = Sources(spark, source_dir)
    lines = paid_lines(
        sources["order_header"], sources["order_line"], order_date().alias("order_date")
    ).filter(col("merchantid").isNotNull() & col("order_date").isNotNull())

    def trailing_billing(days: int, offset_days: int = 0) -> Column:
        window = calendar_window("order_date", "merchantid").rangeBetween(
            1 - days - offset_days, -offset_days
        )
        return coalesce(F.sum("billing").over(window), lit(0))

    billing_by_period = {
        "gb": col("billing"),
        "gb_7d": trailing_billing(7),
        "gb_28d": trailing_billing(28),
        "gb_prior_28d": trailing_billing(28, offset_days=28),
    }
    return (
        aggregate_sales(lines, "merchantid", "order_date")
        .withColumns(billing_by_period)
        .select(
            "merchantid",
            "order_date",
            *(major_units(period).alias(period) for period in billing_by_period),
            try_divide("gb_28d", "gb_prior_28d").alias("growth"),
        )
    )


def merchant_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank merchants with positive gross revenue, adding the cumulative share and an ABC tier.

    Tier A is the merchants needed to reach 80% of revenue, and B those needed to reach 95%.
    """
    sources = Sources(spark, source_dir)
    lines = sources["order_line"].filter(col("merchantid").isNotNull())
    merchant_revenue = materialize(
        aggregate_sales(paid_lines(sources["order_header"], lines), "merchantid")
        .filter(col("commission") > 0)
        .select("merchantid", "commission")
    )
    ranked = with_running_aggregates(
        merchant_revenue,
        keys=[],
        order=[desc("commission"), "merchantid"],
        revenue_rank=running_row_number(),
        so_far=running_sum("commission"),
    ).withColumn("overall", merchant_revenue.agg(F.sum("commission")).scalar())

    def is_prior_share_below(percent: int) -> Column:
        prior_total = col("so_far") - col("commission")
        return wide_product(prior_total, lit(100)) < wide_product(
            "overall", lit(percent)
        )

    return ranked.select(
        "merchantid",
        revenue("commission").alias("gr"),
        "revenue_rank",
        revenue("so_far").alias("cumulative_gr"),
        (col("so_far") / col("overall")).alias("cumulative_share"),
        when(is_prior_share_below(80), "A")
        .when(is_prior_share_below(95), "B")
        .otherwise("C")
        .alias("tier"),
    )
