"""Reconciliation of sales with outlet reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct, when

from vouchermart.functions.dates import calendar_window
from vouchermart.operators.joins import skew_join, union_by_name
from vouchermart.sources import Sources
from vouchermart.staging.outlets import daily_reports
from vouchermart.staging.sales import (
    MERCHANT_DEAL_KEYS,
    dated_sales,
    union_reports_and_sales,
    sales_totals,
)
from vouchermart.storage import materialize


def outlet_day_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return live flag, sales and days since last sale per listing and day with a report or sale.

    ``is_live`` is null on a day with sales but no report.
    """
    sources = Sources(spark, source_dir)
    activity = union_reports_and_sales(
        sources["outlets_open_with_deals"],
        sources["order_header"],
        sources["order_line"],
    )
    last_sale_date = F.max(when(col("line_count") > 0, col("day"))).over(
        calendar_window("day", *MERCHANT_DEAL_KEYS)
    )
    return (
        activity.groupBy("day", *MERCHANT_DEAL_KEYS)
        .agg(F.max("is_live").alias("is_live"), *sales_totals())
        .withColumn("days_since_sale", datediff("day", last_sale_date))
        .withColumnRenamed("day", "activity_date")
    )


def sales_outside_live_days(
    spark: SparkSession, source_dir: str, max_report_age: int = 1
) -> DataFrame:
    """Return paid sales made while the listing's latest report was missing, not live or stale.

    The as-of report lookup runs once per listing and sale date, not once per sale.
    """
    sources = Sources(spark, source_dir)
    vouchers = sources["order_line"].select(
        "orderid", "orderlineid", *MERCHANT_DEAL_KEYS
    )
    sales = materialize(
        dated_sales(sources["order_header"], vouchers)
        .groupBy("orderid", *MERCHANT_DEAL_KEYS, "day")
        .agg(count("*").alias("voucher_count"))
    )
    reports = daily_reports(sources["outlets_open_with_deals"])
    sale_days = sales.select(*MERCHANT_DEAL_KEYS, "day").distinct()
    finding = (
        when(col("latest").isNull(), "NO_REPORT")
        .when(col("latest.is_live") == 0, "NOT_LIVE")
        .when(datediff("day", "latest.day") > max_report_age, "STALE")
    )
    flagged_days = (
        union_by_name(reports.withColumn("report", struct("day", "is_live")), sale_days)
        .withColumn(
            "latest", F.max("report").over(calendar_window("day", *MERCHANT_DEAL_KEYS))
        )
        .filter(col("report").isNull() & finding.isNotNull())
    )
    return skew_join(sales, flagged_days, [*MERCHANT_DEAL_KEYS, "day"]).select(
        "orderid",
        *MERCHANT_DEAL_KEYS,
        col("day").alias("order_date"),
        "voucher_count",
        col("latest.day").alias("report_date"),
        finding.alias("finding"),
    )
