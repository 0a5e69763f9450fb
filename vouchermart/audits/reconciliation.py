"""Reconciliation of order headers against order lines and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from vouchermart.functions.codes import is_paid
from vouchermart.functions.dates import order_date
from vouchermart.functions.money import major_units
from vouchermart.operators.joins import union_by_name
from vouchermart.sources import Sources
from vouchermart.staging.payments import has_failed, has_succeeded, reported_payments


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose header total and voucher total differ, or where either is missing.

    A voucher with multiple versions is counted once, at its highest price.
    """
    sources = Sources(spark, source_dir)
    vouchers = (
        sources["order_line"]
        .groupBy("orderid", "orderlineid")
        .agg(coalesce(F.max("unitprice"), lit(0)).alias("price"))
    )
    headers = sources["order_header"].select(
        "orderid", "totalprice", lit(1).alias("header")
    )
    order_totals = (
        union_by_name(vouchers, headers)
        .groupBy("orderid")
        .agg(
            count("header").alias("headers"),
            count("price").alias("voucher_count"),
            F.max("totalprice").alias("header_total"),
            F.sum("price").alias("line_total"),
        )
    )
    difference = col("header_total") - col("line_total")
    finding = (
        when(col("headers") == 0, "NO_HEADER")
        .when(col("voucher_count") == 0, "NO_LINES")
        .when(col("header_total").isNull(), "NO_TOTAL")
        .when(difference != 0, "MISMATCH")
    )
    return order_totals.filter(finding.isNotNull()).select(
        "orderid",
        finding.alias("finding"),
        "voucher_count",
        major_units("header_total").alias("header_total"),
        major_units("line_total").alias("line_total"),
        major_units(difference).alias("difference"),
    )


def paid_flag_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose paid flag, which gross billing relies on, contradicts their payments."""
    sources = Sources(spark, source_dir)
    headers = sources["order_header"].select(
        "orderid", "payable", is_paid().alias("paid"), order_date().alias("order_date")
    )
    payments = reported_payments(sources["payment_transaction"]).select(
        "orderid", "status"
    )
    payment_summary = (
        union_by_name(headers, payments)
        .groupBy("orderid")
        .agg(
            F.max("paid").alias("paid"),
            F.max("order_date").alias("order_date"),
            F.max("payable").alias("payable"),
            count("status").alias("payment_count"),
            count_if(has_succeeded()).alias("success_count"),
            count_if(has_failed()).alias("failure_count"),
        )
    )
    # Payments without a header have a null "paid" flag, so they produce no finding.
    paid = col("paid")
    has_success = col("success_count") > 0
    finding = (
        when(paid & (col("payment_count") == 0), "PAID_NO_PAYMENT")
        .when(paid & ~has_success, "PAID_NO_SUCCESS")
        .when(~paid & has_success, "UNPAID_WITH_SUCCESS")
    )
    return payment_summary.filter(finding.isNotNull()).select(
        "orderid",
        finding.alias("finding"),
        "order_date",
        major_units("payable").alias("payable_amount"),
        "payment_count",
        "success_count",
        "failure_count",
    )
