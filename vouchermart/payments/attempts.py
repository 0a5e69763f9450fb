"""Reports on payment attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, when

from vouchermart.functions import codes
from vouchermart.functions.dates import calendar_window, order_date, order_month
from vouchermart.functions.money import major_units
from vouchermart.functions.numbers import total, wide_product
from vouchermart.sources import Sources
from vouchermart.staging.orders import group_by_order, orders, with_order_facts
from vouchermart.staging.payments import completed_attempts, has_failed


def gateway_daily_failures(
    spark: SparkSession,
    source_dir: str,
    baseline_days: int = 28,
    alert_factor: int = 2,
    alert_failures: int = 5,
) -> DataFrame:
    """Compare each gateway's daily cash attempt failure rate with its trailing baseline.

    A day is flagged if it has at least ``alert_failures`` failures and at least ``alert_factor``
    times the failure rate of the preceding ``baseline_days``. Attempts have no timestamp, so the
    order date is used.
    """
    sources = Sources(spark, source_dir)
    order_dates = orders(
        sources["order_header"].filter(col("createdat").isNotNull()),
        order_date().alias("order_date"),
    )
    attempts = completed_attempts(sources["payment_transaction"], codes.CASH)
    gateway = codes.decode("paymentmode", codes.PAYMENT_GATEWAYS)
    daily_counts = (
        group_by_order(attempts.filter(col("orderid").isNotNull()))
        .join(order_dates)
        .rows()
        .groupBy("order_date", gateway.alias("payment_gateway"))
        .agg(
            count("*").alias("attempts"),
            count_if(has_failed()).alias("failures"),
            count_if(has_failed() & (col("failurereason") == codes.TIMEOUT)).alias(
                "timeouts"
            ),
        )
    )
    baseline_window = calendar_window("order_date", "payment_gateway").rangeBetween(
        -baseline_days, -1
    )
    baseline_attempts = F.sum("attempts").over(baseline_window)
    baseline_failures = F.sum("failures").over(baseline_window)
    # Compare the rates by cross-multiplying, so a rate exactly at the threshold triggers an alert.
    meets_threshold = wide_product("failures", baseline_attempts) >= wide_product(
        alert_factor * baseline_failures, "attempts"
    )
    return daily_counts.withColumns(
        {
            "failure_rate": col("failures") / col("attempts"),
            "baseline_rate": baseline_failures / baseline_attempts,
            "is_alert": (col("failures") >= alert_failures)
            & meets_threshold.eqNullSafe(True),
        }
    )


def payment_mix_and_retries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders paid first time, paid after a retry or lost, by month, platform and tender.

    An order is lost if cash or credit failed and never succeeded. It is recovered if it had
    failures but every tender that failed also had a successful attempt.
    """
    sources = Sources(spark, source_dir)

    def all_attempts_failed(tender_code: int) -> Column:
        """Return whether every attempt with this tender failed, or null if there were none."""
        return bool_and(when(col("transactiontype") == tender_code, has_failed()))

    attempts = (
        completed_attempts(sources["payment_transaction"])
        .groupBy("orderid")
        .agg(
            count("*").alias("attempts"),
            bool_or(has_failed()).alias("any_failed"),
            all_attempts_failed(codes.CASH).alias("cash_lost"),
            all_attempts_failed(codes.CREDIT).alias("credit_lost"),
        )
    )
    has_cash = col("cash_lost").isNotNull()
    has_credit = col("credit_lost").isNotNull()
    tender = (
        when(has_cash & has_credit, "BOTH")
        .when(has_cash, "CASH")
        .when(has_credit, "CREDIT")
        .otherwise("NONE")
    )
    is_lost = (col("cash_lost") | col("credit_lost")).eqNullSafe(True)
    month = order_month().alias("order_month")
    return (
        with_order_facts(
            orders(sources["order_header"], month, "source", "payable"), attempts
        )
        .groupBy("order_month", col("source").alias("platform"), tender.alias("tender"))
        .agg(
            count("*").alias("order_count"),
            total("attempts").alias("attempt_count"),
            count_if(~col("any_failed")).alias("clean_orders"),
            count_if(col("any_failed") & ~is_lost).alias("recovered_orders"),
            count_if(is_lost).alias("lost_orders"),
            major_units(total(when(is_lost, col("payable")))).alias("lost_value"),
        )
    )
