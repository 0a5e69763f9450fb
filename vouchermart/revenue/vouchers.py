"""Voucher outcome and aging reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, datediff, lit, when

from vouchermart.functions import codes
from vouchermart.functions.dates import order_date, order_month, ordered_by
from vouchermart.functions.money import major_units
from vouchermart.functions.numbers import total
from vouchermart.operators.joins import skew_join
from vouchermart.periods import YEAR_END
from vouchermart.sources import Sources
from vouchermart.staging.catalog import deal_terms
from vouchermart.staging.orders import paid_lines, paid_orders


def deal_type_voucher_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize voucher outcomes by order month for prepaid, postpaid and raffle deals.

    A deal is postpaid, or a raffle, if any of its units is, so each line counts in one class.
    """
    sources = Sources(spark, source_dir)
    lines = paid_lines(
        sources["order_header"],
        sources["order_line"],
        order_month().alias("order_month"),
    )
    deal_types = deal_terms(sources["offer"], sources["deal"]).select(
        "dealid",
        codes.deal_type(array_contains("postpaid", True)).alias("dealtype"),
        codes.flag(array_contains("raffle", True)).alias("is_raffle"),
    )
    status = col("status")
    outcomes = {
        label.lower(): status == code for code, label in codes.VOUCHER_STATUSES.items()
    }
    outcomes["other_status"] = status.isNull() | ~status.isin(*codes.VOUCHER_STATUSES)
    status_counts = lines.groupBy("order_month", "dealid", "status").count()
    return (
        skew_join(status_counts, deal_types, "dealid", "left")
        .groupBy("order_month", "dealtype", "is_raffle")
        .agg(
            F.sum("count").alias("line_count"),
            *(
                total(when(condition, col("count"))).alias(name)
                for name, condition in outcomes.items()
            ),
        )
        .withColumn("redemption_rate", col("redeemed") / col("line_count"))
        .withColumn("refund_rate", col("refunded") / col("line_count"))
    )


def unredeemed_voucher_aging(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Report the liability for paid vouchers still open on ``as_of``, by merchant and age band.

    A voucher is open if it was accepted and no version of it is redeemed, refunded or cancelled.
    """
    sources = Sources(spark, source_dir)
    open_vouchers = (
        sources["order_line"]
        .groupBy("orderid", "orderlineid")
        .agg(
            F.max(codes.voucher_stage()).alias("furthest_status"),
            F.max("merchantid").alias("merchantid"),
            F.max("unitprice").alias("price"),
        )
        .filter(col("furthest_status") == codes.ACCEPTED)
    )
    sale_dates = paid_orders(
        sources["order_header"].filter(ordered_by(as_of)), order_date().alias("day")
    )
    age_days = datediff(lit(as_of), "day")
    age_band = (
        when(age_days <= 30, "0-30")
        .when(age_days <= 90, "31-90")
        .when(age_days <= 180, "91-180")
        .otherwise("181+")
    )
    return (
        skew_join(open_vouchers, sale_dates, "orderid")
        .groupBy("merchantid", age_band.alias("age_band"))
        .agg(
            count("*").alias("voucher_count"),
            major_units(total("price")).alias("open_value"),
            F.min("day").alias("oldest_date"),
        )
    )
