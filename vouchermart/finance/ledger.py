"""The voucher ledger: one row per sold voucher, with additive amounts.

The reporting tables repeat a voucher for each of its versions and payment outcomes, and an order's
promotion and cashback on each voucher. The ledger records every amount once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from vouchermart.functions import codes
from vouchermart.functions.dates import order_date
from vouchermart.functions.money import commission, major_units, revenue
from vouchermart.functions.numbers import total
from vouchermart.operators.apportion import apportion
from vouchermart.sources import Sources
from vouchermart.staging.orders import (
    ORDER_COSTS,
    group_by_order,
    current_voucher_lines,
    order_costs,
)


def ledger_entries(sources: Sources) -> DataFrame:
    """Return the current version of each voucher in a paid order, with ``order_date`` and amounts.

    ``unitprice``, ``cashbackamount`` and the allocated ``promotion`` and ``merchant_cashback`` are
    in minor units; ``commission`` is in hundredths of a minor unit. These amounts are never null.
    """
    paid_orders = sources["order_header"].filter(codes.is_paid())
    vouchers = (
        group_by_order(sources["order_line"])
        .apply(lambda lines: current_voucher_lines(lines, ["orderid", "orderlineid"]))
        .join(
            order_costs(
                paid_orders, sources["order_bom"], order_date().alias("order_date")
            )
        )
    )
    return (
        apportion(vouchers, ORDER_COSTS, weight="unitprice", item="orderlineid")
        .withColumn("commission", commission())
        .fillna(0, ["unitprice", "cashbackamount", "commission"])
    )


def is_reversed() -> Column:
    """Return whether a voucher was refunded or cancelled; never null."""
    return col("status").isin(codes.REFUNDED, codes.CANCELLED).eqNullSafe(True)


def voucher_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per sold voucher, with its current status, allocated costs and net revenue.

    Net revenue is the commission minus the marketplace-funded promotion and cashback.
    A refund or cancellation reverses all three, so net revenue is 0.
    """
    return ledger_entries(Sources(spark, source_dir)).select(
        "order_date",
        "orderid",
        "orderlineid",
        "merchantid",
        "dealid",
        codes.decode("status", codes.VOUCHER_STATUSES).alias("order_status"),
        major_units("unitprice").alias("gb"),
        revenue("commission").alias("gr"),
        major_units("promotion").alias("promo_share"),
        major_units("cashbackamount").alias("own_cashback"),
        major_units("merchant_cashback").alias("merchant_cashback_share"),
        revenue(_net_commission()).alias("net_revenue"),
    )


def deal_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute net revenue per deal after promotions, cashback and refunds, to identify losses.

    ``kept_gb`` is gross billings excluding reversals, and ``net_margin`` is net revenue divided by
    ``kept_gb``. ``loss_vouchers`` counts the vouchers with negative net revenue.
    """
    billings = total(when(~is_reversed(), col("unitprice")))
    net = F.sum(_net_commission())
    return (
        ledger_entries(Sources(spark, source_dir))
        .groupBy("dealid")
        .agg(
            count("*").alias("voucher_count"),
            count_if(is_reversed()).alias("reversed_vouchers"),
            count_if(_net_commission() < 0).alias("loss_vouchers"),
            major_units(billings).alias("kept_gb"),
            revenue(net).alias("net_revenue"),
            (try_divide(net, billings) / 100).alias("net_margin"),
        )
    )


def _net_commission() -> Column:
    marketplace_costs = col("promotion") + col("cashbackamount")
    return when(is_reversed(), 0).otherwise(col("commission") - 100 * marketplace_costs)
