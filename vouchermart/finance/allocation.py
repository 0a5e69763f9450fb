"""Allocation of order-level costs to vouchers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchermart.functions.money import major_units
from vouchermart.operators.apportion import apportion
from vouchermart.sources import Sources
from vouchermart.staging.orders import ORDER_COSTS, group_by_order, order_costs


def voucher_cost_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's promotion and merchant cashback to its vouchers, pro rata by price.

    The reporting tables repeat these amounts on every voucher. The allocated shares sum exactly to
    the order amounts in minor units, so they are additive over any set of vouchers.
    """
    sources = Sources(spark, source_dir)

    def get_voucher_prices(lines: DataFrame) -> DataFrame:
        return lines.groupBy("orderid", "orderlineid").agg(
            F.max("unitprice").alias("price")
        )

    costs = order_costs(sources["order_header"], sources["order_bom"])
    vouchers = (
        group_by_order(sources["order_line"]).apply(get_voucher_prices).join(costs)
    )
    return apportion(vouchers, ORDER_COSTS, weight="price", item="orderlineid").select(
        "orderid",
        "orderlineid",
        major_units("promotion").alias("promo_share"),
        major_units("merchant_cashback").alias("merchant_cashback_share"),
    )
