"""Report on failed checkouts recovered by a later paid order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, try_subtract, when

from vouchermart.functions import codes
from vouchermart.functions.dates import DAY_MS
from vouchermart.functions.money import major_units
from vouchermart.operators.running import running_min, with_running_aggregates_by_key
from vouchermart.sources import Sources
from vouchermart.staging.orders import orders_by_customer


def unpaid_order_recovery(
    spark: SparkSession, source_dir: str, within_ms: int = DAY_MS
) -> DataFrame:
    """Return each unpaid order with the customer's next paid order within ``within_ms``, if any.

    Each customer's orders are scanned in descending time order with a running minimum of the paid
    orders, which avoids joining unpaid orders to paid orders.
    """
    header = Sources(spark, source_dir)["order_header"]
    customer_orders = orders_by_customer(
        header.filter(col("ispaid").isin(codes.PAID, codes.UNPAID)),
        "totalprice",
        codes.is_paid().alias("paid"),
    )
    paid_order = when(col("paid"), struct("createdat", "orderid", "totalprice"))
    # Unpaid orders sort first on timestamp ties, so they only match strictly later paid orders.
    with_next_paid = with_running_aggregates_by_key(
        customer_orders,
        keys=["customerid"],
        order=[desc("createdat"), "paid", "orderid"],
        next_paid=running_min(paid_order),
    )
    delay = try_subtract(col("next_paid.createdat"), col("createdat"))
    is_recovered = delay <= within_ms
    return with_next_paid.filter(~col("paid")).select(
        "orderid",
        "customerid",
        when(is_recovered, col("next_paid.orderid")).alias("recovered_by"),
        when(is_recovered, delay).alias("delay_ms"),
        when(is_recovered, major_units("next_paid.totalprice")).alias(
            "recovered_value"
        ),
    )
