"""Promo code usage and abuse detection. Code matching ignores case and surrounding spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    try_add,
    when,
    zeroifnull,
)

from vouchermart.functions.codes import is_paid, promo_code
from vouchermart.functions.dates import DAY_MS, order_date
from vouchermart.functions.money import discount, major_units
from vouchermart.functions.numbers import total
from vouchermart.operators.running import running_sum, with_running_aggregates_by_key
from vouchermart.sources import Sources
from vouchermart.staging.orders import (
    filter_attributable_orders,
    orders,
    orders_by_customer,
)


def promo_code_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each promo code's orders, with value, discount and new buyers from paid orders."""
    header = Sources(spark, source_dir)["order_header"].withColumn(
        "promo_code", promo_code()
    )
    paid_only_columns = {
        "customerid": col("customerid"),
        "value": col("totalprice"),
        "discount": discount(),
        "day": order_date(),
    }
    promo_orders = orders(
        header.filter(col("promo_code").isNotNull()),
        "promo_code",
        is_paid().alias("paid"),
        *(
            when(is_paid(), value).alias(name)
            for name, value in paid_only_columns.items()
        ),
    )
    usage = promo_orders.groupBy("promo_code").agg(
        count("*").alias("order_count"),
        count_if("paid").alias("paid_orders"),
        count_distinct("customerid").alias("buyer_count"),
        major_units(total("value")).alias("order_value"),
        major_units(total("discount")).alias("discount"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    new_buyer_counts = (
        filter_attributable_orders(header.filter(is_paid()))
        .groupBy("customerid")
        .agg(min_by("promo_code", struct("createdat", "orderid")).alias("promo_code"))
        .groupBy("promo_code")
        .count()
    )
    return usage.join(new_buyer_counts, "promo_code", "left").select(
        "promo_code",
        "order_count",
        "paid_orders",
        "buyer_count",
        coalesce("count", lit(0)).alias("new_buyers"),
        "order_value",
        "discount",
        "first_date",
        "last_date",
    )


def promo_reuse_bursts(
    spark: SparkSession, source_dir: str, min_uses: int = 3
) -> DataFrame:
    """Find paid orders where a customer has used a code at least ``min_uses`` times in 24 hours.

    Each use emits a +1 event at order time and a -1 event a day later. The sliding count is then a
    running sum, which is linear in the number of uses and parallelizes even for one customer.
    """
    header = Sources(spark, source_dir)["order_header"].filter(
        is_paid() & promo_code().isNotNull()
    )
    promo_orders = orders_by_customer(
        header,
        promo_code().alias("promo_code"),
        zeroifnull(discount()).alias("discount"),
    )
    # At each timestamp, +1 and -1 events sort before the sign 0 query events that read the count.
    created_at = col("createdat")
    sign = col("sign")
    events = array(
        struct(created_at.alias("moment"), lit(1).alias("sign")),
        struct(created_at.alias("moment"), lit(0).alias("sign")),
        struct(try_add(created_at, lit(DAY_MS)).alias("moment"), lit(-1).alias("sign")),
    )
    running_totals = with_running_aggregates_by_key(
        promo_orders.apply(lambda df: df.select("*", inline(events))),
        keys=["customerid", "promo_code"],
        order=[asc_nulls_last("moment"), sign == 0, "orderid"],
        uses_24h=running_sum(sign),
        discount_24h=running_sum(sign * col("discount")),
    )
    return running_totals.filter((sign == 0) & (col("uses_24h") >= min_uses)).select(
        "orderid",
        "customerid",
        "promo_code",
        "createdat",
        "uses_24h",
        major_units("discount_24h").alias("discount_24h"),
    )
