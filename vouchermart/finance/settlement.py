"""Settlement of the amounts the marketplace owes its merchants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc, when

from vouchermart.finance.ledger import is_reversed, ledger_entries
from vouchermart.functions.codes import ACCEPTED, REDEEMED
from vouchermart.functions.dates import calendar_window
from vouchermart.functions.money import major_units, revenue
from vouchermart.functions.numbers import total
from vouchermart.operators.joins import skew_join
from vouchermart.sources import Sources
from vouchermart.staging.catalog import prepaid_deals


def merchant_settlement_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute voucher sales and the amount owed per merchant and order month.

    Vouchers for prepaid deals are due once accepted; all others are due once redeemed. Until then
    their value is held, and a refund or cancellation reverses it. The merchant is owed the due
    value minus the commission and merchant-funded cashback on those vouchers.
    """
    sources = Sources(spark, source_dir)
    amount_cols = ["unitprice", "commission", "merchant_cashback"]
    sales = (
        ledger_entries(sources)
        .withColumn("order_month", trunc("order_date", "month"))
        .groupBy("merchantid", "order_month", "dealid", "status")
        .agg(
            count("*").alias("vouchers"),
            *(F.sum(name).alias(name) for name in amount_cols),
        )
    )
    prepaid = prepaid_deals(sources["deal"]).withColumn("prepaid", lit(True))
    status = col("status")
    is_due = (
        (status == REDEEMED) | ((status == ACCEPTED) & col("prepaid"))
    ).eqNullSafe(True)

    def sum_if(amount_col: str, condition: Column = is_due) -> Column:
        return total(when(condition, col(amount_col)))

    owed = 100 * (sum_if("unitprice") - sum_if("merchant_cashback")) - sum_if(
        "commission"
    )
    cumulative_owed = F.sum("owed").over(calendar_window("order_month", "merchantid"))
    return (
        skew_join(sales, prepaid, "dealid", "left")
        .groupBy("merchantid", "order_month")
        .agg(
            F.sum("vouchers").alias("voucher_count"),
            major_units(F.sum("unitprice")).alias("sold_value"),
            major_units(sum_if("unitprice", is_reversed())).alias("reversed_value"),
            major_units(sum_if("unitprice", ~is_reversed() & ~is_due)).alias(
                "held_value"
            ),
            major_units(sum_if("unitprice")).alias("due_value"),
            revenue(sum_if("commission")).alias("commission_charged"),
            major_units(sum_if("merchant_cashback")).alias("cashback_charged"),
            owed.alias("owed"),
        )
        .withColumn("owed_to_date", revenue(cumulative_owed))
        .withColumn("owed", revenue("owed"))
    )
