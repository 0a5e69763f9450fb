"""Live tables fed by streams of orders, order lines and payments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from vouchermart.functions import codes
from vouchermart.functions.dates import order_date, order_hour
from vouchermart.functions.money import commission, major_units, revenue
from vouchermart.operators.joins import filter_by_keys, skew_join, union_by_name
from vouchermart.staging.orders import orders
from vouchermart.staging.payments import has_failed, has_succeeded, reported_payments
from vouchermart.storage import KeyedTable, staged
from vouchermart.streaming.live_table import LiveTable, add_totals, deduplicate_stream


def amount_if_paid(amount_column: str) -> Column:
    """Return the amount in major units, or 0 if it is null or the order isn't ``paid``."""
    return major_units(coalesce(when(col("paid"), col(amount_column)), lit(0)))


def deduplicate_orders(headers: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``orderid``, ``createdat``, ``paid``, ``totalprice`` and ``columns``."""
    is_paid = codes.is_paid().alias("paid")
    return deduplicate_stream(
        headers.select("orderid", "createdat", is_paid, "totalprice", *columns)
    )


def hourly_orders(headers: DataFrame, target_dir: str) -> LiveTable:
    """Maintain order counts and paid value by local date, hour and platform from ``headers``."""
    keys = ["order_date", "order_hour", "platform"]
    table = KeyedTable(headers.sparkSession, f"{target_dir}/hourly_orders", keys)
    amounts_df = deduplicate_orders(
        headers.filter(col("createdat").isNotNull()), "source"
    ).select(
        order_date().alias("order_date"),
        order_hour().alias("order_hour"),
        col("source").alias("platform"),
        lit(1).cast("long").alias("order_count"),
        col("paid").cast("long").alias("paid_orders"),
        amount_if_paid("totalprice").alias("paid_value"),
    )
    return LiveTable(amounts_df, table, partial(add_totals, table))


def daily_deal_billing(
    lines: DataFrame, header: DataFrame, target_dir: str
) -> LiveTable:
    """Maintain billing and revenue by order date, merchant and deal from a stream of order lines.

    ``header`` is a static table in which each batch looks up only its own orders. Billing covers
    paid orders, while revenue covers all orders. Lines without a matching header are dropped.
    """
    keys = ["order_date", "merchantid", "dealid"]
    table = KeyedTable(lines.sparkSession, f"{target_dir}/daily_deal_billing", keys)

    def apply_batch(batch_id: int, batch_df: DataFrame) -> None:
        with staged(batch_df, table.spark) as new_lines_df:
            (matched_headers_df,) = filter_by_keys(
                [header], new_lines_df.select("orderid")
            )
            orders_df = orders(
                matched_headers_df,
                codes.is_paid().alias("paid"),
                order_date().alias("order_date"),
            )
            amounts_df = skew_join(new_lines_df, orders_df, "orderid").select(
                *keys,
                lit(1).cast("long").alias("line_count"),
                amount_if_paid("unitprice").alias("gb"),
                revenue(coalesce(commission(), lit(0))).alias("gr"),
            )
            add_totals(table, batch_id, amounts_df)

    return LiveTable(deduplicate_stream(lines), table, apply_batch)


def order_payment_outcome(
    headers: DataFrame, payments: DataFrame, target_dir: str
) -> LiveTable:
    """Maintain the current payment outcome of each order from header and payment streams.

    Both streams update one small aggregate per order, emitted once a header and a payment have
    arrived in either order. Unlike a stream-stream join, this keeps no raw rows in state.
    """
    table = KeyedTable(
        headers.sparkSession, f"{target_dir}/order_payment_outcome", ["orderid"]
    )
    orders_df = headers.withColumns({"date_": order_date(), "ordered": lit(True)})
    attempts_df = reported_payments(payments).select(
        "orderid", "transactiontype", "status"
    )

    def flag_payment_type(payment_type: int) -> Column:
        return F.max(when(col("transactiontype") == payment_type, 1))

    outcomes_df = (
        union_by_name(orders_df, attempts_df)
        .groupBy("orderid")
        .agg(
            F.max("customerid").alias("user_id"),
            F.max("date_").alias("date_"),
            major_units(F.max("payable")).alias("payable_amount"),
            flag_payment_type(codes.CASH).alias("cash_payment"),
            flag_payment_type(codes.CREDIT).alias("credit_payment"),
            codes.overall_status(bool_or(has_failed())).alias("transaction_status_"),
            bool_or(has_succeeded()).alias("has_success"),
            bool_or("ordered").alias("ordered"),
        )
        .filter(col("ordered") & col("has_success").isNotNull())
        .drop("ordered")
    )
    return LiveTable(outcomes_df, table, table.upsert)
