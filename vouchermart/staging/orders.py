"""Deduplicated orders and order lines, and their cashback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from vouchermart.functions.codes import is_paid, voucher_stage
from vouchermart.functions.money import discount
from vouchermart.operators.key_groups import KeyGroups

# Order-level cost columns.
ORDER_COSTS = ("promotion", "merchant_cashback")


def orders(header: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per order, partitioned by order: ``orderid`` and the given columns.

    Headers with the same id are duplicates, so an arbitrary one is kept.
    """
    return header.select("orderid", *columns).dropDuplicates(["orderid"])


def paid_orders(header: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per paid order: ``orderid`` and the given columns."""
    return orders(header.filter(is_paid()), *columns)


def filter_attributable_orders(header: DataFrame) -> DataFrame:
    """Filter to headers with non-null ``customerid`` and ``createdat``, which excludes guests."""
    return header.filter(col("customerid").isNotNull() & col("createdat").isNotNull())


def purchases(header: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per attributable paid order: ``orderid``, ``customerid`` and ``columns``."""
    return paid_orders(filter_attributable_orders(header), "customerid", *columns)


def group_by_order(df: DataFrame) -> KeyGroups:
    """Group rows read from storage by ``orderid`` for per-order operations."""
    return KeyGroups.of(df, "orderid")


def orders_by_customer(header: DataFrame, *columns: Column | str) -> KeyGroups:
    """Group distinct attributable orders by ``customerid``, with ``createdat`` and ``columns``."""
    customer_orders = filter_attributable_orders(header).select(
        "orderid", "customerid", "createdat", *columns
    )
    return KeyGroups.of(customer_orders, "customerid").distinct()


def paid_lines(
    header: DataFrame, lines: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Return the distinct ``lines`` of paid orders, with the given order columns.

    To deduplicate on a subset of the line columns, select only those in ``lines``.
    """
    return (
        group_by_order(lines)
        .distinct()
        .join(paid_orders(header, *order_columns))
        .rows()
    )


def paid_merchants(
    header: DataFrame, lines: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Return one row per paid order and non-null merchant, with the given order columns."""
    order_merchants = lines.filter(col("merchantid").isNotNull()).select(
        "orderid", "merchantid"
    )
    return paid_lines(header, order_merchants, *order_columns)


def aggregate_lines_by_order(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate ``lines`` and aggregate them to one row per ``orderid``."""
    return (
        group_by_order(lines)
        .distinct()
        .apply(lambda df: df.groupBy("orderid").agg(*aggregates))
    ).rows()


def current_voucher_lines(lines: DataFrame, voucher_keys: Sequence[str]) -> DataFrame:
    """Return the current line of each voucher, identified by ``voucher_keys``.

    Lines have no timestamp, so the known status latest in the voucher lifecycle is kept. Ties go to
    the greatest status code and then to the greatest other values in column order, nulls lowest.
    """
    other_columns = lines.drop(*voucher_keys, "status").columns
    return (
        lines.groupBy(*voucher_keys)
        .agg(F.max(struct(voucher_stage(), "status", *other_columns)).alias("winner"))
        .select(*voucher_keys, "winner.*")
        .select(lines.columns)
    )


def merchant_cashback(bom: DataFrame) -> DataFrame:
    """Sum the cashback entries of each order that has any, in minor units.

    Entries are not deduplicated, because a resent entry is indistinguishable from a second one.
    """
    return bom.groupBy("orderid").agg(
        F.sum("cashbackamount").alias("merchant_cashback")
    )


def order_costs(header: DataFrame, bom: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per order: ``columns`` and ``ORDER_COSTS`` in minor units, 0 if unknown."""
    order_promotions = orders(header, discount().alias("promotion"), *columns)
    return with_order_facts(order_promotions, merchant_cashback(bom)).fillna(
        0, list(ORDER_COSTS)
    )


def with_order_facts(df: DataFrame, *fact_dfs: DataFrame) -> DataFrame:
    """Left-join DataFrames that, like ``df``, have been aggregated to one row per ``orderid``.

    They are already partitioned by the join key, so the sort-merge joins have no shuffle or skew.
    """
    for fact_df in fact_dfs:
        df = df.join(fact_df.hint("merge"), "orderid", "left")
    return df
