"""Transformations that build the five order tables from their input tables.

All operations are keyed by order. Vouchers are shuffled by order once, and the two intermediate
tables are bucketed so downstream loads read them already partitioned. Rows are deduplicated as
early as their columns allow. Every later join matches each row to either one row or a set of
distinct rows, so its wider result needs no further deduplication.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    getbit,
    lit,
    posexplode,
    raise_error,
    when,
)

from vouchermart.functions import codes
from vouchermart.functions.dates import order_date
from vouchermart.functions.money import commission, discount, major_units, revenue
from vouchermart.operators.joins import union_by_name
from vouchermart.operators.key_groups import KeyGroups, aggregate_by_key
from vouchermart.operators.sizing import repartition_by_keys
from vouchermart.staging.orders import group_by_order, merchant_cashback, orders
from vouchermart.staging.payments import reported_payments

BILLING_COLUMNS = [
    "date_",
    "orderid",
    "user_id",
    "platform",
    "merchantid",
    "dealid",
    "ispaid",
    "totalprice_",
    "promocode",
    "promoamount_",
    "order_status",
    "voucher_id",
    "nb_cashback",
    "merchant_cashback",
    "gb",
    "gr",
]
OUTCOME_COLUMNS = [
    "cash_payment",
    "credit_payment",
    "transaction_status_",
    "payment_gateway_",
    "failure_reason_",
]

# All (gateway, failure reason) pairs for a cash outcome. The bitmask holds at most 64 pairs.
GATEWAYS = [None, *dict.fromkeys(codes.PAYMENT_GATEWAYS.values())]
REASONS = [None, *dict.fromkeys(codes.FAILURE_REASONS.values())]
CASH_DETAILS = list(product(GATEWAYS, REASONS))

# Name of the order ID column in each of the three voucher tables.
VOUCHER_ORDER = "a_orderid_header"
BILLING_ORDER = "orderid_"
FINAL_ORDER = "_orderid"

# High-cardinality ID columns of the five tables: each value occurs only a few times per file.
ID_COLUMNS = [
    "orderid",
    VOUCHER_ORDER,
    BILLING_ORDER,
    FINAL_ORDER,
    "user_id",
    "voucher_id",
    "merchantid",
    "dealid",
]


def order_vouchers(header: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per voucher version, joined to its order, with amounts in major units.

    Gross billing (``gb``) is the voucher's price if the order is paid. Gross revenue (``gr``) is
    its commission, paid or not. The order's total and promotion repeat on each of its vouchers, so
    summing them over rows overcounts.
    """
    versions = group_by_order(
        lines.withColumn("status", codes.voucher_stage())
    ).distinct()
    return (
        _join_order_headers(versions, header)
        .labelled_rows()
        .withColumnRenamed("orderid", VOUCHER_ORDER)
    )


def vouchers_with_cashback(vouchers: DataFrame, bom: DataFrame) -> DataFrame:
    """Drop pricing terms from ``order_vouchers`` and add order-level merchant-funded cashback."""
    grouped = group_by_order(vouchers.withColumnRenamed(VOUCHER_ORDER, "orderid"))
    billing = _with_cashback(grouped.apply(_drop_pricing_terms), bom)
    return billing.labelled_rows().withColumnRenamed("orderid", BILLING_ORDER)


def credit_payments(payments: DataFrame) -> DataFrame:
    """Return one row per order and distinct credit payment outcome."""
    return _distinct_attempts(payments, codes.CREDIT)


def cash_payments(payments: DataFrame) -> DataFrame:
    """Return one row per order and distinct cash payment outcome."""
    return _distinct_attempts(payments, codes.CASH)


def vouchers_with_outcomes(
    billing: DataFrame, cash: DataFrame, credit: DataFrame
) -> DataFrame:
    """Join each row of ``vouchers_with_cashback`` to the payment outcomes of its order.

    Orders without a reported payment are dropped, and those with several outcomes fan out.
    """
    grouped = group_by_order(billing.withColumnRenamed(BILLING_ORDER, "orderid"))
    return _with_outcomes(grouped, order_outcomes(cash, credit))


def billing_rows(header: DataFrame, lines: DataFrame, bom: DataFrame) -> DataFrame:
    """Build ``vouchers_with_cashback`` directly from the sources, shuffling the lines once."""
    billing = billing_groups(header, lines, bom)
    return billing.labelled_rows().withColumnRenamed("orderid", BILLING_ORDER)


def final_order_rows(
    header: DataFrame, lines: DataFrame, bom: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build ``vouchers_with_outcomes`` directly from the sources, shuffling the lines once."""
    return _with_outcomes(
        billing_groups(header, lines, bom), payment_outcomes(payments)
    )


def billing_groups(header: DataFrame, lines: DataFrame, bom: DataFrame) -> KeyGroups:
    """Return the rows of ``vouchers_with_cashback``, still grouped by ``orderid``."""
    return _with_cashback(billed_vouchers(header, lines), bom)


def billed_vouchers(header: DataFrame, lines: DataFrame) -> KeyGroups:
    """Return the rows of ``billing_groups`` before the merchant cashback join."""
    return _join_order_headers(group_by_order(lines), header).apply(_drop_pricing_terms)


def payment_outcomes(payments: DataFrame) -> DataFrame:
    """Build ``order_outcomes`` directly from the payment attempts."""
    cash = _decode_attempts(payments, codes.CASH)
    credit = _decode_attempts(payments, codes.CREDIT)
    return order_outcomes(
        cash, credit, reported_payments(payments).dropna(subset="orderid")
    )


def order_outcomes(
    cash: DataFrame, credit: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Return each order's distinct combinations of cash and credit outcomes, using one shuffle.

    A combination has failed if either part has. Gateway and failure reason describe the cash part.
    An order's ``CASH_DETAILS`` are aggregated into bitmasks, so it takes a few bytes regardless of
    the number of attempts, and Spark uses hash aggregation instead of sorting sets of records.
    See ``KeyGroups.of`` for ``source``.
    """
    is_failed = col("transaction_status").eqNullSafe(
        codes.PAYMENT_STATUSES[codes.FAILED]
    )
    is_cash = col("cash_payment").isNotNull()
    is_credit = col("credit_payment").isNotNull()
    detail_index = _label_index("payment_gateway", GATEWAYS) * len(
        REASONS
    ) + _label_index("failure_reason", REASONS)
    detail_bit = call_function("shiftleft", lit(1).cast("long"), detail_index)
    attempts = union_by_name(cash.withColumn("bit", when(is_cash, detail_bit)), credit)
    payment_summary = aggregate_by_key(
        attempts.filter(col("orderid").isNotNull()),
        "orderid",
        lambda df: df.groupBy("orderid").agg(
            F.max("cash_payment").alias("cash_payment"),
            F.max("credit_payment").alias("credit_payment"),
            bit_or("bit").alias("cash_tried"),
            bit_or(when(is_failed, col("bit"))).alias("cash_failed"),
            bit_or(when(~is_failed, col("bit"))).alias("cash_passed"),
            bool_or(is_credit & is_failed).alias("credit_failed"),
            bool_or(is_credit & ~is_failed).alias("credit_passed"),
        ),
        source,
    )

    def get_cash_mask(column: str) -> Column:
        """Return a cash bitmask. No cash counts as one non-failed part with null details."""
        return when(is_cash, col(column)).otherwise(
            1 << CASH_DETAILS.index((None, None))
        )

    passed_mask = when(col("credit_passed") | ~is_credit, get_cash_mask("cash_passed"))
    failed_mask = when(col("credit_failed"), get_cash_mask("cash_tried")).otherwise(
        col("cash_failed")
    )
    gateway, reason = (
        lit(list(labels))[col("detail")] for labels in zip(*CASH_DETAILS)
    )
    return (
        payment_summary.select(
            "*", posexplode(array(passed_mask, failed_mask)).alias("failed", "bits")
        )
        .filter(col("bits").isNotNull())
        .withColumn("detail", explode(lit(list(range(len(CASH_DETAILS))))))
        .filter(getbit("bits", "detail") == 1)
        .select(
            "orderid",
            "cash_payment",
            "credit_payment",
            codes.overall_status(col("failed") == 1),
            gateway,
            reason,
        )
        .toDF("orderid", *OUTCOME_COLUMNS)
    )


def _label_index(column: str, labels: list[str | None]) -> Column:
    """Return the index of the column's value in ``labels``. An unknown label fails the job."""
    cases = (when(col(column).eqNullSafe(label), i) for i, label in enumerate(labels))
    return coalesce(*cases, raise_error(concat(lit(f"unknown {column}: "), column)))


def _decode_attempts(payments: DataFrame, tender: int) -> DataFrame:
    return reported_payments(payments, tender).select(
        "orderid",
        lit(1).alias("cash_payment" if tender == codes.CASH else "credit_payment"),
        codes.decode("paymentmode", codes.PAYMENT_GATEWAYS).alias("payment_gateway"),
        codes.decode("failurereason", codes.FAILURE_REASONS).alias("failure_reason"),
        codes.decode("status", codes.PAYMENT_STATUSES).alias("transaction_status"),
    )


def _distinct_attempts(payments: DataFrame, tender: int) -> DataFrame:
    return aggregate_by_key(
        _decode_attempts(payments, tender),
        "orderid",
        lambda df: df.distinct(),
        payments,
    )


def _build_copartitioned_lookup(
    vouchers: KeyGroups, df: DataFrame, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate ``df`` by order in small tasks, then co-partition it with ``vouchers``.

    A lookup with more partitions would reshuffle the vouchers, whose partitions become buckets.
    """
    return repartition_by_keys(
        aggregate_by_key(df, "orderid", agg_fn), vouchers.tasks, "orderid"
    )


def _join_order_headers(lines: KeyGroups, header: DataFrame) -> KeyGroups:
    header_columns = [
        col("customerid").alias("user_id"),
        col("source").alias("platform"),
        "ispaid",
        major_units("totalprice").alias("totalprice_"),
        order_date().alias("date_"),
        "promocode",
        major_units(discount()).alias("promoamount_"),
    ]
    header_lookup = _build_copartitioned_lookup(
        lines, header, lambda df: orders(df, *header_columns)
    )
    output_columns = [
        *header_lookup.columns,
        major_units("unitprice").alias("unitprice_"),
        major_units("flatcommission").alias("flatcommission_"),
        "marginpercentage",
        codes.decode("status", codes.VOUCHER_STATUSES).alias("order_status"),
        "merchantid",
        "dealid",
        major_units("cashbackamount").alias("nb_cashback"),
        col("orderlineid").alias("voucher_id"),
        when(codes.is_paid(), major_units("unitprice")).alias("gb"),
        revenue(commission()).alias("gr"),
    ]
    return lines.join(header_lookup).apply(lambda df: df.select(output_columns))


def _drop_pricing_terms(vouchers: DataFrame) -> DataFrame:
    """Drop price, commission and margin, then deduplicate the voucher versions."""
    return vouchers.drop("unitprice_", "flatcommission_", "marginpercentage").distinct()


def _with_cashback(vouchers: KeyGroups, bom: DataFrame) -> KeyGroups:
    cashback = _build_copartitioned_lookup(vouchers, bom, merchant_cashback).withColumn(
        "merchant_cashback", major_units("merchant_cashback")
    )
    return vouchers.join(cashback, "left").apply(lambda df: df.select(BILLING_COLUMNS))


def _with_outcomes(billing: KeyGroups, outcomes: DataFrame) -> DataFrame:
    return (
        billing.spread()
        .join(outcomes)
        .rows()
        .select(*BILLING_COLUMNS, *OUTCOME_COLUMNS)
        .withMetadata("orderid", {})
        .withColumnRenamed("orderid", FINAL_ORDER)
    )
