"""Tests for the five order tables: full datasets against their SQL specs, plus edge cases."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_spec,
    make_order_line,
    make_order,
    make_payment,
    collect_sorted_rows,
)
from vouchermart.plans import jobs
from vouchermart.plans.loads import LOADS

TABLES = [name for name, load in LOADS.items() if load.job == "transaction"]


@pytest.mark.parametrize("name", TABLES)
def test_single_table_load_matches_spec(spark, source_dir, name):
    assert_matches_spec(getattr(jobs, name)(spark, source_dir), name, source_dir)


def test_final_table_matches_spec_with_hot_keys(spark, messy_dir, small_hot_keys):
    assert_matches_spec(
        jobs.transaction_refresh(spark, messy_dir), "transaction_final", messy_dir
    )
    assert_matches_spec(
        jobs.transaction_final(spark, messy_dir), "transaction_final", messy_dir
    )


def test_paid_flag_is_required_for_billing_but_not_revenue(table_of):
    vouchers_df = table_of(
        "transaction_headerline",
        order_header=[
            make_order(1, "2024-03-01 00:00", payable=750),
            make_order(2, "2024-02-29 23:59:59.999", ispaid="T", payable=None),
            make_order(3),
        ],
        order_line=[
            make_order_line(1, 10),
            make_order_line(2, 20, flatcommission=0),
            make_order_line(4, 40),
        ],
    )
    assert collect_sorted_rows(
        vouchers_df, "voucher_id", "date_", "promoamount_", "gb", "gr"
    ) == [
        (10, date(2024, 3, 1), Decimal("2.50"), Decimal(10), Decimal(1)),
        (20, date(2024, 2, 29), None, None, Decimal(0)),
    ]


@pytest.mark.parametrize(
    ("name", "statuses"),
    [
        ("transaction_headerline", [None, "Redeemed", "Redeemed", "Refunded"]),
        ("transaction_headerlinebom", [None, "Redeemed", "Refunded"]),
    ],
)
def test_voucher_versions_are_deduplicated_on_output_columns(table_of, name, statuses):
    overrides = [
        {},
        {},
        {"marginpercentage": 20},
        {"status": 16},
        {"status": 98},
        {"status": 99},
    ]
    versions = [
        make_order_line(1, 10, flatcommission=50, **fields) for fields in overrides
    ]
    actual_df = table_of(name, order_header=[make_order(1)] * 2, order_line=versions)
    assert [
        status for (status,) in collect_sorted_rows(actual_df, "order_status")
    ] == statuses


def test_order_cashback_total_is_repeated_on_every_voucher(table_of):
    cashback_entries = [(1, 200), (1, 200), (1, -50), (2, None)]
    billing_df = table_of(
        "transaction_headerlinebom",
        order_header=[make_order(1), make_order(2), make_order(3)],
        order_line=[
            make_order_line(1, 10),
            make_order_line(1, 11),
            make_order_line(2, 20),
            make_order_line(3, 30),
        ],
        order_bom=[
            {"orderid": orderid, "cashbackamount": amount}
            for orderid, amount in cashback_entries
        ],
    )
    assert collect_sorted_rows(billing_df, "voucher_id", "merchant_cashback") == [
        (10, Decimal("3.50")),
        (11, Decimal("3.50")),
        (20, None),
        (30, None),
    ]


def test_cash_attempts_are_filtered_and_deduplicated_by_label(table_of):
    excluded_cases = [
        {"status": 21},
        {"status": None},
        {"paymentflag": 1},
        {"transactiontype": 1},
    ]
    attempts = [
        make_payment(1, paymentmode=4),
        make_payment(1, paymentmode=5),
        make_payment(None, paymentmode=9, status=24, failurereason=1),
        *(make_payment(2, **fields) for fields in excluded_cases),
    ]
    assert collect_sorted_rows(
        table_of("transaction_cash", payment_transaction=attempts)
    ) == [
        (None, 1, None, "timeout", None),
        (1, 1, "Citrus", None, "Successful transaction"),
    ]


def test_final_table_combines_cash_and_credit_outcomes_per_order(table_of):
    def make_credit_payment(orderid, **fields):
        return make_payment(orderid, transactiontype=1, paymentmode=0, **fields)

    final_df = table_of(
        "transaction_final",
        order_header=[make_order(orderid) for orderid in range(1, 7)],
        order_line=[make_order_line(orderid, orderid) for orderid in range(1, 7)],
        payment_transaction=[
            *(make_payment(1, status=22), make_payment(1)),
            *(make_payment(2), make_credit_payment(2, status=22)),
            *(
                make_payment(3, status=22),
                make_credit_payment(3),
                make_credit_payment(3, status=22),
            ),
            make_credit_payment(4),
            make_payment(5, status=24),
        ],
    )
    outcome_columns = [
        "cash_payment",
        "credit_payment",
        "transaction_status_",
        "payment_gateway_",
    ]
    assert collect_sorted_rows(final_df, "_orderid", *outcome_columns) == [
        (1, 1, None, "FAILED", "PayU"),
        (1, 1, None, "SUCCESSFUL", "PayU"),
        (2, 1, 1, "FAILED", "PayU"),
        (3, 1, 1, "FAILED", "PayU"),
        (4, None, 1, "SUCCESSFUL", None),
        (5, 1, None, "SUCCESSFUL", "PayU"),
    ]
