"""Tests that an order's payment outcomes cover all cash/credit combinations and need no sort."""

from itertools import product
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    assert_matches_spec,
    executed_plan,
    make_order_line,
    make_order,
    make_payment,
)
from vouchermart.functions import codes
from vouchermart.plans import transactions
from vouchermart.plans.loads import build_from_sources
from vouchermart.sources import Sources


def test_all_gateway_failure_reason_and_credit_status_combinations_match_spec(
    spark, sources_of
):
    statuses = [codes.FAILED, codes.SUCCEEDED, 99]
    cash_attempts = [
        {
            "transactiontype": codes.CASH,
            "paymentmode": mode,
            "failurereason": reason,
            "status": status,
        }
        for mode, reason, status in product(
            [*codes.PAYMENT_GATEWAYS, None], [*codes.FAILURE_REASONS, None], statuses
        )
    ]
    credit_attempts = [
        {"transactiontype": codes.CREDIT, "status": status} for status in statuses
    ]

    def make_histories(attempts):
        return [[], attempts * 2, *([attempt] for attempt in attempts)]

    cash_samples = [Random(seed).sample(cash_attempts, 5) for seed in range(20)]
    histories = [
        cash + credit
        for cash, credit in product(
            make_histories(cash_attempts) + cash_samples,
            make_histories(credit_attempts),
        )
    ]
    source_dir = sources_of(
        order_header=[make_order(n) for n in range(len(histories))],
        order_line=[make_order_line(n, n) for n in range(len(histories))],
        payment_transaction=[
            make_payment(n, **attempt)
            for n, attempts in enumerate(histories)
            for attempt in attempts
        ],
    )
    final_df = build_from_sources(Sources(spark, source_dir), "transaction_final")
    assert_matches_spec(final_df, "transaction_final", source_dir)


def test_attempts_are_hash_aggregated_before_single_shuffle(spark, messy_dir):
    payments_df = Sources(spark, messy_dir)["payment_transaction"]
    plan = executed_plan(transactions.payment_outcomes(payments_df))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "HashAggregate" in pre_shuffle_plan
    assert "ObjectHashAggregate" not in plan and "Sort" not in plan


def test_unknown_stored_gateway_raises_instead_of_becoming_null(table_of):
    attempts = [make_payment(1, transactiontype=codes.CASH, paymentmode=1)]
    cash_df = table_of("transaction_cash", payment_transaction=attempts).replace(
        "PayU", "Renamed"
    )
    with pytest.raises(SparkRuntimeException, match="unknown payment_gateway: Renamed"):
        transactions.order_outcomes(cash_df, table_of("transaction_credit")).collect()
