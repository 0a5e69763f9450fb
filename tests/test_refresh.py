"""Tests for the nightly refresh: output tables, status tracking and failure recovery."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_spec,
    make_order_line,
    make_order,
    make_payment,
    collect_sorted_rows,
)
from vouchermart.plans import jobs
from vouchermart.plans.loads import LOADS, get_reporting_table
from vouchermart.plans.refresh import RefreshAttempt, RefreshError
from vouchermart.plans.status import StatusTable
from vouchermart.sources import Sources

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)


@pytest.fixture
def shop(spark, sources_of):
    """Return a factory for sources with N paid single-voucher orders and an optional corrupt table."""

    def make_sources(order_count, unreadable=None):
        source_dir = sources_of(
            order_header=[make_order(orderid) for orderid in range(order_count)],
            order_line=[
                make_order_line(orderid, orderid) for orderid in range(order_count)
            ],
            payment_transaction=[
                make_payment(orderid) for orderid in range(order_count)
            ],
        )
        if unreadable:
            Path(f"{source_dir}/{unreadable}.parquet").write_text(
                "corrupted for the test"
            )
        return Sources(spark, source_dir)

    return make_sources


def run_order_job(sources, target_dir, run_date, resume=False):
    """Run the transaction job and return (status, row count) by table suffix, even if it fails."""
    try:
        outcomes = RefreshAttempt(sources, target_dir, run_date).run(
            ["transaction"], resume
        )
    except RefreshError as error:
        outcomes = error.outcomes
    return {
        o.table_name.removeprefix("transaction_"): (o.status, o.row_count)
        for o in outcomes
    }


def test_all_tables_and_refresh_status_match_specs(spark, source_dir, target_dir):
    status_df = jobs.year_end_refresh_status(spark, source_dir, target_dir)
    assert_matches_spec(status_df, "nightly_refresh_status", source_dir)
    for name in LOADS:
        assert_matches_spec(
            get_reporting_table(spark, target_dir, name).read(), name, source_dir
        )


def test_single_job_writes_only_its_tables_with_yesterday_as_run_date(
    spark, messy_dir, target_dir
):
    start_date = date.today()
    final_df = jobs.merchant_refresh(spark, messy_dir, target_dir)
    assert_matches_spec(final_df, "merchant_final", messy_dir)
    assert not get_reporting_table(spark, target_dir, "transaction_final").exists()
    ((job, run_date),) = set(
        collect_sorted_rows(StatusTable(spark, target_dir).read(), "job", "run_date")
    )
    assert job == "merchant"
    assert start_date <= run_date + timedelta(days=1) <= date.today()


def test_later_run_overwrites_tables_and_appends_status(spark, shop, target_dir):
    run_order_job(shop(3), target_dir, MONDAY)
    run_order_job(shop(2), target_dir, TUESDAY, resume=True)
    status_df = (
        StatusTable(spark, target_dir).read().filter("table_name = 'transaction_final'")
    )
    assert collect_sorted_rows(status_df, "run_date", "status", "row_count") == [
        (MONDAY, "LOADED", 3),
        (TUESDAY, "LOADED", 2),
    ]


def test_failed_load_raises_refresh_error_with_reason(shop, target_dir):
    with pytest.raises(
        RefreshError, match="transaction_headerlinebom: .*order_bom.parquet"
    ):
        RefreshAttempt(shop(1, unreadable="order_bom"), target_dir).run(["transaction"])


def test_resume_rebuilds_only_failed_and_skipped_tables(spark, shop, target_dir):
    run_order_job(shop(1), target_dir, MONDAY)
    assert run_order_job(
        shop(2, unreadable="payment_transaction"), target_dir, TUESDAY
    ) == {
        "headerline": ("LOADED", 2),
        "headerlinebom": ("LOADED", 2),
        "credit": ("FAILED", 0),
        "cash": ("FAILED", 1),
        "final": ("SKIPPED", 1),
    }
    assert run_order_job(shop(2), target_dir, TUESDAY, resume=True) == {
        "headerline": ("KEPT", 2),
        "headerlinebom": ("KEPT", 2),
        "credit": ("LOADED", 0),
        "cash": ("LOADED", 2),
        "final": ("LOADED", 2),
    }
    assert get_reporting_table(spark, target_dir, "transaction_headerline").version == 2


def test_resume_rebuilds_modified_table_and_downstream_tables(spark, shop, target_dir):
    run_order_job(shop(2), target_dir, MONDAY)
    jobs.transaction_cash(spark, shop(1).folder, target_dir)
    statuses = run_order_job(shop(2), target_dir, MONDAY, resume=True)
    assert [name for name, (status, _) in statuses.items() if status != "KEPT"] == [
        "cash",
        "final",
    ]


def test_unknown_job_raises_value_error(shop, target_dir):
    with pytest.raises(ValueError, match="payroll"):
        RefreshAttempt(shop(0), target_dir).run(["payroll"])
