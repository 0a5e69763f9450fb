"""Tests that backfills, late payment merges and upserts give the same result as a full refresh."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.messy import generate_messy_sources
from tests.support import (
    assert_matches_spec,
    make_order_line,
    make_order,
    make_payment,
    collect_sorted_rows,
)
from vouchermart.maintenance.backfill import backfill_dates
from vouchermart.maintenance.late_payments import (
    find_changed_orders,
    merge_late_payments,
)
from vouchermart.maintenance.vouchers import upsert_vouchers, voucher_table
from vouchermart.plans import jobs
from vouchermart.plans.loads import build_from_sources, get_reporting_table
from vouchermart.sources import Sources

MESSY_SOURCES = generate_messy_sources(seed=1)


@pytest.fixture
def final_of(spark, sources_of, target_dir):
    """Return a factory that writes and opens ``transaction_final`` for the given source rows."""

    def build_table(**source_rows):
        jobs.transaction_final(spark, sources_of(**source_rows), target_dir)
        return get_reporting_table(spark, target_dir, "transaction_final")

    return build_table


def test_backfill_overwrites_only_partitions_in_date_range(spark, messy_dir, final_of):
    sources = Sources(spark, messy_dir)
    start_date = date(2024, 1, 2)
    end_date = date(2024, 2, 29)
    final_table = final_of(**MESSY_SOURCES | {"order_bom": []})
    stale_df = final_table.read()
    fresh_df = build_from_sources(sources, "transaction_final")
    in_range = col("date_").between(start_date, end_date).eqNullSafe(True)
    expected = collect_sorted_rows(
        stale_df.filter(~in_range).unionByName(fresh_df.filter(in_range))
    )
    assert expected not in (
        collect_sorted_rows(stale_df),
        collect_sorted_rows(fresh_df),
    )
    for _ in range(2):
        assert (
            collect_sorted_rows(
                backfill_dates(sources, final_table, start_date, end_date)
            )
            == expected
        )
    out_of_range_files = {
        file for file in stale_df.inputFiles() if "date_=2024-01-01" in file
    }
    assert out_of_range_files and out_of_range_files < set(
        final_table.read().inputFiles()
    )


def test_backfill_clears_partition_with_no_source_orders(spark, empty_dir, final_of):
    final_table = final_of(
        order_header=[
            make_order(1, "2024-03-01 23:59"),
            make_order(2, "2024-03-02 00:00"),
        ],
        order_line=[make_order_line(1, 1), make_order_line(2, 2)],
        payment_transaction=[make_payment(1), make_payment(2)],
    )
    day = date(2024, 3, 1)
    assert collect_sorted_rows(
        backfill_dates(Sources(spark, empty_dir), final_table, day, day), "_orderid"
    ) == [(2,)]
    with pytest.raises(ValueError, match="after the last"):
        backfill_dates(Sources(spark, empty_dir), final_table, date(2024, 3, 2), day)


@pytest.mark.parametrize("plans", ["configure", "large_data_plans"])
def test_late_payment_merge_matches_full_refresh(
    spark, messy_dir, sources_of, final_of, request, plans
):
    request.getfixturevalue(plans)
    payments = MESSY_SOURCES["payment_transaction"]
    on_time_tables = MESSY_SOURCES | {"payment_transaction": payments[700:]}
    late_payments_df = Sources(spark, sources_of(payment_transaction=payments[:700]))[
        "payment_transaction"
    ]
    sources = Sources(spark, sources_of(**on_time_tables))
    final_table = final_of(**on_time_tables)
    old_rows = set(collect_sorted_rows(final_table.read()))

    report = collect_sorted_rows(
        merge_late_payments(sources, final_table, late_payments_df)
    )
    assert_matches_spec(final_table.read(), "transaction_final", messy_dir)
    new_rows = set(collect_sorted_rows(final_table.read()))
    rows_by_action = {
        "KEPT": old_rows & new_rows,
        "INSERTED": new_rows - old_rows,
        "DELETED": old_rows - new_rows,
    }
    assert all(rows_by_action.values()) and len(report) == len(old_rows | new_rows)
    assert set(report) == {
        (*row, action) for action, rows in rows_by_action.items() for row in rows
    }

    version = final_table.version
    rerun_report = collect_sorted_rows(
        merge_late_payments(sources, final_table, late_payments_df)
    )
    assert set(rerun_report) == {(*row, "KEPT") for row in new_rows}
    assert final_table.version == version


def test_merge_rewrites_only_changed_partitions_including_extreme_dates(
    spark, sources_of, final_of
):
    timestamp_micros = make_order(1)["createdat"] * 1000
    tables = {
        "order_header": [
            make_order(1),
            make_order(2, createdat=timestamp_micros),
            make_order(3, createdat=-(10**14)),
        ],
        "order_line": [make_order_line(n, n) for n in (1, 2, 3)],
        "payment_transaction": [make_payment(1), make_payment(2)],
    }
    sources = Sources(spark, sources_of(**tables))
    final_table = final_of(**tables)
    late_payments = [make_payment(1), make_payment(2, status=22), make_payment(3)]
    late_payments_df = Sources(spark, sources_of(payment_transaction=late_payments))[
        "payment_transaction"
    ]
    stored_df = final_table.read().withColumnRenamed("_orderid", "orderid")
    assert collect_sorted_rows(
        find_changed_orders(
            stored_df, late_payments_df, late_payments_df.select("orderid")
        ),
        "orderid",
    ) == [(2,), (3,)]
    merge_late_payments(sources, final_table, late_payments_df)
    assert collect_sorted_rows(final_table.read(), "_orderid") == [
        (1,),
        (2,),
        (2,),
        (3,),
    ]
    assert "write=1/date_=2024-03-01" in final_table.contents.folders


@pytest.mark.parametrize("arrival", [(0, 1, 2), (2, 0, 2, 1)])
def test_voucher_upsert_is_independent_of_batch_order(
    spark, messy_dir, sources_of, target_dir, arrival
):
    lines = random.Random(1).sample(
        MESSY_SOURCES["order_line"], len(MESSY_SOURCES["order_line"])
    )
    for batch_index in arrival:
        batch_df = Sources(spark, sources_of(order_line=lines[batch_index::3]))[
            "order_line"
        ]
        upsert_vouchers(voucher_table(spark, target_dir), batch_df)
    assert_matches_spec(
        voucher_table(spark, target_dir).read(), "current_vouchers", messy_dir
    )


def test_failed_upsert_preserves_last_committed_version(spark, messy_dir, target_dir):
    table = voucher_table(spark, target_dir)
    lines_df = Sources(spark, messy_dir)["order_line"]
    upsert_vouchers(table, lines_df.filter("status = 14"))
    rows_before = collect_sorted_rows(table.read())
    failing_price = when(col("status") != 17, col("unitprice")).otherwise(
        raise_error("stopped")
    )
    with pytest.raises(Exception, match="stopped"):
        upsert_vouchers(table, lines_df.withColumn("unitprice", failing_price))
    assert collect_sorted_rows(table.read()) == rows_before
    upsert_vouchers(table, lines_df)
    assert_matches_spec(table.read(), "current_vouchers", messy_dir)
