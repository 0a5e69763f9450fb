"""Tests for cleaning up superseded data, including recovery from an interrupted cleanup."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    executed_plan,
    make_order_line,
    make_order,
    make_payment,
    make_outlet_report,
    collect_sorted_rows,
    write_rows,
)
from vouchermart import cli
from vouchermart.maintenance.backfill import backfill_dates
from vouchermart.maintenance.cleanup import delete_superseded_data, storage_report
from vouchermart.plans.refresh import RefreshAttempt
from vouchermart.sources import Sources
from vouchermart.storage import Table
from vouchermart.storage.files import NewFolder
from vouchermart.streaming.jobs import STREAMS
from vouchermart.streaming.live_table import LandingZone

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
CURRENT_ROWS = [(None, 3), (MONDAY, 2), (MONDAY, 2), (TUESDAY, 3)]


def files(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


@pytest.fixture
def table(spark, target_dir):
    """Return a table after a full overwrite, then an overwrite of two of its three partitions."""

    def make_df(amount, *days):
        return spark.createDataFrame(
            [(day, amount) for day in days], "day date, amount int"
        )

    table = Table(spark, target_dir, "day")
    table.replace(make_df(1, MONDAY))
    table.replace(make_df(2, MONDAY, MONDAY, TUESDAY, None))
    table.replace_dates([TUESDAY, None], make_df(3, TUESDAY, None))
    return table


def test_only_writer_deletes_its_superseded_writes_and_partitions(
    spark, table, target_dir
):
    Table(spark, target_dir, "day").free_replaced()
    assert table.stored_rows().count() == 7
    table.free_replaced()
    assert collect_sorted_rows(Table(spark, target_dir).read()) == CURRENT_ROWS
    assert (table.stored_rows().count(), table.unused_folders()) == (4, [])
    remaining_files = files(target_dir)
    table.free_replaced()
    assert files(target_dir) == remaining_files


def test_interrupted_cleanup_leaves_table_intact_and_can_resume(
    spark, table, monkeypatch
):
    original_remove = NewFolder.remove

    def remove_and_interrupt(folder, entry):
        original_remove(folder, entry)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(NewFolder, "remove", remove_and_interrupt)
        table.free_replaced()
    assert collect_sorted_rows(Table(spark, table.path).read()) == CURRENT_ROWS
    assert len(table.unused_folders()) == 2
    table.free_replaced()
    assert table.unused_folders() == []


def test_cleanup_after_two_refreshes_and_backfill_retains_only_current_data(
    spark, sources_of, target_dir, monkeypatch, capsys
):
    folder = sources_of(
        order_header=[make_order(1, str(MONDAY)), make_order(2, str(TUESDAY))],
        order_line=[make_order_line(1, 10), make_order_line(2, 20)],
        payment_transaction=[make_payment(1), make_payment(2)],
    )
    sources = Sources(spark, folder)
    refreshes = [RefreshAttempt(sources, target_dir, day) for day in (MONDAY, TUESDAY)]
    for refresh in refreshes:
        refresh.run(["transaction"])
    backfill_dates(sources, refreshes[1].tables["transaction_final"], MONDAY, MONDAY)
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    assert cli.main(["storage", "--target", target_dir]) == 0
    assert "2 of 5 stored rows in use" in capsys.readouterr().out

    files_before = files(folder), files(f"{target_dir}/refresh_status")
    delete_superseded_data(refreshes)
    assert (files(folder), files(f"{target_dir}/refresh_status")) == files_before
    assert collect_sorted_rows(storage_report(spark, target_dir)) == [
        ("transaction_cash", TUESDAY, 2, 2),
        ("transaction_credit", TUESDAY, 0, 0),
        ("transaction_final", TUESDAY, 2, 2),
        ("transaction_headerline", TUESDAY, 2, 2),
        ("transaction_headerlinebom", TUESDAY, 2, 2),
    ]


def test_stream_deletes_compacted_batches(spark, empty_dir, tmp_path, target_dir):
    source = "outlets_open_with_deals"
    for day in (MONDAY, TUESDAY):
        write_rows(
            tmp_path / source / f"{day}.parquet", source, [make_outlet_report(str(day))]
        )
    landing_zone = LandingZone(spark, str(tmp_path), files_per_batch=1)
    stream = STREAMS["outlet_current_status"].open(
        landing_zone, Sources(spark, empty_dir), target_dir
    )
    stream.table.compact_after = 1
    replace(stream, free_replaced=True).catch_up()
    assert stream.table.last_batch == 1
    assert stream.table.read().count() == stream.table.stored_rows().count() == 1


def test_storage_report_counts_rows_without_grouping_keys(spark, empty_dir, target_dir):
    outcomes = RefreshAttempt(Sources(spark, empty_dir), target_dir).run(
        ["transaction"]
    )
    plan = executed_plan(storage_report(spark, target_dir))
    assert plan.count("HashAggregate(keys=[], functions=[count(1)]") == 2 * len(
        outcomes
    )
