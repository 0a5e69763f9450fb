"""Streaming tables match the batch SQL regardless of arrival order and restarts."""

import os
from dataclasses import replace
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.messy import DAY_MS, generate_messy_sources
from tests.support import (
    assert_matches_spec,
    local_ms,
    make_order,
    make_payment,
    make_outlet_report,
    make_review,
    collect_sorted_rows,
    write_rows,
)
from vouchermart.sources import Sources
from vouchermart.storage import read_table, staged
from vouchermart.streaming.jobs import STREAMS
from vouchermart.streaming.live_table import LandingZone


class StreamHarness:
    """Writes input files for one stream and reopens the stream for every run."""

    def __init__(self, spark, name, source_dir, base_dir):
        self.stream = STREAMS[name]
        self.sources = Sources(spark, source_dir)
        self.landing = LandingZone(spark, f"{base_dir}/landing")
        self.target_dir = f"{base_dir}/target"
        self.numbers = count()

    def open(self):
        return self.stream.open(self.landing, self.sources, self.target_dir)

    def deliver(self, *tables):
        for name, rows in zip(self.stream.streamed, tables, strict=True):
            write_rows(
                f"{self.landing.folder}/{name}/{next(self.numbers)}.parquet", name, rows
            )

    def after(self, *tables):
        """Write rows for each streaming source, process them and return the target table."""
        self.deliver(*tables)
        live_table = self.open()
        live_table.catch_up()
        return live_table.table.read()


@pytest.fixture
def feed_of(spark, empty_dir, tmp_path):
    return lambda name, source_dir=empty_dir: StreamHarness(
        spark, name, source_dir, tmp_path
    )


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if name != "voucher_reuse_alerts"]
)
def test_stream_matches_batch_sql_with_restarts_and_duplicates(
    feed_of, messy_dir, name
):
    harness = feed_of(name, messy_dir)
    tables = generate_messy_sources(seed=1)
    for batch_slice in (
        slice(0),
        slice(0, None, 3),
        slice(1, None, 2),
        slice(0, None, 2),
    ):
        result = harness.after(
            *(tables[source][batch_slice] for source in harness.stream.streamed)
        )
    assert_matches_spec(result, name, messy_dir)


@pytest.mark.parametrize("table_was_written", [False, True])
def test_batch_is_applied_exactly_once_after_crash(feed_of, table_was_written):
    harness = feed_of("hourly_orders")
    harness.after([make_order(1)])
    harness.deliver([make_order(1), make_order(2)])
    live_table = harness.open()

    def failing_apply(batch_id, changes):
        if table_was_written:
            live_table.apply(batch_id, changes)
        raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(live_table, apply=failing_apply).catch_up()
    assert collect_sorted_rows(
        harness.after([make_order(2), make_order(3)]), "order_count"
    ) == [(3,)]


def test_reads_file_with_old_modification_time(feed_of):
    harness = feed_of("hourly_orders")
    harness.after([make_order(1)])
    harness.deliver([make_order(2)])
    os.utime(f"{harness.landing.folder}/order_header/1.parquet", (10**9, 10**9))
    assert collect_sorted_rows(harness.after([make_order(3)]), "order_count") == [(3,)]


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, feed_of):
    harness = feed_of("hourly_orders")
    harness.deliver([make_order(1)])
    live_table = harness.open()
    live_table.table.upsert(7, spark.createDataFrame([], live_table.changes.schema))
    with pytest.raises(StreamingQueryException, match="at batch 0, but the table at 7"):
        live_table.catch_up()


def test_staging_a_batch_reenables_adaptive_execution(spark, feed_of):
    harness = feed_of("hourly_orders")
    aqe_settings = []

    def record_aqe_settings(batch_id, changes):
        with staged(changes, spark) as staged_changes:
            for df in (changes, staged_changes):
                aqe_settings.append(
                    df.sparkSession.conf.get("spark.sql.adaptive.enabled")
                )

    harness.deliver([make_order(1)])
    replace(harness.open(), apply=record_aqe_settings).catch_up()
    assert aqe_settings == ["false", "true"]


def test_late_order_merges_two_sessions(feed_of):
    harness = feed_of("checkout_sessions")
    columns = ["start_ms", "order_count", "is_abandoned"]
    ten_am = local_ms("2024-03-01 10:00")
    eleven_am = local_ms("2024-03-01 11:00")
    sessions = harness.after(
        [
            make_order(1, "2024-03-01 10:00", ispaid="f"),
            make_order(3, "2024-03-01 11:00"),
        ]
    )
    assert collect_sorted_rows(sessions, *columns) == [
        (ten_am, 1, True),
        (eleven_am, 1, False),
    ]
    assert collect_sorted_rows(
        harness.after([make_order(2, "2024-03-01 10:30")]), *columns
    ) == [(ten_am, 3, False)]


def test_multi_day_session_is_extended_across_batches(feed_of):
    harness = feed_of("checkout_sessions")
    start_ms = local_ms("2024-03-01 05:20")
    orders = [make_order(n, createdat=start_ms + n * 1_800_000) for n in range(300)]
    for start, end in [(1, 50), (50, 51), (51, 299), (299, 300), (0, 1)]:
        sessions = harness.after(orders[start:end])
        assert sessions.count() == 1
    assert collect_sorted_rows(sessions, "start_ms", "order_count") == [(start_ms, 300)]


def test_external_review_permanently_excludes_merchant(feed_of, sources_of):
    harness = feed_of(
        "daily_ratings", sources_of(order_header=[make_order(1), make_order(2)])
    )
    assert (
        harness.after([make_review(1, 5, (1, 7)), make_review(2, 4, (1, 7))]).count()
        == 2
    )
    assert collect_sorted_rows(
        harness.after([make_review(1, None, source="ZOMATO")]), "merchantid"
    ) == [(2,)]
    ratings = harness.after([make_review(1, 3, (2, 7)), make_review(2, 3, (2, 7))])
    assert collect_sorted_rows(ratings, "merchantid", "avgrating", "rating_count") == [
        (2, Decimal("3.5"), 2)
    ]


def test_payment_is_buffered_until_order_arrives_and_failure_is_retained(feed_of):
    harness = feed_of("order_payment_outcome")
    columns = ["orderid", "transaction_status_", "has_success"]
    assert harness.after([make_order(2)], [make_payment(1, status=22)]).isEmpty()
    assert collect_sorted_rows(harness.after([make_order(1)], []), *columns) == [
        (1, "FAILED", False)
    ]
    assert collect_sorted_rows(harness.after([], [make_payment(1)]), *columns) == [
        (1, "FAILED", True)
    ]


def test_late_report_does_not_overwrite_newer_status(feed_of):
    harness = feed_of("outlet_current_status")
    harness.after([make_outlet_report("2024-03-02", status="Paused Outlet")])
    (status,) = harness.after([make_outlet_report("2024-03-01")]).collect()
    assert (status.is_live, status.last_date.day, status.last_live_date.day) == (
        0,
        2,
        1,
    )


def test_alerts_are_independent_of_batch_boundaries(feed_of, messy_dir):
    harness = feed_of("voucher_reuse_alerts")
    events = sorted(
        generate_messy_sources(seed=1)["voucher_event"],
        key=lambda row: row["receivedat"],
    )
    for batch_slice in (slice(0), slice(0, 170), slice(170, 480), slice(480, None)):
        alerts = harness.after(events[batch_slice])
    assert not alerts.isEmpty()
    assert_matches_spec(alerts, "voucher_reuse_alerts", messy_dir)


def test_redemption_state_is_retained_for_ten_days_then_evicted(spark, feed_of):
    harness = feed_of("voucher_reuse_alerts")
    start_ms = local_ms("2024-03-06 23:59:59.999")

    def make_event(voucher_id, status, day, delay_ms=0):
        timestamps = {
            "changedat": start_ms + day * DAY_MS,
            "receivedat": start_ms + day * DAY_MS + delay_ms,
        }
        return {"orderlineid": voucher_id, "status": status, **timestamps}

    assert harness.after([make_event(1, 15, 0), make_event(2, 15, 10)]).isEmpty()
    late_event = make_event(1, 15, 7, 3 * DAY_MS + 1)
    alerts = harness.after(
        [
            make_event(1, 16, 7, 3 * DAY_MS),
            late_event,
            late_event,
            make_event(3, 15, 40),
        ]
    )
    assert collect_sorted_rows(alerts) == [
        (1, start_ms + 7 * DAY_MS, "REFUNDED_AFTER_USE", start_ms)
    ]
    assert collect_sorted_rows(
        read_table(spark, f"{harness.target_dir}/recent_voucher_events"), "orderlineid"
    ) == [(3,)]
    assert collect_sorted_rows(
        read_table(spark, f"{harness.target_dir}/untimely_voucher_events"), "copies"
    ) == [(2,)]
