"""Voucher reuse alerts from a stream of status changes with bounded lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    try_subtract,
    when,
)

from vouchermart.functions.codes import REDEEMED, REFUNDED
from vouchermart.functions.dates import DAY_MS, UTC_OFFSET_MS, local_date
from vouchermart.operators.key_groups import KeyGroups
from vouchermart.operators.running import running_max, with_running_aggregates_by_key
from vouchermart.storage import KeyedTable, staged
from vouchermart.streaming.live_table import LiveTable, add_totals

EVENT_KEYS = ["orderlineid", "changedat", "status"]
ALERT_KEYS = ["orderlineid", "changedat", "finding"]


def voucher_reuse_alerts(
    events: DataFrame,
    target_dir: str,
    lateness_ms: int = 3 * DAY_MS,
    window_ms: int = 7 * DAY_MS,
) -> LiveTable:
    """Alert on each redemption or refund at most ``window_ms`` after the voucher was redeemed.

    Files must arrive in ``receivedat`` order. An event is timely if it was received within
    ``lateness_ms`` after its event time; other events are counted in ``untimely_voucher_events``
    and otherwise ignored. A late redemption can raise an alert for an event that arrived before
    it, or update the ``redeemedat`` of an existing alert.

    State is stored in the ``recent_voucher_events`` table. Weekly partitions are evicted once no
    timely event can match them, which keeps the state bounded.
    """
    spark = events.sparkSession
    alerts_table = KeyedTable(
        spark, f"{target_dir}/voucher_reuse_alerts", ["_day", *ALERT_KEYS]
    )
    state_table = KeyedTable(
        spark, f"{target_dir}/recent_voucher_events", ["_day", *EVENT_KEYS]
    )
    untimely_table = KeyedTable(
        spark, f"{target_dir}/untimely_voucher_events", ["_day", *events.columns]
    )
    is_timely = (
        try_subtract("receivedat", "changedat").between(0, lateness_ms).eqNullSafe(True)
    )

    def apply_batch(batch_id: int, batch_df: DataFrame) -> None:
        with staged(batch_df, spark) as staged_df:
            count_columns = {
                "_day": local_date("receivedat"),
                "copies": lit(1).cast("long"),
            }
            add_totals(
                untimely_table,
                batch_id,
                staged_df.filter(~is_timely).withColumns(count_columns),
            )

            usage_df = staged_df.filter(
                is_timely & col("status").isin(REDEEMED, REFUNDED)
            )
            event_keys_df = usage_df.select(
                local_date("changedat").alias("_day"), *EVENT_KEYS
            )
            state_table.upsert(batch_id, event_keys_df.distinct())
            with staged(
                state_table.lookup(usage_df.select("orderlineid")), spark
            ) as history_df:
                alerts_table.upsert(batch_id, _detect_alerts(history_df, window_ms))

            (max_received_ms,) = (
                staged_df.filter(is_timely).agg(F.max("receivedat")).first()
            )
            if max_received_ms is not None:
                state_table.forget_below(
                    (max_received_ms - lateness_ms - window_ms + UTC_OFFSET_MS)
                    // DAY_MS
                )

    return LiveTable(events, alerts_table, apply_batch)


def _detect_alerts(events: DataFrame, window_ms: int) -> DataFrame:
    """Return an alert for each event whose latest strictly earlier redemption is in the window.

    Each redemption is exploded into an event row and a marker row. The marker sorts after all
    events with the same timestamp, so only later events can match it.
    """
    is_redemption = col("status") == REDEEMED
    is_marker = col("is_mark")
    marker_flags = explode(array_distinct(array(lit(False), is_redemption)))
    voucher_groups = KeyGroups.of(events, "orderlineid")
    finding = when(is_redemption, "REDEEMED_AGAIN").otherwise("REFUNDED_AFTER_USE")
    return (
        with_running_aggregates_by_key(
            voucher_groups.apply(lambda df: df.withColumn("is_mark", marker_flags)),
            ["orderlineid"],
            ["changedat", "is_mark", "status"],
            redeemedat=running_max(when(is_marker, col("changedat"))),
        )
        .filter(~is_marker & (try_subtract("changedat", "redeemedat") <= window_ms))
        .select(
            "_day", "orderlineid", "changedat", finding.alias("finding"), "redeemedat"
        )
    )
