"""Incremental checkout sessionization from a stream of order headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    date_from_unix_date,
    explode,
    lit,
    try_subtract,
    when,
)

from vouchermart.functions.dates import DAY_MS
from vouchermart.functions.numbers import floor_quotient
from vouchermart.operators.joins import union_by_name
from vouchermart.staging.orders import filter_attributable_orders
from vouchermart.storage import KeyedTable, staged
from vouchermart.streaming.live_table import LiveTable
from vouchermart.streaming.orders import amount_if_paid, deduplicate_orders

HALF_HOUR_MS = 1_800_000


def checkout_sessions(
    headers: DataFrame, target_dir: str, gap_ms: int = HALF_HOUR_MS
) -> LiveTable:
    """Sessionize each customer's orders, with at most ``gap_ms`` between consecutive orders.

    A session with no paid orders is abandoned. A late order may extend a session or merge two,
    replacing their existing rows. New orders are pre-aggregated into time slots of ``gap_ms``,
    since orders in one slot always share a session. The number of fragments to sort per customer
    is therefore bounded by the time span rather than the order count.

    Sessions are partitioned by start date, and the few that last longer than a day go to the null
    partition. A batch only reads that partition and the days around its orders.
    """
    keys = ["_day", "customerid", "start_ms"]
    table = KeyedTable(headers.sparkSession, f"{target_dir}/checkout_sessions", keys)

    def apply_batch(batch_id: int, batch_df: DataFrame) -> None:
        with staged(batch_df, table.spark) as orders_df:
            fragments_df = _aggregate_time_slots(orders_df, gap_ms)
            if table.exists():
                existing_df = table.lookup(_affected_customer_days(orders_df, gap_ms))
                fragments_df = union_by_name(
                    fragments_df, existing_df.withColumn("is_new", lit(False))
                )
            table.upsert(
                batch_id, _changed_sessions(fragments_df, gap_ms), delete_if="absorbed"
            )

    return LiveTable(
        deduplicate_orders(filter_attributable_orders(headers), "customerid"),
        table,
        apply_batch,
    )


def _epoch_ms_to_date(column: str, offset_days: int = 0) -> Column:
    epoch_days = floor_quotient(col(column), DAY_MS) + offset_days
    return date_from_unix_date(epoch_days.try_cast("int"))


def _affected_customer_days(orders_df: DataFrame, gap_ms: int) -> DataFrame:
    """Return the ``_day`` and ``customerid`` lookup keys of sessions the orders may affect."""
    gap_days = -(-gap_ms // DAY_MS)
    days = [
        _epoch_ms_to_date("createdat", offset)
        for offset in range(-gap_days - 1, gap_days + 1)
    ]
    return orders_df.select(
        explode(array(lit(None), *days)).alias("_day"), "customerid"
    )


def _aggregate_time_slots(orders_df: DataFrame, gap_ms: int) -> DataFrame:
    order_fragments_df = orders_df.select(
        "customerid",
        floor_quotient(col("createdat"), gap_ms).alias("slot"),
        col("createdat").alias("start_ms"),
        col("createdat").alias("end_ms"),
        lit(1).alias("order_count"),
        col("paid").cast("int").alias("paid_orders"),
        amount_if_paid("totalprice").alias("paid_value"),
        lit(True).alias("is_new"),
    )
    slots_df = _merge_session_fragments(
        order_fragments_df.groupBy("customerid", "slot")
    )
    return slots_df.drop("slot").withColumn("_day", lit(None).cast("date"))


def _changed_sessions(fragments_df: DataFrame, gap_ms: int) -> DataFrame:
    """Return new and updated sessions, plus superseded ones flagged as ``absorbed`` for deletion.

    A fragment starts a new session unless it begins at most ``gap_ms`` after an earlier one ends.
    """
    customer_window = Window.partitionBy("customerid").orderBy("start_ms", "is_new")
    max_prior_end = F.max("end_ms").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (try_subtract("start_ms", max_prior_end) <= gap_ms).eqNullSafe(True)
    fragment_start = col("start_ms")
    session_start = col("session")
    session_end = F.max("end_ms").over(Window.partitionBy("customerid", "session"))
    session_day = when(
        try_subtract(session_end, session_start) <= DAY_MS, _epoch_ms_to_date("session")
    )
    # An existing session whose key changes is merged into the new row and also deletes its old key.
    key_changed = ~col("is_new") & (
        (fragment_start != session_start) | ~col("_day").eqNullSafe(col("day"))
    )
    is_absorbed = col("absorbed")
    sessionized_df = (
        fragments_df.withColumn("opens", when(~is_within_gap, fragment_start))
        .withColumn("session", F.max("opens").over(customer_window))
        .withColumn("day", session_day)
        .withColumn("absorbed", explode(array_distinct(array(lit(False), key_changed))))
        .withColumn(
            "session", when(is_absorbed, fragment_start).otherwise(session_start)
        )
        .withColumn("_day", when(is_absorbed, col("_day")).otherwise(col("day")))
    )
    sessions_df = _merge_session_fragments(
        sessionized_df.groupBy("_day", "customerid", "session", "absorbed")
    )
    return sessions_df.filter(col("is_new") | is_absorbed).drop("session", "is_new")


def _merge_session_fragments(grouped_fragments: GroupedData) -> DataFrame:
    return grouped_fragments.agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("order_count").alias("order_count"),
        F.sum("paid_orders").alias("paid_orders"),
        F.sum("paid_value").cast("decimal(18,2)").alias("paid_value"),
        (F.sum("paid_orders") == 0).alias("is_abandoned"),
        bool_or("is_new").alias("is_new"),
    )
