"""Incremental merge of late-arriving payments into the final order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    exists,
    inline,
    lit,
    struct,
    when,
)

from vouchermart.operators.joins import filter_by_keys, union_by_name
from vouchermart.operators.key_groups import KeyGroups
from vouchermart.operators.sizing import repartition_by_keys, estimate_task_count
from vouchermart.plans import transactions
from vouchermart.plans.transactions import BILLING_COLUMNS, FINAL_ORDER, OUTCOME_COLUMNS
from vouchermart.sources import Sources
from vouchermart.staging.orders import group_by_order
from vouchermart.staging.payments import reported_payments
from vouchermart.storage import Table, materialize
from vouchermart.storage.pruning import ValueRanges


def merge_late_payments(
    sources: Sources,
    final_table: Table,
    late_payments: DataFrame,
    prior_payments: DataFrame | None = None,
) -> DataFrame:
    """Merge ``late_payments`` into ``final_table`` and report the changes.

    A late payment can replace an order's outcomes as well as add to them, so outcomes are
    recomputed from ``late_payments`` and ``prior_payments`` (by default, the payment source). Only
    orders whose outcomes changed are processed further, and only their date partitions are
    rewritten. Their vouchers come from the table itself, or from the sources if the order had no
    prior payment. A payment may appear in both inputs, and the merge is idempotent.

    The result contains every row present before or after the merge, with ``merge_action`` set to
    KEPT, INSERTED or DELETED.
    """
    if prior_payments is None:
        prior_payments = sources["payment_transaction"]
    existing = final_table.read().withColumnRenamed(FINAL_ORDER, "orderid")
    order_ids = materialize(
        reported_payments(late_payments).select("orderid").dropna().distinct()
    )
    changed_orders = materialize(
        find_changed_orders(
            existing, prior_payments.unionByName(late_payments), order_ids
        )
    )
    newly_paid = materialize(
        _with_merge_actions(
            _rebuild_from_sources(sources, changed_orders.filter("old IS NULL"))
        )
    )

    # At most one row per date is collected. Use strings, as Python dates only go up to year 9999.
    date_str = col("date_").cast("string")
    dates_df = (
        changed_orders.filter("old IS NOT NULL")
        .select(date_str)
        .union(newly_paid.select(date_str))
    )
    dates = [value for (value,) in dates_df.distinct().collect()]
    is_affected_date = date_str.isin(dates).eqNullSafe(True) | (
        date_str.isNull() & lit(None in dates)
    )

    # Each voucher is stored once per outcome, so deduplicate by keeping a single old outcome.
    dedup_filter = col("old").isNull() | (struct(OUTCOME_COLUMNS) == col("old"))
    vouchers = group_by_order(existing.filter(is_affected_date)).join(
        changed_orders.drop("date_"), "left"
    )
    already_paid = materialize(
        _with_merge_actions(vouchers.apply(lambda df: df.filter(dedup_filter)))
    )
    merged = union_by_name(already_paid, newly_paid)
    if dates:
        current = merged.filter(col("merge_action") != "DELETED").drop("merge_action")
        final_table.replace_dates(
            dates, current.withColumnRenamed("orderid", FINAL_ORDER)
        )
    unaffected = existing.filter(~is_affected_date).withColumn(
        "merge_action", lit("KEPT")
    )
    return union_by_name(merged, unaffected).withColumnRenamed("orderid", FINAL_ORDER)


def find_changed_orders(
    existing: DataFrame, payments: DataFrame, order_ids: DataFrame
) -> DataFrame:
    """Return one row per order in ``order_ids`` whose payment outcomes differ from ``existing``.

    ``outcomes`` lists the old and new outcomes with their ``merge_action``. ``old`` is one of the
    existing outcomes and ``date_`` the existing date; both are null for orders not in the table.
    """
    existing_outcomes = existing.select("orderid", "date_", *OUTCOME_COLUMNS)
    old_outcomes, attempts = filter_by_keys([existing_outcomes, payments], order_ids)
    new_outcomes = transactions.payment_outcomes(attempts)
    is_new = col("is_new")
    action = col("merge_action")
    action_expr = (
        when(bool_and(is_new), "INSERTED")
        .when(bool_or(is_new), "KEPT")
        .otherwise("DELETED")
    )
    all_outcomes = union_by_name(
        old_outcomes.distinct().withColumn("is_new", lit(False)),
        new_outcomes.withColumn("is_new", lit(True)),
    )
    return (
        repartition_by_keys(all_outcomes, estimate_task_count(order_ids), "orderid")
        .groupBy("orderid", *OUTCOME_COLUMNS)
        .agg(action_expr.alias("merge_action"), F.max("date_").alias("date_"))
        .groupBy("orderid")
        .agg(
            collect_list(struct(*OUTCOME_COLUMNS, action)).alias("outcomes"),
            F.min(when(action != "INSERTED", struct(OUTCOME_COLUMNS))).alias("old"),
            F.max("date_").alias("date_"),
        )
        .filter(exists("outcomes", lambda outcome: outcome.merge_action != "KEPT"))
    )


def _rebuild_from_sources(sources: Sources, changed_orders: DataFrame) -> KeyGroups:
    range_filter = ValueRanges.of(changed_orders, "orderid").hold("orderid")
    order_ids = changed_orders.select("orderid")
    header, bom = filter_by_keys(
        [sources["order_header"], sources["order_bom"]], order_ids
    )
    vouchers = transactions.billing_groups(
        header, sources["order_line"].filter(range_filter), bom
    )
    return vouchers.join(changed_orders.select("orderid", "outcomes", "old.*"))


def _with_merge_actions(vouchers: KeyGroups) -> DataFrame:
    """Explode each voucher's ``outcomes``. If they are null, keep the row and mark it KEPT."""
    unchanged = array(struct(*OUTCOME_COLUMNS, lit("KEPT").alias("merge_action")))
    outcomes = inline(coalesce("outcomes", unchanged))
    return vouchers.spread().rows().select(*BILLING_COLUMNS, outcomes)
