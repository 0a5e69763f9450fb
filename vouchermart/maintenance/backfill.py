"""Date-range backfills for the final order table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from vouchermart.functions.dates import ordered_before, ordered_by
from vouchermart.operators.joins import filter_by_keys
from vouchermart.plans.loads import DIRECT_LOADS
from vouchermart.sources import Sources
from vouchermart.storage import Table, materialize


def backfill_dates(
    sources: Sources, final_table: Table, start_date: date, end_date: date
) -> DataFrame:
    """Backfill order dates from ``start_date`` to ``end_date`` inclusive and return the table.

    Only orders in that range are joined, and only those partitions are overwritten. A date with no
    orders left in the sources ends up empty.
    """
    if start_date > end_date:
        raise ValueError(f"the first date, {start_date}, is after the last, {end_date}")
    orders_in_range = sources["order_header"].filter(
        ~ordered_before(start_date) & ordered_by(end_date)
    )
    order_ids = materialize(orders_in_range.select("orderid").distinct())
    dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    load = DIRECT_LOADS["transaction_final"]
    inputs = filter_by_keys([sources[name] for name in load.inputs], order_ids)
    final_table.replace_dates(dates, load.plan(*inputs))
    return final_table.read()
