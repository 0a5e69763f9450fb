"""The current-state voucher table, maintained by upserting batches of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vouchermart.staging.orders import current_voucher_lines
from vouchermart.storage import KeyedTable

VOUCHER_COLUMNS = [
    "orderlineid",
    "orderid",
    "unitprice",
    "flatcommission",
    "marginpercentage",
    "status",
    "merchantid",
    "dealid",
    "cashbackamount",
]


def voucher_table(spark: SparkSession, target_dir: str) -> KeyedTable:
    """Return the ``current_vouchers`` table, which has one row per ``orderlineid``."""
    return KeyedTable(spark, f"{target_dir}/current_vouchers", ["orderlineid"])


def upsert_vouchers(table: KeyedTable, order_lines: DataFrame) -> None:
    """Upsert the vouchers from a batch of order lines.

    The result does not depend on batch boundaries, arrival order or replayed batches.
    """
    batch = order_lines.select(VOUCHER_COLUMNS)
    table.merge(
        table.last_batch + 1, batch, lambda df: current_voucher_lines(df, table.keys)
    )
