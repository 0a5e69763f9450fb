"""Output storage: published tables and the cluster's shared scratch directory."""

from vouchermart.storage.keyed import KeyedTable
from vouchermart.storage.scratch import Steps, materialize, scratch_folder, staged
from vouchermart.storage.tables import Table, publish, read_table

__all__ = [
    "KeyedTable",
    "Steps",
    "Table",
    "materialize",
    "publish",
    "read_table",
    "scratch_folder",
    "staged",
]
