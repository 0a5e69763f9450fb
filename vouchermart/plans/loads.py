"""Load definitions for the nightly refresh: the job, plan and inputs of each table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from vouchermart.plans import merchants, transactions
from vouchermart.sources import Sources
from vouchermart.storage import Table


@dataclass(frozen=True)
class TableLoad:
    """A reporting table definition. ``inputs`` names the sources and tables passed to ``plan``."""

    job: str
    plan: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    date_column: str | None = None
    bucket_column: str | None = None


JOBS = ("transaction", "merchant")

# Listed in dependency order: each table follows its upstream tables.
LOADS = {
    "transaction_headerline": TableLoad(
        "transaction",
        transactions.order_vouchers,
        ("order_header", "order_line"),
        bucket_column=transactions.VOUCHER_ORDER,
    ),
    "transaction_headerlinebom": TableLoad(
        "transaction",
        transactions.vouchers_with_cashback,
        ("transaction_headerline", "order_bom"),
        bucket_column=transactions.BILLING_ORDER,
    ),
    "transaction_credit": TableLoad(
        "transaction", transactions.credit_payments, ("payment_transaction",)
    ),
    "transaction_cash": TableLoad(
        "transaction", transactions.cash_payments, ("payment_transaction",)
    ),
    "transaction_final": TableLoad(
        "transaction",
        transactions.vouchers_with_outcomes,
        ("transaction_headerlinebom", "transaction_cash", "transaction_credit"),
        date_column="date_",
    ),
    "merchant_part1": TableLoad(
        "merchant",
        merchants.deal_catalog,
        ("merchant", "deal_mapping", "offer", "deal"),
    ),
    "rating_source_zt": TableLoad(
        "merchant", merchants.external_ratings, ("ratings_and_reviews",)
    ),
    "rating_source_nb_without_avg": TableLoad(
        "merchant", merchants.voucher_ratings, ("ratings_and_reviews",)
    ),
    "rating_source_nb": TableLoad(
        "merchant",
        merchants.daily_ratings,
        ("order_header", "rating_source_nb_without_avg", "rating_source_zt"),
    ),
    "merchant_part2": TableLoad(
        "merchant",
        merchants.rated_outlet_days,
        ("outlets_open_with_deals", "rating_source_nb", "rating_source_zt"),
    ),
    "merchant_final": TableLoad(
        "merchant", merchants.catalog_days, ("merchant_part1", "merchant_part2")
    ),
}

# Tables that have a cheaper plan when built directly from the sources.
DIRECT_LOADS = {
    "transaction_headerlinebom": TableLoad(
        "transaction",
        transactions.billing_rows,
        ("order_header", "order_line", "order_bom"),
    ),
    "transaction_final": TableLoad(
        "transaction",
        transactions.final_order_rows,
        ("order_header", "order_line", "order_bom", "payment_transaction"),
    ),
}


def get_reporting_table(spark: SparkSession, target_dir: str, name: str) -> Table:
    """Return the target ``Table`` for an entry in ``LOADS``."""
    load = LOADS[name]
    id_columns = transactions.ID_COLUMNS if load.job == "transaction" else []
    return Table(
        spark, f"{target_dir}/{name}", load.date_column, load.bucket_column, id_columns
    )


def build_from_sources(sources: Sources, name: str) -> DataFrame:
    """Build a table as a single plan over the sources, without writing intermediate tables."""

    @cache
    def resolve_table(table_name: str) -> DataFrame:
        if table_name not in LOADS:
            return sources.checked(table_name)
        load = DIRECT_LOADS.get(table_name, LOADS[table_name])
        return load.plan(*map(resolve_table, load.inputs))

    return resolve_table(name)
