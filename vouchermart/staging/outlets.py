"""Staging views of the daily outlet reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from vouchermart.functions.codes import flag, is_live
from vouchermart.operators.key_groups import aggregate_by_key

# A listing is a deal at a merchant.
LISTING_KEYS = ["merchant_id", "deal_id"]


def filter_identified_reports(outlets: DataFrame) -> DataFrame:
    """Filter to reports with non-null ``merchant_id`` and ``deal_id``."""
    return outlets.filter(col("merchant_id").isNotNull() & col("deal_id").isNotNull())


def listing_days(outlets: DataFrame) -> DataFrame:
    """Return one row per listing and ``reporting_date``; ``is_live`` is 1 if any report is live."""
    return outlets.groupBy(*LISTING_KEYS, "reporting_date").agg(
        F.max(flag(is_live())).alias("is_live")
    )


def daily_reports(outlets: DataFrame) -> DataFrame:
    """The identified ``listing_days`` with the column names of sales: merchantid, dealid, day."""
    return aggregate_by_key(
        filter_identified_reports(outlets), "deal_id", listing_days
    ).withColumnsRenamed(
        {"merchant_id": "merchantid", "deal_id": "dealid", "reporting_date": "day"}
    )
