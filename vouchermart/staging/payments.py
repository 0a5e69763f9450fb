"""Filters for the payment attempts included in reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from vouchermart.functions import codes


def reported_payments(payments: DataFrame, *transaction_types: int) -> DataFrame:
    """Filter to reportable attempts of the given transaction types (cash and credit by default).

    Duplicate rows are kept because they may be real retries.
    """
    return payments.filter(
        col("transactiontype").isin(*(transaction_types or (codes.CREDIT, codes.CASH)))
        & (col("paymentflag") == codes.REPORTED_FLAG)
        & (col("status") != codes.UNREPORTED)
    )


def completed_attempts(payments: DataFrame, *transaction_types: int) -> DataFrame:
    """Filter to reportable attempts with a failed or succeeded status."""
    return reported_payments(payments, *transaction_types).filter(
        has_failed() | has_succeeded()
    )


def has_failed() -> Column:
    """Return whether an attempt failed."""
    return col("status") == codes.FAILED


def has_succeeded() -> Column:
    """Return whether an attempt succeeded."""
    return col("status") == codes.SUCCEEDED
