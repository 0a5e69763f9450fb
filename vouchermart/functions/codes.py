"""Code values used in the source tables, with their labels and related predicates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, nullif, trim, upper, when

# order_header.ispaid
PAID, UNPAID = "t", "f"

# order_line.status
ACCEPTED = 14
REDEEMED = 15
REFUNDED = 16
CANCELLED = 17
VOUCHER_STATUSES = {
    ACCEPTED: "Accepted",
    REDEEMED: "Redeemed",
    REFUNDED: "Refunded",
    CANCELLED: "Cancelled",
}

# payment_transaction.transactiontype
CREDIT, CASH = 1, 2

# payment_transaction.paymentflag: only rows with this value are reported.
REPORTED_FLAG = 2

# payment_transaction.status: rows with UNREPORTED are excluded from every report.
UNREPORTED, FAILED, SUCCEEDED = 21, 22, 23
PAYMENT_STATUSES = {FAILED: "Failed", SUCCEEDED: "Successful transaction"}

# payment_transaction.paymentmode
PAYMENT_GATEWAYS = {
    0: "Credits",
    1: "PayU",
    2: "PayTM",
    3: "MobiKwik",
    4: "Citrus",
    5: "Citrus",
    6: "FreeCharge",
    7: "Airtel Money",
    8: "PayTM Gateway",
}

# payment_transaction.failurereason
TIMEOUT, DECLINED = 1, 2
FAILURE_REASONS = {TIMEOUT: "timeout", DECLINED: "failed/cancelled at Payment gateway"}

# ratings_and_reviews.source
INHOUSE = "INHOUSE"
EXTERNAL_SITES = ("ZOMATO", "TRIPADVISOR")
REVIEW_SOURCES = (INHOUSE, *EXTERNAL_SITES)

# ratings_and_reviews.rating
STARS = (1, 2, 3, 4, 5)

# outlets_open_with_deals.outlet_live_status
LIVE_OUTLET = "Live Outlet"

# deal_mapping.type, the otype of an offer unit and the contracttype of a deal unit
DEAL_MAPPING = "deal"
RAFFLE = "RAF"
POSTPAID = "PAL"


def decode(column: str, labels: Mapping[int, str]) -> Column:
    """Map a code to its label, returning null for null or unknown codes."""
    return coalesce(
        *(when(col(column) == code, label) for code, label in labels.items())
    )


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def is_paid() -> Column:
    """Return whether an order header is marked as paid; never null."""
    return col("ispaid").eqNullSafe(PAID)


def voucher_stage() -> Column:
    """Return an order line's status, or null if unknown. Later stages have higher codes."""
    return when(col("status").isin(*VOUCHER_STATUSES), col("status"))


def is_live() -> Column:
    """Return whether an outlet is reported as live; never null."""
    return col("outlet_live_status").eqNullSafe(LIVE_OUTLET)


def promo_code() -> Column:
    """Return an order's promo code, trimmed and uppercased, or null if missing or blank."""
    return nullif(upper(trim("promocode")), lit(""))


def deal_type(is_postpaid: Column) -> Column:
    """Return the contract type label, defaulting to prepaid unless known to be postpaid."""
    return when(is_postpaid, "POSTPAID").otherwise("PREPAID")


def overall_status(any_failed: Column) -> Column:
    """Return an order's overall payment status: successful unless there is a known failure."""
    return when(any_failed, "FAILED").otherwise("SUCCESSFUL")
