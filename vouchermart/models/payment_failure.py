"""Predict payment failures per order and gateway."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, trim

from vouchermart.functions.codes import CASH, flag
from vouchermart.functions.dates import order_hour, ordered_before
from vouchermart.functions.numbers import quotient
from vouchermart.models.classifier import log_amount, fit_predict_probability
from vouchermart.periods import LAST_QUARTER_START
from vouchermart.sources import Sources
from vouchermart.staging.orders import orders
from vouchermart.staging.payments import completed_attempts, has_failed
from vouchermart.storage import materialize


def payment_failure_model(
    spark: SparkSession, source_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Predict the probability of a failed cash attempt per order and gateway from ``cutoff`` on.

    Uses only features available at checkout: gateway, platform, time of day and amount.
    """
    sources = Sources(spark, source_dir)
    examples = materialize(
        completed_attempts(sources["payment_transaction"], CASH)
        .filter(col("paymentmode").isNotNull())
        .groupBy("orderid", "paymentmode")
        .agg(F.max(flag(has_failed())).alias("failed"))
        .join(
            orders(sources["order_header"], "createdat", "source", "payable"), "orderid"
        )
    )
    features = {
        "gateway": col("paymentmode").cast("string"),
        "platform": lower(trim("source")),
        "time_of_day": quotient(order_hour(), 3).cast("string"),
        "amount": log_amount("payable"),
    }
    is_train = ordered_before(cutoff)
    predictions = fit_predict_probability(
        examples.filter(is_train),
        examples.filter(~is_train),
        "failed",
        features,
        "failure_probability",
    )
    return predictions.select("orderid", "paymentmode", "failed", "failure_probability")
