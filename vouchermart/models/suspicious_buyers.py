"""Rank buyers for fraud review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from vouchermart.functions.codes import REFUNDED, flag, promo_code
from vouchermart.operators.running import running_row_number, with_running_aggregates
from vouchermart.sources import Sources
from vouchermart.staging.orders import (
    aggregate_lines_by_order,
    merchant_cashback,
    orders,
    with_order_facts,
)
from vouchermart.staging.payments import completed_attempts, has_failed
from vouchermart.storage import materialize

# Per-order risk signals, each a ratio from 0 to 1.
SIGNALS = ("failure", "refund", "promo", "cashback")


def suspicious_buyer_scores(
    spark: SparkSession, source_dir: str, prior_orders: int = 5
) -> DataFrame:
    """Rank all buyers by an anomaly score over payment failure, refund, promo and cashback rates.

    A buyer's rate is the mean over their orders. It is shrunk towards the global mean with a
    pseudo-count of ``prior_orders``, so a single unusual order doesn't dominate, and then converted
    to a z-score across buyers. The score is the L2 norm of the positive z-scores. ``main_signal``
    names the largest one, or is null if no rate is above average.
    """
    buyers = materialize(
        _order_signals(Sources(spark, source_dir))
        .groupBy("customerid")
        .agg(
            count("*").alias("order_count"),
            *(avg(signal).alias(f"{signal}_rate") for signal in SIGNALS),
        )
    )
    z_scores = _signal_z_scores(buyers, prior_orders)
    top_signal = greatest(
        *(
            struct(z.alias("by"), lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    scored = buyers.withColumns(
        {
            "main_signal": when(top_signal["by"] > 0, top_signal["name"]),
            "score": F.round(sqrt(sum(z**2 for z in z_scores.values())), 6),
        }
    )
    return with_running_aggregates(
        scored, [], [desc("score"), "customerid"], risk_rank=running_row_number()
    )


def _order_signals(sources: Sources) -> DataFrame:
    """Compute ``SIGNALS`` for each order with a known customer. Missing signals default to 0."""
    customer_orders = orders(
        sources["order_header"].filter(col("customerid").isNotNull()),
        "customerid",
        "totalprice",
        flag(promo_code().isNotNull()).alias("promo"),
    )
    line_stats = aggregate_lines_by_order(
        sources["order_line"],
        avg(flag(col("status") == REFUNDED)).alias("refund"),
        F.sum("cashbackamount").alias("own_cashback"),
    )
    failure_rates = (
        completed_attempts(sources["payment_transaction"])
        .groupBy("orderid")
        .agg(avg(flag(has_failed())).alias("failure"))
    )
    cashback = zeroifnull("own_cashback") + zeroifnull("merchant_cashback")
    clamped_signals = [
        least(greatest(name, lit(0.0)), lit(1.0)).alias(name) for name in SIGNALS
    ]
    return (
        with_order_facts(
            customer_orders,
            line_stats,
            failure_rates,
            merchant_cashback(sources["order_bom"]),
        )
        .withColumn("cashback", try_divide(cashback, "totalprice"))
        .select("customerid", *clamped_signals)
    )


def _signal_z_scores(buyers: DataFrame, prior_orders: int) -> dict[str, Column]:
    """Return the z-score of a buyer's smoothed rate for each signal, clipped below at 0."""
    order_count = col("order_count")
    rates = [col(f"{signal}_rate") for signal in SIGNALS]
    global_means = buyers.agg(
        *(F.sum(rate * order_count) / F.sum(order_count) for rate in rates)
    ).first()
    shrinkage_weight = order_count / (order_count + prior_orders)
    deviations = [
        (rate - lit(mean)) * shrinkage_weight for rate, mean in zip(rates, global_means)
    ]
    stddevs = buyers.agg(*map(stddev_pop, deviations)).first()
    return {
        signal: greatest(try_divide(deviation, lit(stddev)), lit(0.0))
        for signal, deviation, stddev in zip(SIGNALS, deviations, stddevs)
    }
