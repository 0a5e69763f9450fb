"""Survival analysis of voucher redemption."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    product,
    struct,
)

from vouchermart.functions import codes
from vouchermart.functions.dates import (
    DAY_MS,
    day_start_ms,
    local_date,
    order_date,
    ordered_by,
)
from vouchermart.operators.joins import skew_join
from vouchermart.periods import YEAR_END
from vouchermart.sources import Sources
from vouchermart.staging.catalog import deal_categories
from vouchermart.staging.orders import current_voucher_lines, paid_orders


def voucher_redemption_curves(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Estimate the redeemed, reversed and open shares of paid vouchers by deal category and age.

    Uses the Aalen-Johansen estimator. A voucher still open on ``as_of`` is right-censored: it is
    ``at_risk`` only up to its current age, so recent sales don't bias redemption downward.
    Returns a row for each age at which a terminal event occurs.
    """
    terminal_status = col("ending")
    at_risk = col("at_risk")
    event_count = col("redeemed") + col("reversed")
    category_window = Window.partitionBy("category")
    cumulative_window = category_window.orderBy("age_days")
    shares = {
        f"{outcome}_share": F.sum(col(outcome) / at_risk * col("open_before")).over(
            cumulative_window
        )
        for outcome in ("redeemed", "reversed")
    }
    return (
        _voucher_lifetimes(Sources(spark, source_dir), as_of)
        .groupBy("category", "age_days")
        .agg(
            count("*").alias("at_risk"),
            count_if(terminal_status == codes.REDEEMED).alias("redeemed"),
            count_if(terminal_status != codes.REDEEMED).alias("reversed"),
        )
        .withColumn(
            "at_risk", F.sum(at_risk).over(category_window.orderBy(desc("age_days")))
        )
        .filter(event_count > 0)
        .withColumn(
            "open_share", product(1 - event_count / at_risk).over(cumulative_window)
        )
        .withColumn(
            "open_before", lag("open_share", default=1.0).over(cumulative_window)
        )
        .withColumns(shares)
        .drop("open_before")
    )


def _voucher_lifetimes(sources: Sources, as_of: date) -> DataFrame:
    """Return ``category``, terminal status (``ending``, if any) and ``age_days`` per paid voucher."""
    sale_dates = paid_orders(
        sources["order_header"].filter(ordered_by(as_of)), order_date().alias("sold")
    )
    vouchers = (
        current_voucher_lines(sources["order_line"], ["orderlineid"])
        .join(
            _daily_terminal_events(sources["voucher_event"], as_of).hint("merge"),
            "orderlineid",
            "left",
        )
        .select("orderid", "dealid", "endings")
    )
    paid_vouchers = skew_join(vouchers, sale_dates.dropna(), "orderid")
    first_event = array_min(F.filter("endings", lambda event: event.day >= col("sold")))
    return skew_join(
        paid_vouchers, deal_categories(sources["deal"]), "dealid", "left"
    ).select(
        "category",
        first_event.status.alias("ending"),
        datediff(coalesce(first_event.day, lit(as_of)), "sold").alias("age_days"),
    )


def _daily_terminal_events(events: DataFrame, as_of: date) -> DataFrame:
    """Collect each voucher's first terminal event of each day, through ``as_of``."""
    is_terminal = col("status").isin(codes.REDEEMED, codes.REFUNDED, codes.CANCELLED)
    first_status = -F.min(
        struct("changedat", (-col("status")).alias("negated"))
    ).negated
    return (
        events.filter(is_terminal & (col("changedat") < day_start_ms(as_of) + DAY_MS))
        .groupBy("orderlineid", local_date("changedat").alias("day"))
        .agg(first_status.alias("status"))
        .groupBy("orderlineid")
        .agg(collect_list(struct("day", "status")).alias("endings"))
    )
