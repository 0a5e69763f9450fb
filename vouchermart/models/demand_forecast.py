"""Forecast daily paid orders for each deal category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from vouchermart.functions.dates import order_date, ordered_by
from vouchermart.functions.numbers import total
from vouchermart.operators.joins import skew_join
from vouchermart.periods import YEAR_END
from vouchermart.sources import Sources
from vouchermart.staging.catalog import deal_categories
from vouchermart.staging.orders import paid_lines
from vouchermart.storage import materialize

BASELINE_DAYS = 28

# Days above this multiple of their weekday's typical demand are sale days, treated as outliers.
SALE_FACTOR = 1.75


def category_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    last_known: date = YEAR_END - timedelta(days=28),
    horizon_days: int = 28,
    half_life_days: float = 14.0,
) -> DataFrame:
    """Return forecast and actual orders per category for the days after ``last_known``.

    The forecast is the category's recent level times a marketplace-wide weekday factor, both fitted
    on the full history. The level is a deseasonalized, exponentially weighted mean that excludes
    sale days. The baseline is the simple mean of the last four weeks.
    """
    start_date = last_known + timedelta(1)
    end_date = last_known + timedelta(horizon_days)
    age, orders = col("age"), col("orders")
    days_ago = datediff(lit(last_known), "day")
    date_features = {"age": days_ago, "weekday": pmod(days_ago, lit(7))}
    demand = materialize(_daily_demand(Sources(spark, source_dir), end_date))
    history = demand.filter(col("day") <= last_known).withColumns(date_features)

    day_profile = materialize(_day_profile(history))
    # At most seven rows, so it is safe to broadcast.
    weekday_profile = _weekday_profile(day_profile, half_life_days)
    weighted_orders = total(
        when(~col("is_sale"), F.pow(0.5, age / half_life_days) * orders)
    )
    levels = (
        history.join(day_profile.select("age", "is_sale"), "age")
        .groupBy("category")
        .agg(
            weighted_orders.alias("counted"),
            (total(when(age < BASELINE_DAYS, orders)) / BASELINE_DAYS).alias(
                "baseline_orders"
            ),
        )
        .withColumn(
            "level",
            try_divide("counted", weekday_profile.agg(F.sum("exposure")).scalar()),
        )
    )
    forecast = col("level") * coalesce("factor", lit(0.0))
    return (
        levels.withColumn("day", explode(sequence(lit(start_date), lit(end_date))))
        .withColumns(date_features)
        .join(demand, ["category", "day"], "left")
        .join(broadcast(weekday_profile), "weekday", "left")
        .select(
            "category",
            col("day").alias("forecast_date"),
            coalesce(orders, lit(0)).alias("actual_orders"),
            "baseline_orders",
            coalesce(forecast, "baseline_orders").alias("forecast_orders"),
        )
    )


def _daily_demand(sources: Sources, end_date: date) -> DataFrame:
    """Count distinct paid orders per category and day, through ``end_date``."""
    categories = deal_categories(sources["deal"]).filter(col("category").isNotNull())
    lines = paid_lines(
        sources["order_header"].filter(ordered_by(end_date)),
        sources["order_line"].select("orderid", "dealid"),
        order_date().alias("day"),
    )
    return (
        skew_join(lines, categories, "dealid")
        .groupBy("category", "day")
        .agg(count_distinct("orderid").alias("orders"))
    )


def _day_profile(history: DataFrame) -> DataFrame:
    """Return the weekday factor and a sale flag for each day with demand.

    The factor is the weekday's median ratio of demand to the daily mean of the same week.
    """
    week_window = Window.partitionBy(floor(col("age") / 7))
    return (
        history.groupBy("age", "weekday")
        .agg(F.sum("orders").alias("orders"))
        .withColumn("relative", 7 * col("orders") / F.sum("orders").over(week_window))
        .withColumn("factor", median("relative").over(Window.partitionBy("weekday")))
        .withColumn("is_sale", col("relative") > SALE_FACTOR * col("factor"))
        .select("age", "weekday", "factor", "is_sale")
    )


def _weekday_profile(day_profile: DataFrame, half_life_days: float) -> DataFrame:
    """Return each weekday's ``factor`` and ``exposure`` (factor times total non-sale day weight).

    Days with zero demand are included. Weights are summed as a geometric series, so an order
    misdated by decades adds a single row rather than one row per elapsed day.
    """
    weekly_decay = 0.5 ** (7 / half_life_days)
    num_weeks = floor((day_profile.agg(F.max("age")).scalar() - col("weekday")) / 7) + 1
    total_weight = (
        F.pow(0.5, col("weekday") / half_life_days)
        * (1 - weekly_decay**num_weeks)
        / (1 - weekly_decay)
    )
    sale_weight = total(when(col("is_sale"), F.pow(0.5, col("age") / half_life_days)))
    return (
        day_profile.groupBy("weekday", "factor")
        .agg(sale_weight.alias("sales"))
        .withColumn(
            "exposure", col("factor") * greatest(total_weight - col("sales"), lit(0))
        )
    )
