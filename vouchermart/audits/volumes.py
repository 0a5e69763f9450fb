"""Anomaly detection on the daily row counts of source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    date_add,
    explode,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
)

from vouchermart.functions.dates import order_date
from vouchermart.functions.numbers import total
from vouchermart.operators.joins import union_by_name
from vouchermart.periods import YEAR_END
from vouchermart.sources import Sources

# Sources whose rows are counted by order date.
ORDER_FEEDS = ("order_header", "order_line", "order_bom", "payment_transaction")
OUTLET_FEED = "outlets_open_with_deals"


def source_volume_audit(
    spark: SparkSession,
    source_dir: str,
    as_of: date = YEAR_END,
    factor: int = 3,
    min_rows: int = 20,
) -> DataFrame:
    """Compare each dated source's daily row count with its baseline to find dates to backfill.

    A feed gets a baseline for a weekday once it has data on that weekday in two consecutive weeks.
    The baseline, ``usual_rows``, is the median of its last four non-zero counts for that weekday,
    regardless of age. If the baseline is at least ``min_rows``, an empty day up to ``as_of`` is
    flagged MISSING, and any day that deviates by more than ``factor`` times is flagged LOW or HIGH.

    Lines, cashback and payments take their date from the order header. When header volume is low,
    their missing rows can't be distinguished from undated ones, so only the headers are flagged.
    """
    row_count = col("row_count")
    baseline = col("usual_rows")
    table_name = col("table_name")
    finding = (
        when(row_count == 0, "MISSING")
        .when(row_count * factor < baseline, "LOW")
        .when(row_count > baseline * factor, "HIGH")
    )
    is_low = (baseline >= min_rows) & (row_count * factor < baseline)
    has_low_header_volume = bool_or(is_low & (table_name == "order_header"))
    is_suppressed = (
        is_low
        & table_name.isin(*ORDER_FEEDS[1:])
        & has_low_header_volume.over(Window.partitionBy("activity_date")).eqNullSafe(
            True
        )
    )
    daily_volumes = _expected_daily_volumes(
        _daily_row_counts(Sources(spark, source_dir)), as_of, min_rows
    )
    return daily_volumes.withColumn(
        "finding", when((baseline >= min_rows) & ~is_suppressed, finding)
    )


def _expected_daily_volumes(
    daily_counts: DataFrame, as_of: date, min_rows: int
) -> DataFrame:
    """Add the ``usual_rows`` baseline and zero-fill the missing weeks of each expected weekday."""
    epoch_day = unix_date("day").cast("long")
    week_offset = col("week")
    baseline = col("level")
    window = Window.partitionBy("table_name", "weekday").orderBy("day")
    recent_counts = sort_array(
        collect_list("row_count").over(window.rowsBetween(-3, 0))
    )
    median_low, median_high = (
        get(recent_counts, ((size(recent_counts) - offset) / 2).cast("int"))
        for offset in (1, 0)
    )
    gap_end = least(lead(epoch_day).over(window) - 1, unix_date(lit(as_of)))
    missing_weeks = when(baseline >= min_rows, floor((gap_end - epoch_day) / 7))
    return (
        daily_counts.withColumn("weekday", pmod(epoch_day, lit(7)))
        .withColumn("is_regular", epoch_day - lag(epoch_day).over(window) == 7)
        .withColumn(
            "level",
            when(bool_or("is_regular").over(window), (median_low + median_high) / 2),
        )
        .withColumns({"before": lag(baseline).over(window), "missed": missing_weeks})
        .withColumn("week", explode(sequence(lit(0), greatest("missed", lit(0)))))
        .select(
            "table_name",
            date_add("day", (7 * week_offset).cast("int")).alias("activity_date"),
            when(week_offset == 0, col("row_count")).otherwise(0).alias("row_count"),
            when(week_offset == 0, col("before"))
            .otherwise(baseline)
            .alias("usual_rows"),
        )
    )


def _daily_row_counts(sources: Sources) -> DataFrame:
    """Return ``row_count`` per ``table_name`` and ``day``, excluding rows without a date."""
    tagged_feeds = [sources[name].withColumn(name, lit(1)) for name in ORDER_FEEDS]
    sum_exprs = [F.sum(name).alias(name) for name in ORDER_FEEDS]
    counts_by_order = (
        union_by_name(*tagged_feeds)
        .groupBy("orderid")
        .agg(F.max(order_date()).alias("day"), *sum_exprs)
    )
    reports_by_day = sources[OUTLET_FEED].groupBy(col("reporting_date").alias("day"))
    return (
        union_by_name(
            counts_by_order.groupBy("day").agg(*sum_exprs),
            reports_by_day.agg(count("*").alias(OUTLET_FEED)),
        )
        .unpivot("day", [*ORDER_FEEDS, OUTLET_FEED], "table_name", "row_count")
        .dropna()
    )
