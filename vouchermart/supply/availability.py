"""Listing availability over time and by city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    months_between,
    row_number,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
)

from vouchermart.functions.codes import is_live
from vouchermart.functions.dates import calendar_window
from vouchermart.operators.joins import skew_join, union_by_name
from vouchermart.sources import Sources
from vouchermart.staging import catalog
from vouchermart.staging.outlets import (
    LISTING_KEYS,
    filter_identified_reports,
    listing_days,
)
from vouchermart.storage import publish


def outlet_status_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite table ``outlet_status_history`` with each listing's live and non-live periods.

    A period spans consecutive reported days with the same status; a day without a report ends it.
    """
    reports = filter_identified_reports(
        Sources(spark, source_dir)["outlets_open_with_deals"]
    )
    latest_report_date = reports.agg(F.max("reporting_date")).scalar()
    # Gaps and islands: date minus row number is constant within a period, so it is the group key.
    row_num = row_number().over(
        calendar_window("reporting_date", *LISTING_KEYS, "is_live")
    )
    periods = (
        listing_days(reports)
        .withColumn("run", unix_date("reporting_date") - row_num)
        .groupBy(*LISTING_KEYS, "is_live", "run")
        .agg(
            F.min("reporting_date").alias("valid_from"),
            F.max("reporting_date").alias("valid_to"),
            count("*").cast("int").alias("day_count"),
        )
        .select(*LISTING_KEYS, "valid_from", "valid_to", "is_live", "day_count")
        .withColumn("is_current", col("valid_to") == latest_report_date)
    )
    return publish(periods, "outlet_status_history", target_dir)


def city_live_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count published and live listings and merchants, plus live deals, per day and city."""
    sources = Sources(spark, source_dir)
    merchant_cities = catalog.published_merchants(sources["merchant"], catalog.city())
    listings = skew_join(
        listing_days(filter_identified_reports(sources["outlets_open_with_deals"])),
        merchant_cities.withColumnRenamed("merchantid", "merchant_id"),
        "merchant_id",
    )
    # Aggregate by merchant and by deal in one pass; counting those rows gives exact distinct counts.
    group_keys = ["reporting_date", "city"]
    subtotals = listings.groupingSets(
        [[*group_keys, key] for key in LISTING_KEYS], *group_keys, *LISTING_KEYS
    ).agg(count("*").alias("listings"), F.sum("is_live").alias("live"))
    is_merchant_row = col("merchant_id").isNotNull()
    has_live_listing = col("live") > 0
    return (
        subtotals.groupBy(group_keys)
        .agg(
            F.sum(when(is_merchant_row, col("listings"))).alias("listing_count"),
            F.sum(when(is_merchant_row, col("live"))).alias("live_listings"),
            count_if(is_merchant_row).alias("merchant_count"),
            count_if(is_merchant_row & has_live_listing).alias("live_merchants"),
            count_if(~is_merchant_row & has_live_listing).alias("live_deals"),
        )
        .withColumn("live_share", col("live_listings") / col("listing_count"))
    )


def merchant_monthly_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly live, new, retained, reactivated and churned merchant counts and churn rate."""
    outlets = Sources(spark, source_dir)["outlets_open_with_deals"]
    month = trunc("reporting_date", "month")
    live_months = (
        outlets.filter(is_live() & col("merchant_id").isNotNull())
        .select("merchant_id", month.alias("month"))
        .distinct()
        .withColumn(
            "last_live", lag("month").over(calendar_window("month", "merchant_id"))
        )
    )
    # Count each live month in its own report month and again in the next as the churn baseline.
    expanded_months = live_months.withColumn("ago", explode(lit([0, 1]))).withColumn(
        "report_month", add_months("month", col("ago"))
    )
    month_sequence = sequence(F.min(month), F.max(month), expr("INTERVAL 1 MONTH"))
    month_range = outlets.agg(month_sequence.alias("all"))
    month_spine = month_range.select(
        explode("all").alias("report_month"), lit(True).alias("reported")
    )

    is_report_month = col("ago") == 0
    months_since_live = months_between("month", "last_live")
    churned_count = col("live_before") - col("retained_merchants")
    return (
        union_by_name(expanded_months, month_spine)
        .groupBy("report_month")
        .agg(
            count_if(is_report_month).alias("live_merchants"),
            count_if(is_report_month & months_since_live.isNull()).alias(
                "new_merchants"
            ),
            count_if(is_report_month & (months_since_live == 1)).alias(
                "retained_merchants"
            ),
            count_if(is_report_month & (months_since_live > 1)).alias(
                "returned_merchants"
            ),
            count_if(~is_report_month).alias("live_before"),
            bool_or("reported").alias("reported"),
        )
        .filter("reported")
        .withColumns(
            {
                "lost_merchants": churned_count,
                "churn_rate": try_divide(churned_count, "live_before"),
            }
        )
        .drop("live_before", "reported")
    )
