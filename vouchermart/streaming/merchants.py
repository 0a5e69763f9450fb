"""Live tables fed by streams of reviews and outlet reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from vouchermart.functions import codes
from vouchermart.functions.numbers import rounded_mean
from vouchermart.operators.joins import filter_by_keys, union_by_name
from vouchermart.plans.merchants import DAILY_RATING_KEYS, rating_sums
from vouchermart.staging.outlets import LISTING_KEYS, filter_identified_reports
from vouchermart.staging.reviews import external_reviews, reviewed_vouchers
from vouchermart.storage import KeyedTable, staged
from vouchermart.streaming.live_table import LiveTable, deduplicate_stream


def daily_ratings(reviews: DataFrame, header: DataFrame, target_dir: str) -> LiveTable:
    """Maintain daily in-house rating averages from a review stream, matching the nightly refresh.

    ``header`` is a static table. Each average is stored with its sum and count so that it can be
    updated incrementally. A merchant's first external review deletes its rows and adds it to the
    ``externally_reviewed`` table, which excludes its later in-house ratings.
    """
    spark = reviews.sparkSession
    table = KeyedTable(spark, f"{target_dir}/daily_ratings", DAILY_RATING_KEYS)
    exclusion_table = KeyedTable(
        spark, f"{target_dir}/externally_reviewed", ["merchantid"]
    )

    def apply_batch(batch_id: int, batch_df: DataFrame) -> None:
        with staged(batch_df, spark) as staged_df:
            newly_excluded_df = staged_df.filter("external").select("merchantid")
            exclusion_table.upsert(batch_id, newly_excluded_df)
            ratings_df = staged_df.filter(col("external").isNull())
            (matched_headers_df,) = filter_by_keys(
                [header], ratings_df.select("orderid")
            )
            _merge_ratings(
                table,
                batch_id,
                rating_sums(matched_headers_df, ratings_df, exclusion_table.read()),
                newly_excluded_df,
            )

    external_df = external_reviews(reviews).select(
        "merchantid", lit(True).alias("external")
    )
    inhouse_df = reviewed_vouchers(reviews).dropna(subset=["orderid", "rating"])
    return LiveTable(
        deduplicate_stream(union_by_name(inhouse_df, external_df.dropna())),
        table,
        apply_batch,
    )


def _merge_ratings(
    table: KeyedTable, batch_id: int, increments_df: DataFrame, excluded_df: DataFrame
) -> None:
    """Merge rating sums into the table and delete the rows of merchants in ``excluded_df``."""
    if not table.exists():
        table.upsert(batch_id, _average_ratings(increments_df))
        return
    with staged(increments_df, table.spark) as sums_df:
        updates_df = _average_ratings(
            union_by_name(sums_df, table.lookup(sums_df.select(DAILY_RATING_KEYS)))
        )
        deletes_df = table.lookup(excluded_df).withColumn("withdrawn", lit(True))
        table.upsert(
            batch_id, union_by_name(updates_df, deletes_df), delete_if="withdrawn"
        )


def _average_ratings(sums_df: DataFrame) -> DataFrame:
    rating_sum = F.sum("rating_sum")
    rating_count = F.sum("rating_count")
    return sums_df.groupBy(DAILY_RATING_KEYS).agg(
        lit(codes.INHOUSE).alias("source"),
        rounded_mean(rating_sum, rating_count).alias("avgrating"),
        rating_count.alias("rating_count"),
        rating_sum.alias("rating_sum"),
    )


def outlet_current_status(reports: DataFrame, target_dir: str) -> LiveTable:
    """Maintain the current live status of each listing from a stream of daily reports.

    A listing is live if its last live date equals its latest reporting date, so a late report for
    an older date can't override a newer one.
    """
    table = KeyedTable(
        reports.sparkSession, f"{target_dir}/outlet_current_status", LISTING_KEYS
    )
    reporting_date = col("reporting_date")
    last_live_date = F.max(when(codes.is_live(), reporting_date))
    statuses_df = (
        filter_identified_reports(reports)
        .groupBy(LISTING_KEYS)
        .agg(
            F.min(reporting_date).alias("first_date"),
            F.max(reporting_date).alias("last_date"),
            codes.flag(last_live_date == F.max(reporting_date)).alias("is_live"),
            last_live_date.alias("last_live_date"),
        )
    )
    return LiveTable(statuses_df, table, table.upsert)
