"""Merchant ratings by source and over time, and sales by rating band."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count_distinct,
    count_if,
    lit,
)

from vouchermart.functions.codes import STARS, flag
from vouchermart.functions.dates import calendar_window, order_date
from vouchermart.functions.money import major_units
from vouchermart.functions.numbers import fixed_point, quotient, rounded_mean, total
from vouchermart.operators.joins import skew_join, union_by_name
from vouchermart.sources import Sources
from vouchermart.staging.catalog import deal_categories
from vouchermart.staging.reviews import valid_star_reviews, order_ratings
from vouchermart.staging.sales import MERCHANT_DEAL_KEYS, union_reports_and_sales


def merchant_rating_scorecard(
    spark: SparkSession, source_dir: str, prior_reviews: int = 5
) -> DataFrame:
    """Compute the star distribution, mean and median per merchant and review source.

    The smoothed rating is a Bayesian average: it adds ``prior_reviews`` reviews at the source's
    overall mean, so that a merchant with one good review doesn't rank first.
    """
    reviews = valid_star_reviews(Sources(spark, source_dir)["ratings_and_reviews"])
    star_columns = [f"stars_{star}" for star in STARS]
    scorecards = reviews.groupBy(col("tomemberid").alias("merchantid"), "source").agg(
        F.count("*").alias("review_count"),
        F.sum("rating").alias("points"),
        *(
            count_if(col("rating") == star).alias(name)
            for star, name in zip(STARS, star_columns)
        ),
    )
    count = col("review_count")

    def rating_at_rank(rank: Column) -> Column:
        """Return the rating at a 1-based ascending rank. Cumulative star counts avoid a sort."""
        return 1 + sum(
            flag(cumulative < rank) for cumulative in accumulate(map(col, star_columns))
        )

    median = (
        rating_at_rank(quotient(count + 1, 2)) + rating_at_rank(quotient(count + 2, 2))
    ) / 2
    smoothed = (col("points") + prior_reviews * col("source_mean")) / (
        count + prior_reviews
    )
    # Safe to broadcast: one row for each of the three known sources.
    source_means = broadcast(
        reviews.groupBy("source").agg(avg("rating").alias("source_mean"))
    )
    return scorecards.join(source_means, "source").select(
        "merchantid",
        "source",
        "review_count",
        *star_columns,
        rounded_mean("points", count).alias("avgrating"),
        median.alias("median_rating"),
        smoothed.alias("smoothed_rating"),
    )


def running_inhouse_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute cumulative and rolling 90-day in-house ratings per merchant and reporting date."""
    sources = Sources(spark, source_dir)
    ratings = order_ratings(
        sources["ratings_and_reviews"],
        sources["order_header"].filter(col("createdat").isNotNull()),
        order_date().alias("reporting_date"),
    ).withColumnRenamed("merchantid", "merchant_id")
    outlet_reports = (
        sources["outlets_open_with_deals"]
        .filter(col("merchant_id").isNotNull())
        .select("reporting_date", "merchant_id", lit(True).alias("reported"))
    )
    daily_ratings = (
        union_by_name(ratings, outlet_reports)
        .groupBy("reporting_date", "merchant_id")
        .agg(
            F.count("rating").alias("votes"),
            total("rating").alias("points"),
            bool_or("reported").alias("reported"),
        )
    )
    merchant_window = calendar_window("reporting_date", "merchant_id")
    windows = {
        "to_date": merchant_window.rangeBetween(Window.unboundedPreceding, 0),
        "90d": merchant_window.rangeBetween(-89, 0),
    }
    window_sums = {
        f"{column}_{suffix}": F.sum(column).over(window)
        for suffix, window in windows.items()
        for column in ("votes", "points")
    }
    return (
        daily_ratings.withColumns(window_sums)
        .filter("reported")
        .select(
            "reporting_date",
            "merchant_id",
            "votes_to_date",
            rounded_mean("points_to_date", "votes_to_date").alias("rating_to_date"),
            "votes_90d",
            rounded_mean("points_90d", "votes_90d").alias("rating_90d"),
        )
    )


def rating_band_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute gross billing per live listing day, by deal category and merchant half-star band."""
    sources = Sources(spark, source_dir)
    activity = union_reports_and_sales(
        sources["outlets_open_with_deals"],
        sources["order_header"],
        sources["order_line"],
    )
    listings = (
        activity.groupBy(*MERCHANT_DEAL_KEYS, "day")
        .agg(
            *(F.max(name).alias(name) for name in ("is_live", "line_count", "billing"))
        )
        .filter(col("is_live") == 1)
        .groupBy(MERCHANT_DEAL_KEYS)
        .agg(
            F.count("*").alias("live_days"),
            F.count("line_count").alias("selling_days"),
            total("billing").alias("billing"),
        )
    )
    half_stars = quotient(2 * F.sum("rating"), F.count("*"))
    rating_bands = (
        valid_star_reviews(sources["ratings_and_reviews"])
        .groupBy(col("tomemberid").alias("merchantid"))
        .agg(fixed_point(5 * half_stars, 2, 1).alias("rating_band"))
    )
    listings = skew_join(listings, rating_bands, "merchantid", "left")
    return (
        skew_join(listings, deal_categories(sources["deal"]), "dealid", "left")
        .groupBy("category", "rating_band")
        .agg(
            count_distinct("merchantid").alias("merchant_count"),
            F.sum("live_days").alias("live_days"),
            F.sum("selling_days").alias("selling_days"),
            major_units(F.sum("billing")).alias("gb"),
        )
        .withColumn("gb_per_live_day", col("gb").cast("double") / col("live_days"))
    )
