"""Staging views of reviews and their nested vouchers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer

from vouchermart.functions import codes
from vouchermart.staging.orders import group_by_order, orders


def reviewed_vouchers(reviews: DataFrame) -> DataFrame:
    """Explode in-house reviews by voucher: merchantid, orderid, dealid and rating.

    A review without vouchers keeps one row, with null order and deal.
    """
    return (
        reviews.filter(col("source") == codes.INHOUSE)
        .select(
            "tomemberid",
            "rating",
            explode_outer("ratingcontext.vouchers").alias("voucher"),
        )
        .select(
            col("tomemberid").alias("merchantid"),
            "voucher.orderid",
            "voucher.dealid",
            "rating",
        )
    )


def external_reviews(reviews: DataFrame) -> DataFrame:
    """Return one row per review on an external site: merchantid, source and rating."""
    return reviews.filter(col("source").isin(*codes.EXTERNAL_SITES)).select(
        col("tomemberid").alias("merchantid"), "source", "rating"
    )


def valid_star_reviews(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with a non-null merchant, a known source and a rating of 1 to 5 stars."""
    return reviews.filter(
        col("tomemberid").isNotNull()
        & col("source").isin(*codes.REVIEW_SOURCES)
        & col("rating").isin(*codes.STARS)
    )


def order_ratings(
    reviews: DataFrame, header: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Return one row per merchant, order and in-house star rating, with the given order columns.

    A review of several vouchers of one order counts once. Orders not in ``header`` are excluded.
    """
    ratings = reviewed_vouchers(valid_star_reviews(reviews)).drop("dealid").dropna()
    return (
        group_by_order(ratings).distinct().join(orders(header, *order_columns)).rows()
    )
