"""Transformations that build the six merchant tables from their input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, explode_outer, lit

from vouchermart.functions import codes
from vouchermart.functions.dates import order_date
from vouchermart.functions.numbers import rounded_mean
from vouchermart.operators.joins import skew_join, union_by_name
from vouchermart.operators.key_groups import KeyGroups, aggregate_by_key
from vouchermart.staging import catalog
from vouchermart.staging.reviews import external_reviews, reviewed_vouchers

DAILY_RATING_KEYS = ["date_", "merchantid", "dealid"]


def deal_links(mapping: DataFrame, published: DataFrame) -> DataFrame:
    """Explode the mappings into one row per published merchant, deal, chain and account.

    A mapping with no chains or no accounts yields null in that column. Unpublished merchants are
    filtered out before chains and accounts are exploded.
    """
    listings = catalog.deal_listings(
        mapping,
        catalog.listed_ids("chain").alias("chains"),
        catalog.listed_ids("businessaccount").alias("accounts"),
    )
    return (
        skew_join(listings, published, "merchant_key")
        .withColumn("merchantcid", explode_outer("chains"))
        .withColumn("merchantbaid", explode_outer("accounts"))
        .drop("chains", "accounts")
        .distinct()
    )


def deal_variants(offer: DataFrame, deal: DataFrame) -> DataFrame:
    """Return one row per (deal type, raffle flag) pair in each deal's units, at most four each."""
    return (
        catalog.deal_terms(offer, deal)
        .withColumn("postpaid", explode("postpaid"))
        .withColumn("raffle", explode("raffle"))
        .select(
            catalog.id_as_string("dealid").alias("deal_key"),
            col("categoryid").alias("cat_id"),
            codes.deal_type(col("postpaid")).alias("dealtype"),
            codes.flag(col("raffle")).alias("is_raffle"),
        )
    )


def deal_catalog(
    merchant: DataFrame, mapping: DataFrame, offer: DataFrame, deal: DataFrame
) -> DataFrame:
    """Return one row per published merchant, deal link and deal variant.

    A merchant without deals keeps one row. It is added by an anti join, because a skewed merchant
    key cannot be split across tasks on the nullable side of an outer join.
    """
    published = catalog.published_merchants(
        merchant, catalog.city(), "name"
    ).withColumn("merchant_key", catalog.id_as_string("merchantid"))
    merchants_with_deals = (
        catalog.deal_listings(mapping).select("merchant_key").distinct()
    )
    return union_by_name(
        skew_join(
            deal_links(mapping, published),
            deal_variants(offer, deal),
            "deal_key",
            "left",
        ),
        published.join(merchants_with_deals, "merchant_key", "left_anti"),
    ).select(
        col("merchant_key").alias("merchant_id"),
        "city",
        col("name").alias("merchantname"),
        col("deal_key").alias("dealid_j2"),
        "merchantcid",
        "merchantbaid",
        "cat_id",
        "dealtype",
        "is_raffle",
    )


def external_ratings(reviews: DataFrame) -> DataFrame:
    """Return the distinct ratings per merchant and external review site, without averaging."""
    return external_reviews(reviews).distinct()


def voucher_ratings(reviews: DataFrame) -> DataFrame:
    """Return the distinct in-house ratings per order, merchant and deal."""
    distinct_ratings = reviewed_vouchers(reviews).distinct()
    return distinct_ratings.select(
        col("orderid").alias("orderid2"),
        "merchantid",
        "dealid",
        lit(codes.INHOUSE).alias("source"),
        "rating",
    )


def rating_sums(
    header: DataFrame, ratings: DataFrame, excluded_merchants: DataFrame
) -> DataFrame:
    """Return the sum and count of order ratings per order date, merchant and deal.

    Reviews have no timestamp, so the date of the reviewed order is used. A rating counts once per
    header row of that order; duplicate headers are applied as a weight to avoid join fan-out.
    Merchants in ``excluded_merchants`` are filtered out; a null id there excludes nothing.
    """
    header_counts = header.groupBy("orderid").agg(
        F.max(order_date()).alias("date_"), count("*").alias("count")
    )
    valid_ratings = ratings.dropna(subset=["orderid", "rating"])
    included_ratings = skew_join(
        valid_ratings, excluded_merchants, "merchantid", "left_anti"
    )
    return (
        KeyGroups.of(included_ratings, "orderid", source=valid_ratings)
        .join(header_counts)
        .rows()
        .groupBy(DAILY_RATING_KEYS)
        .agg(
            F.sum(col("rating") * col("count")).alias("rating_sum"),
            F.sum("count").alias("rating_count"),
        )
    )


def daily_ratings(
    header: DataFrame, ratings: DataFrame, external: DataFrame
) -> DataFrame:
    """Return the mean of ``voucher_ratings`` per order date, merchant and deal.

    Merchants with external reviews are excluded.
    """
    externally_reviewed = external.select("merchantid").distinct()
    sums = rating_sums(
        header, ratings.withColumnRenamed("orderid2", "orderid"), externally_reviewed
    )
    return sums.select(
        *DAILY_RATING_KEYS,
        lit(codes.INHOUSE).alias("source"),
        rounded_mean("rating_sum", "rating_count").alias("avgrating"),
    )


def outlet_days(outlets: DataFrame) -> DataFrame:
    """Deduplicate outlet records to one row per date, deal, merchant and live flag."""
    outlet_statuses = outlets.select(
        col("reporting_date").alias("date"),
        "deal_id",
        col("merchant_id").alias("m_id"),
        codes.flag(codes.is_live()).alias("is_live"),
    )
    return aggregate_by_key(outlet_statuses, "deal_id", lambda rows: rows.distinct())


def rated_outlet_days(
    outlets: DataFrame, daily: DataFrame, external: DataFrame
) -> DataFrame:
    """Join ``outlet_days`` to each distinct rating that the merchant has on that date.

    These are its external ratings, which apply to every date, or else that date's in-house averages
    for any of its deals. ``daily`` and ``external`` share no merchant, so at most one side matches.
    """
    inhouse_ratings = daily.select(
        col("date_").alias("date"),
        col("merchantid").alias("m_id"),
        "source",
        "avgrating",
    ).distinct()
    site_ratings = external.select(
        col("merchantid").alias("m_id"),
        col("source").alias("site"),
        col("rating").cast("decimal(5,2)").alias("site_rating"),
    )
    days = skew_join(outlet_days(outlets), inhouse_ratings, ["date", "m_id"], "left")
    return skew_join(days, site_ratings, "m_id", "left").select(
        "date",
        catalog.id_as_string("deal_id").alias("deal_id"),
        "m_id",
        "is_live",
        coalesce("source", "site").alias("source"),
        coalesce("avgrating", "site_rating").alias("avgrating"),
    )


def catalog_days(deals: DataFrame, days: DataFrame) -> DataFrame:
    """Join ``deal_catalog`` to ``rated_outlet_days`` on merchant and deal."""
    keyed_days = days.withColumns(
        {"merchant_id": catalog.id_as_string("m_id"), "dealid_j2": col("deal_id")}
    )
    return skew_join(keyed_days, deals, ["merchant_id", "dealid_j2"]).select(
        "date",
        col("merchant_id").alias("merchantid"),
        "merchantname",
        col("city").alias("merchant_city"),
        col("merchantcid").alias("merchant_chainid"),
        col("merchantbaid").alias("merchant_baid"),
        "is_live",
        col("dealid_j2").alias("dealid"),
        col("cat_id").alias("deal_categoryid"),
        "dealtype",
        "is_raffle",
        "avgrating",
        "source",
    )
