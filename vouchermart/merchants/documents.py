"""The merchant catalog, denormalized into nested records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from vouchermart.operators.joins import skew_join, union_by_name
from vouchermart.sources import Sources
from vouchermart.staging import catalog
from vouchermart.storage import publish


def merchant_catalog_documents(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite ``merchant_catalog_documents`` with one nested record per published merchant.

    Before aggregation, deals and owners are deduplicated and those of unpublished or unknown
    merchants are dropped, so a merchant's task receives only the rows that end up in its record.
    """
    sources = Sources(spark, source_dir)
    mapping = sources["deal_mapping"]
    terms = catalog.deal_terms(sources["offer"], sources["deal"]).withColumn(
        "deal_key", catalog.id_as_string("dealid")
    )
    listings = catalog.deal_listings(mapping).distinct()
    deals = skew_join(listings, terms, "deal_key", "left").select(
        "merchant_key",
        struct(
            col("deal_key").alias("dealid"),
            "categoryid",
            array_contains("postpaid", True).alias("has_postpaid"),
            array_contains("raffle", True).alias("has_raffle"),
        ).alias("deal"),
    )
    owners = catalog.listing_owners(mapping).drop("deal_key").distinct()
    profiles = catalog.published_merchants(
        sources["merchant"], "name", catalog.city()
    ).select(
        catalog.id_as_string("merchantid").alias("merchant_key"),
        struct("*").alias("profile"),
    )

    def collect_owner_ids(owner_type: str) -> Column:
        matching_id = when(col("owner_type") == owner_type, col("owner_id"))
        return sort_array(collect_list(matching_id))

    published_keys = profiles.select("merchant_key")
    documents = (
        union_by_name(
            profiles,
            skew_join(
                union_by_name(owners, deals),
                published_keys,
                "merchant_key",
                "left_semi",
            ),
        )
        .groupBy("merchant_key")
        .agg(
            F.max("profile").alias("profile"),
            collect_owner_ids("CHAIN").alias("chain_ids"),
            collect_owner_ids("ACCOUNT").alias("account_ids"),
            sort_array(collect_list("deal")).alias("deals"),
        )
        .select("profile.*", "chain_ids", "account_ids", "deals")
    )
    return publish(documents, "merchant_catalog_documents", target_dir)
