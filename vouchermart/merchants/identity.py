"""Entity resolution for merchant ids that share an outlet or an owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim

from vouchermart.operators.components import connected_components
from vouchermart.operators.joins import skew_join
from vouchermart.operators.similar_text import find_near_duplicates
from vouchermart.sources import Sources
from vouchermart.staging import catalog
from vouchermart.storage import materialize


def merchant_duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all merchant pairs in the same city whose names are within edit distance 2.

    Such a pair is likely one outlet registered twice, which splits its sales and ratings. Matching
    ignores case and leading or trailing spaces.
    """
    normalized = (
        catalog.merchants(
            Sources(spark, source_dir)["merchant"],
            lower(trim(catalog.city())).alias("scope"),
            lower(trim("name")).alias("text"),
        )
        .filter((col("scope") != "") & (col("text") != ""))
        .withColumnRenamed("merchantid", "id")
    )
    return find_near_duplicates(normalized).select(
        col("id_a").alias("merchant_a"),
        col("id_b").alias("merchant_b"),
        col("scope").alias("city"),
        col("distance").alias("edit_distance"),
    )


def merchant_ownership_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group merchants into connected components by shared chains and business accounts.

    Each owner's merchants are linked to the one with the lowest id, which connects them using only
    one edge per merchant. ``group_id`` is the lowest merchant id in the group.
    """
    sources = Sources(spark, source_dir)
    merchants = catalog.merchants(sources["merchant"])
    owner_key = ["owner_type", "owner_id"]
    ownership = materialize(
        skew_join(
            catalog.listing_owners(sources["deal_mapping"]).drop("deal_key").distinct(),
            merchants.withColumn("merchant_key", catalog.id_as_string("merchantid")),
            "merchant_key",
        ).select("merchantid", *owner_key)
    )
    anchors = ownership.groupBy(owner_key).agg(F.min("merchantid").alias("anchor"))
    edges = skew_join(ownership, anchors, owner_key).select("merchantid", "anchor")
    components = connected_components(edges).withColumnRenamed("node", "merchantid")
    members = merchants.join(components, "merchantid", "left").select(
        "merchantid", coalesce("component", "merchantid").alias("group_id")
    )
    non_root_counts = components.groupBy(col("component").alias("group_id")).count()
    return skew_join(members, non_root_counts, "group_id", "left").select(
        "merchantid", "group_id", (1 + coalesce("count", lit(0))).alias("group_size")
    )
