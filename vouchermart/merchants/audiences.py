"""Audience overlap between merchants."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vouchermart.operators.overlap import OverlapThresholds, find_overlapping_pairs
from vouchermart.sources import Sources
from vouchermart.staging.orders import paid_merchants
from vouchermart.storage import materialize


def merchant_audience_overlap(
    spark: SparkSession,
    source_dir: str,
    min_buyers: int = 10,
    min_overlap: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Return merchant pairs whose buyer sets have a Jaccard similarity of at least ``min_overlap``.

    Merchants with fewer than ``min_buyers`` buyers are excluded. The search is exact: MinHash would
    put every small merchant that a reseller buys from into one bucket, whereas prefix filtering
    prunes such high-frequency buyers first.
    """
    sources = Sources(spark, source_dir)
    header = sources["order_header"].filter(col("customerid").isNotNull())
    audiences = materialize(
        paid_merchants(header, sources["order_line"], "customerid")
        .select(col("merchantid").alias("owner"), col("customerid").alias("element"))
        .distinct()
    )
    thresholds = OverlapThresholds(min_size=min_buyers, min_jaccard=min_overlap)
    union_size = col("size_a") + col("size_b") - col("shared")
    return find_overlapping_pairs(audiences, thresholds).select(
        col("owner_a").alias("merchant_a"),
        col("owner_b").alias("merchant_b"),
        col("size_a").alias("buyers_a"),
        col("size_b").alias("buyers_b"),
        col("shared").alias("shared_buyers"),
        (col("shared") / union_size).alias("overlap"),
    )
