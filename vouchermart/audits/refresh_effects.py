"""Audits of row loss and fan-out caused by the refresh joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from vouchermart.functions.numbers import total
from vouchermart.operators.joins import skew_join
from vouchermart.plans import transactions
from vouchermart.plans.loads import build_from_sources
from vouchermart.sources import Sources
from vouchermart.staging import catalog
from vouchermart.staging.orders import with_order_facts
from vouchermart.staging.outlets import LISTING_KEYS, listing_days


def payment_fanout_overcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare total ``gb`` in the final order table with actual gross billing, by order date.

    That table repeats an order's rows once per payment outcome and drops orders without one. Both
    effects are derived from the outcome count, so the table itself is never built.
    """
    sources = Sources(spark, source_dir)

    def aggregate_by_order(vouchers: DataFrame) -> DataFrame:
        aggregations = [count("*").alias("rows"), total("gb").alias("gb")]
        return vouchers.groupBy("orderid", "date_").agg(*aggregations)

    billed_vouchers = transactions.billed_vouchers(
        sources["order_header"], sources["order_line"]
    )
    order_totals = billed_vouchers.apply(aggregate_by_order).rows()
    outcomes = transactions.payment_outcomes(sources["payment_transaction"])
    fanout = coalesce("count", lit(0))
    gb = col("gb")

    def sum_amount(amount: Column) -> Column:
        return total(amount).cast("decimal(18,2)")

    return (
        with_order_facts(order_totals, outcomes.groupBy("orderid").count())
        .groupBy("date_")
        .agg(
            F.sum("rows").alias("base_rows"),
            F.sum(col("rows") * fanout).alias("final_rows"),
            sum_amount(gb).alias("base_gb"),
            sum_amount(gb * fanout).alias("final_gb"),
            count_if(fanout == 0).alias("dropped_orders"),
            sum_amount(when(fanout == 0, gb)).alias("dropped_gb"),
            count_if(fanout > 1).alias("multiplied_orders"),
            sum_amount(when(fanout > 1, gb * (fanout - 1))).alias("repeated_gb"),
        )
    )


def catalog_fanout_overcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how fan-out inflates day counts in the final merchant table, per merchant and deal.

    That table repeats each day for every rating and for each of the listing's ``catalog_rows``
    (combinations of chain, account and deal variant). Both join sides are counted separately and
    multiplied, so listings that would cause a row explosion are found without building the table.
    """
    sources = Sources(spark, source_dir)
    catalog_counts = (
        build_from_sources(sources, "merchant_part1")
        .groupBy(
            col("merchant_id").alias("merchant_key"), col("dealid_j2").alias("deal_id")
        )
        .agg(count("*").alias("catalog_rows"))
    )
    day_counts = (
        build_from_sources(sources, "merchant_part2")
        .groupBy("m_id", "deal_id", "date")
        .agg(count("*").alias("rows"), F.sum("is_live").alias("live"))
        .groupBy("m_id", "deal_id")
        .agg(
            count("*").alias("reported_days"),
            count_if(col("live") > 0).alias("live_days"),
            F.sum("rows").alias("day_rows"),
            F.sum("live").alias("live_day_rows"),
        )
        .withColumn("merchant_key", catalog.id_as_string("m_id"))
    )
    final_rows = col("catalog_rows") * col("day_rows")
    return day_counts.join(catalog_counts, ["merchant_key", "deal_id"]).select(
        col("m_id").alias("merchant_id"),
        col("deal_id").cast("long"),
        "catalog_rows",
        "reported_days",
        "live_days",
        final_rows.alias("final_rows"),
        (col("catalog_rows") * col("live_day_rows")).alias("final_live_rows"),
        (final_rows / col("reported_days")).alias("rows_per_day"),
    )


def dropped_outlet_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return reported merchant-deal pairs dropped from the final merchant table, with reasons."""
    sources = Sources(spark, source_dir)
    mapping = sources["deal_mapping"]
    pairs = (
        listing_days(sources["outlets_open_with_deals"])
        .groupBy(LISTING_KEYS)
        .agg(count("*").alias("reported_days"), F.sum("is_live").alias("live_days"))
        .withColumn("merchant_key", catalog.id_as_string("merchant_id"))
        .withColumn("deal_key", catalog.id_as_string("deal_id"))
    )
    merchants = sources["merchant"].select(
        catalog.id_as_string("merchantid").alias("merchant_key"),
        col("ispublished").eqNullSafe(True).alias("published"),
    )
    mapped_deals = catalog.deal_mappings(mapping).select(
        col("id").alias("deal_key"), lit(True).alias("mapped")
    )
    listings = catalog.deal_listings(mapping, lit(True).alias("listed"))
    pairs = skew_join(pairs, merchants.distinct(), "merchant_key", "left")
    pairs = skew_join(pairs, mapped_deals.distinct(), "deal_key", "left")
    pairs = pairs.join(listings.distinct(), ["deal_key", "merchant_key"], "left")
    reason = (
        when(col("merchant_id").isNull() | col("deal_id").isNull(), "NULL_KEY")
        .when(col("published").isNull(), "UNKNOWN_MERCHANT")
        .when(~col("published"), "UNPUBLISHED")
        .when(col("mapped").isNull(), "UNMAPPED_DEAL")
        .when(col("listed").isNull(), "NOT_LISTED")
    )
    return pairs.filter(reason.isNotNull()).select(
        *LISTING_KEYS, reason.alias("reason"), "reported_days", "live_days"
    )
