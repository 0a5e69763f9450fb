"""In-house ratings corrected for unverified purchases and reviewer bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count_if, when

from vouchermart.functions.codes import REDEEMED
from vouchermart.operators.joins import skew_join
from vouchermart.operators.key_groups import KeyGroups
from vouchermart.operators.propagation import solve_fixed_point
from vouchermart.sources import Sources
from vouchermart.staging.reviews import reviewed_vouchers, order_ratings
from vouchermart.storage import materialize


def review_voucher_verification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verify each merchant's in-house ratings against voucher purchases and redemptions.

    A rating is unlinked if it lacks an order or deal ID, unmatched if the merchant sold no such
    voucher, verified if that voucher was redeemed, and unredeemed otherwise.
    """
    sources = Sources(spark, source_dir)
    join_keys = ["orderid", "dealid", "merchantid"]
    reviews = (
        reviewed_vouchers(sources["ratings_and_reviews"])
        .filter(col("merchantid").isNotNull() & col("rating").isNotNull())
        .distinct()
    )
    sold_vouchers = (
        sources["order_line"]
        .groupBy(join_keys)
        .agg(bool_or(col("status").eqNullSafe(REDEEMED)).alias("redeemed"))
    )
    is_linked = col("orderid").isNotNull() & col("dealid").isNotNull()
    is_redeemed = col("redeemed")
    return (
        reviews.join(sold_vouchers, join_keys, "left")
        .groupBy("merchantid")
        .agg(
            F.count("*").alias("claim_count"),
            count_if(~is_linked).alias("unlinked"),
            count_if(is_linked & is_redeemed.isNull()).alias("unmatched"),
            count_if(is_redeemed).alias("verified"),
            count_if(~is_redeemed).alias("unredeemed"),
            avg("rating").alias("claimed_rating"),
            avg(when(is_redeemed, col("rating"))).alias("verified_rating"),
        )
    )


def reviewer_adjusted_ratings(
    spark: SparkSession,
    source_dir: str,
    shrinkage: float = 5.0,
    max_error: float = 1e-4,
) -> DataFrame:
    """Compute merchant ratings adjusted for reviewer bias.

    A rating is modelled as the global mean plus a merchant effect plus a customer effect, fitted by
    least squares with the ridge penalty ``shrinkage``. The adjusted rating is the mean plus the
    merchant's effect, within ``max_error`` stars of the exact fit.

    The optimal customer effects have a closed form given the merchant effects, so they are
    eliminated by substitution. The remaining system is solved by fixed-point iteration, propagating
    values from merchants to their customers and back.
    """
    sources = Sources(spark, source_dir)
    header = sources["order_header"].filter(col("customerid").isNotNull())
    pair_ratings = materialize(
        order_ratings(sources["ratings_and_reviews"], header, "customerid")
        .groupBy(col("merchantid").alias("node"), "customerid")
        .agg(F.count("*").alias("votes"), F.sum("rating").alias("points"))
    )
    global_mean = pair_ratings.agg(F.sum("points") / F.sum("votes")).first()[0] or 0.0
    count = col("votes")
    deviation = col("points") - global_mean * col("votes")
    regularized_count = F.sum(count) + shrinkage

    customers = pair_ratings.groupBy("customerid").agg(
        regularized_count.alias("customer_votes"),
        (F.sum(deviation) / regularized_count).alias("leniency"),
    )
    edges = materialize(skew_join(pair_ratings, customers, "customerid"))
    # Fraction of a merchant's error removed per iteration; converts the error bound into a
    # residual tolerance.
    contraction_gap = (
        shrinkage + F.sum(count * shrinkage / col("customer_votes"))
    ) / regularized_count
    merchants = materialize(
        edges.groupBy("node").agg(
            F.sum(count).alias("vote_count"),
            (F.sum("points") / F.sum(count)).alias("raw_rating"),
            (F.sum(deviation - count * col("leniency")) / regularized_count).alias(
                "constant"
            ),
            (1 / regularized_count).alias("scale"),
            (max_error * contraction_gap).alias("tolerance"),
        )
    )
    return merchants.join(_solve_merchant_effects(merchants, edges), "node").select(
        col("node").alias("merchantid"),
        "vote_count",
        "raw_rating",
        (global_mean + col("value")).alias("adjusted_rating"),
    )


def _solve_merchant_effects(merchants: DataFrame, edges: DataFrame) -> DataFrame:
    """Solve for merchant effects by fixed-point iteration over the merchant-customer graph."""
    weighted_value = col("votes") * col("value")
    with (
        KeyGroups.of(edges, "node").cached() as by_merchant,
        KeyGroups.of(edges, "customerid").cached() as by_customer,
    ):

        def propagate_effects(effects: DataFrame) -> DataFrame:
            per_customer = by_merchant.join(effects).rows().groupBy("customerid")
            customer_values = per_customer.agg(
                F.sum(weighted_value / col("customer_votes")).alias("value")
            )
            return (
                by_customer.join(customer_values)
                .rows()
                .select("node", weighted_value.alias("value"))
            )

        return solve_fixed_point(merchants, propagate_effects)
