"""Recommend merchants to buyers.

Vouchers are redeemed in person and deals are seasonal, so location and recent popularity predict a
buyer's next merchant. The model builds popularity rankings (*charts*) of merchants by recent
buyers, one per city and one global, and blends them for each buyer.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    lower,
    row_number,
    trim,
    when,
)

from vouchermart.functions.dates import order_date, ordered_before
from vouchermart.operators.joins import skew_join, union_by_name
from vouchermart.operators.running import running_row_number, with_running_aggregates
from vouchermart.periods import LAST_QUARTER_START
from vouchermart.sources import Sources
from vouchermart.staging import catalog
from vouchermart.staging.orders import filter_attributable_orders, paid_merchants
from vouchermart.storage import materialize

GLOBAL_CHART = "everywhere"
CUSTOMER_CHART_KEY = ["customerid", "chart"]

# Weight of the global chart for every buyer, expressed as a pseudo-count of purchases.
GLOBAL_CHART_WEIGHT = 0.5


def merchant_recommendations(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = LAST_QUARTER_START,
    top: int = 5,
    half_life_days: float = 21.0,
) -> DataFrame:
    """Return the ``top`` published merchants that each buyer before ``cutoff`` hasn't bought from.

    The score is the merchant's share of a chart, weighted by the buyer's purchases in that city and
    summed over the buyer's charts. City charts rank merchants in the same order as the global
    chart, so a merchant outside the ``top`` unpurchased entries of every chart is outranked by at
    least ``top`` others. Only those entries need to be scored.
    """
    sources = Sources(spark, source_dir)
    header = filter_attributable_orders(sources["order_header"]).filter(
        ordered_before(cutoff)
    )
    age = datediff(lit(cutoff), order_date())
    customer_merchants = (
        paid_merchants(header, sources["order_line"], "customerid", age.alias("age"))
        .groupBy("customerid", "merchantid")
        .agg(F.min("age").alias("age"))
    )
    merchant_cities = catalog.merchants(
        sources["merchant"],
        "ispublished",
        concat(lit("in "), lower(trim(catalog.city()))).alias("place"),
    )
    interactions = materialize(
        skew_join(customer_merchants, merchant_cities, "merchantid", "left").withColumn(
            "chart", explode(array_compact(array("place", lit(GLOBAL_CHART))))
        )
    )
    charts = materialize(
        _build_popularity_charts(interactions.filter("ispublished"), half_life_days)
    )

    weight = when(col("chart") == GLOBAL_CHART, GLOBAL_CHART_WEIGHT).otherwise(
        col("count")
    )
    affinities = (
        interactions.groupBy(CUSTOMER_CHART_KEY).count().withColumn("weight", weight)
    )
    candidates = (
        skew_join(
            _candidate_ranks(interactions, affinities, charts, top),
            charts,
            ["chart", "rank"],
        )
        .select("customerid", "merchantid")
        .distinct()
    )
    rank_window = Window.partitionBy("customerid").orderBy(desc("score"), "merchantid")
    return (
        skew_join(
            skew_join(candidates, charts, "merchantid"), affinities, CUSTOMER_CHART_KEY
        )
        .groupBy("customerid", "merchantid")
        .agg(F.sum(col("weight") * col("share")).alias("score"))
        .withColumn("recommendation_rank", row_number().over(rank_window))
        .filter(col("recommendation_rank") <= top)
        .select("customerid", "recommendation_rank", "merchantid", "score")
    )


def _build_popularity_charts(
    interactions: DataFrame, half_life_days: float
) -> DataFrame:
    """Compute each merchant's ``rank`` and ``share`` per chart from time-decayed buyer counts.

    The decay weight has a lower bound so that it never reaches 0.
    """
    recency_weight = greatest(F.pow(0.5, col("age") / half_life_days), lit(1e-9))
    popularity = materialize(
        interactions.groupBy("chart", "merchantid").agg(
            F.sum(recency_weight).alias("buyers")
        )
    )
    ranked = with_running_aggregates(
        popularity, ["chart"], [desc("buyers"), "merchantid"], rank=running_row_number()
    )
    chart_totals = popularity.groupBy("chart").agg(F.sum("buyers").alias("all_buyers"))
    return skew_join(ranked, chart_totals, "chart").select(
        "chart",
        "merchantid",
        "rank",
        (col("buyers") / col("all_buyers")).alias("share"),
    )


def _candidate_ranks(
    interactions: DataFrame, affinities: DataFrame, charts: DataFrame, top: int
) -> DataFrame:
    """Generate candidate ranks per buyer and chart that cover the ``top`` unpurchased merchants.

    Each of those merchants is at most ``top`` ranks below the start of the chart or a purchased
    merchant. Each purchase therefore yields only a few candidates, which avoids a cross join of
    buyers and merchants.
    """
    purchased_ranks = skew_join(interactions, charts, ["chart", "merchantid"]).select(
        *CUSTOMER_CHART_KEY, "rank"
    )
    excluded_ranks = skew_join(purchased_ranks, affinities, CUSTOMER_CHART_KEY).filter(
        col("rank") <= col("count") + top
    )
    offset = col("step")
    return (
        union_by_name(affinities.withColumn("rank", lit(0)), excluded_ranks)
        .withColumn("step", explode(lit(list(range(top + 1)))))
        .withColumn("rank", col("rank") + offset)
        .filter(col("rank") <= col("count") + top)
        .groupBy(*CUSTOMER_CHART_KEY, "weight", "rank")
        .agg(bool_or(offset == 0).alias("is_taken"))
        .filter(~col("is_taken"))
    )
