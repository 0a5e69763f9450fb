"""Top-selling deals and market basket analysis."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    spark_partition_id,
    try_divide,
)

from vouchermart.functions.dates import order_month
from vouchermart.functions.money import major_units
from vouchermart.operators.joins import skew_join
from vouchermart.operators.overlap import OverlapThresholds, find_overlapping_pairs
from vouchermart.sources import Sources
from vouchermart.staging import catalog
from vouchermart.staging.orders import paid_lines
from vouchermart.staging.sales import aggregate_sales
from vouchermart.storage import materialize

# Per-task frequency sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def top_deals_per_city(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """Return the top deals by gross billing per city and month, for published merchants only.

    The window computes only the rank, so Spark keeps just each task's ``top`` deals per city and
    month before the shuffle; the city's total is a separate aggregate.
    """
    sources = Sources(spark, source_dir)
    lines = paid_lines(
        sources["order_header"].filter(col("createdat").isNotNull()),
        sources["order_line"].filter(col("dealid").isNotNull()),
        order_month().alias("order_month"),
    )
    cities = catalog.published_merchants(sources["merchant"], catalog.city())
    market_keys = ["city", "order_month"]
    deal_sales = materialize(
        skew_join(
            aggregate_sales(lines, "order_month", "merchantid", "dealid"),
            cities,
            "merchantid",
        )
        .filter(col("city").isNotNull())
        .groupBy(*market_keys, "dealid")
        .agg(F.sum("line_count").alias("line_count"), F.sum("billing").alias("billing"))
    )
    rank_window = Window.partitionBy(market_keys).orderBy(desc("billing"), "dealid")
    return (
        deal_sales.withColumn("deal_rank", row_number().over(rank_window))
        .filter(col("deal_rank") <= top)
        .join(
            deal_sales.groupBy(market_keys).agg(
                F.sum("billing").alias("market_billing")
            ),
            market_keys,
        )
        .select(
            *market_keys,
            "deal_rank",
            "dealid",
            "line_count",
            major_units("billing").alias("gb"),
            try_divide("billing", "market_billing").alias("gb_share"),
        )
    )


def deals_bought_together(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find deal pairs that share at least ``min_orders`` paid orders, with confidence and lift.

    A bulk order of thousands of deals is not expanded into pairs; it only counts towards candidate
    pairs generated from other orders.
    """
    sources = Sources(spark, source_dir)
    items = (
        sources["order_line"]
        .filter(col("dealid").isNotNull())
        .select("orderid", "dealid")
    )
    baskets = materialize(
        paid_lines(sources["order_header"], items).select(
            col("dealid").alias("owner"), col("orderid").alias("element")
        )
    )
    basket_count = baskets.agg(count_distinct("element")).scalar()
    shared_orders = col("shared")
    size_a = col("size_a")
    size_b = col("size_b")
    return find_overlapping_pairs(
        baskets, OverlapThresholds(min_shared=min_orders)
    ).select(
        col("owner_a").alias("deal_a"),
        col("owner_b").alias("deal_b"),
        shared_orders.alias("both_orders"),
        size_a.alias("orders_a"),
        size_b.alias("orders_b"),
        (shared_orders / size_a).alias("confidence_a_to_b"),
        (shared_orders / size_b).alias("confidence_b_to_a"),
        (shared_orders / size_a * basket_count / size_b).alias("lift"),
    )


def approx_heavy_deals(
    spark: SparkSession, source_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter deals in the raw order lines using fixed-size frequent-items sketches.

    Every deal with at least ``share`` of the rows appears, and none with less than half of that:
    the sketches are sized for an error below a quarter of ``share``, and the threshold is three
    quarters of ``share``.
    """
    lines = Sources(spark, source_dir)["order_line"].filter(col("dealid").isNotNull())
    max_tracked = lit(math.ceil(16 / share))
    top_k = lit(math.ceil(2 / share))
    merged_sketch = (
        lines.select(
            "dealid", (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("dealid"), max_tracked).alias(
                "summary"
            ),
            count("*").alias("rows"),
        )
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", col("summary"), max_tracked).alias(
                "summary"
            ),
            F.sum("rows").alias("total_rows"),
        )
    )
    frequent_items = call_function("approx_top_k_estimate", col("summary"), top_k)
    return merged_sketch.select(
        inline(frequent_items).alias("dealid", "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= 0.75 * share * col("total_rows"))
