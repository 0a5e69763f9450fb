"""Sales by platform, city, category and owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    percentile_approx,
    rank,
)

from vouchermart.functions.dates import order_date, order_month
from vouchermart.functions.money import commission, discount, major_units
from vouchermart.functions.numbers import total
from vouchermart.operators.joins import skew_join, union_by_name
from vouchermart.operators.key_groups import KeyGroups
from vouchermart.sources import Sources
from vouchermart.staging import catalog
from vouchermart.staging.orders import (
    aggregate_lines_by_order,
    merchant_cashback,
    paid_lines,
    paid_orders,
    with_order_facts,
)
from vouchermart.staging.sales import aggregate_sales, sales_totals


def daily_platform_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate billing, revenue, promotions and cashback by order date and platform.

    Lines and cashback entries are summed per order before the header join, so order-level amounts
    count once. Net revenue deducts marketplace-funded costs: promotions and marketplace cashback.
    """
    sources = Sources(spark, source_dir)
    headers = paid_orders(
        sources["order_header"],
        "customerid",
        order_date().alias("order_date"),
        col("source").alias("platform"),
        discount().alias("discount"),
    )
    line_totals = aggregate_lines_by_order(
        sources["order_line"],
        count("*").alias("line_count"),
        F.sum("unitprice").alias("billing"),
        F.sum(commission()).alias("commission"),
        F.sum("cashbackamount").alias("cashback"),
    )
    net_revenue = col("gr") - col("promo_amount") - col("nb_cashback")
    return (
        with_order_facts(headers, line_totals, merchant_cashback(sources["order_bom"]))
        .groupBy("order_date", "platform")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customerid").alias("buyer_count"),
            *sales_totals(),
            major_units(total("cashback")).alias("nb_cashback"),
            major_units(total("discount")).alias("promo_amount"),
            major_units(total("merchant_cashback")).alias("merchant_cashback"),
        )
        .withColumn("net_revenue", net_revenue.cast("decimal(18,4)"))
    )


def city_category_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales by month, merchant city and deal category, with subtotals and a grand total.

    ``detail_level`` is the number of grouping columns for a row, which distinguishes a subtotal
    from a null month, city or category. Distinct orders are counted by flagging one row per order
    in each group at each level, so the rollup is purely additive and tracks no order IDs.
    """
    sources = Sources(spark, source_dir)
    lines = paid_lines(
        sources["order_header"],
        sources["order_line"],
        order_month().alias("order_month"),
    )
    sales = aggregate_sales(lines, "orderid", "order_month", "merchantid", "dealid")
    cities = catalog.merchants(sources["merchant"], catalog.city())
    sales = skew_join(sales, cities, "merchantid", "left")
    sales = skew_join(sales, catalog.deal_categories(sources["deal"]), "dealid", "left")

    dimensions = ["order_month", "city", "category"]
    order_sales = (
        KeyGroups.of(sales, "orderid", source=sources["order_line"])
        .apply(_aggregate_by_order_city_category)
        .rows()
    )
    detail_level = len(dimensions) - bit_count(grouping_id())
    flags_by_level = [
        "first_in_order",
        "first_in_order",
        "first_in_city",
        "first_in_category",
    ]
    # An all-null row affects no measure but guarantees a grand total row even without sales.
    return (
        union_by_name(order_sales, spark.range(1).select())
        .rollup(*dimensions)
        .agg(
            detail_level.alias("detail_level"),
            array(*map(count_if, flags_by_level))[detail_level].alias("order_count"),
            *sales_totals(),
        )
        .filter((col("line_count") > 0) | (col("detail_level") == 0))
        .select("detail_level", *dimensions, "line_count", "order_count", "gb", "gr")
    )


def _aggregate_by_order_city_category(sales: DataFrame) -> DataFrame:
    """Aggregate by order, city and category; flag the first row per order and per (order, city)."""
    order_window = Window.partitionBy("orderid").orderBy("city")
    row_number = F.row_number().over(order_window)
    first_row_flags = {
        "first_in_order": row_number == 1,
        "first_in_city": row_number == rank().over(order_window),
        "first_in_category": lit(True),
    }
    return (
        sales.groupBy("orderid", "order_month", "city", "category")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "billing", "commission")
            )
        )
        .withColumns(first_row_flags)
    )


def chain_account_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly sales per chain and per business account.

    The flattened catalog fans a sale out to every combination of chain, account and deal variant.
    This report counts each sale once per owner.
    """
    sources = Sources(spark, source_dir)
    lines = paid_lines(
        sources["order_header"],
        sources["order_line"],
        order_month().alias("order_month"),
    )
    sales = aggregate_sales(lines, "order_month", "merchantid", "dealid").withColumns(
        {
            "merchant_key": catalog.id_as_string("merchantid"),
            "deal_key": catalog.id_as_string("dealid"),
        }
    )
    owners = catalog.listing_owners(sources["deal_mapping"]).distinct()
    return (
        skew_join(owners, sales, ["merchant_key", "deal_key"])
        .groupBy("owner_type", "owner_id", "order_month")
        .agg(count_distinct("merchantid").alias("merchant_count"), *sales_totals())
    )


def approx_order_value_quantiles(
    spark: SparkSession, source_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of paid order values per month and platform.

    Each estimate is an actual order value with a relative rank error of at most ``rank_error``.
    Quantile sketches are built per task and then merged, so no group needs a full sort.
    """
    priced_orders = Sources(spark, source_dir)["order_header"].filter(
        col("totalprice").isNotNull()
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "totalprice", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        paid_orders(
            priced_orders, order_month().alias("order_month"), "source", "totalprice"
        )
        .groupBy("order_month", col("source").alias("platform"))
        .agg(count("*").alias("order_count"), estimates.alias("estimates"))
        .withColumns(
            {name: major_units(col("estimates")[i]) for i, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )
