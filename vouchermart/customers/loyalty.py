"""Customer retention and value metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    first,
    lit,
    months_between,
    struct,
    when,
)

from vouchermart.functions.codes import promo_code
from vouchermart.functions.dates import order_date, order_month, ordered_by
from vouchermart.functions.money import major_units
from vouchermart.functions.numbers import quotient, total
from vouchermart.operators.running import running_sum, with_running_aggregates
from vouchermart.periods import YEAR_END
from vouchermart.sources import Sources
from vouchermart.staging.orders import purchases
from vouchermart.storage import materialize

NUM_QUANTILES = 5


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention and spend by acquisition month and first-order promo use.

    Orders are pre-aggregated to one row per buyer and month, so window partitions are bounded.
    """
    purchases_df = purchases(
        Sources(spark, source_dir)["order_header"],
        "createdat",
        "totalprice",
        promo_code().isNotNull().alias("promoted"),
    )
    buyer_months = purchases_df.groupBy("customerid", order_month().alias("month")).agg(
        F.min(struct("createdat", "orderid", "promoted"))["promoted"].alias(
            "opened_by_promo"
        ),
        total("totalprice").alias("value"),
    )
    first_month = F.min(struct("month", "opened_by_promo")).over(
        Window.partitionBy("customerid")
    )
    cohorts = (
        buyer_months.withColumn("first", first_month)
        .groupBy(
            col("first.month").alias("cohort_month"),
            col("first.opened_by_promo").alias("won_by_promo"),
            months_between("month", "first.month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_buyers"), F.sum("value").alias("value"))
    )
    cohort_window = Window.partitionBy("cohort_month", "won_by_promo").orderBy(
        "months_since"
    )
    return cohorts.withColumn(
        "cohort_size", first("active_buyers").over(cohort_window)
    ).select(
        "cohort_month",
        "won_by_promo",
        "months_since",
        "cohort_size",
        "active_buyers",
        (col("active_buyers") / col("cohort_size")).alias("retention"),
        major_units("value").alias("order_value"),
        major_units(F.sum("value").over(cohort_window)).alias("cumulative_value"),
    )


def customer_rfm_scores(
    spark: SparkSession, source_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute each buyer's recency, frequency and spend, with exact quintile scores from 1 to 5.

    A score depends on how many buyers rank strictly lower, so ties get the same score.
    """
    header = Sources(spark, source_dir)["order_header"].filter(ordered_by(as_of))
    buyers = materialize(
        purchases(header, "payable", order_date().alias("day"))
        .groupBy("customerid")
        .agg(
            datediff(lit(as_of), F.max("day")).alias("recency_days"),
            count("*").alias("order_count"),
            total("payable").alias("spend"),
        )
    )
    metrics = {
        "r_score": -col("recency_days").cast("long"),
        "f_score": col("order_count"),
        "m_score": col("spend"),
    }
    scored = buyers.withColumns(_quintile_scores(buyers, metrics))
    return scored.withColumn("spend", major_units("spend"))


def _quintile_scores(
    buyers: DataFrame, metrics: dict[str, Column]
) -> dict[str, Column]:
    """Build a quintile score expression for each metric, where higher values are better.

    Each metric has at most five score thresholds. Collecting only those avoids joining the buyers
    to their ranks.
    """
    histogram = (
        buyers.select([metric.alias(name) for name, metric in metrics.items()])
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    ranked = with_running_aggregates(
        histogram, ["measure"], ["merit"], up_to=running_sum("count")
    )
    count_below = col("up_to") - col("count")
    score = 1 + quotient(NUM_QUANTILES * count_below, buyers.agg(count("*")).scalar())
    thresholds = (
        ranked.withColumn("score", score)
        .groupBy("measure", "score")
        .agg(F.min("merit"))
    )
    scores = {name: lit(1) for name in metrics}
    for name, quintile, threshold in sorted(thresholds.collect()):
        scores[name] = when(metrics[name] >= threshold, quintile).otherwise(
            scores[name]
        )
    return scores
