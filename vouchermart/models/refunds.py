"""Predict voucher refunds at purchase time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, when

from vouchermart.functions import codes
from vouchermart.functions.dates import ordered_before
from vouchermart.models.classifier import log_amount, fit_predict_probability
from vouchermart.operators.joins import skew_join
from vouchermart.periods import LAST_QUARTER_START
from vouchermart.sources import Sources
from vouchermart.staging.catalog import deal_categories
from vouchermart.staging.orders import group_by_order, paid_orders
from vouchermart.staging.reviews import order_ratings
from vouchermart.storage import materialize

# Number of training folds. Orders from the cutoff on form one additional holdout fold.
NUM_FOLDS = 5


def voucher_refund_model(
    spark: SparkSession, source_dir: str, cutoff: date = LAST_QUARTER_START
) -> DataFrame:
    """Predict the refund probability of each redeemed or refunded voucher paid from ``cutoff`` on.

    Features are category, price, promo usage, and the merchant's refunds and in-house ratings
    before the cutoff.
    """
    sources = Sources(spark, source_dir)
    header = sources["order_header"].filter(col("createdat").isNotNull())
    fold = when(ordered_before(cutoff), pmod(F.hash("orderid"), NUM_FOLDS)).otherwise(
        NUM_FOLDS
    )
    examples = materialize(
        _build_examples(header, sources["order_line"], sources["deal"], fold)
    )

    is_train = col("fold") < NUM_FOLDS
    ratings = order_ratings(sources["ratings_and_reviews"], header, fold.alias("fold"))
    encodings = _out_of_fold_target_encoding(
        examples.filter(is_train), "refunded", prior_rows=50
    ).join(
        _out_of_fold_target_encoding(ratings.filter(is_train), "rating", prior_rows=5),
        ["merchantid", "fold"],
        "full",
    )
    examples = skew_join(
        examples, materialize(encodings), ["merchantid", "fold"], "left"
    )
    features = {
        "category": col("category"),
        "price": log_amount("unitprice"),
        "promoted": col("promoted"),
        "merchant_refunds": 10 * col("refunded_record"),
        "merchant_rating": col("rating_record"),
    }
    predictions = fit_predict_probability(
        examples.filter(is_train),
        examples.filter(~is_train),
        "refunded",
        features,
        "refund_probability",
    )
    return predictions.select(
        "orderid", "orderlineid", "refunded", "refund_probability"
    )


def _build_examples(
    header: DataFrame, lines: DataFrame, deal: DataFrame, fold: Column
) -> DataFrame:
    status = col("status")
    label = when(status == codes.REFUNDED, 1).when(status == codes.REDEEMED, 0)

    def label_vouchers(line_versions: DataFrame) -> DataFrame:
        attributes = [
            F.max(column).alias(column)
            for column in ("merchantid", "dealid", "unitprice")
        ]
        return (
            line_versions.groupBy("orderid", "orderlineid")
            .agg(F.max(label).alias("refunded"), *attributes)
            .filter(col("refunded").isNotNull())
        )

    orders = paid_orders(
        header, fold.alias("fold"), codes.promo_code().isNotNull().alias("promoted")
    )
    vouchers = group_by_order(lines).apply(label_vouchers).join(orders).rows()
    return skew_join(vouchers, deal_categories(deal), "dealid", "left")


def _out_of_fold_target_encoding(
    df: DataFrame, target_col: str, prior_rows: int
) -> DataFrame:
    """Return the out-of-fold mean of ``target_col`` minus the global mean, per merchant and fold.

    Excluding a voucher's own fold prevents target leakage, which would overstate the feature's
    predictive power. Small samples are shrunk towards the global mean with a pseudo-count of
    ``prior_rows``.
    """
    fold_stats = df.groupBy("merchantid", col("fold").alias("seen_in")).agg(
        F.sum(target_col).alias("sum"), count("*").alias("rows")
    )
    return (
        fold_stats.withColumn(
            "mean", fold_stats.agg(F.sum("sum") / F.sum("rows")).scalar()
        )
        .withColumn("fold", explode(lit(list(range(NUM_FOLDS + 1)))))
        .filter(col("fold") != col("seen_in"))
        .groupBy("merchantid", "fold")
        .agg(
            (
                F.sum(col("sum") - col("rows") * col("mean"))
                / (F.sum("rows") + prior_rows)
            ).alias(f"{target_col}_record")
        )
    )
