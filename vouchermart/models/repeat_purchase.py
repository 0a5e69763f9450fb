"""Predict repeat purchases."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    explode,
    least,
    lit,
    log,
    log1p,
    when,
)

from vouchermart.functions.codes import flag, promo_code
from vouchermart.functions.dates import order_date
from vouchermart.models.classifier import fit_predict_probability
from vouchermart.periods import LAST_QUARTER_START
from vouchermart.sources import Sources
from vouchermart.staging.orders import purchases
from vouchermart.storage import materialize


def repeat_purchase_model(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = LAST_QUARTER_START,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict each existing buyer's probability of purchasing in the horizon from ``cutoff``.

    The model is trained on a snapshot taken one horizon earlier, so all training labels are known
    by the cutoff.
    """
    orders = purchases(
        Sources(spark, source_dir)["order_header"],
        order_date().alias("day"),
        flag(promo_code().isNotNull()).alias("promoted"),
    )
    age = datediff("asked_on", "day")
    in_history = age > 0
    in_horizon = age.between(1 - horizon_days, 0)
    snapshots = materialize(
        orders.withColumn(
            "asked_on", explode(lit([cutoff - timedelta(horizon_days), cutoff]))
        )
        .groupBy("customerid", "asked_on")
        .agg(
            count_if(in_history).alias("past_orders"),
            count_if(age.between(1, horizon_days)).alias("recent_orders"),
            F.min(when(in_history, age)).alias("recency"),
            F.max(when(in_history, age)).alias("tenure"),
            avg(when(in_history, col("promoted"))).alias("promo_share"),
            F.max(flag(in_horizon)).alias("bought_again"),
        )
        .filter(col("past_orders") > 0)
    )
    recency, tenure = (least(column, lit(365)) for column in ("recency", "tenure"))
    features = {
        "orders": log("past_orders"),
        "recent_orders": log1p("recent_orders"),
        "recency": recency / horizon_days,
        "tenure": tenure / horizon_days,
        "idle_share": recency / tenure,
        "promo_share": col("promo_share"),
    }
    is_current = col("asked_on") == cutoff
    predictions = fit_predict_probability(
        snapshots.filter(~is_current),
        snapshots.filter(is_current),
        "bought_again",
        features,
        "repeat_probability",
    )
    return predictions.select(
        "customerid", "past_orders", "bought_again", "repeat_probability"
    )
