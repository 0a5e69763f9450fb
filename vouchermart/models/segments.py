"""Segment buyers with k-means clustering."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    log,
    log1p,
)

from vouchermart.functions.codes import flag, promo_code
from vouchermart.functions.dates import order_date, ordered_by
from vouchermart.functions.money import major_units
from vouchermart.functions.numbers import total
from vouchermart.operators.propagation import ConvergenceError
from vouchermart.periods import YEAR_END
from vouchermart.sources import Sources
from vouchermart.staging.orders import purchases
from vouchermart.storage import materialize


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    as_of: date = YEAR_END,
    segments: int = 5,
    max_iterations: int = 300,
) -> DataFrame:
    """Assign each buyer a k-means segment based on frequency, spend, promo usage and recency.

    Frequency and spend are log-transformed and recency is capped at a year, so outliers such as
    resellers or misdated orders don't form their own segment. Segments are numbered by ascending
    spend. If all buyers have identical features, they are assigned to segment 0. Raises
    ``ConvergenceError`` if k-means doesn't converge within ``max_iterations``.
    """
    header = Sources(spark, source_dir)["order_header"].filter(ordered_by(as_of))
    has_promo = flag(promo_code().isNotNull()).alias("promoted")
    buyers = materialize(
        purchases(header, "totalprice", has_promo, order_date().alias("day"))
        .groupBy("customerid")
        .agg(
            count("*").alias("order_count"),
            major_units(total("totalprice")).alias("spend"),
            avg("promoted").alias("promo_share"),
            datediff(lit(as_of), F.max("day")).alias("recency_days"),
        )
    )
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))

    features = array(
        log1p(greatest("spend", lit(0))),
        log("order_count"),
        "promo_share",
        least("recency_days", lit(365)),
    )
    vectorized = buyers.withColumn("traits", array_to_vector(features))
    scaler = StandardScaler(withMean=True, inputCol="traits", outputCol="features").fit(
        vectorized
    )
    if not any(scaler.std):
        return buyers.withColumn("segment", lit(0))
    scaled = scaler.transform(vectorized)
    model = KMeans(k=segments, seed=1, tol=0.01, maxIter=max_iterations + 1).fit(scaled)
    if model.summary.numIter > max_iterations:
        raise ConvergenceError(f"segments still move after {max_iterations} iterations")

    centroids = model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][0]
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(scaled).select(
        *buyers.columns, segment.cast("int").alias("segment")
    )
