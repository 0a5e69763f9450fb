"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. Path lengths shrink
geometrically, the edge count never grows, and a node's neighbours are only ever aggregated to their
minimum, so the algorithm handles both long chains and high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from vouchermart.operators.joins import skew_join
from vouchermart.storage import Steps


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its minimum reachable node, ``component``.

    The minimum node of each component has no row in the result.
    """
    endpoint_cols = edges.columns
    checkpoints = Steps()
    current_edges = checkpoints.store(
        edges.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .filter(col("high") != col("low"))
        .distinct()
        .withColumn("moved", lit(True))
    )
    while not current_edges.filter("moved").isEmpty():
        current_edges = checkpoints.store(
            _small_star(checkpoints.store(_large_star(current_edges)))
        )
    return current_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours, "low", "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    is_min_neighbour = col("low") == col("lowest")
    return (
        skew_join(edges, _min_neighbours(edges), "high")
        .select(
            when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | ~is_min_neighbour).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
