"""Merchant PageRank based on customer transitions between merchants.

A *transition* (the ``move`` column) is a pair of consecutive orders by one customer. It links every
merchant in the first order to every other merchant in the second.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from vouchermart.functions.numbers import total
from vouchermart.operators.joins import skew_join, union_by_name
from vouchermart.operators.key_groups import KeyGroups
from vouchermart.operators.propagation import solve_fixed_point
from vouchermart.operators.running import (
    running_row_number,
    with_running_aggregates_by_key,
)
from vouchermart.sources import Sources
from vouchermart.staging.orders import filter_attributable_orders, paid_merchants
from vouchermart.storage import materialize

TRANSITION_KEY = ["customerid", "move"]


@dataclass(frozen=True)
class FlowGraph:
    """The merchant transition graph, stored in space linear in the number of order lines.

    Most transitions are expanded into weighted ``edges``. A transition between two orders that both
    have many merchants would produce a Cartesian product, so it is stored as a virtual node in
    ``junctions``, which sums incoming values and forwards the total. This creates a self-loop for a
    merchant on both sides, which is cancelled by an edge of weight -1.
    """

    edges: KeyGroups
    junctions: DataFrame | None

    def send(self, values: DataFrame) -> DataFrame:
        """Propagate each ``value`` along outgoing edges and return the messages by target ``node``."""
        edge_values = self.edges.join(values).rows()
        messages = edge_values.select(
            col("target").alias("node"), (col("weight") * col("value")).alias("value")
        )
        return union_by_name(messages, *self._across_junctions(values, col("leaving")))

    def degrees(self, nodes: DataFrame) -> DataFrame:
        """Return the weighted in-degree and out-degree of each node in ``nodes``."""
        ones = nodes.withColumn("value", lit(1))
        outgoing = union_by_name(
            self.edges.rows().select("node", col("weight").alias("value")),
            *self._across_junctions(ones, ~col("leaving")),
        )
        return (
            union_by_name(
                nodes,
                self.send(ones).withColumnRenamed("value", "in_weight"),
                outgoing.withColumnRenamed("value", "out_weight"),
            )
            .groupBy("node")
            .agg(
                total("in_weight").alias("in_weight"),
                total("out_weight").alias("out_weight"),
            )
        )

    def _across_junctions(
        self, values: DataFrame, is_sender: Column
    ) -> list[DataFrame]:
        if self.junctions is None:
            return []
        totals = (
            skew_join(self.junctions.filter(is_sender), values, "node")
            .groupBy(TRANSITION_KEY)
            .agg(F.sum("value").alias("value"))
        )
        return [
            skew_join(self.junctions.filter(~is_sender), totals, TRANSITION_KEY).select(
                "node", "value"
            )
        ]


def merchant_flow_rank(
    spark: SparkSession,
    source_dir: str,
    damping: float = 0.85,
    max_error: float = 0.001,
    max_fanout: int = 16,
) -> DataFrame:
    """Compute each merchant's weighted PageRank, in-degree and out-degree in the transition graph.

    Scores sum to 1, and each is within relative error ``max_error`` of its converged value.
    ``max_fanout`` controls which transitions are stored as junctions and does not affect the result.
    """
    sources = Sources(spark, source_dir)
    visits = _numbered_visits(sources["order_header"], sources["order_line"])
    edges, junctions = _build_edges_and_junctions(visits, max_fanout)
    with KeyGroups.of(edges, "node").cached() as edges_by_source:
        graph = FlowGraph(edges_by_source, None if junctions.isEmpty() else junctions)
        merchants = materialize(graph.degrees(visits.select("node").distinct()))
        scores = _unnormalized_scores(graph, merchants, damping, max_error)
    return scores.select(
        col("node").alias("merchantid"),
        "in_weight",
        "out_weight",
        (col("value") / scores.agg(F.sum("value")).scalar()).alias("score"),
    )


def _unnormalized_scores(
    graph: FlowGraph, merchants: DataFrame, damping: float, max_error: float
) -> DataFrame:
    """Add each merchant's unnormalized PageRank score as ``value``.

    Teleportation and dangling nodes contribute the same amount to every merchant. Fixing that
    amount at 1 turns a bound on the residual into a bound on each score's relative error. The
    iteration tracks the value per outgoing edge, since that is what gets propagated.
    """
    out_degree = greatest("out_weight", lit(1))
    coefficients = merchants.select(
        "node",
        (1 / out_degree).alias("constant"),
        (damping / out_degree).alias("scale"),
        (max_error / (2 + max_error) / out_degree).alias("tolerance"),
    )
    converged = merchants.join(solve_fixed_point(coefficients, graph.send), "node")
    return converged.withColumn("value", col("value") * out_degree)


def _numbered_visits(header: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return one row per paid order and merchant (``node``).

    ``place`` numbers a customer's orders chronologically; ``width`` is the order's merchant count.
    """
    visits = materialize(
        paid_merchants(
            filter_attributable_orders(header), order_lines, "customerid", "createdat"
        )
    )
    orders = visits.groupBy("orderid", "customerid", "createdat").agg(
        count("*").alias("width")
    )
    numbered_orders = with_running_aggregates_by_key(
        KeyGroups.of(orders, "customerid", source=filter_attributable_orders(header)),
        keys=["customerid"],
        order=["createdat", "orderid"],
        place=running_row_number(),
    )
    nodes = visits.select("orderid", col("merchantid").alias("node"))
    return materialize(
        skew_join(nodes, numbered_orders, "orderid").select(
            "customerid", "place", "width", "node"
        )
    )


def _build_edges_and_junctions(
    visits: DataFrame, max_fanout: int
) -> tuple[DataFrame, DataFrame]:
    """Build the edges (``node`` to ``target``) and junctions of a ``FlowGraph``."""
    is_wide = col("width") > max_fanout
    outgoing = visits.select(
        "customerid", col("place").alias("move"), "node", is_wide.alias("wide")
    )
    incoming = outgoing.withColumn("move", col("move") - 1)

    def build_edges(source_nodes: DataFrame, target_nodes: DataFrame) -> DataFrame:
        return skew_join(
            source_nodes.select(*TRANSITION_KEY, col("node").alias("source")),
            target_nodes.select(*TRANSITION_KEY, col("node").alias("target")),
            TRANSITION_KEY,
        ).select("source", "target", lit(1).alias("weight"))

    # Fan-out is bounded: one side of each join has at most max_fanout rows per transition.
    direct_edges = union_by_name(
        build_edges(outgoing.filter(~col("wide")), incoming),
        build_edges(outgoing.filter("wide"), incoming.filter(~col("wide"))),
    ).filter(col("source") != col("target"))

    wide_sides = union_by_name(
        outgoing.withColumn("leaving", lit(True)),
        incoming.withColumn("leaving", lit(False)),
    ).filter("wide")
    both_wide = wide_sides.groupBy(TRANSITION_KEY).agg(
        (F.min("leaving") != F.max("leaving")).alias("both")
    )
    junctions = materialize(
        skew_join(wide_sides, both_wide.filter("both"), TRANSITION_KEY, "left_semi")
    )
    self_loop_corrections = (
        junctions.groupBy(*TRANSITION_KEY, "node")
        .count()
        .filter(col("count") == 2)
        .select(col("node").alias("source"), col("node").alias("target"))
        .withColumn("weight", lit(-1))
    )
    edges = union_by_name(direct_edges, self_loop_corrections).groupBy(
        col("source").alias("node"), "target"
    )
    return materialize(edges.agg(F.sum("weight").alias("weight"))), junctions
