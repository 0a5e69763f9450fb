"""Fixed-point iteration for linear propagation over a graph."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from vouchermart.functions.numbers import total
from vouchermart.operators.joins import union_by_name
from vouchermart.storage import Steps

# Number of recent iterations combined into the next estimate.
HISTORY_SIZE = 6


class ConvergenceError(RuntimeError):
    """The values were still moving after the last allowed iteration."""


def solve_fixed_point(
    nodes: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    max_iterations: int = 300,
) -> DataFrame:
    """Solve ``value = constant + scale * propagate(value)`` and return ``node`` and ``value``.

    ``nodes`` has one row per ``node``, with its ``constant``, ``scale`` and convergence
    ``tolerance``. ``propagate`` is a linear map over (``node``, ``value``) rows whose output is
    summed per node. It must be a contraction after scaling.

    Each estimate is the weighted combination of recent results that minimizes the residual
    (Anderson acceleration), which takes far fewer passes than plain iteration. The vectors stay
    distributed; only the inner products of the residuals are collected to the driver.
    """
    equation_cols = ["node", "constant", "scale", "tolerance"]
    state = nodes
    estimate = col("constant")
    checkpoints = Steps()
    gram_matrix = np.zeros((max_iterations, max_iterations))
    for step in range(max_iterations):
        recent_steps = range(max(0, step + 1 - HISTORY_SIZE), step + 1)
        history_cols = [
            f"{prefix}_{i}"
            for i in recent_steps[:-1]
            for prefix in ("result", "residual")
        ]
        estimates = state.select(*equation_cols, *history_cols, estimate.alias("guess"))
        state = checkpoints.store(_iterate(estimates, propagate, step))

        residual = col(f"residual_{step}")
        unconverged_count, *inner_products = state.agg(
            count_if(F.abs(residual) > 1),
            *(F.sum(residual * col(f"residual_{i}")) for i in recent_steps),
        ).first()
        if not unconverged_count:
            return state.select("node", col(f"result_{step}").alias("value"))
        gram_matrix[step, recent_steps] = gram_matrix[recent_steps, step] = (
            inner_products
        )
        weights = _solve_mixing_weights(gram_matrix[np.ix_(recent_steps, recent_steps)])
        estimate = sum(
            col(f"result_{i}") * weight for i, weight in zip(recent_steps, weights)
        )
    raise ConvergenceError(f"values still move after {max_iterations} iterations")


def _iterate(
    estimates: DataFrame, propagate: Callable[[DataFrame], DataFrame], step: int
) -> DataFrame:
    """Propagate ``guess`` once and add the result and its residual, normalized by ``tolerance``."""
    contributions = propagate(estimates.select("node", col("guess").alias("value")))
    result = col("constant") + col("scale") * col("value")
    residual = (result - col("guess")) / col("tolerance")
    return (
        union_by_name(estimates, contributions)
        .groupBy("node")
        .agg(
            total("value").alias("value"),
            *(F.max(column).alias(column) for column in estimates.drop("node").columns),
        )
        .withColumns({f"result_{step}": result, f"residual_{step}": residual})
        .drop("value", "guess")
    )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of the combined residual vectors."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
