"""Running aggregates over groups of any size, including the whole table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from vouchermart.operators.key_groups import KeyGroups
from vouchermart.storage import materialize


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function and a function that merges two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum that ignores nulls."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least)


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def running_row_number() -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return running_sum(lit(1))


def with_running_aggregates_by_key(
    groups: KeyGroups,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates like ``with_running_aggregates``, shuffling only the hot keys.

    ``keys`` must include the key of ``groups``.
    """
    window = _cumulative_window(keys, order)
    non_skewed = groups.ordinary.withColumns(
        {
            name: measure.aggregate(measure.value).over(window)
            for name, measure in measures.items()
        }
    )
    if groups.hot is None:
        return non_skewed
    return non_skewed.unionByName(
        with_running_aggregates(groups.hot, keys, order, **measures)
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, aggregated from the start of the group through the current row.

    A plain window would process each group in a single task. Instead, the rows are evenly
    range-partitioned by sort order, so a large group spans many partitions. Each partition is
    aggregated independently and then merged with the carry-over from earlier partitions. Only the
    last group of a partition can continue into the next, so there is one carry-over row per
    partition, which bounds the broadcast by the number of shuffle partitions.

    ``order`` must be unique within each group.
    """
    # Range boundaries are sampled, so materialize to keep them stable across passes and retries.
    # Each boundary is the key of an existing row, so only the last partition can be empty.
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumn("_group", struct(lit(0).alias("_all"), *keys))
    carryover_window = _cumulative_window(["_group"], ["_slice"])
    last_groups = partitioned.groupBy("_slice").agg(F.max("_group").alias("_group"))
    carryover = (
        partitioned.join(broadcast(last_groups), ["_slice", "_group"], "left_semi")
        .groupBy("_slice", "_group")
        .agg(
            *(
                measure.aggregate(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .select(
            (col("_slice") + 1).alias("_slice"),
            "_group",
            *(
                measure.aggregate(name).over(carryover_window).alias(f"_{name}")
                for name, measure in measures.items()
            ),
        )
    )
    partition_window = _cumulative_window(["_slice", *keys], order)
    return partitioned.join(broadcast(carryover), ["_slice", "_group"], "left").select(
        *rows.columns,
        *(
            measure.combine(
                col(f"_{name}"), measure.aggregate(measure.value).over(partition_window)
            ).alias(name)
            for name, measure in measures.items()
        ),
    )


def _cumulative_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
