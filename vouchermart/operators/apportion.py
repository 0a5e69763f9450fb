"""Allocate integer amounts across weighted items using the largest remainder method."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    row_number,
    when,
)

from vouchermart.functions.numbers import multiply_divmod
from vouchermart.operators.joins import union_by_name
from vouchermart.operators.key_groups import KeyGroups
from vouchermart.operators.running import running_row_number, with_running_aggregates
from vouchermart.storage import materialize


def apportion(
    groups: KeyGroups, amount_cols: Sequence[str], weight: str, item: str
) -> DataFrame:
    """Replace the integer group totals in ``amount_cols``, repeated per row, with each row's share.

    A null or negative ``weight`` is treated as 0, and a group whose weights are all 0 is split
    equally. Each row gets its pro rata share rounded towards zero. Leftover units go to the largest
    remainders, with ties broken by the lowest ``item``, so the shares sum exactly to the total.

    Ordinary groups are each processed in a single task. Hot groups are distributed across tasks,
    with the same result.
    """
    weighted = groups.apply(
        lambda df: df.withColumn("_weight", greatest(weight, lit(0)))
    )
    ranked_dfs = [
        _ranked_within_tasks(weighted.ordinary, groups.key, amount_cols, item)
    ]
    if weighted.hot is not None:
        ranked_dfs.append(
            _ranked_across_tasks(
                materialize(weighted.hot), groups.key, amount_cols, item
            )
        )
    allocations = {
        amount_col: _allocated_amount(amount_col) for amount_col in amount_cols
    }
    return (
        union_by_name(*ranked_dfs)
        .withColumns(allocations)
        .select(groups.ordinary.columns)
    )


def _ranked_within_tasks(
    df: DataFrame, key: str, amount_cols: Sequence[str], item: str
) -> DataFrame:
    window = Window.partitionBy(key)
    with_totals = df.withColumns(
        {name: agg.over(window) for name, agg in _group_aggregates().items()}
    )
    ranks = {
        f"_{amount_col}_rank": row_number().over(
            window.orderBy(_largest_remainder_order(amount_col, item))
        )
        for amount_col in amount_cols
    }
    allocated_sums = {
        name: agg.over(window)
        for name, agg in _allocated_unit_sums(amount_cols).items()
    }
    return _with_quotients_and_remainders(with_totals, amount_cols).withColumns(
        allocated_sums | ranks
    )


def _ranked_across_tasks(
    hot_df: DataFrame, key: str, amount_cols: Sequence[str], item: str
) -> DataFrame:
    def with_totals(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
        """Add per-key aggregates. The broadcast is small, with one row per hot key."""
        totals = df.groupBy(key).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return df.join(broadcast(totals), key)

    ranked = with_totals(
        _with_quotients_and_remainders(
            with_totals(hot_df, _group_aggregates()), amount_cols
        ),
        _allocated_unit_sums(amount_cols),
    )
    for amount_col in amount_cols:
        rank = {f"_{amount_col}_rank": running_row_number()}
        ranked = with_running_aggregates(
            ranked, [key], _largest_remainder_order(amount_col, item), **rank
        )
    return ranked


def _group_aggregates() -> dict[str, Column]:
    return {"_size": count("*"), "_total": F.sum("_weight")}


def _with_quotients_and_remainders(
    df: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Add the quotient and remainder of each row's share of each absolute amount."""
    all_weights_zero = col("_total") == 0
    weight = when(all_weights_zero, 1).otherwise(col("_weight"))
    total_weight = when(all_weights_zero, col("_size")).otherwise(col("_total"))
    new_cols = {}
    for amount_col in amount_cols:
        quotient, remainder = multiply_divmod(F.abs(amount_col), weight, total_weight)
        new_cols |= {f"_{amount_col}_whole": quotient, f"_{amount_col}_rest": remainder}
    return df.withColumns(new_cols)


def _allocated_unit_sums(amount_cols: Sequence[str]) -> dict[str, Column]:
    return {
        f"_{amount_col}_given": F.sum(f"_{amount_col}_whole")
        for amount_col in amount_cols
    }


def _largest_remainder_order(amount_col: str, item: str) -> list[Column]:
    return [desc(f"_{amount_col}_rest"), asc(item)]


def _allocated_amount(amount_col: str) -> Column:
    unallocated = F.abs(amount_col) - col(f"_{amount_col}_given")
    units = col(f"_{amount_col}_whole") + (
        col(f"_{amount_col}_rank") <= unallocated
    ).cast("int")
    return when(col(amount_col) < 0, -units).otherwise(units)
