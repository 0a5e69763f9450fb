"""Join and union helpers for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest

from vouchermart.operators import sizing
from vouchermart.operators.key_groups import KeyGroups
from vouchermart.storage.pruning import ValueRanges


def skew_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` so that hot keys in ``facts`` are split across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A lookup just grouped
    by the join key breaks the first condition, and an aggregation after the join breaks the second.
    The hot key then silently ends up in a single task. Wrapping the join keys in an identity
    expression that is opaque to the optimizer restores both conditions. Spark still broadcasts a
    side that it finds small enough.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A regular join is cheaper when
    both sides have few rows per key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    opaque_keys = {key: greatest(key, key) for key in join_keys}
    return facts.join(lookup.withColumns(opaque_keys), join_keys, how).withColumns(
        opaque_keys
    )


def filter_by_keys(tables: Sequence[DataFrame], keys: DataFrame) -> list[DataFrame]:
    """Filter each table to the rows whose key is in ``keys``.

    ``keys`` must have a single column and be cheap to rescan. Small key sets use a semi join, which
    Spark can broadcast. When both sides are large, the partition count is based on the table's row
    count, since each task sorts its partition.
    """
    (key,) = keys.columns
    in_range = ValueRanges.of(keys, key).hold(key)
    distinct_keys = keys.distinct()
    has_many_keys = keys.count() > sizing.ROWS_PER_TASK

    def filter_table(df: DataFrame) -> DataFrame:
        if not (has_many_keys and sizing.estimate_task_count(df)):
            return skew_join(df, distinct_keys, key, "left_semi")
        # Use an inner join, because Spark would push a semi join below the repartition. The
        # identity expression keeps downstream sorts and aggregations out of this stage.
        return (
            KeyGroups.of(df, key)
            .join(distinct_keys)
            .rows()
            .withColumn(key, greatest(key, key))
        )

    return [filter_table(table.filter(in_range)) for table in tables]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation can replace a full outer join, using a single shuffle with
    map-side partial aggregation.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
