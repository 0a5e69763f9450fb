"""Run per-key operations in a single shuffle, handling hot keys separately."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, greatest, lit

from vouchermart.operators.sizing import (
    repartition_by_keys,
    get_shuffle_partitions,
    estimate_task_count,
)

# Approximate row count at which a key is considered hot.
HOT_ROWS = 20_000

# The number of hot keys is capped at the larger of a fixed limit and a per-shuffle-partition limit.
# Every remaining key is then a small fraction of an average partition, regardless of data volume.
MAX_HOT_KEYS = 1000
HOT_KEYS_PER_PARTITION = 4

# Key sizes are estimated by sampling. This is the expected sample count for a key of HOT_ROWS rows.
PROBE_ROWS = 50


@dataclass(frozen=True)
class KeyGroups:
    """A DataFrame split into ordinary and hot-key rows, which are transformed separately.

    The ``ordinary`` rows are partitioned by ``key``, so per-key deduplication, aggregation and
    joins need no further shuffle. The ``hot`` rows (None if there are no hot keys) are never
    partitioned by key: they are partially aggregated before a shuffle and use broadcast joins. The
    split affects only the execution plan, never the result.

    ``tasks`` is the partition count. It scales with the row count to keep per-task memory bounded,
    and is None for small inputs.
    """

    key: str
    ordinary: DataFrame
    hot: DataFrame | None
    is_hot: Column
    hot_keys: list
    tasks: int | None

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, source: DataFrame | None = None
    ) -> KeyGroups:
        """Split ``rows`` into ordinary and hot-key rows.

        Triggers a count and a scan of the key column, unless it has ``labelled_rows`` metadata. If
        ``rows`` is expensive to compute, pass a materialized ``source`` with the same row count per
        key to scan instead.
        """
        metadata = rows.schema[key].metadata
        if "hot_keys" in metadata:
            hot_keys, num_partitions = json.loads(metadata["hot_keys"]), metadata.get(
                "partitions"
            )
        else:
            scan_df = rows if source is None else source
            hot_keys, num_partitions = _hot_keys(scan_df, key), estimate_task_count(
                scan_df
            )
        if not hot_keys:
            return cls(
                key,
                repartition_by_keys(rows, num_partitions, key),
                None,
                lit(False),
                [],
                num_partitions,
            )
        is_hot = col(key).isNull() | col(key).isin(
            [k for k in hot_keys if k is not None]
        )
        # The identity expression prevents a bucketed scan, where one task reads all rows of a key.
        hot = rows.filter(is_hot).withColumn(key, greatest(key, key))
        return cls(
            key,
            repartition_by_keys(rows.filter(~is_hot), num_partitions, key),
            hot,
            is_hot,
            hot_keys,
            num_partitions,
        )

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> KeyGroups:
        """Apply ``transform``, which must keep the key column and never combine different keys."""
        hot = None if self.hot is None else transform(self.hot)
        return replace(self, ordinary=transform(self.ordinary), hot=hot)

    def distinct(self) -> KeyGroups:
        """Remove duplicate rows."""
        return self.apply(lambda rows: rows.distinct())

    def spread(self) -> KeyGroups:
        """Repartition the hot rows round-robin. Use before a transformation that fans out rows."""
        if self.hot is None:
            return self
        return replace(
            self,
            hot=self.hot.repartition(self.tasks or get_shuffle_partitions(self.hot)),
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> KeyGroups:
        """Inner- or left-join a ``lookup`` that has a bounded number of rows per key.

        Only the lookup rows for hot keys are broadcast, so the broadcast size is bounded.
        """
        aligned_lookup = lookup
        if self.tasks not in (None, get_shuffle_partitions(lookup)):
            # Co-partition, or Spark would shuffle into an aggregated lookup's fewer partitions.
            aligned_lookup = repartition_by_keys(lookup, self.tasks, self.key)
        ordinary = self.ordinary.join(aligned_lookup.hint("merge"), self.key, how)
        if self.hot is None:
            return replace(self, ordinary=ordinary)
        hot = self.hot.join(broadcast(lookup.filter(self.is_hot)), self.key, how)
        return replace(self, ordinary=ordinary, hot=hot)

    @contextmanager
    def cached(self) -> Iterator[KeyGroups]:
        """Persist the rows, partitioned and sorted, for repeated joins within the context.

        Lineage is preserved, so partitions on a lost executor can be recomputed.
        """
        sorted_groups = replace(
            self, ordinary=self.ordinary.sortWithinPartitions(self.key)
        )
        try:
            yield sorted_groups.apply(lambda rows: rows.persist())
        finally:
            sorted_groups.apply(lambda rows: rows.unpersist())

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def labelled_rows(self) -> DataFrame:
        """Return all rows with the hot keys and partition count in the key column's metadata.

        This lets downstream steps skip hot key detection.
        """
        metadata = {"hot_keys": json.dumps(self.hot_keys)}
        if self.tasks:
            metadata["partitions"] = self.tasks
        return self.rows().withMetadata(self.key, metadata)


def aggregate_by_key(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    source: DataFrame | None = None,
) -> DataFrame:
    """Run ``aggregate`` with bounded partition sizes. Its grouping columns must include ``key``.

    Small inputs skip hot key detection and rely on adaptive query execution. See ``KeyGroups.of``
    for ``source``.
    """
    if estimate_task_count(rows if source is None else source) is None:
        return aggregate(rows)
    return KeyGroups.of(rows, key, source).apply(aggregate).rows()


def _hot_keys(rows: DataFrame, key: str) -> list:
    sample = rows.select(key).sample(min(1.0, PROBE_ROWS / HOT_ROWS), seed=0)
    hot_key_counts = (
        sample.groupBy(key).count().filter(col("count") >= min(PROBE_ROWS, HOT_ROWS))
    )
    max_keys = max(MAX_HOT_KEYS, HOT_KEYS_PER_PARTITION * get_shuffle_partitions(rows))
    return [row[key] for row in hot_key_counts.orderBy(desc("count")).take(max_keys)]
