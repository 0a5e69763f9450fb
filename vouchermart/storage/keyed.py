"""Tables that support upserts and deletes by key."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, percentile_approx, row_number, struct

from vouchermart.functions.numbers import floor_quotient
from vouchermart.storage.pruning import ValueRanges, as_number, is_date
from vouchermart.storage.published import NULL_PARTITION, Manifest, VersionedStore
from vouchermart.storage.scratch import staged

DAYS_PER_PARTITION = 7


class KeyedTable(VersionedStore):
    """A merge-on-read table with one row per key, updated in numbered batches.

    The table is partitioned into equal-width ranges of its first key (an id or a date) and sorted
    within files. Id ranges are sized to hold ``partition_rows`` rows, based on the first batch.

    Each batch writes only its changed rows, and reads select the latest row per key. A batch that
    takes a partition past ``compact_after`` writes also compacts it, so a batch only reads and
    rewrites partitions that it touches. Null is a valid key value, and key columns prefixed with
    ``_`` are hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
        partition_rows: int = 8_000_000,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_after = compact_after
        self.partition_rows = partition_rows

    @property
    def last_batch(self) -> int:
        """The id of the last applied batch, or -1 if there is none."""
        return self.contents.last_batch

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        hidden_keys = [key for key in self.keys if key.startswith("_")]
        return self._latest(self._scan()).drop("_deleted", *hidden_keys)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which has some or all of the key columns.

        ``keys_df`` is scanned three times. Its first column is used for data skipping.
        """
        first_column = keys_df.columns[0]
        manifest = self.contents
        ranges = ValueRanges.of(keys_df, first_column)
        width = manifest.partition_width

        def should_scan(range_number: int | None) -> bool:
            if first_column != self.keys[0] or range_number is None:
                return True
            return ranges.overlap(range_number * width, (range_number + 1) * width - 1)

        folders = [
            folder
            for folder in manifest.folders
            if should_scan(_parse_range_number(folder))
        ]
        pruned_df = self._read(manifest, folders).filter(
            ranges.hold(first_column) | col(first_column).isNull()
        )
        distinct_keys_df = keys_df.select(struct("*").alias("_wanted")).distinct()
        matched_df = pruned_df.join(
            distinct_keys_df, struct(keys_df.columns) == col("_wanted"), "left_semi"
        )
        return self._latest(matched_df).drop("_deleted")

    def merge(
        self, batch_id: int, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union ``df`` with the existing rows for its keys, apply ``combine`` and upsert."""
        if self.exists():
            df = df.unionByName(self.lookup(df.select(self.keys)))
        self.upsert(batch_id, combine(df))

    def upsert(
        self, batch_id: int, df: DataFrame, delete_if: str | None = None
    ) -> None:
        """Atomically upsert ``df``, which must have at most one row per key.

        ``delete_if`` names an extra boolean column that marks keys for deletion. Already applied
        batches are skipped, so replaying the last batch after a restart is idempotent.
        """
        if batch_id <= self.last_batch:
            return
        if delete_if:
            changes_df = df.withColumn(
                "_deleted", col(delete_if).eqNullSafe(True)
            ).drop(delete_if)
        else:
            changes_df = df.withColumn("_deleted", lit(False))
        if width := self.contents.partition_width:
            self._apply(batch_id, changes_df, width)
        elif is_date(changes_df, self.keys[0]):
            self._apply(batch_id, changes_df, DAYS_PER_PARTITION)
        else:
            with staged(changes_df, self.spark) as initial_df:
                self._apply(batch_id, initial_df, self._width_for(initial_df))

    def forget_below(self, cutoff: int) -> None:
        """Drop partitions entirely below ``cutoff`` (an id or epoch day) without reading them."""
        manifest = self.contents

        def should_retain(range_number: int | None) -> bool:
            return (
                range_number is None
                or (range_number + 1) * manifest.partition_width > cutoff
            )

        retained = [
            folder
            for folder in manifest.folders
            if should_retain(_parse_range_number(folder))
        ]
        if retained != manifest.folders:
            self._publish(replace(manifest, folders=retained))

    def _width_for(self, df: DataFrame) -> int | None:
        """Estimate the partition width from the interquartile id density; None without ids."""
        ids = as_number(df, self.keys[0])
        count, quartiles = df.agg(
            F.count(ids), percentile_approx(ids, [0.25, 0.75])
        ).first()
        if not count:
            return None
        id_spacing = max(1, 2 * (quartiles[1] - quartiles[0]) // count)
        return min(self.partition_rows * id_spacing, 2**62)

    def _apply(self, batch_id: int, changes_df: DataFrame, width: int | None) -> None:
        write_id, new_folders = self._write_ranges(changes_df, width)
        folders = [*self.contents.folders, *new_folders]
        manifest = Manifest(
            write_id, folders, changes_df.schema.jsonValue(), self.keys, batch_id, width
        )
        write_counts = Counter(map(_parse_range_number, folders))
        to_compact = {
            folder
            for folder in folders
            if write_counts[_parse_range_number(folder)] > self.compact_after
        }
        if to_compact:
            write_id, compacted = self._write_ranges(
                self._latest(self._read(manifest, to_compact)), width
            )
            folders = [
                folder for folder in folders if folder not in to_compact
            ] + compacted
            manifest = replace(manifest, last_write=write_id, folders=folders)
        self._publish(manifest)

    def _write_ranges(self, df: DataFrame, width: int | None) -> tuple[int, list[str]]:
        """Write ``df`` to a new folder and return the write id and its partition folders."""
        key_range = floor_quotient(as_number(df, self.keys[0]), width or 1)
        rebalanced_df = df.withColumn("key_range", key_range).hint(
            "rebalance", "key_range"
        )
        sorted_df = rebalanced_df.sortWithinPartitions("key_range", *self.keys)
        with self._new_write() as write_id:
            sorted_df.write.parquet(
                f"{self.path}/write={write_id}", partitionBy="key_range"
            )
        return write_id, self._partitions_of(f"write={write_id}")

    def _latest(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key, unless that row is a tombstone."""
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("write"))
        return (
            df.withColumn("_age", row_number().over(newest_first))
            .filter((col("_age") == 1) & ~col("_deleted"))
            .drop("_age", "write")
        )


def _parse_range_number(folder: str) -> int | None:
    value = folder.rpartition("=")[2]
    return None if value == NULL_PARTITION else int(value)
