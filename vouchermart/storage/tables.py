"""Tables that are overwritten in full or by date partition."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vouchermart.operators.sizing import use_small_splits
from vouchermart.storage.buckets import read_buckets, write_buckets
from vouchermart.storage.files import Folder
from vouchermart.storage.keyed import KeyedTable
from vouchermart.storage.published import NULL_PARTITION, Manifest, VersionedStore
from vouchermart.storage.scratch import scratch_folder


class Table(VersionedStore):
    """A table that is overwritten in full or, if partitioned by ``date_column``, by partition.

    With a ``bucket_column`` instead, the table is bucketed so that readers can reuse the
    partitioning. ``plain_columns`` are high-cardinality columns that skip dictionary encoding.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        date_column: str | None = None,
        bucket_column: str | None = None,
        plain_columns: Iterable[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.date_column = date_column
        self.bucket_column = bucket_column
        self._options = {
            f"parquet.enable.dictionary#{name}": "false" for name in plain_columns
        }

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._scan().drop("write")

    def read_grouped(self) -> DataFrame:
        """Read the table, preserving any bucketing to avoid shuffles on ``bucket_column``."""
        manifest = self.contents
        if not (self.bucket_column and manifest.buckets):
            return self.read()
        path = self._location(manifest.last_write)
        schema = StructType.fromJson(manifest.schema)
        return read_buckets(
            self.spark, path, schema, self.bucket_column, manifest.buckets
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        num_buckets = None
        with use_small_splits(self.spark), self._new_write() as write_id:
            if self.bucket_column:
                path = self._location(write_id)
                num_buckets = write_buckets(df, path, self.bucket_column, self._options)
            else:
                self._write_by_date(df, write_id)
        schema = df.schema.jsonValue()
        self._publish(
            Manifest(write_id, [f"write={write_id}"], schema, buckets=num_buckets)
        )

    def replace_dates(self, dates: Iterable[date | str | None], df: DataFrame) -> None:
        """Overwrite the given date partitions with ``df``, leaving other partitions untouched.

        Dates may also be given as strings, as formatted by Spark.
        """
        if not self.date_column:
            raise ValueError(f"{self.path} is not partitioned by date")
        if not self.exists():
            raise FileNotFoundError(
                f"there is no table at {self.path} to replace dates in"
            )
        to_replace = {f"{self.date_column}={day or NULL_PARTITION}" for day in dates}
        existing = self._partitions(self.contents.folders)
        with use_small_splits(self.spark), self._new_write() as write_id:
            self._write_by_date(df, write_id)
        written = self._partitions([f"write={write_id}"])
        if unexpected_partitions := written.keys() - to_replace:
            raise ValueError(
                f"rows outside the dates to replace: {sorted(unexpected_partitions)}"
            )
        retained = [
            folder
            for partition, folder in existing.items()
            if partition not in to_replace
        ]
        self._publish(
            Manifest(write_id, [*retained, *written.values()], df.schema.jsonValue())
        )

    def _location(self, write_id: int) -> str:
        return Folder(self.spark, f"{self.path}/write={write_id}").location

    def _write_by_date(self, df: DataFrame, write_id: int) -> None:
        if self.date_column:
            # Rebalance to avoid small files while still splitting skewed dates across tasks.
            df = df.hint("rebalance", self.date_column)
        writer = df.write.options(**self._options)
        writer.parquet(self._location(write_id), partitionBy=self.date_column)

    def _partitions(self, folders: list[str]) -> dict[str, str]:
        """Map the name of each date partition within ``folders`` to its folder."""
        return {
            partition.partition("/")[2]: partition
            for folder in folders
            for partition in (
                [folder] if "/" in folder else self._partitions_of(folder)
            )
        }


def publish(df: DataFrame, name: str, target_dir: str | None = None) -> DataFrame:
    """Overwrite table ``name`` in ``target_dir``, or in a new scratch folder, and read it back."""
    spark = df.sparkSession
    table = Table(spark, f"{target_dir or scratch_folder(spark, 'tables')}/{name}")
    table.replace(df)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the ``Table`` or ``KeyedTable`` at ``path``."""
    table = Table(spark, path)
    keys = table.contents.keys
    return KeyedTable(spark, path, keys).read() if keys else table.read()
