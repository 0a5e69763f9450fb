"""Shared streaming components: the file source, exactly-once upserts and deduplication."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from vouchermart.session import unless_set
from vouchermart.sources import SCHEMAS
from vouchermart.storage import KeyedTable, staged

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LandingZone:
    """A folder for incoming Parquet files, with one subdirectory per source table."""

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    def __getitem__(self, name: str) -> DataFrame:
        """Read a source as a stream, using its declared schema."""
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True)
            # By default, Spark ignores files more than a week older than the newest one.
            .option("maxFileAge", "36500d")
            .parquet(f"{self.folder}/{name}")
        )


@dataclass(frozen=True)
class LiveTable:
    """A stream of ``changes`` and the function that applies each micro-batch to ``table``.

    The checkpoint is stored in the table's folder. The table records its last batch id, so a batch
    replayed after a crash is not applied twice. Evaluating a batch updates the stream's state, so
    ``apply`` must evaluate it exactly once and use ``staged`` if it needs to reuse the rows.

    With ``free_replaced``, files written by this run are deleted as soon as they are compacted or
    expired. Queries still reading an earlier version then fail and must be retried.
    """

    changes: DataFrame
    table: KeyedTable
    apply: Callable[[int, DataFrame], None]
    free_replaced: bool = False

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/_stream")
            .foreachBatch(self._process)
            .trigger(**trigger)
        )
        with unless_set(self.changes.sparkSession, STATE_SETTINGS):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _process(self, batch_df: DataFrame, batch: int) -> None:
        last_applied = self.table.last_batch
        if batch == last_applied + 1:
            self.apply(batch, batch_df)
            if self.free_replaced:
                self.table.free_replaced()
        elif batch == last_applied:
            # A replayed batch must still be evaluated for the stream's state to advance.
            batch_df.count()
        else:
            raise RuntimeError(
                f"the checkpoint is at batch {batch}, but the table at {last_applied}"
            )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its copies have the same batch timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def add_totals(table: KeyedTable, batch: int, amounts: DataFrame) -> None:
    """Sum the non-key columns of ``amounts`` by key and add them to the table's totals."""
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in amounts.drop(*table.keys).schema
    ]

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(table.keys).agg(*sum_exprs)

    if not table.exists():
        table.upsert(batch, sum_by_key(amounts))
        return
    with staged(sum_by_key(amounts), table.spark) as increments_df:
        table.merge(batch, increments_df, sum_by_key)
