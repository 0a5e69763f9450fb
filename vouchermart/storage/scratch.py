"""Working space in the folder that the cluster shares, ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vouchermart.storage.files import NewFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vouchermart-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path, nested under the application id for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/{app_id}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write them to scratch storage and read them back.

    This truncates the lineage and survives executor loss. Unlike with ``checkpoint()``, later
    reads prune columns and skip row groups, and joins are planned with accurate size statistics.
    The files go to a new folder, which is deleted when the application exits.
    """
    materialized_df, folder = _write_to_new_folder(rows, rows.sparkSession)
    folder.remove_on_exit()
    return materialized_df


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block, so long-running streams don't accumulate files.

    The rows are read back in ``spark``. A stateful stream's own session has adaptive query
    execution disabled, so it would neither split skewed joins nor size tasks adaptively.
    """
    materialized_df, folder = _write_to_new_folder(rows, spark)
    try:
        yield materialized_df
    finally:
        folder.remove()


class Steps:
    """Materializes an iterative computation in which each step depends only on the previous one.

    A step's files are deleted as soon as the next step has been written.
    """

    def __init__(self) -> None:
        self._last: NewFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the next step, invalidating DataFrames that read the previous one."""
        materialized_df, folder = _write_to_new_folder(rows, rows.sparkSession)
        folder.remove_on_exit()
        if self._last:
            self._last.remove()
        self._last = folder
        return materialized_df


def _write_to_new_folder(
    rows: DataFrame, spark: SparkSession
) -> tuple[DataFrame, NewFolder]:
    path = scratch_folder(spark, "step")
    folder = NewFolder(spark, path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), folder
