"""The status table: the load result of every table in every attempt of the nightly refresh."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vouchermart.storage.files import Folder

# Rebuilt; reused from an earlier attempt; raised an error; not run due to an upstream failure.
LOADED = "LOADED"
KEPT = "KEPT"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

STATUS_SCHEMA = (
    "attempt int, job string, table_name string, status string, row_count bigint, "
    "version bigint, seconds double, error string, run_date date"
)


@dataclass(frozen=True)
class LoadResult:
    """Result of one table load. ``row_count`` is None and ``version`` 0 for a missing table."""

    attempt: int
    job: str
    table_name: str
    status: str
    row_count: int | None
    version: int
    seconds: float
    error: str | None = None

    @property
    def finished(self) -> bool:
        """Whether the table is up to date and ready for downstream loads."""
        return self.status in (LOADED, KEPT)


class StatusTable:
    """The ``refresh_status`` table in the target directory: JSON Lines, partitioned by run date.

    Each result is written immediately to its own file, so it survives a crashed run and concurrent
    loads don't cause write conflicts.
    """

    def __init__(self, spark: SparkSession, target_dir: str) -> None:
        self.spark = spark
        self.path = f"{target_dir}/refresh_status"

    def append(self, run_date: date, result: LoadResult) -> None:
        """Append a load result to the partition for ``run_date``."""
        file_name = f"{result.attempt:04d}-{result.table_name}.json"
        self._folder(run_date).create(file_name, json.dumps(asdict(result)) + "\n")

    def outcomes(self, run_date: date) -> list[LoadResult]:
        """Return the load results for a run date, oldest attempt first."""
        folder = self._folder(run_date)
        return [LoadResult(**json.loads(folder.read(name))) for name in folder.names()]

    def read(self) -> DataFrame:
        """Read the load results of all runs."""
        return self.spark.read.schema(STATUS_SCHEMA).json(self.path)

    def _folder(self, run_date: date) -> Folder:
        return Folder(self.spark, f"{self.path}/run_date={run_date}")
