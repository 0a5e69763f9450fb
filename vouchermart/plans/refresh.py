"""The nightly refresh: rebuild the reporting tables and record the status of each load."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vouchermart.operators.sizing import use_small_splits
from vouchermart.plans.loads import JOBS, LOADS, get_reporting_table
from vouchermart.plans.status import (
    FAILED,
    KEPT,
    LOADED,
    SKIPPED,
    LoadResult,
    StatusTable,
)
from vouchermart.sources import Sources

log = logging.getLogger(__name__)


class RefreshError(RuntimeError):
    """At least one load failed. The loads that didn't depend on it have finished."""

    def __init__(self, results: Sequence[LoadResult]) -> None:
        self.outcomes = list(results)
        super().__init__(
            "; ".join(f"{r.table_name}: {r.error}" for r in results if r.error)
        )


class RefreshAttempt:
    """One attempt at the nightly refresh.

    Every load is a full overwrite; ``run_date``, yesterday by default, only labels the run.
    """

    def __init__(
        self, sources: Sources, target_dir: str, run_date: date | None = None
    ) -> None:
        self.sources = sources
        self.tables = {
            name: get_reporting_table(sources.spark, target_dir, name) for name in LOADS
        }
        self.run_date = run_date or date.today() - timedelta(days=1)
        self._status = StatusTable(sources.spark, target_dir)
        self._earlier = self._status.outcomes(self.run_date)
        self.attempt = 1 + max((result.attempt for result in self._earlier), default=0)

    def run(self, jobs: Sequence[str] = JOBS, resume: bool = False) -> list[LoadResult]:
        """Load the tables of ``jobs``, each as soon as its upstream tables are ready.

        With ``resume``, tables completed by the previous attempt for this run date are kept. A
        failed load leaves its table unchanged and its downstream loads are skipped.
        ``RefreshError`` is raised once the remaining loads finish.
        """
        if unknown_jobs := set(jobs) - set(JOBS):
            raise ValueError(f"unknown jobs: {sorted(unknown_jobs)}")
        futures: dict[str, Future[LoadResult]] = {}
        with use_small_splits(self.sources.spark), ThreadPoolExecutor(
            max_workers=len(LOADS)
        ) as pool:
            for name, load in LOADS.items():
                if load.job in jobs:
                    upstream = [futures[dep] for dep in load.inputs if dep in LOADS]
                    run_load = inheritable_thread_target(self.sources.spark)(
                        self._settle
                    )
                    futures[name] = pool.submit(run_load, name, upstream, resume)
        results = [future.result() for future in futures.values()]
        if not all(result.finished for result in results):
            raise RefreshError(results)
        return results

    def recorded_status(self) -> DataFrame:
        """Return the status table rows for this attempt."""
        return self._status.read().filter(
            (col("run_date") == self.run_date) & (col("attempt") == self.attempt)
        )

    def _settle(
        self, name: str, upstream: list[Future[LoadResult]], resume: bool
    ) -> LoadResult:
        """Wait for upstream loads, then skip, keep or load the table and record the result."""
        upstream_results = [future.result() for future in upstream]
        start_time, error = time.monotonic(), None
        if not all(r.finished for r in upstream_results):
            status = SKIPPED
        elif (
            resume
            and all(r.status == KEPT for r in upstream_results)
            and self._is_done(name)
        ):
            status = KEPT
        else:
            error = self._load(name)
            status = FAILED if error else LOADED
        table = self.tables[name]
        result = LoadResult(
            attempt=self.attempt,
            job=LOADS[name].job,
            table_name=name,
            status=status,
            row_count=table.read().count() if table.exists() else None,
            version=table.version,
            seconds=round(time.monotonic() - start_time, 3),
            error=error,
        )
        self._status.append(self.run_date, result)
        log.info("%s %s: %s rows", name, status, result.row_count)
        return result

    def _load(self, name: str) -> str | None:
        """Overwrite a table. Return an error message on failure, otherwise None."""
        try:
            self.tables[name].replace(
                LOADS[name].plan(*map(self._input, LOADS[name].inputs))
            )
        except Exception as error:
            log.exception("loading %s failed", name)
            return _root_cause(error).splitlines()[0]
        return None

    def _input(self, name: str) -> DataFrame:
        return (
            self.tables[name].read_grouped()
            if name in LOADS
            else self.sources.checked(name)
        )

    def _is_done(self, name: str) -> bool:
        """Check that the job's last attempt completed the table and its version is unchanged."""
        job_results = [
            result for result in self._earlier if result.job == LOADS[name].job
        ]
        return any(
            result.attempt == job_results[-1].attempt
            and result.table_name == name
            and result.finished
            and result.version == self.tables[name].version
            for result in job_results
        )


def _root_cause(error: Exception) -> str:
    """Return the root cause message, unwrapping Spark's job and task failure exceptions."""
    if not isinstance(error, Py4JJavaError):
        return f"{type(error).__name__}: {error}"
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString()
