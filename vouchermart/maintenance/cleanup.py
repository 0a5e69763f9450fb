"""Cleanup and storage metrics for superseded versions of the reporting tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from vouchermart.operators.joins import union_by_name
from vouchermart.plans.loads import LOADS, get_reporting_table
from vouchermart.plans.refresh import RefreshAttempt
from vouchermart.plans.status import LOADED, StatusTable

SIZE_COLUMNS = ("row_count", "stored_rows")


def delete_superseded_data(refreshes: Iterable[RefreshAttempt]) -> None:
    """Delete superseded data written by ``refreshes`` or by repairs to their tables.

    This lets an application that refreshes nightly keep a single copy of each table. A superseded
    date partition is deleted even if others from the same write are still in use. Data written by
    other applications is never deleted; ``Table.unused_folders`` lists it for a retention job.
    """
    for refresh in refreshes:
        for table in refresh.tables.values():
            table.free_replaced()


def storage_report(spark: SparkSession, target_dir: str) -> DataFrame:
    """Report the live ``row_count`` and physical ``stored_rows`` of each table a refresh loaded.

    The difference is superseded data that still takes up storage. ``run_date`` comes from the
    latest load. No column data is read from the reporting tables.
    """
    completed_loads = (
        StatusTable(spark, target_dir)
        .read()
        .filter(col("status") == LOADED)
        .select("table_name", "run_date", "version")
        .withColumns({size_col: lit(0).cast("long") for size_col in SIZE_COLUMNS})
    )
    tables = {name: get_reporting_table(spark, target_dir, name) for name in LOADS}
    counts = [
        df.agg(count("*").alias(size_col)).withColumn("table_name", lit(name))
        for name, table in tables.items()
        if table.exists()
        for size_col, df in zip(SIZE_COLUMNS, (table.read(), table.stored_rows()))
    ]
    return (
        union_by_name(completed_loads, *counts)
        .groupBy("table_name")
        .agg(
            max_by("run_date", "version").alias("run_date"),
            *(F.sum(size_col).alias(size_col) for size_col in SIZE_COLUMNS),
        )
        .filter(col("run_date").isNotNull())
    )
