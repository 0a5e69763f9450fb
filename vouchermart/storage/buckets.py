"""Read and write bucketed Parquet directories, which preserve partitioning by a key.

Spark reads bucket specs only from its catalog, so the directory is temporarily registered as an
external table. Dropping that table affects neither the files nor DataFrames created from it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vouchermart.operators.sizing import get_shuffle_partitions


def write_buckets(
    df: DataFrame, path: str, key: str, options: Mapping[str, str]
) -> int:
    """Write one bucket per partition and return the bucket count.

    The count comes from the ``key`` column's ``partitions`` metadata, falling back to the session's
    shuffle partitions. Data already partitioned by ``key`` is not shuffled.
    """
    num_buckets = df.schema[key].metadata.get("partitions") or get_shuffle_partitions(
        df
    )
    with _temporary_catalog_table(df.sparkSession) as table_name:
        df.write.bucketBy(num_buckets, key).saveAsTable(
            table_name, format="parquet", path=path, **options
        )
    return num_buckets


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read ``write_buckets`` output so that grouping and joining by ``key`` need no shuffle."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY (`{key}`) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name).withMetadata(key, schema[key].metadata)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"vouchermart_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
