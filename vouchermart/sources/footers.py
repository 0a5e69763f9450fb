"""Find the distinct schemas of a source by reading its Parquet footers."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from vouchermart.storage.files import is_file


def sample_file_per_schema(spark: SparkSession, path: str) -> list[str]:
    """Return one sample file for each distinct Parquet schema under ``path``.

    The executors read only the footer of each file. Files that Arrow can't open, because they are
    corrupt or on a file system that only Spark can access, are always included.
    """
    if is_file(spark, path):
        return [path]

    @udf("string", useArrow=False)
    def read_schema_signature(file_path: str) -> str:
        try:
            fs, fs_path = FileSystem.from_uri(
                quote(file_path.replace("s3a://", "s3://"), safe=":/@")
            )
            schema = pq.read_metadata(fs_path, filesystem=fs).schema
            return repr(
                [(c.path, c.physical_type, str(c.logical_type)) for c in schema]
            )
        except (OSError, pa.ArrowException):
            return file_path

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    sample_files = (
        files.select("path")
        .coalesce(spark.sparkContext.defaultParallelism)
        .groupBy(read_schema_signature("path"))
        .agg(F.min("path").alias("file"))
    )
    return sorted(row.file for row in sample_files.collect())
