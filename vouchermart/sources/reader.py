"""Read source tables with schema validation."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from vouchermart.sources.footers import sample_file_per_schema
from vouchermart.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


@dataclass(frozen=True)
class Sources:
    """A directory with one Parquet file or subdirectory per source, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str
    _sound: set[str] = field(default_factory=set, init=False, repr=False, compare=False)

    def path(self, name: str) -> str:
        """Return the path of a source table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a source with its declared schema, validating it on first access."""
        if name not in self._sound:
            return self.checked(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def checked(self, name: str) -> DataFrame:
        """Read a source with ``read_checked``, always revalidating its schema."""
        df = read_checked(self.spark, name, self.path(name))
        self._sound.add(name)
        return df


def read_checked(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read source ``name`` after validating that every file has the declared columns and types.

    Reading with a declared schema alone would turn a renamed column into nulls. Validation is
    case-insensitive, ignores extra columns and column order, and accepts partition columns.
    """
    for file_path in sample_file_per_schema(spark, path) or [path]:
        reader = (
            spark.read if file_path == path else spark.read.option("basePath", path)
        )
        actual_types = _leaf_types(reader.parquet(file_path).schema, name)
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in _leaf_types(SCHEMAS[name], name).items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatch("; ".join([*mismatches, f"in {file_path}"]))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _leaf_types(data_type: DataType, path: str) -> dict[str, str]:
    """Flatten ``data_type`` into a mapping from lower-case field path to scalar type."""
    if isinstance(data_type, ArrayType):
        return _leaf_types(data_type.elementType, f"{path}[]")
    if not isinstance(data_type, StructType):
        return {path: data_type.simpleString()}
    leaves: dict[str, str] = {}
    for field in data_type:
        leaves |= _leaf_types(field.dataType, f"{path}.{field.name.lower()}")
    return leaves
