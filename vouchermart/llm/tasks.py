"""Helpers for running Python functions over Arrow batches with bounded memory per task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 2 << 20


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``SLICE_BYTES`` of ``text`` plus one extra row."""
    for batch in batches:
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def explode_texts(
    texts: DataFrame, split_func: Callable[..., Sequence[Sequence]], schema_ddl: str
) -> DataFrame:
    """Explode each ``text`` into the rows produced by ``split_func``, dropping the text column.

    ``split_func`` must return one sequence per field in ``schema_ddl``, all of equal length.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = [split_func(text.as_py()) for text in batch["text"]]
            row_indices = np.repeat(
                np.arange(len(results)), [len(result[0]) for result in results]
            )
            exploded = batch.drop_columns("text").take(row_indices)
            for field, values in zip(arrow_schema, zip(*results)):
                exploded = exploded.append_column(
                    field, pa.array(_concatenate(values), field.type)
                )
            yield exploded

    return texts.mapInArrow(
        explode_batches, StructType([*texts.drop("text").schema, *added_schema])
    )


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-level ``func`` as an Arrow UDF. Numeric arrays are passed as NumPy views."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns):
        return pa.array(
            [func(*map(_unwrap_arrow_scalar, row)) for row in zip(*columns)], arrow_type
        )

    return arrow_udf(apply, spark_type)


def _concatenate(parts: Sequence[Sequence]) -> Sequence:
    if isinstance(parts[0], np.ndarray):
        return np.concatenate(parts)
    return [value for part in parts for value in part]


def _unwrap_arrow_scalar(cell: pa.Scalar):
    is_primitive_list = pa.types.is_list(cell.type) and pa.types.is_primitive(
        cell.type.value_type
    )
    return (
        cell.values.to_numpy() if is_primitive_list and cell.is_valid else cell.as_py()
    )
