"""Shared Spark helpers for document keys, materialization and text byte ranges."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from vouchermart.llm.tasks import make_row_udf
from vouchermart.operators.joins import skew_join
from vouchermart.storage import Steps, staged

_STORE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def store(df: DataFrame, steps: Steps | None = None) -> DataFrame:
    """Materialize ``df`` to the shared directory and clean up its shuffle files.

    This bounds an operator's disk usage by its largest step rather than the sum of all steps. If
    ``steps`` is given, the previous step's files are deleted too.
    """
    with _store_settings(df.sparkSession):
        return (steps or Steps()).store(df)


def document_key() -> Column:
    """Build a non-null key that sorts by id and matches only rows with the same id and text."""
    key = struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    # Match the stored key's type so joins need no cast and can reuse partitioning on the key.
    return key.cast("struct<unnamed: boolean, doc_id: long, version: long>")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's ``doc`` key and its ``text`` as UTF-8 bytes."""
    return docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("text")
    )


def join_to_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results``, which must have at most one row per ``doc``.

    Input columns are packed into a ``row`` struct to avoid name collisions with internal columns.
    """
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    return skew_join(keyed_docs, results, "doc", "left")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, replacing or appending ``columns``."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def filter_duplicate_keys(
    df: DataFrame, key: str, weight: Column | None = None
) -> DataFrame:
    """Materialize the rows whose ``key`` has a count, or total ``weight``, greater than one.

    ``df`` is computed once and staged on disk only until the duplicates have been selected.
    """
    total = count("*") if weight is None else F.sum(weight)
    with _store_settings(df.sparkSession), staged(df, df.sparkSession) as staged_df:
        duplicate_keys = (
            staged_df.groupBy(key)
            .agg(total.alias("total"))
            .filter("total > 1")
            .select(key)
        )
        return store(skew_join(staged_df, duplicate_keys, key, "left_semi"))


def fetch_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Replace ``doc``, ``start`` and ``end`` in ``ranges`` with the text bytes they refer to.

    Each text is shuffled once, regardless of how many ranges it has.
    """
    extra_cols = [
        name for name in ranges.columns if name not in ("doc", "start", "end")
    ]
    ranges_by_doc = ranges.groupBy("doc").agg(
        collect_list(struct("start", "end", *extra_cols)).alias("ranges")
    )

    def extract_range(span: Column) -> Column:
        content = col("text").substr(span["start"] + 1, span["end"] - span["start"])
        return struct(
            *(span[name].alias(name) for name in extra_cols), content.alias("text")
        )

    joined = texts.dropDuplicates(["doc"]).join(ranges_by_doc, "doc")
    return joined.select(inline(transform("ranges", extract_range)))


def remove_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove possibly overlapping byte ``ranges`` (``doc``, ``start``, ``end``) from the texts.

    Returns each input ``row`` with its remaining bytes (``kept``) and merged ranges (``removed``).
    """
    ranges_by_doc = ranges.groupBy("doc").agg(
        sort_array(collect_set(struct("start", "end"))).alias("ranges")
    )
    text = coalesce(col("row.text"), lit("")).cast("binary")
    remove_udf = make_row_udf(
        _remove_text_ranges,
        "struct<kept: binary, removed: array<struct<start: int, end: int>>>",
    )
    # Pass null for texts with no ranges to avoid serializing them from the JVM to Python.
    affected_text = when(col("ranges").isNotNull(), text)
    return (
        join_to_documents(docs, ranges_by_doc)
        .select(
            "row", remove_udf(affected_text, "ranges.start", "ranges.end").alias("cut")
        )
        .select(
            "row",
            coalesce("cut.kept", text).alias("kept"),
            coalesce("cut.removed", array()).alias("removed"),
        )
    )


def total_length(ranges: Column | str) -> Column:
    """Sum ``end - start`` over an array of ranges."""
    return aggregate(
        ranges, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


@contextmanager
def _store_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in _STORE_SETTINGS}
    try:
        for key, value in _STORE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _remove_text_ranges(
    text: bytes | None, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, list] | None:
    if text is None:
        return None
    kept_chunks, merged_ranges, max_end = [], [], 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        if merged_ranges and start <= max_end:
            start = merged_ranges.pop()[0]
        else:
            kept_chunks.append(text[max_end:start])
        max_end = max(max_end, end)
        merged_ranges.append((start, max_end))
    return b"".join([*kept_chunks, text[max_end:]]), merged_ranges
