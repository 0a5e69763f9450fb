"""Pipeline from raw documents to training batches: filter, deduplicate, redact and pack.

Each stage takes the Spark session, the previous stage's output and the source directory. All but
the last preserve the input columns. Each result is written to Parquet and read back, so losing an
executor only recomputes part of one stage. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from vouchermart.llm.codec import Codec
from vouchermart.llm.corpus import store
from vouchermart.llm.jaccard import drop_near_duplicates
from vouchermart.llm.packing import pack_documents
from vouchermart.llm.personal_data import redact_personal_data
from vouchermart.llm.quality_rules import filter_by_quality
from vouchermart.llm.queries import read_source
from vouchermart.llm.sentence_dedup import drop_repeated_passages
from vouchermart.storage import Steps


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule (e.g. null or empty text) or come from a low-quality host."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen sentence sequences and drop any documents left empty."""
    return _update_char_counts(drop_repeated_passages(docs))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with a placeholder for their type. No rows are dropped."""
    return _update_char_counts(redact_personal_data(docs))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with the default tokenizer and assign each sequence to a batch."""
    return pack_documents(docs, Codec(spark))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("personal_data", remove_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the source directory."""
    docs, steps = read_source(spark, sf_dir), Steps()
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), steps)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
