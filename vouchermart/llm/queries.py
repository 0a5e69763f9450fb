"""Queries that run each operator with default parameters on a table in a source directory."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, octet_length, sha2, transform

from vouchermart.llm.bpe import encode_documents
from vouchermart.llm.byte_dedup import remove_repeated_bytes
from vouchermart.llm.codec import Codec
from vouchermart.llm.corpus import total_length, text_or_empty
from vouchermart.llm.expressions import array_length
from vouchermart.llm.jaccard import link_documents
from vouchermart.llm.licenses import scan_licenses
from vouchermart.llm.mentions import BASE_KINDS
from vouchermart.llm.neighbours import PermutationIndex
from vouchermart.llm.packing import pack_documents
from vouchermart.llm.personal_data import KINDS, find_personal_data
from vouchermart.llm.quality_classifier import QualityClassifier
from vouchermart.llm.quality_rules import evaluate_documents
from vouchermart.llm.sentence_dedup import remove_repeated_spans
from vouchermart.llm.tasks import make_row_udf


def read_source(
    spark: SparkSession, source_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` from the source directory."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def token_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = Codec(spark, tokenizer_path)

    def compute_digests(ids: np.ndarray) -> tuple[int, str, str]:
        decoded = codec.decode(ids).encode()
        return (
            len(ids),
            sha256(ids.astype("<u4")).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    digest_udf = make_row_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    encoded_df = encode_documents(read_source(spark, source_dir), codec)
    return encoded_df.select("doc_id", digest_udf("ids").alias("digests")).select(
        "doc_id", "digests.*"
    )


def repeated_sentence_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate sentence spans and return each text with its removed byte and span counts."""
    return remove_repeated_spans(_read_texts(spark, source_dir)).select(
        "doc_id",
        "text",
        total_length("removed").alias("n_removed_bytes"),
        array_length("removed").alias("n_removed_spans"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.8 on five-word shingles."""
    return link_documents(read_source(spark, source_dir))


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect the license phrases and notices in each document."""
    return scan_licenses(read_source(spark, source_dir))


def repeated_byte_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings; return counts and an output digest per document."""
    return remove_repeated_bytes(_read_texts(spark, source_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_length("removed").alias("n_removed"),
        array_length("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's counts of known PII formats and all spans as ``kind:start:end``."""

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    return find_personal_data(_read_texts(spark, source_dir)).select(
        "doc_id",
        *(array_length(format_spans(kind)).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(concat_ws(",", *map(format_spans, BASE_KINDS)), 256).alias("base_sha256"),
        concat_ws(",", *map(format_spans, KINDS)).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the text and host quality rules."""
    return evaluate_documents(read_source(spark, source_dir))


def quality_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's quality, with 20% of the labels ``held_out`` as a test set."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs_df = read_source(spark, source_dir)
    train_labels_df = read_source(spark, source_dir, "labels").filter(~is_held_out)
    classifier = QualityClassifier.fit(
        docs_df,
        train_labels_df.select("doc_id", col("quality").alias("label")),
        metadata=["n_chars"],
    )
    return classifier.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    embeddings_df = read_source(spark, source_dir, "embeddings")
    return PermutationIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def training_batches(
    spark: SparkSession, source_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize all documents and pack the sequences into length-bucketed batches."""
    return pack_documents(read_source(spark, source_dir), Codec(spark, tokenizer_path))


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir).select("doc_id", "text")
