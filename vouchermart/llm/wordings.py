"""Corpus frequencies of lexical patterns' word n-grams, regardless of the surrounding mentions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from vouchermart.llm.corpus import store
from vouchermart.llm.hashing import ngram_hashes
from vouchermart.llm.mentions import CONTEXT_WORD_COUNTS, context_words, pattern_words
from vouchermart.llm.tasks import make_row_udf, slice_batches

# Size of the Bloom filter that tasks use to select candidate n-grams (8 MB).
FILTER_BITS = 1 << 26


def with_occurrences(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    """Add an ``occurrences`` column with the count of each ``pattern``'s n-gram in ``texts``.

    Patterns without words get 0. Each task counts the n-grams that pass a broadcast Bloom filter of
    ``FILTER_BITS`` bits. Counts are joined on the full hash, so false positives from a saturated
    filter add work but do not affect the result.
    """
    hashed_patterns = store(
        patterns.withColumn(
            "wording", make_row_udf(_hash_pattern_words, "long")("pattern")
        )
    )
    bloom = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(hashed_patterns)
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            word_hashes = _hash_words(
                context_words("\n".join(batch["text"].to_pylist()))
            )
            ngrams = np.concatenate(
                [ngram_hashes(word_hashes, n) for n in CONTEXT_WORD_COUNTS]
            ).view(np.int64)
            slots, bits = np.divmod(ngrams % (64 * len(bloom.value)), 64)
            candidates, counts = np.unique(
                ngrams[bloom.value[slots] >> bits & 1 > 0], return_counts=True
            )
            yield pa.record_batch({"wording": candidates, "occurrences": counts})

    ngram_counts = (
        texts.select("text")
        .mapInArrow(count_ngrams, "wording long, occurrences long")
        .groupBy("wording")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    return (
        hashed_patterns.join(ngram_counts, "wording", "left")
        .drop("wording")
        .fillna(0, "occurrences")
    )


def _build_bloom_filter(hashed_patterns: DataFrame) -> np.ndarray:
    """Build a Bloom filter with one bit per ``wording``, collecting at most one row per 64 bits."""
    nonzero_slots = (
        hashed_patterns.select(pmod("wording", lit(FILTER_BITS)).alias("bit"))
        .dropna()
        .groupBy(expr("bit div 64").alias("cell"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(FILTER_BITS // 64, np.int64)
    bitset[nonzero_slots["cell"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    return bitset


def _hash_pattern_words(pattern: str) -> int | None:
    words = pattern_words(pattern)
    return (
        ngram_hashes(_hash_words(words), len(words)).view(np.int64).item()
        if words
        else None
    )


def _hash_words(words: list[str]) -> np.ndarray:
    encoded = map(str.encode, words)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))
