"""Pack documents into length-bucketed training batches with minimal padding."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, xxhash64

from vouchermart.llm.codec import Codec
from vouchermart.llm.corpus import store, text_or_empty
from vouchermart.llm.tasks import explode_texts
from vouchermart.operators.running import running_row_number, with_running_aggregates


def pack_documents(
    docs_df: DataFrame,
    codec: Codec,
    max_length: int = 2048,
    max_buckets: int = 16,
    batch_tokens: int = 32_768,
) -> DataFrame:
    """Return one row per token sequence, with its length bucket and batch position.

    Each text is split into consecutive sequences of at most ``max_length`` tokens, numbered by
    ``piece``; ``tokens`` holds their ``n_tokens`` ids as ``codec.dtype``. ``bucket_length`` is the
    padded length of a sequence, one of at most ``max_buckets`` lengths chosen to minimise padding
    over the whole corpus. Each bucket is shuffled by a hash and split into batches of as many
    sequences as fit in ``batch_tokens``, so only its last batch can be partial. ``batch_id`` and
    ``slot`` are zero-based.

    A null or empty text yields one row with no tokens, bucket or batch. Duplicate rows are
    preserved. The result is independent of the input partitioning.
    """
    if max_buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    texts_df = docs_df.select("doc_id", text_or_empty().cast("binary").alias("text"))
    encode = partial(_encode_sequences, codec=codec, max_length=max_length)
    sequences_df = store(
        explode_texts(
            texts_df, encode, "piece int, n_tokens int, tokens binary"
        ).withColumns(
            {"draw": xxhash64("*"), "sequence": monotonically_increasing_id()}
        )
    )
    slots_df = _assign_batch_slots(
        sequences_df.filter("n_tokens > 0"), max_buckets, batch_tokens
    )
    return sequences_df.join(slots_df, "sequence", "left").select(
        "doc_id", "piece", "n_tokens", "bucket_length", "batch_id", "slot", "tokens"
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` bucket lengths that minimise padding for a length histogram.

    Uses dynamic programming: the optimal split of the ``n`` shortest lengths into ``k`` buckets is
    the optimal split of some prefix into ``k - 1``, plus one bucket for the rest. Ties favour
    shorter buckets.
    """
    lengths = sorted(histogram)
    max_buckets = min(max_buckets, len(lengths))
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = np.full((max_buckets + 1, len(lengths) + 1), 1 << 62)
    cost[0, 0] = 0
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        split_costs = cost[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        cost[1:, end], backpointers[1:, end] = split_costs.min(
            axis=1
        ), split_costs.argmin(axis=1)
    bucket_lengths, end = [], len(lengths)
    for bucket in range(max_buckets, 0, -1):
        bucket_lengths.append(lengths[end - 1])
        end = backpointers[bucket, end]
    return bucket_lengths[::-1]


def _assign_batch_slots(
    sequences_df: DataFrame, max_buckets: int, batch_tokens: int
) -> DataFrame:
    """Assign each ``sequence`` a bucket, batch and slot. Tasks process only slices of a bucket."""
    # Safe to collect: at most one row per length, up to the maximum sequence length.
    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    lengths = optimal_bucket_lengths(histogram, max_buckets) or [batch_tokens]
    batch_offsets = [0]
    for prev_length, length in zip([0, *lengths], lengths):
        num_rows = sum(
            count for size, count in histogram.items() if prev_length < size <= length
        )
        batch_offsets.append(
            batch_offsets[-1] + -(-num_rows // (batch_tokens // length))
        )

    bucket = F.size(F.filter(lit(lengths), lambda length: length < col("n_tokens")))
    bucketed_df = sequences_df.select("sequence", "draw", bucket.alias("bucket"))
    ranked_df = with_running_aggregates(
        bucketed_df, ["bucket"], ["draw", "sequence"], place=running_row_number()
    )
    return ranked_df.withColumn(
        "rows", _lookup_by_bucket([batch_tokens // n for n in lengths])
    ).select(
        "sequence",
        _lookup_by_bucket(lengths).alias("bucket_length"),
        (_lookup_by_bucket(batch_offsets) + expr("(place - 1) div rows")).alias(
            "batch_id"
        ),
        ((col("place") - 1) % col("rows")).cast("int").alias("slot"),
    )


def _lookup_by_bucket(values: list[int]) -> Column:
    return lit(values)[col("bucket")]


def _encode_sequences(
    text: bytes, codec: Codec, max_length: int
) -> tuple[range, list[int], list[bytes]]:
    ids = codec.encode(text)
    chunks = [
        ids[start : start + max_length] for start in range(0, len(ids) or 1, max_length)
    ]
    return (
        range(len(chunks)),
        list(map(len, chunks)),
        [chunk.tobytes() for chunk in chunks],
    )
