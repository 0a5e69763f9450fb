"""Test bucket lengths against exhaustive search, and packed batches against the input tokens."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from vouchermart.llm.packing import optimal_bucket_lengths, pack_documents
from vouchermart.llm.queries import training_batches


def total_padded_length(histogram, bucket_lengths):
    return sum(
        n * min(length for length in bucket_lengths if length >= size)
        for size, n in histogram.items()
    )


def assert_valid_packing(
    packed_rows, input_rows, tokenizer, max_length, num_buckets, batch_tokens
):
    expected = []
    for doc_id, text in input_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        sequences = [
            ids[i : i + max_length] for i in range(0, len(ids), max_length)
        ] or [[]]
        expected += [
            (doc_id, i, len(sequence), sequence) for i, sequence in enumerate(sequences)
        ]
    actual = (
        (*row[:3], np.frombuffer(row.tokens, "<u2").tolist()) for row in packed_rows
    )
    assert sort_rows(actual) == sort_rows(expected)

    batched_rows = [row for row in packed_rows if row.n_tokens]
    assert all(row.batch_id is None for row in packed_rows if not row.n_tokens)
    bucket_lengths = optimal_bucket_lengths(
        Counter(row.n_tokens for row in batched_rows), num_buckets
    )
    batches = defaultdict(list)
    for row in batched_rows:
        assert row.bucket_length == min(
            length for length in bucket_lengths if length >= row.n_tokens
        )
        batches[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    last_batch_by_length = {length: batch_id for batch_id, length in sorted(batches)}
    for (batch_id, length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= batch_tokens
        )
        assert (
            len(slots) == batch_tokens // length
            or batch_id == last_batch_by_length[length]
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_lengths_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    actual = optimal_bucket_lengths(histogram, num_buckets)
    assert len(actual) <= num_buckets
    assert total_padded_length(histogram, actual) == min(
        total_padded_length(histogram, [*lengths, max_length]) for lengths in candidates
    )


def test_packing_edge_case_long_and_duplicate_texts_is_independent_of_partitioning(
    spark, codec, tokenizer, large_data_plans
):
    texts = (
        [generate_text(seed, seed % 23) for seed in range(150)]
        + ["same"] * 100
        + [generate_text(1, 20_000)]
    )
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    packed_rows = pack_documents(
        create_documents_df(spark, rows), codec, 64, 4, 300
    ).collect()
    assert_valid_packing(packed_rows, rows, tokenizer, 64, 4, 300)
    repacked_df = pack_documents(
        create_documents_df(spark, rows[::-1], partitions=1), codec, 64, 4, 300
    )
    assert sort_rows(repacked_df.collect()) == sort_rows(packed_rows)


def test_sample_packing_is_valid(spark, sample_dir, sample_documents, tokenizer):
    packed_rows = training_batches(spark, sample_dir).collect()
    assert_valid_packing(packed_rows, sample_documents, tokenizer, 2048, 16, 32_768)


def test_handles_empty_input(spark, codec):
    assert pack_documents(create_documents_df(spark, []), codec).collect() == []
