"""Test the run-length index and byte-level deduplication against brute-force references."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_preserves_columns,
    create_documents_df,
    sort_rows,
    generate_text,
)
from vouchermart.llm.byte_dedup import remove_repeated_bytes
from vouchermart.llm.queries import repeated_byte_removal
from vouchermart.llm.run_length_index import RunLengthIndex


def brute_force_byte_dedup(rows, length):
    """Yield (doc_id, kept bytes, removed ranges) for each row by counting every byte window."""
    texts = [(text or "").encode() for _, text in rows]
    windows_by_doc = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    for (doc_id, _), text, windows in zip(rows, texts, windows_by_doc):
        removed_mask = np.zeros(len(text), bool)
        for start in (i for i, window in enumerate(windows) if counts[window] > 1):
            removed_mask[start : start + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        yield doc_id, np.frombuffer(text, np.uint8)[~removed_mask].tobytes(), [
            (r[0], r[-1] + 1) for r in runs
        ]


def assert_matches_reference(spark, rows, length, **options):
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), length, **options
    )
    actual = [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed)))
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force_byte_dedup(rows, length))
    return result_df


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0a\xff"), max_size=50).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    suffixes = [text[i:] for text in texts for i in range(len(text) + 1)]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert RunLengthIndex(texts).matching_statistics().tolist() == expected


def test_duplicate_texts_add_few_runs_to_index():
    text = generate_text(1, 300).encode()
    single_index = RunLengthIndex([text])
    repeated_index = RunLengthIndex([text] * 50)
    assert len(repeated_index.run_symbols) <= len(single_index.run_symbols) + 50
    assert sorted(
        np.repeat(repeated_index.run_symbols, repeated_index.run_lengths)
    ) == sorted(repeated_index.symbols)


@pytest.mark.parametrize(
    ("length", "anchor_bytes"), [(1, 10**5), (16, 10**5), (16, 40), (30, 1)]
)
def test_random_repeats_match_reference_across_anchor_size_limits(
    spark, large_data_plans, length, anchor_bytes
):
    rng = random.Random(length)
    fragments = ["a", "b", "é", "abababababab", "a line that many documents have"]
    texts = [
        "".join(rng.choices(fragments, [9, 9, 2, 1, 1], k=rng.randint(0, 80)))
        for _ in range(80)
    ]
    assert_matches_reference(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS], length, anchor_bytes=anchor_bytes
    )


def test_handles_length_threshold_overlaps_document_boundaries_and_long_texts(spark):
    noise = random.Random(0).randbytes(400_000).hex()
    below_limit = noise[:199]
    at_limit = noise[200:400]
    split_text = noise[400:700]
    long_text = noise[1000:]
    texts = [
        f"<{below_limit}>",
        f"[{below_limit}]",
        f"<{at_limit}>",
        f"[{at_limit}]",
        "x" * 200,
        "y" * 201,
        "z" * 50_000,
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        long_text,
        long_text[262_000:262_400],
    ]
    result_df = assert_matches_reference(spark, list(enumerate(texts)), 200)
    assert {row.doc_id for row in result_df.collect() if row.removed} == {
        2,
        3,
        5,
        6,
        10,
        11,
    }
    assert_preserves_columns(result_df)


def test_sample_matches_reference(spark, sample_dir, sample_documents):
    sizes = {doc_id: len(text.encode()) for doc_id, text in sample_documents}
    expected = (
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(removed_ranges),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, removed_ranges in brute_force_byte_dedup(
            sample_documents, 200
        )
    )
    assert sort_rows(repeated_byte_removal(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 200)
