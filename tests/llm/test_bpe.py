"""Test shared-chunk BPE encoding against the tokenizers library."""

import os
import random
import struct
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from vouchermart.llm import bpe
from vouchermart.llm.codec import Codec
from vouchermart.llm.corpus import keyed_texts
from vouchermart.llm.queries import token_round_trip

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\xa0",
    "\x1c",
    "'s",
    "'ll",
    "the",
    "ing",
    "42",
    "!",
    "é",
    "世界",
]
EDGE_CASE_FRAGMENTS += ["🙂", "<|endoftext|>", "<|end", " a", " of", "\u2003", "\t"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=20, max_size=300),
    st.integers(8, 64),
)
def test_token_ids_are_independent_of_chunk_boundaries(
    codec, tokenizer, fragments, chunk_bytes
):
    text = "".join(fragments).encode()
    *_, starts, ends = bpe._split_into_chunks(text, chunk_bytes)
    chunks = [
        {"start": start, "tokens": codec.encode(text[start:end]).tobytes()}
        for start, end in zip(starts, ends)
    ]
    actual = bpe._assemble_token_ids(codec, bpe._compress(text), chunks)
    assert (
        actual.tolist() == tokenizer.encode(text.decode(), add_special_tokens=False).ids
    )


def test_edge_cases_and_shared_texts_match_tokenizer_and_round_trip(
    spark, codec, tokenizer
):
    edge_case_text = "".join(random.Random(1).choices(EDGE_CASE_FRAGMENTS, k=3000))
    texts = [
        generate_text(seed, 30 + seed) + generate_text("shared", 400) + edge_case_text
        for seed in range(6)
    ]
    texts += [
        generate_text(7, 60_000),
        "世界" * 20_000,
        "世界" * 20_000,
        "a" + " " * 1_100_000 + "b",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded_df = bpe.encode_documents(
        create_documents_df(spark, rows), codec, chunk_bytes=128
    )
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)
    decoded = bpe.decode_documents(encoded_df, codec).collect()
    assert sort_rows(decoded) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_reuses_chunks_only_for_duplicate_passages_at_any_offset(spark, codec):
    passage = generate_text("shared", 3000)
    rows = [
        (1, passage),
        (2, generate_text(2, 77) + passage),
        (3, generate_text(3, 3000)),
    ]
    reused_bytes = dict.fromkeys([1, 2, 3], 0)
    for chunk in bpe.encode_shared_chunks(
        keyed_texts(create_documents_df(spark, rows)), codec, 256
    ).collect():
        reused_bytes[chunk.doc.doc_id] += codec.byte_ends(
            np.frombuffer(chunk.tokens, codec.dtype)
        )[-1]
    assert reused_bytes[1] == reused_bytes[2] > 0.9 * len(passage.encode())
    assert reused_bytes[3] == 0


def test_sample_digests_match_reference(spark, sample_dir, sample_documents, tokenizer):
    expected = []
    for doc_id, text in sample_documents:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = tokenizer.decode(ids, False).encode()
        expected.append(
            (doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest())
        )
    assert sort_rows(token_round_trip(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_decodes_incomplete_utf8_and_null_token_ids(spark, codec, tokenizer):
    partial_ids = tokenizer.encode("🙂").ids[:1]
    encoded_df = spark.createDataFrame(
        [(1, partial_ids), (2, None)], "doc_id long, ids array<int>"
    )
    assert sort_rows(bpe.decode_documents(encoded_df, codec).collect()) == [
        (1, "\ufffd"),
        (2, ""),
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_handles_empty_input(spark, codec):
    assert bpe.encode_documents(create_documents_df(spark, []), codec).collect() == []
