"""BPE tokenization that encodes text shared between documents only once.

1. Split each text by content-defined chunking with a rolling hash. Boundaries depend only on nearby
   bytes, so a passage yields the same chunks at any offset. Only chunk fingerprints are shuffled.
2. Fetch each duplicate chunk from one document and encode it.
3. Assemble each document from its shared chunks. A boundary may fall inside a word, so the text
   across each boundary is re-encoded until its tokens exactly match those of a chunk.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    collect_list,
    sort_array,
    struct,
)

from vouchermart.llm.codec import Codec
from vouchermart.llm.corpus import (
    fetch_ranges,
    keyed_texts,
    filter_duplicate_keys,
    store,
)
from vouchermart.llm.hashing import fingerprints, rolling_hashes
from vouchermart.llm.tasks import explode_texts, make_row_udf
from vouchermart.operators.joins import skew_join

WINDOW_BYTES = 16
FINGERPRINT_COLUMNS = ["high", "low"]


def encode_documents(
    docs: DataFrame, codec: Codec, chunk_bytes: int = 512
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` that ``codec`` produces for its full text.

    Null or empty text yields no ids. ``chunk_bytes`` is the target chunk size; it affects how much
    encoding is reused but never changes the ids.
    """
    texts = keyed_texts(docs)
    shared_chunks = store(
        encode_shared_chunks(texts, codec, chunk_bytes)
        .groupBy("doc")
        .agg(sort_array(collect_list(struct("start", "tokens"))).alias("chunks"))
    )
    # Text dominates this shuffle, and zstd output is a third smaller than that of Spark's codec.
    compressed = texts.select(
        "doc", make_row_udf(_compress, "binary")("text").alias("packed")
    )
    assemble_udf = make_row_udf(partial(_assemble_token_ids, codec), "array<int>")
    return skew_join(compressed, shared_chunks, "doc", "left").select(
        "doc.doc_id", assemble_udf("packed", "chunks").alias("ids")
    )


def decode_documents(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``; null ``ids`` yield an empty string."""
    ids = array_compact(coalesce("ids", array()))
    return encoded.select(
        "doc_id", make_row_udf(codec.decode, "string")(ids).alias("text")
    )


def encode_shared_chunks(texts: DataFrame, codec: Codec, chunk_bytes: int) -> DataFrame:
    """Return every occurrence (``doc``, ``start``) of each duplicate chunk, with its ``tokens``."""
    chunker = partial(_split_into_chunks, chunk_bytes=chunk_bytes)
    chunks = explode_texts(texts, chunker, "high long, low long, start int, end int")
    occurrences = filter_duplicate_keys(chunks, "high")
    first_ranges = (
        occurrences.groupBy(FINGERPRINT_COLUMNS)
        .agg(F.min(struct("doc", "start", "end")).alias("first"))
        .select(*FINGERPRINT_COLUMNS, "first.*")
    )
    encode = make_row_udf(lambda text: codec.encode(text).tobytes(), "binary")
    encoded = fetch_ranges(texts, first_ranges).select(
        *FINGERPRINT_COLUMNS, encode("text").alias("tokens")
    )
    shared_chunks = skew_join(
        occurrences.distinct(), store(encoded), FINGERPRINT_COLUMNS
    )
    return shared_chunks.select("doc", "start", "tokens")


def _split_into_chunks(text: bytes, chunk_bytes: int) -> tuple[np.ndarray, ...]:
    """Split at UTF-8 boundaries after low-hash windows, skipping closely spaced candidates."""
    hashes = rolling_hashes(text, WINDOW_BYTES)[:-1]
    boundaries = (
        np.flatnonzero(hashes <= np.uint64((2**64 - 1) // chunk_bytes)) + WINDOW_BYTES
    )
    boundaries = boundaries[np.frombuffer(text, np.uint8)[boundaries] >> 6 != 0b10]
    boundaries = boundaries[np.diff(boundaries, prepend=0) > chunk_bytes // 8]
    starts = np.append(0, boundaries)
    ends = np.append(boundaries, len(text))
    return *fingerprints(text, starts, ends), starts, ends


def _compress(text: bytes) -> bytes:
    return zstandard.compress(text, 1)


def _assemble_token_ids(
    codec: Codec, packed: bytes, chunks: list[dict] | None
) -> np.ndarray:
    """Build a text's token ids, reusing its pre-encoded chunks wherever possible.

    No token spans a word end, defined as a visible ASCII character followed by a space. Encoding
    resumes at the previous chunk's last word end and continues across the boundary through the
    next chunk's first full word. If that word's tokens match, the chunk's tokens are valid from
    there to its last word end. Otherwise re-encoding extends to the following chunk.
    """
    text = zstandard.decompress(packed)
    raw = np.frombuffer(text, np.uint8)
    parts, offset = [], 0
    for chunk in chunks or ():
        ids = np.frombuffer(chunk["tokens"], codec.dtype)
        ends = chunk["start"] + codec.byte_ends(ids)[:-1]
        before, after = raw[ends - 1], raw[ends]
        word_ends = np.flatnonzero((before > 0x20) & (before < 0x7F) & (after == 0x20))
        if len(word_ends) < 3:
            continue
        first, second, last = word_ends[[0, 1, -1]]
        boundary_ids = codec.encode(text[offset : ends[second]])
        if np.array_equal(boundary_ids[first - second :], ids[first + 1 : second + 1]):
            parts += [boundary_ids, ids[second + 1 : last + 1]]
            offset = ends[last]
    return np.concatenate([*parts, codec.encode(text[offset:])]).astype(np.int32)
