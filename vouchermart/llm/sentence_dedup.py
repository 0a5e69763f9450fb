"""Sentence-level deduplication of repeated passages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from vouchermart.llm.corpus import (
    remove_ranges,
    keyed_texts,
    filter_duplicate_keys,
    store,
    unpack_row,
)
from vouchermart.llm.hashing import fingerprints, sorted_unique
from vouchermart.llm.tasks import explode_texts
from vouchermart.operators.joins import skew_join

# Matches a line break or sentence terminator, plus trailing whitespace. A full stop, ! or ? ends a
# sentence only when followed by whitespace, optionally after closing quotes or brackets.
_SENTENCE_END = re.compile(
    r"""(?:\n|\.|!|\?|。|！|？|।|؟)(?:(?<![.!?])|(?:["')\]]|”|’|»)*+\s)\s*""".encode()
)
_WORD = re.compile(rb"\S+")

# UTF-8 lead bytes of Chinese and Japanese characters. Two such characters count as one word.
_CJK_LEAD_BYTE_RANGE = (0xE3, 0xE9)


@dataclass(frozen=True)
class SpanRule:
    """Thresholds at which a span of consecutive sentences is too long to repeat by chance.

    A span qualifies if it has at least ``sentences`` sentences and ``words`` words, or at least
    ``long_words`` words regardless of sentence count. This excludes stock phrases but still catches
    a passage of two long sentences.

    Sentences longer than ``run_on_words`` words, as in transcripts, are split into chunks of at
    most ``piece_words`` words, each treated as a sentence. Chunking is content-defined: boundaries
    depend only on nearby words, so a passage is split the same way wherever it occurs.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 30
    run_on_words: int = 50
    piece_words: int = 8

    def __post_init__(self) -> None:
        if min(self.sentences, self.words, self.long_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")
        if not 1 <= self.piece_words <= self.run_on_words:
            raise ValueError("piece_words must be from 1 to run_on_words")

    def spans(self, text: bytes) -> tuple[np.ndarray, ...]:
        """Return the hashes and byte ranges of the minimal qualifying spans in ``text``.

        These are the shortest qualifying spans that start or end at each sentence. They cover every
        longer span, so longer spans need no hash. Overlapping duplicates of earlier spans in the
        same text are merged into one range, which keeps the first duplicate's hash.
        """
        bounds, hashes, cum_words = self._sentences(text)
        indices = np.arange(len(bounds))
        min_ends = np.minimum(
            np.maximum(
                indices + self.sentences, cum_words.searchsorted(cum_words + self.words)
            ),
            cum_words.searchsorted(cum_words + self.long_words),
        )
        max_starts = min_ends.searchsorted(indices, "right") - 1
        starts = np.append(indices, max_starts)
        ends = np.append(min_ends, indices)
        in_bounds = (starts >= 0) & (ends < len(bounds))
        span_keys = sorted_unique(starts[in_bounds] * len(bounds) + ends[in_bounds])
        starts, ends = np.divmod(span_keys, len(bounds))
        high, low = fingerprints(hashes, 8 * starts, 8 * ends)
        return _merge_intra_document_repeats(high, low, bounds[starts], bounds[ends])

    def _sentences(self, text: bytes) -> tuple[np.ndarray, bytes, np.ndarray]:
        """Return sentence boundaries, 8-byte hashes, and the word count before each boundary."""
        starts, hashes, word_counts = [], [], [0]
        for start, words in self._split(text):
            starts.append(start)
            hashes.append(xxhash.xxh3_64_digest(b" ".join(words)))
            word_counts.append(len(words))
        bounds = np.array([*starts, len(text)])
        raw = np.frombuffer(text, np.uint8)
        cjk_offsets = np.flatnonzero(
            (raw >= _CJK_LEAD_BYTE_RANGE[0]) & (raw <= _CJK_LEAD_BYTE_RANGE[1])
        )
        return (
            bounds,
            b"".join(hashes),
            np.cumsum(word_counts) + cjk_offsets.searchsorted(bounds) / 2,
        )

    def _split(self, text: bytes) -> Iterator[tuple[int, list[bytes]]]:
        """Yield the start offset and words of each sentence, or of each chunk of a run-on one."""
        content_start = len(text) - len(text.lstrip())
        ends = (match.end() for match in _SENTENCE_END.finditer(text, content_start))
        for start, end in pairwise([content_start, *ends, len(text)]):
            words = text[start:end].split()
            if len(words) > self.run_on_words:
                word_starts = [
                    word.start() for word in _WORD.finditer(text, start, end)
                ]
                for chunk_start, chunk_end in pairwise(
                    _chunk_boundaries(words, self.piece_words)
                ):
                    yield word_starts[chunk_start], words[chunk_start:chunk_end]
            elif words:
                yield start, words


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans across all documents, keeping the first occurrence of each.

    Spans are duplicates if their sentences have the same words. Occurrences are ordered by document
    id, then by offset. ``text`` is replaced with the deduplicated text, and ``removed`` lists the
    deleted byte ranges. Null texts stay null, and texts containing only duplicates become empty.
    Rows with the same id and text are not treated as duplicates of each other.
    """
    deduped = remove_ranges(docs, find_repeated_spans(docs, rule))
    return unpack_row(deduped, text=_kept_text(), removed=col("removed"))


def drop_repeated_passages(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Like ``remove_repeated_spans``, but keep the input schema and drop the rows it empties."""
    deduped = remove_ranges(docs, find_repeated_spans(docs, rule))
    should_keep = (size("removed") == 0) | _kept_text().rlike(r"\S")
    return unpack_row(deduped.filter(should_keep), text=_kept_text())


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` for every occurrence of a span after its first.

    Only hashes and positions are shuffled. The first position is a minimum aggregated map-side, and
    the join back is skew-aware, so a span can safely occur in any fraction of the documents.
    """
    hash_cols = ["high", "low"]
    position = struct("doc", "start")
    spans = explode_texts(
        keyed_texts(docs), rule.spans, "high long, low long, start int, end int"
    )
    candidates = filter_duplicate_keys(spans, "high")
    first_seen = candidates.groupBy(hash_cols).agg(F.min(position).alias("first"))
    duplicates = skew_join(candidates, first_seen, hash_cols).filter(
        position != col("first")
    )
    return store(duplicates.select("doc", "start", "end"))


def _kept_text() -> Column:
    return when(col("row.text").isNotNull(), col("kept").cast("string"))


def _merge_intra_document_repeats(
    high: np.ndarray, low: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping spans that duplicate earlier spans in the same document.

    They are removed regardless of other documents, so a repetition of any length needs one row.
    """
    keep_mask = np.zeros(len(high), bool)
    keep_mask[np.unique(high, return_index=True)[1]] = True
    duplicates = np.flatnonzero(~keep_mask)
    running_max_end = np.maximum.accumulate(np.append(-1, ends[duplicates]))
    group_starts = np.flatnonzero(starts[duplicates] > running_max_end[:-1])
    ends[duplicates[group_starts]] = np.maximum.reduceat(ends[duplicates], group_starts)
    keep_mask[duplicates[group_starts]] = True
    return high[keep_mask], low[keep_mask], starts[keep_mask], ends[keep_mask]


def _chunk_boundaries(words: list[bytes], width: int) -> list[int]:
    """Return both endpoints and the index of the minimum-hash word in each ``width``-word window."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    windows = sliding_window_view(hashes, width)
    minimizer_indices = windows.argmin(axis=1) + np.arange(len(windows))
    return sorted_unique(np.append(minimizer_indices, [0, len(words)])).tolist()
