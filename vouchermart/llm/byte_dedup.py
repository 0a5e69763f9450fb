"""Exact substring deduplication of long byte sequences, using a sharded run-length index.

A single index over the corpus would have to fit on one machine. Instead, each window of
``min_length`` bytes gets an *anchor* (minimizer): the minimum hash of its shorter substrings.
Identical windows have the same anchor, so shards partitioned by anchor can be indexed independently
without missing matches. Consecutive windows with the same anchor are grouped into a *segment*.

Three optimizations bound shard size without changing the result. Segments whose anchor occurs only
once cannot match and are dropped. At most two copies of a segment are indexed, which is enough to
detect a duplicate. Segments of an anchor that is still too large are recursively repartitioned by
longer anchors, up to the full window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length, lit, struct, when

from vouchermart.llm.corpus import (
    remove_ranges,
    fetch_ranges,
    keyed_texts,
    filter_duplicate_keys,
    store,
    unpack_row,
)
from vouchermart.llm.hashing import fingerprints, rolling_hashes, run_starts
from vouchermart.llm.run_length_index import RunLengthIndex
from vouchermart.llm.tasks import explode_texts
from vouchermart.operators.joins import skew_join

SEGMENT_KEY = ["anchor", "fingerprint"]

# Flush a shard at the next anchor once it reaches this size, so that it can be sorted in CPU cache.
SHARD_BYTES = 48 << 10

# Number of windows hashed per block of a long text.
BLOCK_WINDOWS = 1 << 18


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, anchor_bytes: int = 128 << 10
) -> DataFrame:
    """Return ``docs`` with each text's ``kept`` bytes and maximal ``removed`` byte ranges.

    A byte is removed if it lies in a ``min_length``-byte substring that also occurs elsewhere, in
    the same text or another. All occurrences are removed, so duplicate rows are emptied; shorter or
    null texts are unaffected. ``kept`` is binary because a range may split a multi-byte character.
    Anchors with more than ``anchor_bytes`` of segment data are repartitioned.
    """
    if not 1 <= min_length <= 100_000:
        raise ValueError("min_length must be between 1 and 100,000")
    widths = sorted({-(-min_length // 3), -(-4 * min_length // 5), min_length})
    texts = keyed_texts(docs).withColumn("copies", lit(1))
    deduped = remove_ranges(
        docs, _find_repeated_ranges(texts, min_length, widths, anchor_bytes)
    )
    return unpack_row(deduped, kept=col("kept"), removed=col("removed"))


def _find_repeated_ranges(
    texts: DataFrame, min_length: int, widths: Sequence[int], anchor_bytes: int
) -> DataFrame:
    """Find the ranges (``doc``, ``start``, ``end``) covered by repeated windows in ``texts``."""
    split = partial(_split_into_segments, window=min_length, width=widths[0])
    schema = "anchor long, fingerprint long, start int, end int, hits int"
    anchor_count = col("copies") * col("hits")
    occurrences = filter_duplicate_keys(
        explode_texts(texts, split, schema), "anchor", anchor_count
    )
    segments = store(fetch_ranges(texts, _deduplicate_segments(occurrences)))

    skewed = store(
        segments.groupBy("anchor")
        .agg(F.sum(length("text") * col("copies")).alias("size"))
        .filter((col("size") > anchor_bytes) & lit(len(widths) > 1))
        .select("anchor")
    )
    matches = _find_segment_matches(
        skew_join(segments, skewed, "anchor", "left_anti"), min_length
    )
    if not skewed.isEmpty():
        skewed_segments = skew_join(segments, skewed, "anchor", "left_semi").select(
            struct(SEGMENT_KEY).alias("doc"), "text", "copies"
        )
        ranges = _find_repeated_ranges(
            skewed_segments, min_length, widths[1:], anchor_bytes
        )
        matches = matches.union(
            _merge_overlapping_ranges(ranges).select("doc.*", "start", "end")
        )

    return store(
        skew_join(occurrences, matches, SEGMENT_KEY).select(
            "doc",
            (col("start") + col("match_start")).alias("start"),
            (col("start") + col("match_end")).alias("end"),
        )
    )


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each segment's overlapping ranges before they fan out to all of its occurrences."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(
        prev_max_end.isNull() | (prev_max_end < col("start")), col("start")
    )
    return (
        ranges.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
    )


def _deduplicate_segments(occurrences: DataFrame) -> DataFrame:
    return (
        occurrences.groupBy(SEGMENT_KEY)
        .agg(
            least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
            F.min(struct("doc", "start", "end")).alias("first"),
        )
        .select(*SEGMENT_KEY, "copies", "first.*")
    )


def _find_segment_matches(segments: DataFrame, min_length: int) -> DataFrame:
    """Index the segments per shard and return match ranges of at least ``min_length`` bytes."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches):
            yield _find_shard_matches(shard, min_length)

    return (
        segments.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            search_partition,
            "anchor long, fingerprint long, match_start int, match_end int",
        )
    )


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    shard, size = [], 0
    for batch in batches:
        columns = (
            batch[name].to_numpy(False) for name in (*SEGMENT_KEY, "copies", "text")
        )
        for anchor, fingerprint, copies, text in zip(*columns):
            if size >= SHARD_BYTES and anchor != shard[-1][0]:
                yield shard
                shard, size = [], 0
            shard.append((anchor, fingerprint, copies, text))
            size += copies * len(text)
    if shard:
        yield shard


def _find_shard_matches(shard: list[tuple], min_length: int) -> pa.RecordBatch:
    anchors, segment_fingerprints, copies, texts = zip(*shard)
    index = RunLengthIndex(
        [*texts, *(text for text, count in zip(texts, copies) if count > 1)]
    )
    unique_length = sum(map(len, texts)) + len(texts)
    is_match = index.matching_statistics()[:unique_length] >= min_length
    starts, stops = np.flatnonzero(np.diff(is_match, prepend=False)).reshape(-1, 2).T
    segment_indices = index.text_starts.searchsorted(starts, "right") - 1
    segment_offsets = index.text_starts[segment_indices]
    return pa.record_batch(
        {
            "anchor": np.array(anchors)[segment_indices],
            "fingerprint": np.array(segment_fingerprints)[segment_indices],
            "match_start": (starts - segment_offsets).astype(np.int32),
            "match_end": (stops - 1 + min_length - segment_offsets).astype(np.int32),
        }
    )


def _split_into_segments(text: bytes, window: int, width: int) -> Sequence[np.ndarray]:
    """Return the anchor, fingerprint, start and end of segments covering each window exactly once.

    A fifth row counts the anchor's occurrences in its block, as a segment may match only itself.
    """
    hashes_per_window = window - width + 1
    segments = [np.empty((5, 0), np.int64)]
    for offset in range(0, len(text) - window + 1, BLOCK_WINDOWS):
        block = text[offset : offset + BLOCK_WINDOWS + window - 1]
        hashes = rolling_hashes(block, width).view(np.int64)
        minimizers = _sliding_minimum(hashes, hashes_per_window)
        starts = _split_long_runs(
            run_starts(minimizers), len(minimizers), hashes_per_window
        )
        anchors = minimizers[starts]
        ends = np.append(starts[1:], len(minimizers)) + window - 1
        low_hashes = np.sort(hashes[hashes <= anchors.max()])
        hits = low_hashes.searchsorted(anchors, "right") - low_hashes.searchsorted(
            anchors
        )
        segment_hashes, _ = fingerprints(block, starts, ends)
        segments.append(
            np.stack([anchors, segment_hashes, starts + offset, ends + offset, hits])
        )
    return np.concatenate(segments, axis=1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _split_long_runs(starts: np.ndarray, total: int, max_length: int) -> np.ndarray:
    """Split runs longer than ``max_length``, since periodic text has one anchor throughout."""
    counts = -(-np.diff(starts, append=total) // max_length)
    split_indices = np.arange(counts.sum()) - np.repeat(
        np.cumsum(counts) - counts, counts
    )
    return np.repeat(starts, counts) + split_indices * max_length
