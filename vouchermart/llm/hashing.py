"""Hashing for byte windows, ranges, words and shingles, deterministic across processes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Compute a polynomial hash of each ``width``-byte window. The high bits are the best mixed.

    Windows are built by doubling, which takes a few vectorized passes instead of a per-byte loop.
    """
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        hashes = (
            hashes[:-step] * np.uint64(pow(HASH_BASE, step, 1 << 64)) + hashes[step:]
        )
        window_size += step
    return hashes * np.uint64(HASH_BASE)


def fingerprints(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return 128-bit hashes of the byte ranges as a (2, n) array of high and low halves."""
    digests = [
        xxhash.xxh3_128_digest(data[a:b])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Hash the words of each text after lowercasing A-Z and splitting on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes_by_text = np.split(
        hashes[words.indices.to_numpy()], tokens.offsets.to_numpy()[1:-1]
    )
    empty_hash = np.uint64(xxhash.xxh3_64_intdigest(b""))
    return [text_hashes[text_hashes != empty_hash] for text_hashes in hashes_by_text]


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Return sorted, distinct ``width``-word shingle hashes. A shorter text forms one shingle."""
    return (
        sorted_unique(ngram_hashes(words, min(width, len(words))))
        if len(words)
        else words
    )


def ngram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of ``width`` words, in text order."""
    count = max(0, len(words) - width + 1)
    hashes = words[:count]
    for offset in range(1, width):
        hashes = hashes * np.uint64(HASH_BASE) + words[offset : offset + count]
    return hashes


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)
